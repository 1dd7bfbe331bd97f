"""Hadoop FileSystem helpers for local storage, HDFS and object stores.

These only handle paths and small metadata files; Spark reads and writes all data.
"""

import json
import posixpath
import re
from typing import Any

from pyspark.sql import SparkSession

from spokewise.errors import InputError

# By default a file stream skips files that arrive with a modification time over a week old.
ANY_FILE_AGE = "36500d"

join = posixpath.join


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise :class:`InputError` if ``path`` does not exist."""
    if not exists(spark, path):
        raise InputError(f"{path} does not exist")


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute form of ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in ``folder`` that match a glob pattern."""
    fs, hadoop_path = resolve(spark, join(literal(folder), pattern))
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within one file system. The target's parent directory must exist."""
    fs, target_path = resolve(spark, target)
    if not fs.rename(resolve(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def write_note(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON metadata file, overwriting any existing one."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a file written by :func:`write_note`, or return None if it is missing or truncated."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
