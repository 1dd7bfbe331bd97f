"""Restore CSV files from an archive table with one row per line.

A file can only be written by one task, so very large files are split into chunks, numbered by
``volume``. A file's chunks share its directory and extension, and each starts with its header.
"""

import posixpath
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    floor,
    lit,
    regexp_replace,
    url_decode,
    when,
)

from spokewise.functions.columns import ColumnOrName
from spokewise.sources import filesystem
from spokewise.sources.workspace import new_temp_path

LINES_PER_CHUNK = 1_000_000

_MAX_PARALLEL_MOVES = 16


@dataclass(frozen=True)
class FileChunk:
    """A chunk of the archived ``file_path``, staged at ``source`` with target name ``name``."""

    file_path: str
    source: str
    name: str


def _escape_name(name: str) -> str:
    """Percent-encode names that Spark would skip or the file system reject, including ``..``."""
    encoded = quote(name, safe="")
    return re.sub(r"^[._]", lambda match: f"%{ord(match[0]):02X}", encoded) or "%"


def _build_chunk_name(file_path: str, volume: int) -> str:
    *parent_dirs, name = map(_escape_name, file_path.split("/"))
    return posixpath.join(*parent_dirs, f"{volume}@{name}" if volume else name)


def archived_name(volume_name: ColumnOrName) -> Column:
    """Recover the original archived file name from a chunk's file name."""
    return url_decode(regexp_replace(volume_name, r"^\d+@", ""))


def write_chunks(
    lines: DataFrame, lines_per_volume: int = LINES_PER_CHUNK
) -> list[FileChunk]:
    """Write staged file chunks from rows of ``file_path``, ``line_no`` and ``line_text``."""
    spark = lines.sparkSession
    is_header = col("line_no") == 1
    chunked_lines = lines.withColumn(
        "volume", floor((col("line_no") - 1) / lines_per_volume)
    )
    header = when(is_header, col("line_text")).alias("header")
    headers = (
        chunked_lines.select("file_path", "volume", header)
        .distinct()
        .groupBy("file_path")
        .agg(F.max("header").alias("header"), collect_set("volume").alias("volumes"))
        .selectExpr(
            "file_path", "explode(volumes) volume", "coalesce(header, '') line_text"
        )
        .toArrow()
    )
    partition_ids = pa.array(range(len(headers)), pa.int32())
    manifest = spark.createDataFrame(headers.append_column("key", partition_ids))
    keyed_lines = chunked_lines.join(
        broadcast(manifest.drop("line_text")), ["file_path", "volume"]
    )

    staging_dir = new_temp_path(spark, "volumes")
    (
        manifest.withColumn("line_no", lit(1))
        .unionByName(keyed_lines.filter(~is_header))
        .select("key", "line_no", "line_text")
        .repartitionById(max(len(headers), 1), "key")
        .sortWithinPartitions("key", "line_no")
        .drop("line_no")
        .write.options(maxRecordsPerFile=0, compression="none")
        .partitionBy("key")
        .text(staging_dir)
    )
    entries = headers.drop_columns("line_text").to_pylist()
    chunks = []
    for staged_path in filesystem.glob_paths(spark, staging_dir, "key=*/part-*"):
        entry = entries[int(staged_path.split("/")[-2].removeprefix("key="))]
        chunks.append(
            FileChunk(entry["file_path"], staged_path, _build_chunk_name(**entry))
        )
    return sorted(chunks, key=lambda chunk: chunk.name)


def deliver(spark: SparkSession, chunks: Sequence[FileChunk], target_dir: str) -> None:
    """Move staged chunks into ``target_dir``, so that readers never see a partial file.

    Chunks that already exist in the target are skipped.
    """

    def move_chunk(chunk: FileChunk) -> None:
        target = filesystem.join(target_dir, chunk.name)
        if not filesystem.exists(spark, target):
            filesystem.move(spark, chunk.source, target)

    for subdir in {"", *(posixpath.dirname(chunk.name) for chunk in chunks)}:
        filesystem.make_dirs(spark, filesystem.join(target_dir, subdir))
    with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
        list(pool.map(move_chunk, chunks))


def restore_files(lines: DataFrame, lines_per_volume: int = LINES_PER_CHUNK) -> str:
    """Restore all archived files into a new shared directory and return its path."""
    target_dir = new_temp_path(lines.sparkSession, "files")
    deliver(lines.sparkSession, write_chunks(lines, lines_per_volume), target_dir)
    return target_dir


def restore_archives(*archives: DataFrame) -> list[str]:
    """Restore several archives in one pass and return the directory of each."""
    prefixed_archives = [
        lines.withColumn("file_path", concat(lit(f"{index}/"), "file_path"))
        for index, lines in enumerate(archives)
    ]
    parent_dir = restore_files(reduce(DataFrame.unionByName, prefixed_archives))
    target_dirs = [
        filesystem.join(parent_dir, str(index)) for index in range(len(archives))
    ]
    for lines, target_dir in zip(archives, target_dirs):
        filesystem.make_dirs(lines.sparkSession, target_dir)
    return target_dirs
