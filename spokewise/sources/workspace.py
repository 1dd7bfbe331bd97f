"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that is used twice, or that would grow a plan with every iteration, is written there as
Parquet and read back. It then survives the loss of any executor, and the planner sees its real
size instead of an estimate.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spokewise.sources import filesystem
from spokewise.sources.tables import read_table

SHARED_DIR_SETTING = "spark.checkpoint.dir"

Parameters = ParamSpec("Parameters")

_temporary_tables: ContextVar[list[str] | None] = ContextVar(
    "temporary_tables", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may only be left unset in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokewise-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return filesystem.join(
        get_shared_dir(spark), "spokewise", f"{prefix}-{uuid.uuid4().hex}"
    )


def _new_temp_table_path(spark: SparkSession) -> str:
    path = new_temp_path(spark, "table")
    if (temp_paths := _temporary_tables.get()) is not None:
        temp_paths.append(path)
    return path


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``reader`` session if given."""
    path = _new_temp_table_path(rows.sparkSession)
    rows.write.parquet(path)
    return read_table(reader or rows.sparkSession, path, rows.schema)


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized within this context on exit.

    Use this in jobs that write their results elsewhere, so streams do not accumulate temp files.
    """
    temp_paths: list[str] = []
    token = _temporary_tables.set(temp_paths)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for path in temp_paths:
            fs, hadoop_path = filesystem.resolve(spark, path)
            fs.delete(hadoop_path, True)


def stores_result(
    build: Callable[Parameters, DataFrame],
) -> Callable[Parameters, DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate tables.

    The function's first argument must be a SparkSession or a DataFrame.
    """

    @functools.wraps(build)
    def wrapper(*args: Parameters.args, **kwargs: Parameters.kwargs) -> DataFrame:
        first_arg = (*args, *kwargs.values())[0]
        spark = (
            first_arg if isinstance(first_arg, SparkSession) else first_arg.sparkSession
        )
        path = _new_temp_table_path(spark)
        with temporary_tables(spark):
            result = build(*args, **kwargs)
            result.write.parquet(path)
        return read_table(spark, path, result.schema)

    return wrapper
