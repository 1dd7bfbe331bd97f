"""Helpers for running NumPy kernels in Spark tasks on bounded chunks of Arrow batches."""

import pickle
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokewise.llm.kernels.ragged import Ragged, changes

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Any]
Task = Callable[[Batches], Iterable[Columns]]

# Small enough for a kernel's temporary arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18


class _SelfContainedPickle:
    """Unpickles as the wrapped value, even where that value's class cannot be imported."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object from this package to the executors. The caller must bound its size."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def iter_stored_rows(files: Iterable[str]) -> Iterator[dict[str, Any]]:
    """Stream rows one at a time from a materialized table's ``inputFiles()`` inside a task.

    Use this for large rows that every task needs, to avoid broadcasting them through the driver.
    """
    for uri in files:
        filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        with pq.ParquetFile(
            path, filesystem=filesystem, buffer_size=CHUNK_BYTES
        ) as file:
            for batch in file.iter_batches(1, use_threads=False):
                yield from batch.to_pylist()


def map_tasks(df: DataFrame, task: Task, schema: str) -> DataFrame:
    """Apply ``task`` to each partition; it yields columns as arrays, lists or :class:`Ragged`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in task(batch for batch in batches if len(batch)):
            arrays = [
                (
                    column.to_arrow(dtype)
                    if isinstance(column, Ragged)
                    else pa.array(column, dtype)
                )
                for column, dtype in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``kernel`` to chunks of ``df``, which must have a binary ``content`` column."""
    return map_tasks(df, lambda batches: map(kernel, iter_chunks(batches)), schema)


def chunk_bounds(
    offsets: np.ndarray, size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Split sequences into index ranges, each under ``size`` excluding its last sequence."""
    return pairwise(
        [*np.flatnonzero(changes(offsets[:-1] // size)).tolist(), len(offsets) - 1]
    )


def iter_chunks(batches: Batches, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``size`` bytes of ``content``, never splitting a row."""
    for batch in batches:
        for start, end in chunk_bounds(Ragged.of(batch["content"]).offsets, size):
            yield batch.slice(start, end - start)


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups, passing each batch and its group offsets.

    ``key`` must be an integer column, and the caller must bound the size of every group.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            group_starts = np.flatnonzero(changes(batch[key].to_numpy()))
            pending_group = batch.slice(group_starts[-1])
            if len(group_starts) > 1:
                yield from kernel(batch.slice(0, group_starts[-1]), group_starts)
        if pending_group is not None:
            yield from kernel(pending_group, np.array([0, len(pending_group)]))

    return map_tasks(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )
