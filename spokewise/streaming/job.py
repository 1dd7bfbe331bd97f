"""Streaming job runner and idempotent sinks for exactly-once writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from spokewise.sources import filesystem
from spokewise.sources.schemas import extend_schema
from spokewise.sources.tables import read_table_or_empty, write_table
from spokewise.sources.workspace import is_local, temporary_tables

BatchHandler = Callable[[DataFrame, int], None]

# State is never evicted, so store it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming settings.

    Every shuffle partition opens a state store, so local mode uses only one partition per core.
    """
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return _STATE_SETTINGS | local_settings if is_local(spark) else _STATE_SETTINGS


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A stream of new or updated ``rows``, its batch handler and a reader for the current result.

    Checkpoints are stored in ``output_dir``, so a job built with the same directory resumes there.
    """

    rows: DataFrame
    handle_batch: BatchHandler
    result: Callable[[], DataFrame]
    output_dir: str
    output_mode: str = "update"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow``."""
        spark = self.rows.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables(spark):
                self.handle_batch(batch_df, batch_id)

        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", filesystem.join(self.output_dir, "progress"))
            .trigger(
                **{"processingTime": interval} if interval else {"availableNow": True}
            )
            .foreachBatch(process_batch)
        )
        with _use_default_settings(spark, _get_stream_settings(spark)):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result."""
        self.start().awaitTermination()
        return self.result()


def publish_snapshot(report: DataFrame, output_dir: str, table_name: str) -> StreamJob:
    """Build a job that overwrites a table with a small running aggregate after each batch."""
    spark = report.sparkSession
    path = filesystem.join(output_dir, table_name)
    return StreamJob(
        report,
        handle_batch=lambda batch_df, _: write_table(batch_df, path),
        result=lambda: read_table_or_empty(spark, path, report.schema),
        output_dir=output_dir,
        output_mode="complete",
    )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch ID, so that retrying a batch is idempotent."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` to the partition for ``batch_id`` and return the data read back from it."""
        return write_table(df, filesystem.join(self.path, f"batch={batch_id}"))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        df = read_table_or_empty(
            self.spark, self.path, extend_schema(self.schema, batch=LongType())
        )
        return (df if before is None else df.filter(col("batch") < before)).drop(
            "batch"
        )
