"""Streaming jobs for the feed of late and corrected rides, which may deliver duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, to_date, zeroifnull
from pyspark.sql.types import LongType

from spokewise.functions import clock
from spokewise.operators.versions import latest_updates
from spokewise.sources.change_log import ChangeLog
from spokewise.sources.filesystem import join
from spokewise.sources.schemas import TRIP_UPDATES, extend_schema
from spokewise.sources.workspace import materialize
from spokewise.streaming.deliveries import deduplicate_stream
from spokewise.streaming.job import BatchLog, StreamJob

_LAG_COUNT_COLUMNS = ("deliveries", "messages", "untimed_messages", "late_messages")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_updates(versions, messages=F.sum("messages"))


def upsert_rides(updates: DataFrame, output_dir: str) -> StreamJob:
    """Upsert each ride's latest message into ``rides``, with its message count in ``messages``.

    Messages with a null ride ID are written to ``quarantine``.
    """
    spark = updates.sparkSession
    schema = extend_schema(TRIP_UPDATES, messages=LongType())
    table = ChangeLog(spark, join(output_dir, "rides"), schema, _get_latest_versions)
    quarantine = BatchLog(spark, join(output_dir, "quarantine"), TRIP_UPDATES)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages = materialize(batch_df, reader=spark)
        quarantine.append(messages.filter(isnull("ride_id")), batch_id)
        table.append(
            _get_latest_versions(messages.withColumn("messages", lit(1))), batch_id
        )

    return StreamJob(deduplicate_stream(updates), upsert_batch, table.read, output_dir)


def _aggregate_lag_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("received_date").agg(
        *(
            F.sum(zeroifnull(col(name).cast("bigint"))).alias(name)
            for name in _LAG_COUNT_COLUMNS
        ),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
    )


def monitor_delivery_lag(
    updates: DataFrame, output_dir: str, late_seconds: int = clock.HOUR
) -> StreamJob:
    """Maintain delivery, distinct message and late message counts per received date in ``lag``.

    A message's lag is the time from the end of its ride to its first delivery.
    """
    lag = col("lag")
    deliveries = updates.select(
        "update_id",
        to_date("received_at").alias("received_date"),
        clock.seconds_between("ended_at", "received_at").alias("lag"),
    )
    message_metrics = deduplicate_stream(deliveries).select(
        "received_date",
        lit(True).alias("messages"),
        lag.isNull().alias("untimed_messages"),
        (lag > late_seconds).alias("late_messages"),
        lag.alias("max_lag_seconds"),
    )
    delivery_metrics = deliveries.select("received_date", lit(True).alias("deliveries"))
    counts = message_metrics.unionByName(delivery_metrics, allowMissingColumns=True)
    path = join(output_dir, "lag")
    schema = _aggregate_lag_counts(counts).schema
    table = ChangeLog(updates.sparkSession, path, schema, _aggregate_lag_counts)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(_aggregate_lag_counts(batch_df), batch_id)

    return StreamJob(counts, append_batch, table.read, output_dir)
