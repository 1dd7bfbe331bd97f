"""Gap-based sessionization of trip starts, without sorting all trips for a key in one task.

Start times are bucketed into slices as wide as the maximum gap. Starts in one slice always belong
to the same session (a run), so each slice is pre-aggregated to one span before the shuffle. Only
spans are merged, and their number per key is bounded by the time range, regardless of trip count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from spokewise.functions.clock import time_bucket, add_seconds


def with_time_slice(trips: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``slice``, the time bucket in which each trip starts."""
    return trips.withColumn("slice", time_bucket("started_at", gap_seconds))


def aggregate_spans(
    trips: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Compute ``first_start``, ``last_start`` and ``departures`` for each key and ``slice``."""
    return (
        with_time_slice(trips, gap_seconds)
        .groupBy(*keys, "slice")
        .agg(
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
            count("*").alias("departures"),
        )
    )


def with_run_id(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Add ``run``, the per-key session id of each span. Spans may overlap."""
    window = Window.partitionBy(*keys).orderBy("first_start")
    prev_max_end = F.max("last_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_run = col("first_start") > add_seconds(prev_max_end, gap_seconds)
    return (
        spans.withColumn("after_gap", starts_new_run)
        .withColumn("run", count_if("after_gap").over(window))
        .drop("after_gap")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Merge spans into one per run. The result can be merged again with spans that arrive later."""
    return (
        with_run_id(spans, keys, gap_seconds)
        .groupBy(*keys, "run")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("departures").alias("departures"),
        )
        .drop("run")
    )
