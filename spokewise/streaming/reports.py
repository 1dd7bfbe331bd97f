"""Reports updated incrementally from a stream of rides.

State holds one row per key and time period, so it grows with the time range rather than the ride
count. Each micro-batch appends the rows it changes, no matter how late its rides arrive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, struct
from pyspark.sql.types import LongType

from spokewise.functions import clock
from spokewise.operators import station_activity, usage, weather_impact
from spokewise.operators.weather import DEFAULT_MONTH, WeatherMonth
from spokewise.primitives import runs
from spokewise.sources.change_log import ChangeLog
from spokewise.sources.filesystem import join
from spokewise.sources.schemas import extend_schema
from spokewise.streaming.job import StreamJob, publish_snapshot


def _sync_aggregate_table(
    aggregates: DataFrame,
    output_dir: str,
    table_name: str,
    keys: Sequence[str],
    condition: Column | None = None,
) -> StreamJob:
    """Sync a table with a streaming aggregation, filtering on read by ``condition`` if given."""
    schema = extend_schema(aggregates.schema, batch=LongType())

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.drop(*keys).columns), "batch").alias("row")
        return df.groupBy(*keys).agg(latest_row).select(*keys, "row.*")

    table = ChangeLog(
        aggregates.sparkSession,
        join(output_dir, table_name),
        schema,
        get_latest_records,
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df.withColumn("batch", lit(batch_id)), batch_id)

    def read_result() -> DataFrame:
        df = table.read().drop("batch")
        return df if condition is None else df.filter(condition)

    return StreamJob(aggregates, append_batch, read_result, output_dir)


def hourly_usage(rides: DataFrame, output_dir: str) -> StreamJob:
    """Maintain ride counts and mean duration per clock hour and rider type in ``usage``."""
    return _sync_aggregate_table(
        usage.aggregate_by_clock_hour(rides),
        output_dir,
        "usage",
        ["hour_start", "member_casual"],
    )


def monitor_station_drain(
    rides: DataFrame, output_dir: str, min_net_flow: int = 3
) -> StreamJob:
    """Maintain a ``warnings`` table of sliding one-hour windows with a large station net flow.

    A warning is retracted when late rides bring the absolute net flow below ``min_net_flow``.
    """
    # Counts only increase, so a window below this threshold can never have raised a warning.
    has_enough_events = greatest("departures", "arrivals") >= min_net_flow
    windows = station_activity.compute_sliding_window_flow(rides).filter(
        has_enough_events
    )
    is_warning = F.abs("net_flow") >= min_net_flow
    return _sync_aggregate_table(
        windows, output_dir, "warnings", ["window_start", "station_id"], is_warning
    )


def track_rain_impact(
    rides: DataFrame,
    weather: DataFrame,
    output_dir: str,
    month: WeatherMonth = DEFAULT_MONTH,
) -> StreamJob:
    """Maintain a comparison of rainy and dry hours in ``report``, using static weather data."""
    return publish_snapshot(
        weather_impact.compute_rain_impact(rides, weather, month), output_dir, "report"
    )


def station_bursts(
    rides: DataFrame,
    output_dir: str,
    gap_seconds: int = 5 * clock.MINUTE,
    min_departures: int = 3,
) -> StreamJob:
    """Detect bursts: runs of closely spaced departures from one station.

    The ``runs`` table also stores short runs, since late rides may extend or merge them. It is the
    job's only state: without a watermark, Spark's session windows cannot emit only changed rows.
    """
    keys = ["start_station_id"]
    departures = rides.select(*keys, "started_at")

    def merge_runs(spans: DataFrame) -> DataFrame:
        return runs.merge_spans(spans, keys, gap_seconds)

    def compute_runs(df: DataFrame) -> DataFrame:
        return merge_runs(runs.aggregate_spans(df, keys, gap_seconds))

    table = ChangeLog(
        rides.sparkSession,
        join(output_dir, "runs"),
        compute_runs(departures).schema,
        merge_runs,
    )
    return StreamJob(
        departures,
        handle_batch=lambda batch_df, batch_id: table.append(
            compute_runs(batch_df), batch_id
        ),
        result=lambda: table.read().filter(col("departures") >= min_departures),
        output_dir=output_dir,
    )
