"""Daily and monthly demand trends per station."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lag,
    row_number,
    sequence,
    sqrt,
    struct,
    to_date,
    when,
)

from spokewise.functions.clock import month_start
from spokewise.sources.workspace import materialize


def aggregate_by_station_day(rides: DataFrame) -> DataFrame:
    """Compute ``total_rides`` and ``total_seconds`` per ``start_date`` and ``start_station_id``."""
    return rides.groupBy(
        to_date("started_at").alias("start_date"), "start_station_id"
    ).agg(
        count("*").alias("total_rides"),
        F.sum("duration_seconds").alias("total_seconds"),
    )


def _count_daily_departures(rides: DataFrame) -> DataFrame:
    daily_totals = aggregate_by_station_day(rides).withColumnRenamed(
        "start_date", "ride_date"
    )
    return materialize(
        daily_totals.select("start_station_id", "ride_date", "total_rides")
    )


def _with_departure_counts(
    station_dates: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    joined = station_dates.join(daily_counts, ["start_station_id", "ride_date"], "left")
    return joined.fillna({"total_rides": 0})


def compute_daily_trend(rides: DataFrame) -> DataFrame:
    """Return zero-filled daily departures with a 7-day mean, weekly change and running total."""
    daily_counts = _count_daily_departures(rides)
    date_spine = daily_counts.agg(
        sequence(F.min("ride_date"), F.max("ride_date"))
    ).scalar()
    stations = daily_counts.select("start_station_id").distinct()
    station_dates = stations.withColumn("ride_date", explode(date_spine))

    station_window = Window.partitionBy("start_station_id").orderBy("ride_date")
    has_full_week = row_number().over(station_window) >= 7
    rolling_mean = avg("total_rides").over(
        station_window.rowsBetween(-6, Window.currentRow)
    )
    cumulative_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _with_departure_counts(station_dates, daily_counts).withColumns(
        {
            "mean_7_days": when(has_full_week, rolling_mean),
            "change_from_last_week": col("total_rides")
            - lag("total_rides", 7).over(station_window),
            "rides_to_date": F.sum("total_rides").over(cumulative_window),
        }
    )


def detect_daily_anomalies(rides: DataFrame, min_score: float = 3.0) -> DataFrame:
    """Find days on which a station deviates from its usual share of system-wide rides.

    Weather and holidays affect all stations alike, so they are not flagged; closures and local
    events are. The score is the deviation in units of the expected Poisson noise.
    """
    daily_counts = _count_daily_departures(rides)
    system_counts = daily_counts.groupBy("ride_date").agg(
        F.sum("total_rides").alias("day_rides")
    )
    # The collected list has one entry per date, so its size is bounded by the date range.
    system_daily_totals = system_counts.agg(
        collect_list(struct("ride_date", "day_rides"))
    ).scalar()
    grand_total = daily_counts.agg(F.sum("total_rides")).scalar()
    station_dates = (
        daily_counts.groupBy("start_station_id")
        .agg(F.sum("total_rides").cast("double").alias("station_rides"))
        .select("*", inline(system_daily_totals))
    )
    expected = col("expected_rides")
    return (
        _with_departure_counts(station_dates, daily_counts)
        .withColumn(
            "expected_rides", col("station_rides") * col("day_rides") / grand_total
        )
        .withColumn("score", (col("total_rides") - expected) / sqrt(expected + 1))
        .filter(F.abs("score") >= min_score)
        .select(
            "start_station_id", "ride_date", "total_rides", "expected_rides", "score"
        )
    )


def compute_rank_changes(rides: DataFrame) -> DataFrame:
    """Rank stations by monthly ride count and compute the month-over-month change in rank.

    Tied stations share a rank, so only each month's distinct totals need sorting.
    """
    monthly_counts = materialize(
        rides.groupBy(
            month_start("started_at").alias("start_month"), "start_station_id"
        ).agg(count("*").alias("total_rides"))
    )
    rank_window = Window.partitionBy("start_month").orderBy(desc("total_rides"))
    higher_ranked_count = F.sum("count").over(rank_window) - col("count")
    ranks = (
        monthly_counts.groupBy("start_month", "total_rides")
        .count()
        .select(
            "start_month",
            "total_rides",
            (higher_ranked_count + 1).cast("int").alias("place"),
        )
    )

    station_window = Window.partitionBy("start_station_id").orderBy("start_month")
    is_consecutive = lag("start_month").over(station_window) == add_months(
        "start_month", -1
    )
    return (
        monthly_counts.join(ranks, ["start_month", "total_rides"])
        .select("start_month", "start_station_id", "total_rides", "place")
        .withColumn(
            "previous_place", when(is_consecutive, lag("place").over(station_window))
        )
        .withColumn("places_gained", col("previous_place") - col("place"))
    )
