"""System usage metrics by time, rider type and ride duration."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    dayofweek,
    explode,
    floor,
    greatest,
    grouping_id,
    least,
    max_by,
    rint,
    sequence,
    struct,
    to_date,
    when,
    zeroifnull,
)

from spokewise.functions import clock
from spokewise.functions.geo import SERVICE_AREA, BoundingBox
from spokewise.functions.labels import day_type
from spokewise.functions.numeric import mean_minutes, minutes, percentage
from spokewise.primitives.quantiles import quantile, build_ranked_histogram
from spokewise.sources.workspace import materialize


def aggregate_by_hour_of_day(rides: DataFrame) -> DataFrame:
    """Compute ride count and mean and median minutes by day type, rider type and hour of day."""
    keys = ["is_weekend", "member_casual", "start_hour"]
    return (
        build_ranked_histogram(rides, keys, "duration_seconds")
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("total_rides"),
            mean_minutes("duration_seconds", "frequency").alias("avg_duration_minutes"),
            minutes(quantile("duration_seconds")).alias("median_duration_min"),
        )
        .select(day_type("is_weekend").alias("day_type"), "*")
        .drop("is_weekend")
    )


def aggregate_by_clock_hour(rides: DataFrame) -> DataFrame:
    """Compute ride count, round-trip count and mean seconds per clock hour and rider type.

    Supports streaming DataFrames.
    """
    return (
        rides.groupBy(
            clock.clock_hour("started_at").alias("hour_start"), "member_casual"
        )
        .agg(
            count("*").alias("total_rides"),
            count_if("is_round_trip").alias("round_trips"),
            avg("duration_seconds").alias("avg_seconds"),
        )
        .withColumn("hour_start", clock.from_clock_hour("hour_start"))
    )


def aggregate_by_day_of_week(rides: DataFrame) -> DataFrame:
    """Aggregate rides by day of week and rider type.

    ``rides_per_day`` divides by the number of dates on that weekday with at least one ride, so
    weekdays that occur more often in the period do not look busier.
    """
    daily_totals = materialize(
        rides.groupBy(to_date("started_at").alias("ride_date"), "member_casual").agg(
            count("*").alias("rides"), F.sum("duration_seconds").alias("seconds")
        )
    ).withColumn("day_of_week", dayofweek("ride_date"))
    date_counts = daily_totals.groupBy("day_of_week").agg(
        count_distinct("ride_date").alias("dates")
    )
    total = col("total_rides")
    rider_type_total = F.sum(total).over(Window.partitionBy("member_casual"))
    return (
        daily_totals.groupBy("day_of_week", "member_casual")
        .agg(F.sum("rides").alias("total_rides"), F.sum("seconds").alias("seconds"))
        .join(date_counts, "day_of_week")
        .select(
            "day_of_week",
            "member_casual",
            "total_rides",
            (col("seconds") / total).alias("avg_seconds"),
            (total / rider_type_total).alias("share_of_rider_type"),
            (total / col("dates")).alias("rides_per_day"),
        )
    )


def summarize_round_trips(rides: DataFrame) -> DataFrame:
    """Compute round-trip count, percentage and median minutes by rider type and bike type."""
    keys = ["member_casual", "rideable_type"]
    # One-way rides get a null duration: they are counted, but not ranked.
    round_trip_seconds = when(col("is_round_trip"), col("duration_seconds"))
    total = F.sum("frequency")
    round_trip_count = zeroifnull(F.max("ranked"))
    return (
        build_ranked_histogram(
            rides.withColumn("seconds", round_trip_seconds), keys, "seconds"
        )
        .groupBy(*keys)
        .agg(
            total.alias("total_rides"),
            round_trip_count.alias("rt_count"),
            percentage(round_trip_count, total).alias("rt_percentage"),
            minutes(quantile("seconds")).alias("rt_median_duration_min"),
        )
    )


def summarize_rider_types_by_month(rides: DataFrame) -> DataFrame:
    """Summarize rides by month and rider type.

    Includes the ride count, exact duration percentiles, the weekend, round-trip and electric
    shares, and the number of distinct start stations.
    """
    keys = ["start_month", "member_casual"]
    rides_with_month = rides.withColumn("start_month", clock.month_start("started_at"))
    share_conditions = {
        "weekend_share": col("is_weekend"),
        "round_trip_share": col("is_round_trip"),
        "electric_share": col("rideable_type") == "electric_bike",
    }
    counts = [
        count_if(condition).alias(name) for name, condition in share_conditions.items()
    ]
    summary = (
        build_ranked_histogram(rides_with_month, keys, "duration_seconds", *counts)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("total_rides"),
            quantile("duration_seconds").alias("median_seconds"),
            quantile("duration_seconds", Fraction(9, 10)).alias("p90_seconds"),
            *(
                (F.sum(name) / F.sum("frequency")).alias(name)
                for name in share_conditions
            ),
        )
    )
    # A struct key makes the join null-safe, so rows with a null rider type still match.
    join_key = struct(*keys).alias("group")
    station_counts = (
        rides_with_month.groupBy(*keys)
        .agg(count_distinct("start_station_id").alias("start_stations"))
        .select(join_key, "start_stations")
    )
    return summary.select("*", join_key).join(station_counts, "group").drop("group")


def cube(rides: DataFrame) -> DataFrame:
    """Aggregate rides over every combination of month, weekend flag, rider type and bike type.

    ``rolled_up`` is the grouping ID bitmask, which distinguishes subtotals from actual nulls.
    Rides are pre-aggregated by station, so only those totals expand into the 16 grouping sets.
    """
    dimensions = ["start_month", "is_weekend", "member_casual", "rideable_type"]
    return (
        rides.withColumn("start_month", clock.month_start("started_at"))
        .groupBy(*dimensions, "start_station_id")
        .agg(count("*").alias("rides"), F.sum("duration_seconds").alias("seconds"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("rides").alias("total_rides"),
            F.sum("seconds").alias("total_seconds"),
            count_distinct("start_station_id").alias("start_stations"),
        )
        .select(
            "rolled_up", *dimensions, "total_rides", "total_seconds", "start_stations"
        )
    )


def aggregate_by_duration_band(rides: DataFrame, band_minutes: int = 5) -> DataFrame:
    """Compute a ride duration histogram by rider type and bike type, with cumulative shares."""
    keys = ["member_casual", "rideable_type"]
    band = floor(col("duration_seconds") / (band_minutes * clock.MINUTE)) * band_minutes
    key_window = Window.partitionBy(*keys)
    total = F.sum("total_rides").over(key_window)
    running_total = F.sum("total_rides").over(key_window.orderBy("band_start_minutes"))
    return (
        rides.groupBy(*keys, band.cast("int").alias("band_start_minutes"))
        .agg(count("*").alias("total_rides"))
        .withColumns(
            {
                "share": col("total_rides") / total,
                "cumulative_share": running_total / total,
            }
        )
    )


def aggregate_by_distance_band(
    rides: DataFrame, area: BoundingBox = SERVICE_AREA, max_metres_per_second: int = 12
) -> DataFrame:
    """Compute distance and straight-line speed per km band for one-way rides ending in ``area``."""
    metres = col("metres")
    seconds = col("duration_seconds")
    total_km = F.sum(metres) / 1000
    return (
        rides.filter(~col("is_round_trip") & area.contains("end_lat", "end_lng"))
        .withColumn("metres", rint(col("distance_km") * 1000).cast("bigint"))
        .groupBy(
            "rideable_type",
            "member_casual",
            (metres / 1000).cast("int").alias("km_band"),
        )
        .agg(
            count("*").alias("total_rides"),
            total_km.alias("total_km"),
            (total_km * clock.HOUR / F.sum(seconds)).alias("speed_kmh"),
            count_if(metres > seconds * max_metres_per_second).alias("too_fast_rides"),
        )
    )


def compute_peak_concurrency(rides: DataFrame) -> DataFrame:
    """Compute peak concurrent rides, the time of the peak and total ride seconds per clock hour.

    Rides are split at hour boundaries, so a sweep line can process each hour independently over
    at most 3,600 net changes. This avoids a global running total.
    """
    start = col("start")
    end = col("end")
    hour = col("hour")
    # The extra element after the ride's last hour is a sentinel for its end event.
    ride_hours = sequence(floor(start / clock.HOUR), floor(end / clock.HOUR) + 1)
    is_end = hour * clock.HOUR > end
    changes = (
        rides.select(
            clock.to_clock_second("started_at").alias("start"),
            clock.to_clock_second("ended_at").alias("end"),
        )
        .withColumn("hour", explode(ride_hours))
        .groupBy(least(greatest(hour * clock.HOUR, start), end).alias("second"))
        .agg(F.sum(when(is_end, -1).otherwise(1)).alias("change"))
        .withColumn("hour", floor(col("second") / clock.HOUR))
    )
    concurrent_rides = F.sum("change").over(
        Window.partitionBy("hour").orderBy("second")
    )
    seconds_left = (hour + 1) * clock.HOUR - col("second")
    peak_sort_key = (
        col("under_way") * clock.HOUR + seconds_left
    )  # Break ties by earliest second.
    return (
        changes.withColumn("under_way", concurrent_rides)
        .groupBy("hour")
        .agg(
            F.max("under_way").alias("peak_rides"),
            clock.from_clock_second(max_by("second", peak_sort_key)).alias("peak_at"),
            F.sum(col("change") * seconds_left).alias("ridden_seconds"),
        )
        .filter(col("peak_rides") > 0)
        .select(clock.from_clock_hour("hour").alias("hour_start"), "*")
        .drop("hour")
    )
