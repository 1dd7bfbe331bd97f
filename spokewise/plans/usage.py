"""Plans for usage reports by time period, rider type and bike type."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.jobs import result_sets
from spokewise.operators import sketches, usage
from spokewise.plans import sql
from spokewise.plans.inputs import resolve_output_dir, read_rides


def hourly_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ride count and mean and median duration by day type, rider type and hour of day."""
    report = usage.aggregate_by_hour_of_day(read_rides(spark, data_dir))
    return result_sets.HOURLY_USAGE.write(report, resolve_output_dir(spark, output_dir))


HOURLY_USAGE_SQL = sql.with_views(f"""
    SELECT day_type, member_casual, start_hour, count(*) AS total_rides,
        {sql.MEAN_MINUTES} AS avg_duration_minutes,
        {sql.lower_median("duration_minutes")} AS median_duration_min
    FROM rides GROUP BY ALL""")


def round_trip_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the percentage and median duration of round trips by rider type and bike type."""
    report = usage.summarize_round_trips(read_rides(spark, data_dir))
    return result_sets.ROUND_TRIPS.write(report, resolve_output_dir(spark, output_dir))


ROUND_TRIP_ANALYSIS_SQL = sql.with_views(f"""
    SELECT member_casual, rideable_type, count(*) AS total_rides,
        count(*) FILTER (is_round_trip) AS rt_count,
        {sql.rounded_ratio("100 * rt_count", "total_rides")} AS rt_percentage,
        {sql.lower_median("if(is_round_trip, duration_minutes, NULL)")} AS rt_median_duration_min
    FROM rides GROUP BY 1, 2""")


def weekly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ride count and mean duration by day of week and rider type."""
    return usage.aggregate_by_day_of_week(read_rides(spark, data_dir))


WEEKLY_USAGE_SQL = sql.with_views("""
    SELECT day_of_week, member_casual, count(*) AS total_rides,
        avg(duration_seconds) AS avg_seconds,
        count(*) / sum(count(*)) OVER (PARTITION BY member_casual) AS share_of_rider_type,
        count(*) / max(dates) AS rides_per_day
    FROM (SELECT *, count(DISTINCT start_date) OVER (PARTITION BY day_of_week) AS dates FROM rides)
    GROUP BY 1, 2""")


def rider_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare members and casual riders by month, with exact duration percentiles."""
    return usage.summarize_rider_types_by_month(read_rides(spark, data_dir))


RIDER_TYPE_COMPARISON_SQL = sql.with_views(f"""
    SELECT start_month, member_casual, count(*) AS total_rides,
        {sql.lower_median("duration_seconds")} AS median_seconds,
        {sql.at_rank("duration_seconds", "ceil(9 * count(*) / 10)")} AS p90_seconds,
        count(*) FILTER (is_weekend) / count(*) AS weekend_share,
        count(*) FILTER (is_round_trip) / count(*) AS round_trip_share,
        count(*) FILTER (rideable_type = 'electric_bike') / count(*) AS electric_share,
        count(DISTINCT start_station_id) AS start_stations
    FROM rides GROUP BY ALL""")


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of ride totals over month, weekend flag, rider type and bike type."""
    return usage.cube(read_rides(spark, data_dir))


USAGE_CUBE_SQL = sql.with_views("""
    SELECT grouping(start_month, is_weekend, member_casual, rideable_type)::INTEGER AS rolled_up,
        start_month, is_weekend, member_casual, rideable_type, count(*) AS total_rides,
        sum(duration_seconds)::BIGINT AS total_seconds,
        count(DISTINCT start_station_id) AS start_stations
    FROM rides GROUP BY CUBE (start_month, is_weekend, member_casual, rideable_type)
    HAVING count(*) > 0""")


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of ride durations in five-minute bins, by rider type and bike type."""
    return usage.aggregate_by_duration_band(read_rides(spark, data_dir))


DURATION_HISTOGRAM_SQL = sql.with_views("""
    SELECT *, total_rides / sum(total_rides) OVER kind AS share,
        sum(total_rides) OVER (kind ORDER BY band_start_minutes)
            / sum(total_rides) OVER kind AS cumulative_share
    FROM (
        SELECT member_casual, rideable_type,
            (duration_seconds // 300 * 5)::INTEGER AS band_start_minutes, count(*) AS total_rides
        FROM rides GROUP BY ALL)
    WINDOW kind AS (PARTITION BY member_casual, rideable_type)""")


def distance_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance and straight-line speed by bike type, rider type and kilometre band."""
    return usage.aggregate_by_distance_band(read_rides(spark, data_dir))


DISTANCE_SPEED_PROFILE_SQL = sql.with_views(f"""
    SELECT rideable_type, member_casual, floor(distance_km)::INTEGER AS km_band,
        count(*) AS total_rides, sum(distance_km) AS total_km,
        3600 * sum(distance_km) / sum(duration_seconds) AS speed_kmh,
        count(*) FILTER (round(distance_km * 1000) > 12 * duration_seconds) AS too_fast_rides
    FROM rides WHERE NOT is_round_trip AND {sql.ENDS_IN_AREA} GROUP BY ALL""")


def concurrent_rides_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent rides in each hour, for fleet sizing."""
    return usage.compute_peak_concurrency(read_rides(spark, data_dir))


CONCURRENT_RIDES_PEAK_SQL = sql.with_views("""
    SELECT date_trunc('hour', moment) AS hour_start, max(under_way) AS peak_rides,
        first(moment ORDER BY under_way DESC, moment) AS peak_at,
        sum(under_way)::BIGINT AS ridden_seconds
    FROM (
        SELECT moment, count(*) AS under_way
        FROM (
            SELECT date_trunc('second', started_at) + to_seconds(unnest(range(duration_seconds)))
            FROM rides) AS ridden(moment)
        GROUP BY moment)
    GROUP BY ALL""")


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of ride duration, per station and system-wide."""
    return sketches.estimate_duration_quantiles(read_rides(spark, data_dir))
