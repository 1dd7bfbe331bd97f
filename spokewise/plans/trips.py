"""Plans for cleaning, enriching, profiling and exporting trips."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.jobs import loading, result_sets
from spokewise.operators import cleaning, drift, features, inspection, repair
from spokewise.operators.weather import DEFAULT_MONTH
from spokewise.plans import sql
from spokewise.plans.inputs import resolve_output_dir, read_rides, read_trips
from spokewise.sources.exports import write_export
from spokewise.sources.filesystem import join
from spokewise.sources.schemas import TRIP_COLUMNS


def trip_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with non-null keys, a valid duration and a start in the service area."""
    return cleaning.clean(read_trips(spark, data_dir))


TRIP_CLEAN_SQL = sql.with_views("SELECT * FROM clean_trips")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip counts before and after cleaning, and the percentage removed."""
    return cleaning.quality_report(read_trips(spark, data_dir))


QUALITY_REPORT_SQL = f"""
    SELECT count(*) AS original_count,
        count(*) FILTER ({sql.IS_CLEAN}) AS cleaned_count,
        original_count - cleaned_count AS removed_count,
        {sql.rounded_ratio("100 * removed_count", "original_count")} AS percent_removed
    FROM trips"""


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips with duration, time features, round-trip flag and distance."""
    return read_rides(spark, data_dir)


TRIP_FEATURES_SQL = sql.with_views(
    "SELECT * EXCLUDE (start_date, start_month, local_hour, day_type) FROM rides"
)


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the great-circle distance from start to end of each clean trip."""
    return read_rides(spark, data_dir).select("ride_id", "distance_km")


HAVERSINE_DISTANCE_SQL = sql.with_views("SELECT ride_id, distance_km FROM rides")


def clean_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export 100 clean trips as CSV for manual inspection."""
    sample = inspection.first_trips(trip_clean(spark, data_dir).select(*TRIP_COLUMNS))
    return result_sets.CLEAN_SAMPLE.write(sample, resolve_output_dir(spark, output_dir))


CLEAN_SAMPLE_SQL = f"""
    SELECT {sql.TRIP_COLUMNS} FROM ({TRIP_CLEAN_SQL}) ORDER BY ALL NULLS FIRST LIMIT 100"""


def feature_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export 100 clean trips with their features as CSV for manual inspection."""
    sample = features.add_features(inspection.first_trips(trip_clean(spark, data_dir)))
    return result_sets.FEATURE_SAMPLE.write(
        sample, resolve_output_dir(spark, output_dir)
    )


FEATURE_SAMPLE_SQL = (
    f"SELECT * FROM ({TRIP_FEATURES_SQL}) ORDER BY ALL NULLS FIRST LIMIT 100"
)


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample stratified by rider type, bike type and month."""
    return inspection.representative_sample(trip_clean(spark, data_dir))


def trip_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write clean and quarantine tables, and return the rejected rows with their failed rules."""
    output_path = resolve_output_dir(spark, output_dir)
    _, quarantined = loading.split_by_quality(read_trips(spark, data_dir), output_path)
    return quarantined


_TRIPS_WITH_FAILURES = f"""(
    SELECT *, list_filter([
        if(ride_id IS NULL, 'ride_id', ''),
        if(started_at IS NULL, 'started_at', ''),
        if(ended_at IS NULL, 'ended_at', ''),
        if(start_station_id IS NULL, 'start_station_id', ''),
        if(end_station_id IS NULL, 'end_station_id', ''),
        if({sql.seconds_between("started_at", "ended_at")} <= 60, 'min_duration', ''),
        if({sql.seconds_between("started_at", "ended_at")} >= 86400, 'max_duration', ''),
        if(start_lat BETWEEN 40.4 AND 41.0, '', 'start_lat'),
        if(start_lng BETWEEN -74.5 AND -73.5, '', 'start_lng')
    ], lambda name: name <> '') AS failures
    FROM trips)"""

TRIP_QUARANTINE_SQL = f"""
    SELECT {sql.TRIP_COLUMNS}, array_to_string(failures, ',') AS failed_rules
    FROM {_TRIPS_WITH_FAILURES} WHERE len(failures) > 0"""


def daily_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that fail each cleaning rule per day, and those that fail only that rule."""
    return cleaning.daily_rule_failures(read_trips(spark, data_dir))


DAILY_RULE_FAILURES_SQL = f"""
    SELECT start_date, rule_name, count(*) AS failed_rows,
        count(*) FILTER (len(failures) = 1) AS sole_cause_rows, day_rows
    FROM (
        SELECT started_at::DATE AS start_date, failures, unnest(failures) AS rule_name,
            count(*) OVER (PARTITION BY started_at::DATE) AS day_rows
        FROM {_TRIPS_WITH_FAILURES})
    GROUP BY ALL"""


def trip_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected trips by imputing missing station ids or fixing start coordinates."""
    return repair.repair_trips(read_trips(spark, data_dir))


TRIP_REPAIR_SQL = sql.with_views(f"""
    WITH ids AS (
        SELECT station_name AS name, min(station_id) AS id FROM station_events WHERE name <> ''
        GROUP BY ALL HAVING count(DISTINCT station_id) = 1),
    faults AS (
        SELECT trips.*, lat, lng,
            if(start_station_id IS NULL, a.id, NULL) AS start_id,
            if(end_station_id IS NULL, b.id, NULL) AS end_id,
            start_lng BETWEEN 40.4 AND 41.0 AND start_lat BETWEEN -74.5 AND -73.5 AS swapped,
            coalesce(abs(start_lat) + abs(start_lng), 0) = 0 AND lat IS NOT NULL AS docked
        FROM trips
        LEFT JOIN ids AS a ON a.name = start_station_name
        LEFT JOIN ids AS b ON b.name = end_station_name
        LEFT JOIN stations ON station_id = coalesce(start_station_id, a.id))
    SELECT {sql.TRIP_COLUMNS}, concat_ws(',',
        if(start_id IS NULL, NULL, 'start_id'), if(end_id IS NULL, NULL, 'end_id'),
        if(swapped, 'swapped', NULL), if(docked, 'position', NULL)) AS repairs
    FROM (
        SELECT * REPLACE (
            coalesce(start_station_id, start_id) AS start_station_id,
            coalesce(end_station_id, end_id) AS end_station_id,
            CASE WHEN swapped THEN start_lng WHEN docked THEN lat ELSE start_lat END AS start_lat,
            CASE WHEN swapped THEN start_lat WHEN docked THEN lng ELSE start_lng END AS start_lng)
        FROM faults)
    WHERE {sql.IS_CLEAN} AND repairs <> ''
""")


def trip_weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week distribution drift in rider type, bike type, hour and duration."""
    return drift.compute_weekly_drift(read_rides(spark, data_dir))


TRIP_WEEKLY_DRIFT_SQL = sql.with_views("""
    WITH cells AS (
        SELECT date_trunc('week', started_at)::DATE AS week,
            unnest(['member_casual', 'rideable_type', 'start_hour', 'is_round_trip',
                'band_start_minutes']) AS feature,
            unnest([member_casual, rideable_type, start_hour::VARCHAR, is_round_trip::VARCHAR,
                (duration_seconds // 300 * 5)::VARCHAR]) AS value
        FROM rides),
    totals AS (SELECT week, count(*) // 5 AS rides FROM cells GROUP BY week)
    SELECT week_start, feature, total_rides, previous_rides, sum(abs(gain)) / 2 AS shift,
        first(value ORDER BY gain DESC, value NULLS FIRST) AS rising_value
    FROM (
        SELECT now.week AS week_start, feature, value,
            now.rides AS total_rides, prior.rides AS previous_rides,
            count(*) FILTER (cells.week = now.week) / now.rides
                - count(*) FILTER (cells.week = prior.week) / prior.rides AS gain
        FROM totals AS now JOIN totals AS prior ON prior.week = now.week - 7
        JOIN cells ON cells.week IN (now.week, prior.week)
        GROUP BY 1, 2, 3, 4, 5)
    GROUP BY 1, 2, 3, 4""")


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and distinct values in each column of the raw trips."""
    return inspection.profile_columns(read_trips(spark, data_dir))


TRIP_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
        count(*) FILTER ({name}::VARCHAR = '') AS empty_rows,
        count(DISTINCT {name}) AS distinct_values, coalesce(max(equals), 0) AS top_value_rows
    FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS equals FROM trips)"""
    for name in TRIP_COLUMNS
)


def trip_utc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert trip timestamps to UTC and compute elapsed durations across DST transitions."""
    return features.utc_times(read_trips(spark, data_dir))


TRIP_UTC_TIMES_SQL = f"""
    SELECT ride_id,
        if({sql.to_local_time("started_at + INTERVAL 4 HOUR")} = started_at,
            started_at + INTERVAL 4 HOUR, started_at + INTERVAL 5 HOUR) AS started_utc,
        if({sql.to_local_time("ended_at + INTERVAL 4 HOUR")} = ended_at
            AND ({sql.to_local_time("ended_at + INTERVAL 5 HOUR")} <> ended_at
                OR ended_at + INTERVAL 4 HOUR >= started_utc),
            ended_at + INTERVAL 4 HOUR, ended_at + INTERVAL 5 HOUR) AS ended_utc,
        {sql.seconds_between("started_at", "ended_at")} AS clock_seconds,
        {sql.seconds_between("started_utc", "ended_utc")} AS elapsed_seconds
    FROM trips WHERE started_at IS NOT NULL AND ended_at IS NOT NULL"""


def trip_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all clean trips as gzipped JSON Lines, and read them back."""
    path = join(resolve_output_dir(spark, output_dir), "clean_trips_json")
    return write_export(trip_clean(spark, data_dir), path, "json", compressed=True)


TRIP_JSON_EXPORT_SQL = TRIP_CLEAN_SQL


def trip_store_by_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rides partitioned by start date, reload only the report month and summarize by date."""
    rides = read_rides(spark, data_dir)
    path = join(resolve_output_dir(spark, output_dir), "rides")
    loading.store_by_date(rides, path)
    stored_rides = loading.reload_month(
        rides, path, DEFAULT_MONTH.year, DEFAULT_MONTH.month
    )
    return loading.summarize_dates(stored_rides)


TRIP_STORE_BY_DATE_SQL = sql.with_views("""
    SELECT start_date, count(*) AS total_rides, count(DISTINCT ride_id) AS distinct_ride_ids,
        count(*) FILTER (is_round_trip) AS round_trips,
        sum(duration_seconds)::BIGINT AS total_seconds
    FROM rides GROUP BY ALL""")
