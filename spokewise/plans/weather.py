"""Plans for preparing weather data and measuring its impact on ridership."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.jobs import result_sets
from spokewise.operators import weather, weather_impact, weather_response
from spokewise.plans import sql
from spokewise.plans.inputs import (
    resolve_output_dir,
    read_rides,
    read_weather,
    read_weather_hours,
)
from spokewise.sources.filesystem import join
from spokewise.sources.tables import write_table

_LABELLED_WEATHER = (
    "temp",
    "temp_category",
    "prcp",
    "rain_condition",
    "wspd",
    "wind_condition",
)


def weather_prepared(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the report month's weather with local hour and temperature, rain and wind labels."""
    prepared_df = weather.prepare_month(read_weather(spark, data_dir))
    return result_sets.WEATHER.write(prepared_df, resolve_output_dir(spark, output_dir))


WEATHER_PREPARED_SQL = sql.with_views(f"""
    SELECT local_hour AS ts_join_key, {", ".join(_LABELLED_WEATHER)}
    FROM records WHERE in_october""")


def weather_local_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weather deduplicated by local hour, and quarantine records with no valid hour."""
    weather_df = read_weather(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    write_table(
        weather.get_invalid_records(weather_df), join(output_path, "weather_quarantine")
    )
    hourly_weather = weather.deduplicate_by_hour(weather_df).drop("clock_hour")
    return write_table(hourly_weather, join(output_path, "weather_hours"))


WEATHER_LOCAL_HOURS_SQL = sql.with_views(
    "SELECT local_hour, utc_hour, temp, prcp, wspd, source_rows FROM weather_hours"
)


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous hourly temperature series, linearly interpolating short gaps."""
    return weather.fill_temperature_gaps(read_weather(spark, data_dir))


WEATHER_GAP_FILL_SQL = sql.with_views("""
    WITH series AS (
        SELECT unnest(generate_series(min(utc_hour), max(utc_hour), INTERVAL 1 HOUR)) AS utc_hour
        FROM records),
    seen AS (
        SELECT utc_hour AS seen_at, avg(DISTINCT temp) AS reading
        FROM records WHERE temp IS NOT NULL AND utc_hour IS NOT NULL GROUP BY ALL)
    SELECT utc_hour,
        round(CASE WHEN span = 0 THEN low
            WHEN span <= 6 THEN low + (high - low) * age / span END, 6) AS temp,
        CASE WHEN span = 0 THEN 'observed' WHEN span <= 6 THEN 'filled' ELSE 'missing' END AS origin
    FROM (
        SELECT utc_hour, a.reading AS low, b.reading AS high,
            date_diff('hour', a.seen_at, utc_hour) AS age,
            date_diff('hour', a.seen_at, b.seen_at) AS span
        FROM series
        ASOF LEFT JOIN seen AS a ON utc_hour >= a.seen_at
        ASOF LEFT JOIN seen AS b ON utc_hour <= b.seen_at)""")


_RIDE_FACTS = (
    "ride_id",
    "started_at",
    "start_station_id",
    "rideable_type",
    "member_casual",
    "is_weekend",
    "duration_minutes",
)


def rides_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean trips to the report month's weather on start hour."""
    joined_df = weather_impact.with_weather(
        read_rides(spark, data_dir), read_weather(spark, data_dir)
    )
    return joined_df.select("ts_join_key", *_RIDE_FACTS, *_LABELLED_WEATHER)


RIDES_WITH_WEATHER_SQL = sql.with_views(f"""
    SELECT local_hour AS ts_join_key, {", ".join(_RIDE_FACTS + _LABELLED_WEATHER)}
    FROM october_pairs""")


def rain_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ride count and mean duration in rainy and dry hours, by day type and rider type."""
    report = weather_impact.compute_rain_impact(
        read_rides(spark, data_dir), read_weather(spark, data_dir)
    )
    return result_sets.RAIN_IMPACT.write(report, resolve_output_dir(spark, output_dir))


def _impact_sql(group_keys: str) -> str:
    return sql.with_views(f"""
    SELECT {group_keys}, count(*) AS total_rides, {sql.MEAN_MINUTES} AS avg_duration_min
    FROM october_pairs GROUP BY ALL""")


RAIN_IMPACT_SQL = _impact_sql("day_type, member_casual, rain_condition")


def temperature_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ride count and mean duration in five temperature bands, by rider type."""
    rides = read_rides(spark, data_dir)
    weather_df = read_weather(spark, data_dir)
    report = weather_impact.compute_temperature_impact(rides, weather_df)
    return result_sets.TEMPERATURE_IMPACT.write(
        report, resolve_output_dir(spark, output_dir)
    )


TEMPERATURE_IMPACT_SQL = _impact_sql("temp_category, member_casual")


def wind_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride count and mean duration in windy and calm hours, by bike type and rider type."""
    return weather_impact.compute_wind_impact(
        read_rides(spark, data_dir), read_weather(spark, data_dir)
    )


WIND_IMPACT_SQL = _impact_sql("wind_condition, rideable_type, member_casual")


def weather_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rides the monthly weather join drops or duplicates per day."""
    return weather_impact.compute_match_coverage(
        read_rides(spark, data_dir), read_weather(spark, data_dir)
    )


WEATHER_MATCH_COVERAGE_SQL = sql.with_views("""
    SELECT start_date, count(*) AS total_rides, count(*) FILTER (october > 0) AS matched_rides,
        sum(october)::BIGINT AS joined_rows,
        count(*) FILTER (october = 0 AND fitting > 0) AS other_month_rides,
        count(*) FILTER (fitting = 0) AS no_weather_rides
    FROM (
        SELECT start_date,
            (SELECT count(*) FROM records WHERE local_hour = rides.local_hour) AS fitting,
            (SELECT count(*) FROM records WHERE local_hour = rides.local_hour AND in_october)
                AS october
        FROM rides)
    GROUP BY ALL""")


def monthly_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rain, temperature and wind impact by month, without dropping or duplicating rides."""
    rides = read_rides(spark, data_dir)
    hourly_weather = read_weather_hours(spark, data_dir)
    return weather_response.compute_monthly_impact(rides, hourly_weather)


MONTHLY_WEATHER_IMPACT_SQL = sql.with_views("""
    SELECT start_month, factor, condition, member_casual, count(*) AS total_rides,
        avg(duration_seconds) AS avg_seconds
    FROM (
        SELECT *, unnest(['rain', 'temperature', 'wind']) AS factor,
            unnest([if(prcp IS NULL, NULL, rain_condition), if(temp IS NULL, NULL, temp_category),
                if(wspd IS NULL, NULL, wind_condition)]) AS condition
        FROM rides LEFT JOIN weather_hours USING (local_hour))
    GROUP BY ALL""")


def rides_asof_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each clean trip to the most recent weather record, tolerating short gaps."""
    rides = read_rides(spark, data_dir).select("ride_id", "started_at")
    return weather_response.with_latest_weather(
        rides, read_weather_hours(spark, data_dir)
    )


RIDES_ASOF_WEATHER_SQL = sql.with_views("""
    SELECT ride_id, started_at, w.local_hour AS weather_hour, temp, prcp, wspd
    FROM (SELECT *, row_number() OVER () AS trip FROM clean_trips)
    LEFT JOIN weather_hours AS w
        ON w.local_hour <= started_at AND w.local_hour > started_at - INTERVAL 3 HOUR
    QUALIFY row_number() OVER (PARTITION BY trip ORDER BY w.local_hour DESC) = 1""")


def weather_ride_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rides per hour for each weather condition."""
    rides = read_rides(spark, data_dir)
    hourly_weather = read_weather_hours(spark, data_dir)
    return weather_response.compute_ride_rates(rides, hourly_weather)


WEATHER_RIDE_RATES_SQL = sql.with_views("""
    SELECT h.is_weekend,
        CASE WHEN temp < 5 THEN 0 WHEN temp < 10 THEN 1 WHEN temp < 15 THEN 2
            WHEN temp < 20 THEN 3 WHEN temp >= 20 THEN 4 END AS temp_band,
        rain_condition, count(DISTINCT local_hour) AS weather_hours, count(ride_id) AS total_rides,
        count(ride_id) / count(DISTINCT local_hour) AS rides_per_hour
    FROM service_hours AS h LEFT JOIN rides USING (local_hour) GROUP BY ALL""")


def station_rain_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's demand in rainy hours with its own dry-weather baseline."""
    rides = read_rides(spark, data_dir)
    hourly_weather = read_weather_hours(spark, data_dir)
    return weather_response.station_rain_sensitivity(rides, hourly_weather)


STATION_RAIN_SENSITIVITY_SQL = sql.with_views("""
    SELECT start_station_id, count(*) FILTER (rain_condition = 'Rainy') AS rainy_rides,
        sum(rainy_hours / dry_hours) FILTER (rain_condition = 'Dry') AS expected_rides,
        rainy_rides / expected_rides AS rain_ratio
    FROM rides JOIN (
        SELECT local_hour, rain_condition,
            count(*) FILTER (rain_condition = 'Dry') OVER slot AS dry_hours,
            count(*) FILTER (rain_condition = 'Rainy') OVER slot AS rainy_hours
        FROM service_hours WINDOW slot AS (PARTITION BY is_weekend, start_hour)
    ) USING (local_hour)
    WHERE dry_hours > 0 GROUP BY 1 HAVING expected_rides > 0""")


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spells of consecutive rainy hours and count rides before, during and after each."""
    rides = read_rides(spark, data_dir)
    hourly_weather = read_weather_hours(spark, data_dir)
    return weather_response.count_rides_around_rain_spells(rides, hourly_weather)


RAIN_SPELLS_SQL = sql.with_views("""
    SELECT spell_start, spell_hours, total_prcp,
        count(*) FILTER (local_hour < spell_start) AS rides_before,
        count(*) FILTER (local_hour BETWEEN spell_start AND spell_end) AS rides_during,
        count(*) FILTER (local_hour > spell_end) AS rides_after
    FROM (
        SELECT min(local_hour) AS spell_start, max(local_hour) AS spell_end,
            count(*) AS spell_hours, sum(prcp) AS total_prcp
        FROM (
            SELECT *, local_hour - to_hours(row_number() OVER (ORDER BY local_hour)) AS spell
            FROM weather_hours WHERE rain_condition = 'Rainy')
        GROUP BY spell)
    JOIN rides
        ON local_hour BETWEEN spell_start - INTERVAL 3 HOUR AND spell_end + INTERVAL 3 HOUR
    GROUP BY 1, 2, 3""")


def trip_rain_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's total overlap with rainy hours, in seconds."""
    rides = read_rides(spark, data_dir)
    hourly_weather = read_weather_hours(spark, data_dir)
    return weather_response.compute_rain_exposure(rides, hourly_weather)


_OVERLAP = sql.seconds_between(
    "greatest(started_at, local_hour)", "least(ended_at, local_hour + INTERVAL 1 HOUR)"
)

TRIP_RAIN_EXPOSURE_SQL = sql.with_views(f"""
    SELECT ride_id, started_at, trip_duration_seconds AS duration_seconds,
        sum({_OVERLAP})::BIGINT AS rainy_seconds, min(local_hour) > started_at AS caught_by_rain
    FROM (SELECT *, row_number() OVER () AS trip FROM clean_trips)
    JOIN weather_hours
        ON local_hour < date_trunc('second', ended_at) AND local_hour + INTERVAL 1 HOUR > started_at
    WHERE rain_condition = 'Rainy'
    GROUP BY trip, 1, 2, 3""")


def rain_duration_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median ride duration in rainy and dry hours, with 95% confidence intervals."""
    rides = read_rides(spark, data_dir)
    hourly_weather = read_weather_hours(spark, data_dir)
    return weather_response.compute_duration_confidence_intervals(rides, hourly_weather)


_HALF_WIDTH = "1.959963984540054 * sqrt(count(*)) / 2"

RAIN_DURATION_INTERVAL_SQL = sql.with_views(f"""
    SELECT member_casual, rain_condition, count(*) AS total_rides,
        {sql.lower_median("duration_seconds")} AS median_seconds,
        {sql.at_rank("duration_seconds", f"floor(count(*) / 2 - {_HALF_WIDTH})")} AS low_seconds,
        {sql.at_rank("duration_seconds", f"ceil(count(*) / 2 + {_HALF_WIDTH}) + 1")} AS high_seconds
    FROM rides JOIN weather_hours USING (local_hour) GROUP BY ALL""")
