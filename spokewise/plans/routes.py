"""Queries on station-to-station routes."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.jobs import result_sets
from spokewise.operators import routes, sketches
from spokewise.plans import sql
from spokewise.plans.inputs import resolve_output_dir, read_rides
from spokewise.sources.filesystem import join
from spokewise.sources.tables import write_table
from spokewise.sources.workspace import materialize


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride count and duration median and standard deviation for routes with 100+ rides."""
    return routes.compute_route_stats(read_rides(spark, data_dir))


ROUTE_STATS_SQL = sql.with_views(f"""
    SELECT start_station_name, end_station_name,
        start_station_name || ' -> ' || end_station_name AS route_name, count(*) AS total_rides,
        {sql.lower_median("duration_minutes")} AS median_duration_min,
        round(stddev_samp(duration_minutes), 2) AS stddev_duration_min
    FROM rides WHERE route_name IS NOT NULL GROUP BY ALL HAVING count(*) >= 100""")


def top_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the top 100 routes by ride count, with their duration statistics."""
    top_routes_df = materialize(routes.get_top_routes(read_rides(spark, data_dir)))
    result_sets.TOP_ROUTES.write(top_routes_df, resolve_output_dir(spark, output_dir))
    return top_routes_df


TOP_ROUTES_SQL = f"""
    SELECT * FROM ({ROUTE_STATS_SQL})
    ORDER BY total_rides DESC, start_station_name, end_station_name LIMIT 100"""


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations for each start station."""
    return routes.top_destinations(read_rides(spark, data_dir))


TOP_DESTINATIONS_SQL = sql.with_views("""
    SELECT start_station_id,
        (row_number() OVER (origin ORDER BY count(*) DESC, end_station_id))::INTEGER AS place,
        end_station_id, count(*) AS total_rides, count(*) / sum(count(*)) OVER origin AS share
    FROM rides WHERE NOT is_round_trip GROUP BY start_station_id, end_station_id
    WINDOW origin AS (PARTITION BY start_station_id)
    QUALIFY place <= 3""")


def route_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ride count and mean duration between the two directions of each route."""
    return routes.compute_route_asymmetry(read_rides(spark, data_dir))


ROUTE_ASYMMETRY_SQL = sql.with_views("""
    SELECT least(start_station_id, end_station_id) AS station_a,
        greatest(start_station_id, end_station_id) AS station_b,
        count(*) FILTER (start_station_id < end_station_id) AS rides_ab,
        count(*) FILTER (start_station_id > end_station_id) AS rides_ba,
        (rides_ab - rides_ba) / count(*) AS imbalance,
        avg(duration_seconds) FILTER (start_station_id < end_station_id) AS avg_seconds_ab,
        avg(duration_seconds) FILTER (start_station_id > end_station_id) AS avg_seconds_ba
    FROM rides WHERE NOT is_round_trip GROUP BY 1, 2""")


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides whose duration is an outlier for their route, using the 1.5 * IQR rule."""
    return routes.find_duration_outliers(read_rides(spark, data_dir))


ROUTE_DURATION_OUTLIERS_SQL = sql.with_views(f"""
    SELECT ride_id, started_at, start_station_id, end_station_id, duration_seconds,
        q1_seconds, q3_seconds
    FROM rides JOIN (
        SELECT start_station_id, end_station_id,
            {sql.at_rank("duration_seconds", "ceil(count(*) / 4)")} AS q1_seconds,
            {sql.at_rank("duration_seconds", "ceil(3 * count(*) / 4)")} AS q3_seconds
        FROM rides WHERE NOT is_round_trip GROUP BY ALL HAVING count(*) >= 100
    ) USING (start_station_id, end_station_id)
    WHERE greatest(duration_seconds - q3_seconds, q1_seconds - duration_seconds)
        > 1.5 * (q3_seconds - q1_seconds)""")


def route_bike_type_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time electric bikes save over classic bikes per route, with standard error."""
    return routes.compare_bike_type_durations(read_rides(spark, data_dir))


ROUTE_BIKE_TYPE_GAP_SQL = sql.with_views("""
    WITH kinds AS (
        SELECT start_station_id, end_station_id, rideable_type, count(*) AS n,
            avg(duration_seconds) AS mean, var_samp(duration_seconds) AS spread
        FROM rides WHERE NOT is_round_trip GROUP BY ALL HAVING count(*) >= 10)
    SELECT start_station_id, end_station_id, c.n AS classic_rides, e.n AS electric_rides,
        c.mean - e.mean AS seconds_saved, sqrt(c.spread / c.n + e.spread / e.n) AS standard_error
    FROM kinds AS c JOIN kinds AS e USING (start_station_id, end_station_id)
    WHERE c.rideable_type = 'classic_bike' AND e.rideable_type = 'electric_bike'""")


def group_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect group rides by sessionizing each route's departures with a one-minute maximum gap."""
    return routes.parties(read_rides(spark, data_dir))


GROUP_RIDES_SQL = sql.with_views("""
    SELECT start_station_id, end_station_id,
        min(started_at) AS first_start, max(started_at) AS last_start,
        count(DISTINCT ride_id) AS riders,
        count(DISTINCT ride_id) FILTER (member_casual = 'casual') AS casual_riders
    FROM (
        SELECT *, count(*) FILTER (started_at > previous + INTERVAL 60 SECOND)
            OVER (PARTITION BY start_station_id, end_station_id ORDER BY started_at) AS party
        FROM (
            SELECT *, lag(started_at)
                OVER (PARTITION BY start_station_id, end_station_id ORDER BY started_at) AS previous
            FROM rides))
    GROUP BY start_station_id, end_station_id, party HAVING riders >= 2""")


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of all rides.

    Per-route counts are partially aggregated before the shuffle and are cheaper than a frequency
    sketch, so the estimates are exact.
    """
    high_volume_routes = routes.get_high_volume_routes(read_rides(spark, data_dir))
    return high_volume_routes.withColumnRenamed("total_rides", "estimated_rides")


APPROX_HEAVY_ROUTES_SQL = sql.with_views("""
    SELECT start_station_id, end_station_id, count(*) AS estimated_rides
    FROM rides GROUP BY ALL HAVING 1000 * count(*) >= (SELECT count(*) FROM rides)""")


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct route counts per day, week and month from stored daily sketches."""
    path = join(resolve_output_dir(spark, output_dir), "daily_route_sketches")
    daily_sketches = write_table(
        sketches.build_daily_route_sketches(read_rides(spark, data_dir)), path
    )
    return sketches.distinct_routes(daily_sketches)
