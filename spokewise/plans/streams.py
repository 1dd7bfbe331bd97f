"""Streaming jobs that replay the stored tables as micro-batches.

When rerun with the same ``output_dir``, each job resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators.features import to_rides
from spokewise.plans import sql, weather
from spokewise.plans.inputs import resolve_output_dir, read_weather
from spokewise.streaming import ingest, reports, update_feed
from spokewise.streaming.replay import replay

_ENRICHED = (
    "ride_id",
    "started_at",
    "member_casual",
    "duration_seconds",
    "duration_minutes",
    "start_hour",
    "day_of_week",
    "is_weekend",
    "is_round_trip",
    "distance_km",
)


def stream_trip_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and enrich trips as they arrive, and append them to a table."""
    output_path = resolve_output_dir(spark, output_dir)
    trips = replay(spark, data_dir, "trips", output_path)
    return ingest.enrich_trips(trips, output_path).catch_up().select(*_ENRICHED)


STREAM_TRIP_FEATURES_SQL = sql.with_views(f"SELECT {', '.join(_ENRICHED)} FROM rides")


def stream_trip_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate trip records from a feed with at-least-once delivery."""
    output_path = resolve_output_dir(spark, output_dir)
    trips = replay(spark, data_dir, "trips", output_path)
    return ingest.deduplicate_trips(trips, output_path).catch_up()


STREAM_TRIP_DEDUP_SQL = (
    f"SELECT DISTINCT {sql.TRIP_COLUMNS} FROM trips WHERE ride_id IS NOT NULL"
)


def stream_weather_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a stream-stream join of trips and weather records, regardless of arrival order."""
    output_path = resolve_output_dir(spark, output_dir)
    trips, weather_df = (
        replay(spark, data_dir, name, output_path) for name in ("trips", "weather")
    )
    return ingest.join_weather(trips, weather_df, output_path).catch_up()


STREAM_WEATHER_JOIN_SQL = sql.with_views("""
    SELECT ride_id, started_at, utc_hour, temp, prcp, wspd
    FROM rides JOIN records USING (local_hour)""")


def stream_hourly_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate ride count and mean duration by hourly window and rider type."""
    output_path = resolve_output_dir(spark, output_dir)
    rides = to_rides(replay(spark, data_dir, "trips", output_path))
    return reports.hourly_usage(rides, output_path).catch_up()


STREAM_HOURLY_USAGE_SQL = sql.with_views("""
    SELECT local_hour AS hour_start, member_casual, count(*) AS total_rides,
        count(*) FILTER (is_round_trip) AS round_trips, avg(duration_seconds) AS avg_seconds
    FROM rides GROUP BY ALL""")


def stream_rain_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally compare rides in rainy and dry hours using the static weather table."""
    output_path = resolve_output_dir(spark, output_dir)
    rides = to_rides(replay(spark, data_dir, "trips", output_path))
    return reports.track_rain_impact(
        rides, read_weather(spark, data_dir), output_path
    ).catch_up()


STREAM_RAIN_IMPACT_SQL = weather.RAIN_IMPACT_SQL


def stream_station_drain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag stations with a high net inflow or outflow of bikes over sliding windows."""
    output_path = resolve_output_dir(spark, output_dir)
    rides = to_rides(replay(spark, data_dir, "trips", output_path))
    return reports.monitor_station_drain(rides, output_path).catch_up()


STREAM_STATION_DRAIN_SQL = sql.with_views("""
    SELECT station_id, window_start, count(*) FILTER (bikes < 0) AS departures,
        count(*) FILTER (bikes > 0) AS arrivals, sum(bikes)::BIGINT AS net_flow
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
        FROM station_events)
    GROUP BY ALL HAVING abs(net_flow) >= 3""")


def stream_station_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect demand bursts by sessionizing each station's departures."""
    output_path = resolve_output_dir(spark, output_dir)
    rides = to_rides(replay(spark, data_dir, "trips", output_path))
    return reports.station_bursts(rides, output_path).catch_up()


STREAM_STATION_BURSTS_SQL = sql.with_views("""
    SELECT start_station_id, min(started_at) AS first_start, max(started_at) AS last_start,
        count(*) AS departures
    FROM (
        SELECT *, count(*) FILTER (started_at > previous + INTERVAL 5 MINUTE)
            OVER (PARTITION BY start_station_id ORDER BY started_at) AS burst
        FROM (
            SELECT *,
                lag(started_at) OVER (PARTITION BY start_station_id ORDER BY started_at) AS previous
            FROM rides))
    GROUP BY start_station_id, burst HAVING count(*) >= 3""")


def stream_trip_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each ride from late, corrected and redelivered messages."""
    output_path = resolve_output_dir(spark, output_dir)
    updates = replay(spark, data_dir, "trip_updates", output_path)
    return update_feed.upsert_rides(updates, output_path).catch_up()


STREAM_TRIP_UPSERT_SQL = f"""
    SELECT {sql.TRIP_COLUMNS}, update_id, received_at,
        count(DISTINCT update_id) OVER ride AS messages
    FROM trip_updates WHERE ride_id IS NOT NULL
    WINDOW ride AS (PARTITION BY ride_id)
    QUALIFY row_number() OVER (ride ORDER BY received_at DESC, update_id DESC) = 1"""


def stream_delivery_lag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the update feed for delivery lag and duplicate messages."""
    output_path = resolve_output_dir(spark, output_dir)
    updates = replay(spark, data_dir, "trip_updates", output_path)
    return update_feed.monitor_delivery_lag(updates, output_path).catch_up()


STREAM_DELIVERY_LAG_SQL = f"""
    SELECT received_at::DATE AS received_date, count(*) AS deliveries,
        count(DISTINCT update_id) AS messages,
        count(DISTINCT update_id) FILTER (ended_at IS NULL) AS untimed_messages,
        count(DISTINCT update_id) FILTER (lag > 3600) AS late_messages, max(lag) AS max_lag_seconds
    FROM (SELECT *, {sql.seconds_between("ended_at", "received_at")} AS lag FROM trip_updates)
    GROUP BY ALL"""
