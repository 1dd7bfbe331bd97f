"""Shared views and expressions for the SQL equivalents of the queries (DuckDB dialect)."""

TRIP_COLUMNS = """ride_id, rideable_type, started_at, ended_at, start_station_name,
    start_station_id, end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng,
    member_casual"""

ENDS_IN_AREA = "end_lat BETWEEN 40.4 AND 41.0 AND end_lng BETWEEN -74.5 AND -73.5"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds between two timestamps, each truncated to whole seconds."""
    return f"date_diff('second', date_trunc('second', {start}), date_trunc('second', {end}))"


def to_local_time(utc_timestamp: str) -> str:
    """Return SQL that converts a UTC timestamp to New York local time."""
    return f"((({utc_timestamp}) AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York')"


def distance_km(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Return SQL for the haversine distance in kilometres, rounded to the nearest metre."""
    return f"""round(2 * 6371 * asin(sqrt(
        sin((radians({lat2}) - radians({lat1})) / 2) ^ 2
        + cos(radians({lat1})) * cos(radians({lat2}))
          * sin((radians({lng2}) - radians({lng1})) / 2) ^ 2)), 3)"""


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio of integers, rounded half-up to 2 decimals in integer arithmetic."""
    return f"((200 * ({numerator}) + ({denominator})) // (2 * ({denominator})))::DOUBLE / 100"


def at_rank(column: str, rank: str) -> str:
    """Return a SQL aggregate for the value at an ascending rank, clamped to the group's ranks."""
    return f"list_sort(list({column}))[greatest(1, least(count({column}), {rank}))::BIGINT]"


def lower_median(column: str) -> str:
    """Return a SQL aggregate for the lower median of the non-null values."""
    return at_rank(column, f"ceil(count({column}) / 2)")


MEAN_MINUTES = rounded_ratio(
    "sum(round(duration_minutes * 100)::BIGINT)", "100 * count(*)"
)

_RIDES = f"""
    SELECT *,
        trip_duration_seconds AS duration_seconds,
        round(trip_duration_seconds / 60, 2) AS duration_minutes,
        hour(started_at)::INTEGER AS start_hour,
        dayofweek(started_at)::INTEGER + 1 AS day_of_week,
        dayofweek(started_at) IN (0, 6) AS is_weekend,
        start_station_id = end_station_id AS is_round_trip,
        {distance_km("start_lat", "start_lng", "end_lat", "end_lng")} AS distance_km,
        started_at::DATE AS start_date,
        date_trunc('month', started_at)::DATE AS start_month,
        date_trunc('hour', started_at) AS local_hour,
        if(is_weekend, 'Vikend', 'Radni dan') AS day_type
    FROM clean_trips"""

_STATION_EVENTS = """
    SELECT start_station_id AS station_id, start_station_name AS station_name,
        started_at AS event_time, -1 AS bikes
    FROM clean_trips
    UNION ALL
    SELECT end_station_id, end_station_name, ended_at, 1 FROM clean_trips"""

_STATIONS = f"""
    SELECT start_station_id AS station_id,
        {lower_median("start_lat")} AS lat, {lower_median("start_lng")} AS lng
    FROM clean_trips GROUP BY 1"""

_WEATHER_HOURS = """
    SELECT *, count(*) OVER (PARTITION BY local_hour) AS source_rows
    FROM records WHERE utc_hour IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY local_hour ORDER BY utc_hour, temp, prcp, wspd) = 1"""

_SERVICE_HOURS = """
    SELECT *, dayofweek(local_hour) IN (0, 6) AS is_weekend, hour(local_hour) AS start_hour
    FROM weather_hours
    WHERE local_hour BETWEEN (SELECT min(local_hour) FROM rides)
        AND (SELECT max(local_hour) FROM rides)"""


def _clean_trips_sql(trips: str) -> str:
    return f"""
    SELECT {TRIP_COLUMNS}, {seconds_between("started_at", "ended_at")} AS trip_duration_seconds
    FROM {trips} WHERE {IS_CLEAN}"""


IS_CLEAN = f"""ride_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    AND start_lat BETWEEN 40.4 AND 41.0 AND start_lng BETWEEN -74.5 AND -73.5
    AND {seconds_between("started_at", "ended_at")} BETWEEN 61 AND 86399"""


def _weather_records_sql(weather: str) -> str:
    return f"""
    SELECT temp, prcp, wspd,
        year = 2024 AND month = 10 AS in_october,
        if(hour BETWEEN 0 AND 23 AND year BETWEEN 1 AND 9999,
            try(make_timestamp(year, month, day, hour, 0, 0)), NULL) AS utc_hour,
        {to_local_time("utc_hour")} AS local_hour,
        CASE WHEN temp < 5 THEN 'Vrlo hladno (<5°C)' WHEN temp < 10 THEN 'Hladno (5-10°C)'
            WHEN temp < 15 THEN 'Umjereno (10-15°C)' WHEN temp < 20 THEN 'Toplo (15-20°C)'
            ELSE 'Vrlo toplo (>=20°C)' END AS temp_category,
        if(prcp <> 0, 'Rainy', 'Dry') AS rain_condition,
        if(wspd > 20, 'Windy', 'Calm') AS wind_condition
    FROM {weather}"""


def with_views(query: str, trips: str = "trips", weather: str = "weather") -> str:
    """Wrap ``query`` with the shared CTEs, built from the given trip and weather relations."""
    return f"""
WITH clean_trips AS ({_clean_trips_sql(trips)}),
rides AS ({_RIDES}),
station_events AS ({_STATION_EVENTS}),
stations AS ({_STATIONS}),
records AS ({_weather_records_sql(weather)}),
october_pairs AS (SELECT * FROM rides JOIN records USING (local_hour) WHERE in_october),
weather_hours AS ({_WEATHER_HOURS}),
service_hours AS ({_SERVICE_HOURS})
SELECT * FROM ({query})"""


def connected_components(nodes: str, edges: str) -> str:
    """Return SQL mapping each ``node`` to the smallest node connected by edges (``a``, ``b``)."""
    return f"""(
    WITH RECURSIVE reach(node, other) AS (
        SELECT node, node FROM {nodes}
        UNION
        SELECT node, b FROM reach
        JOIN (SELECT a, b FROM {edges} UNION SELECT b, a FROM {edges}) ON a = other)
    SELECT node, min(other) AS component, count(*) AS size FROM reach GROUP BY node)"""
