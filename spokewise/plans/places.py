"""Geospatial queries on stations and rides."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import places
from spokewise.plans import sql
from spokewise.plans.inputs import read_rides, read_trips

_APART_KM = sql.distance_km("here.lat", "here.lng", "there.lat", "there.lng")


def _within_latitude_sql(degrees: float) -> str:
    return f"there.lat BETWEEN here.lat - {degrees} AND here.lat + {degrees}"


def grid_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an origin-destination matrix between grid cells, split by time of day."""
    return places.grid_flows(read_rides(spark, data_dir))


GRID_FLOWS_SQL = sql.with_views(f"""
    SELECT floor(start_lat * 100)::INTEGER AS start_row,
        floor(start_lng * 100)::INTEGER AS start_col,
        floor(end_lat * 100)::INTEGER AS end_row, floor(end_lng * 100)::INTEGER AS end_col,
        count(*) FILTER (start_hour <= 5) AS night_rides,
        count(*) FILTER (start_hour BETWEEN 6 AND 11) AS morning_rides,
        count(*) FILTER (start_hour BETWEEN 12 AND 17) AS afternoon_rides,
        count(*) FILTER (start_hour >= 18) AS evening_rides,
        count(*) AS total_rides, avg(duration_seconds) AS avg_seconds
    FROM rides WHERE {sql.ENDS_IN_AREA} GROUP BY ALL""")


def station_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations within walking distance of each station, ranked nearest first."""
    return places.neighbours(read_rides(spark, data_dir))


STATION_NEIGHBOURS_SQL = sql.with_views(f"""
    SELECT here.station_id, there.station_id AS neighbour_id, {_APART_KM} AS distance_km,
        (row_number() OVER (PARTITION BY here.station_id ORDER BY distance_km, neighbour_id))
            ::INTEGER AS place
    FROM stations AS here JOIN stations AS there ON {_within_latitude_sql(0.01)}
    WHERE here.station_id <> there.station_id AND distance_km <= 0.5""")


def station_id_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve station IDs that refer to the same location across renames and spelling variants."""
    return places.resolve_station_ids(read_rides(spark, data_dir))


RESOLVED_STATION_IDS = f"""
    WITH named AS (
        SELECT DISTINCT station_id AS node, lat, lng,
            trim(lower(nfc_normalize(start_station_name)), ' ') AS name
        FROM rides JOIN stations ON station_id = start_station_id),
    links AS (
        SELECT here.node AS a, there.node AS b
        FROM named AS here JOIN named AS there USING (name)
        WHERE name <> '' AND {_APART_KM} <= 0.1)
    SELECT node AS station_id, component AS place_id, size AS place_size
    FROM {sql.connected_components("named", "links")}"""

STATION_ID_RESOLUTION_SQL = sql.with_views(RESOLVED_STATION_IDS)


def undocked_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest end station for trips that cleaning drops for ending outside a dock."""
    undocked_trips = places.undocked(read_trips(spark, data_dir))
    return places.nearest_stations(undocked_trips, read_rides(spark, data_dir))


UNDOCKED_NEAREST_STATION_SQL = sql.with_views(f"""
    WITH ends AS MATERIALIZED (
        SELECT *, end_lat AS lat, end_lng AS lng, row_number() OVER () AS trip
        FROM trips WHERE end_station_id IS NULL AND {sql.ENDS_IN_AREA})
    SELECT ride_id, ended_at, end_lat, end_lng, station_id, distance_km
    FROM ends LEFT JOIN (
        SELECT trip, station_id, {_APART_KM} AS distance_km
        FROM ends AS here JOIN stations AS there ON {_within_latitude_sql(0.005)}
        WHERE distance_km <= 0.25
        QUALIFY row_number() OVER (PARTITION BY trip ORDER BY distance_km, station_id) = 1
    ) USING (trip)""")


def undocked_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas where bikes are often left outside docks, as candidates for new stations."""
    return places.hotspots(places.undocked(read_trips(spark, data_dir)))


UNDOCKED_HOTSPOTS_SQL = f"""
    WITH points AS (
        SELECT end_lat, end_lng, [floor(end_lat * 1000), floor(end_lng * 1000)]::INTEGER[] AS node
        FROM trips WHERE end_station_id IS NULL AND {sql.ENDS_IN_AREA}),
    dense AS (
        SELECT node FROM points GROUP BY node
        HAVING count(*) >= 3 AND 5000 * count(*) >= (SELECT count(*) FROM points)),
    links AS (
        SELECT here.node AS a, there.node AS b FROM dense AS here JOIN dense AS there
            ON abs(here.node[1] - there.node[1]) <= 1 AND abs(here.node[2] - there.node[2]) <= 1)
    SELECT component[1] AS cell_row, component[2] AS cell_col, size AS cells, count(*) AS points,
        avg(end_lat) AS lat, avg(end_lng) AS lng
    FROM points JOIN {sql.connected_components("dense", "links")} USING (node) GROUP BY ALL"""
