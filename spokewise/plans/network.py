"""Graph queries with stations as nodes and rides as edges."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import network
from spokewise.plans import sql
from spokewise.plans.inputs import read_rides


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by their PageRank in the ride graph."""
    return network.compute_station_pagerank(read_rides(spark, data_dir))


def station_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catchment areas by linking each station to its most frequent destination."""
    return network.find_catchments(read_rides(spark, data_dir))


STATION_CATCHMENTS_SQL = sql.with_views(f"""
    WITH nodes AS (SELECT DISTINCT station_id AS node FROM station_events),
    links AS (
        SELECT start_station_id AS a, end_station_id AS b FROM rides WHERE NOT is_round_trip
        GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY a ORDER BY count(*) DESC, b) = 1)
    SELECT node AS station_id, b AS main_destination, component AS catchment_id,
        size AS catchment_size
    FROM {sql.connected_components("nodes", "links")} LEFT JOIN links ON a = node""")


def station_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times from the busiest station to every reachable station."""
    return network.compute_travel_times(read_rides(spark, data_dir))


STATION_TRAVEL_TIMES_SQL = sql.with_views(f"""
    WITH RECURSIVE links AS (
        SELECT start_station_id AS a, end_station_id AS b,
            {sql.lower_median("duration_seconds")} AS seconds
        FROM rides WHERE NOT is_round_trip GROUP BY ALL HAVING count(*) >= 3),
    best(station_id, path) USING KEY (station_id) AS (
        (SELECT start_station_id, [0, 0]::BIGINT[] FROM rides
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
        UNION ALL
        (SELECT b, min([best.path[1] + seconds, best.path[2] + 1]) AS offer
            FROM best JOIN links ON a = best.station_id
            LEFT JOIN recurring.best AS known ON known.station_id = b
            GROUP BY b HAVING coalesce(offer < min(known.path), true)))
    SELECT station_id, path[1] AS travel_seconds, path[2]::INTEGER AS legs FROM best""")


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service zones: station communities that most rides stay within."""
    return network.detect_service_zones(read_rides(spark, data_dir))
