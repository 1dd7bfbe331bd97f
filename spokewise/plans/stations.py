"""Station queries: profiles, rankings, trends and bike flows."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.jobs import result_sets
from spokewise.operators import (
    rebalancing,
    station_activity,
    station_capacity,
    station_trends,
    stations,
)
from spokewise.plans import places, sql
from spokewise.plans.inputs import resolve_output_dir, read_rides
from spokewise.sources.filesystem import join
from spokewise.sources.tables import write_table


def station_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ride count, member share and round-trip share for stations with 500+ rides."""
    report = stations.profile(read_rides(spark, data_dir))
    return result_sets.STATION_PROFILE.write(
        report, resolve_output_dir(spark, output_dir)
    )


STATION_PROFILE_SQL = sql.with_views(f"""
    SELECT start_station_name, count(*) AS total_rides,
        {sql.rounded_ratio("count(*) FILTER (member_casual = 'member')", "count(*)")} AS member_ratio,
        {sql.rounded_ratio("count(*) FILTER (is_round_trip)", "count(*)")} AS round_trip_ratio
    FROM rides GROUP BY ALL HAVING count(*) >= 500""")


def top_busy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten start stations by ride count."""
    return stations.top_by(stations.profile(read_rides(spark, data_dir)), "total_rides")


TOP_BUSY_STATIONS_SQL = f"""
    SELECT * FROM ({STATION_PROFILE_SQL}) ORDER BY total_rides DESC, start_station_name LIMIT 10"""


def top_round_trip_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by round-trip share, among those with 500+ rides."""
    return stations.top_by(
        stations.profile(read_rides(spark, data_dir)), "round_trip_ratio"
    )


TOP_ROUND_TRIP_STATIONS_SQL = f"""
    SELECT * FROM ({STATION_PROFILE_SQL})
    ORDER BY round_trip_ratio DESC, start_station_name LIMIT 10"""


def station_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table of each station's most frequent name, location, volume and active period."""
    path = join(resolve_output_dir(spark, output_dir), "stations")
    return write_table(stations.directory(read_rides(spark, data_dir)), path)


STATION_DIRECTORY_SQL = sql.with_views("""
    SELECT station_id, first(station_name ORDER BY mentions DESC, station_name) AS station_name,
        count(DISTINCT station_name) AS name_count, lat, lng,
        count(*) FILTER (bikes < 0) AS departures, count(*) FILTER (bikes > 0) AS arrivals,
        min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM (
        SELECT *, count(station_name) OVER (PARTITION BY station_id, station_name) AS mentions
        FROM station_events)
    LEFT JOIN stations USING (station_id)
    GROUP BY station_id, lat, lng""")


def station_renamings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station name changes, which split a station across rows in reports grouped by name."""
    return stations.renamings(read_rides(spark, data_dir))


STATION_RENAMINGS_SQL = sql.with_views("""
    WITH days AS (
        SELECT station_id, day, trim(lower(nfc_normalize(station_name)), ' ') AS name,
            first(station_name ORDER BY mentions DESC, station_name) AS spelling,
            count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen
        FROM (
            SELECT *, event_time::DATE AS day,
                count(*) OVER (PARTITION BY station_id, day, station_name) AS mentions
            FROM station_events WHERE trim(station_name, ' ') <> '')
        GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY events DESC, name) = 1),
    spells AS (
        SELECT station_id, name, first(spelling ORDER BY events DESC, spelling) AS spelling,
            min(first_seen) AS first_seen, max(last_seen) AS last_seen
        FROM (
            SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day)
                - row_number() OVER (PARTITION BY station_id, name ORDER BY day) AS spell
            FROM days)
        GROUP BY station_id, name, spell HAVING count(*) >= 2)
    SELECT station_id, lag(spelling) OVER earlier AS old_name, spelling AS new_name,
        lag(last_seen) OVER earlier AS old_last_seen, first_seen AS new_first_seen
    FROM spells WINDOW earlier AS (PARTITION BY station_id ORDER BY first_seen)
    QUALIFY name <> lag(name) OVER earlier""")


def station_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily station departures with a 7-day mean, weekly change and running total."""
    return station_trends.compute_daily_trend(read_rides(spark, data_dir))


_DAILY_DEPARTURES = """(
    SELECT start_station_id, start_date AS ride_date, count(*) AS starts FROM rides GROUP BY ALL)"""

STATION_DAILY_TREND_SQL = sql.with_views(f"""
    SELECT start_station_id, ride_date, coalesce(starts, 0) AS total_rides,
        if(row_number() OVER days >= 7, avg(total_rides) OVER (days ROWS 6 PRECEDING), NULL)
            AS mean_7_days,
        total_rides - lag(total_rides, 7) OVER days AS change_from_last_week,
        (sum(total_rides) OVER days)::BIGINT AS rides_to_date
    FROM (
        SELECT start_station_id, unnest((
            SELECT generate_series(min(start_date), max(start_date), INTERVAL 1 DAY) FROM rides
        ))::DATE AS ride_date
        FROM rides GROUP BY start_station_id)
    LEFT JOIN {_DAILY_DEPARTURES} USING (start_station_id, ride_date)
    WINDOW days AS (PARTITION BY start_station_id ORDER BY ride_date)""")


def station_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a station's demand deviates sharply from the system-wide pattern."""
    return station_trends.detect_daily_anomalies(read_rides(spark, data_dir))


STATION_DAY_ANOMALIES_SQL = sql.with_views(f"""
    SELECT start_station_id, ride_date, coalesce(starts, 0) AS total_rides,
        station_rides * day_rides / all_rides AS expected_rides,
        (total_rides - expected_rides) / sqrt(expected_rides + 1) AS score
    FROM (
        SELECT start_station_id, count(*) AS station_rides, sum(count(*)) OVER () AS all_rides,
            unnest((SELECT list(DISTINCT start_date) FROM rides)) AS ride_date
        FROM rides GROUP BY start_station_id)
    JOIN (SELECT start_date AS ride_date, count(*) AS day_rides FROM rides GROUP BY ALL)
        USING (ride_date)
    LEFT JOIN {_DAILY_DEPARTURES} USING (start_station_id, ride_date)
    WHERE abs(score) >= 3""")


def station_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by monthly ride count and compute month-over-month rank changes."""
    return station_trends.compute_rank_changes(read_rides(spark, data_dir))


STATION_RANK_CHANGES_SQL = sql.with_views("""
    WITH places AS (
        SELECT start_month, start_station_id, count(*) AS total_rides,
            (rank() OVER (PARTITION BY start_month ORDER BY count(*) DESC))::INTEGER AS place
        FROM rides GROUP BY 1, 2)
    SELECT now.*, prior.place AS previous_place, prior.place - now.place AS places_gained
    FROM places AS now LEFT JOIN places AS prior
        ON prior.start_station_id = now.start_station_id
        AND prior.start_month = now.start_month - INTERVAL 1 MONTH""")


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departures, arrivals and net bike inflow per station and hour."""
    return station_activity.compute_hourly_flow(read_rides(spark, data_dir))


STATION_HOURLY_FLOW_SQL = sql.with_views("""
    SELECT station_id, date_trunc('hour', event_time) AS hour_start,
        count(*) FILTER (bikes < 0) AS departures, count(*) FILTER (bikes > 0) AS arrivals,
        sum(bikes)::BIGINT AS net_flow
    FROM station_events GROUP BY ALL""")


def station_rebalancing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needs at midnight to meet the day's demand."""
    return station_activity.compute_rebalancing_need(read_rides(spark, data_dir))


STATION_REBALANCING_NEED_SQL = sql.with_views("""
    SELECT station_id, flow_date, greatest(-min(balance), 0)::BIGINT AS bikes_needed,
        greatest(max(balance), 0)::BIGINT AS free_docks_needed,
        sum(bikes)::BIGINT AS closing_balance
    FROM (
        SELECT *, event_time::DATE AS flow_date,
            sum(bikes) OVER (PARTITION BY station_id, flow_date ORDER BY event_time) AS balance
        FROM station_events)
    GROUP BY ALL""")


def station_rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan overnight moves that offset each day's bike surpluses and deficits, nearest first."""
    return rebalancing.plan_rebalancing_moves(
        rebalancing.compute_daily_surplus(read_rides(spark, data_dir))
    )


def station_busiest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute sliding window with the most departures for each station."""
    return station_activity.find_busiest_window(read_rides(spark, data_dir))


STATION_BUSIEST_WINDOW_SQL = sql.with_views("""
    SELECT start_station_id, first(started_at ORDER BY ahead DESC, started_at) AS window_start,
        max(ahead) AS peak_departures, count(*) AS total_rides
    FROM (
        SELECT *, count(*) OVER (PARTITION BY start_station_id ORDER BY epoch_us(started_at)
            RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS ahead
        FROM rides)
    GROUP BY ALL""")


def station_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's longest gap without a departure or arrival, to help detect outages."""
    return station_activity.summarize_idle_gaps(read_rides(spark, data_dir))


STATION_IDLE_GAPS_SQL = sql.with_views(f"""
    SELECT station_id, max(gap) AS longest_gap_seconds,
        first(previous ORDER BY gap DESC, moment) AS gap_start,
        first(moment ORDER BY gap DESC, moment) AS gap_end,
        {sql.lower_median("gap")} AS median_gap_seconds,
        count(*) FILTER (gap >= 86400) AS day_long_gaps
    FROM (
        SELECT *, lag(moment) OVER (PARTITION BY station_id ORDER BY moment) AS previous,
            date_diff('second', previous, moment) AS gap
        FROM (
            SELECT DISTINCT station_id, date_trunc('second', event_time) AS moment
            FROM station_events))
    WHERE gap IS NOT NULL GROUP BY ALL""")


def station_dock_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate time spent empty or full and unmet demand with 10, 20 or 40 docks per station."""
    return station_capacity.simulate_dock_sizes(read_rides(spark, data_dir))


def station_outage_diversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rides diverted to stations within walking distance during a station outage."""
    return station_capacity.outage_diversion(read_rides(spark, data_dir))


STATION_OUTAGE_DIVERSION_SQL = sql.with_views(
    f"""
    WITH moments AS (
        SELECT station_id AS site, date_trunc('second', event_time) AS moment FROM station_events),
    gaps AS (
        SELECT site AS station_id, moment AS closed_to,
            lag(moment) OVER (PARTITION BY site ORDER BY moment) AS closed_from,
            count(*) OVER (PARTITION BY site) AS own
        FROM moments QUALIFY closed_to >= closed_from + INTERVAL 1 DAY),
    ranks AS (
        SELECT moment, count(*) AS events, sum(count(*)) OVER (ORDER BY moment) AS reached
        FROM moments GROUP BY 1),
    closures AS (
        SELECT gaps.*, b.reached - b.events - a.reached AS inside,
            (SELECT count(*) FROM moments) - inside AS outside
        FROM gaps JOIN ranks AS a ON a.moment = closed_from JOIN ranks AS b ON b.moment = closed_to
        WHERE own * inside >= 15 * outside)
    SELECT station_id, closed_from, closed_to, own * inside / outside AS lost_rides, neighbour_id,
        distance_km, count(*) FILTER (moment > closed_from AND moment < closed_to) AS actual_rides,
        (count(*) - actual_rides) * inside / outside AS expected_rides,
        actual_rides - expected_rides AS gained_rides
    FROM closures JOIN ({places.STATION_NEIGHBOURS_SQL}) USING (station_id)
    JOIN moments ON site = neighbour_id
    GROUP BY station_id, closed_from, closed_to, own, inside, outside, neighbour_id, distance_km"""
)
