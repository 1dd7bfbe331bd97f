"""Time series analysis of departures and arrivals at each station.

The data is skewed: one station may account for a third of all rides, so no window partition holds
all of a station's raw events. Events are pre-aggregated to one row per minute, and individual
events are processed only for the few minutes that can affect the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    to_date,
    when,
    window,
    zeroifnull,
)

from spokewise.functions import clock
from spokewise.functions.columns import explode_rows
from spokewise.operators.features import station_events
from spokewise.primitives.joins import lookup_join
from spokewise.primitives.quantiles import quantile, build_ranked_histogram
from spokewise.sources.workspace import materialize


def _build_flow_aggregates() -> list[Column]:
    return [
        count_if(col("bikes") < 0).alias("departures"),
        count_if(col("bikes") > 0).alias("arrivals"),
        F.sum("bikes").alias("net_flow"),
    ]


def compute_hourly_flow(rides: DataFrame) -> DataFrame:
    """Compute departures, arrivals and net flow for each station and clock hour."""
    return (
        station_events(rides)
        .groupBy("station_id", clock.clock_hour("event_time").alias("hour_start"))
        .agg(*_build_flow_aggregates())
        .withColumn("hour_start", clock.from_clock_hour("hour_start"))
    )


def compute_sliding_window_flow(
    rides: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Compute departures, arrivals and net flow over sliding windows. Supports streaming."""
    return (
        station_events(rides)
        .groupBy(
            "station_id",
            window("event_time", window_duration, slide_duration)["start"].alias(
                "window_start"
            ),
        )
        .agg(*_build_flow_aggregates())
    )


def _compute_minute_balances(events: DataFrame) -> DataFrame:
    """Compute per-minute ``opening`` balances and daily ``low``, ``high`` and ``closing_balance``.

    Low and high are measured at minute boundaries only. ``may_exceed`` flags minutes whose balance
    would fall outside that range if all their departures, or all their arrivals, came first.
    """
    opening = col("opening")
    net_flow = col("net_flow")
    day_window = Window.partitionBy("station_id", "flow_date")
    running_window = day_window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lower_bound = opening - col("departures")
    upper_bound = opening + col("arrivals")
    return (
        events.groupBy("station_id", "minute")
        .agg(*_build_flow_aggregates())
        .withColumn(
            "flow_date", to_date(clock.from_clock_second(col("minute") * clock.MINUTE))
        )
        .withColumn("opening", F.sum(net_flow).over(running_window) - net_flow)
        .withColumns(
            {
                "low": least(F.min(opening + net_flow).over(day_window), lit(0)),
                "high": greatest(F.max(opening + net_flow).over(day_window), lit(0)),
                "closing_balance": F.sum(net_flow).over(day_window),
                "is_first": col("minute") == F.min("minute").over(day_window),
            }
        )
        .withColumn(
            "may_exceed", (lower_bound < col("low")) | (upper_bound > col("high"))
        )
    )


def compute_rebalancing_need(rides: DataFrame) -> DataFrame:
    """Compute the bikes and free docks a station needs at midnight to avoid intraday rebalancing.

    These come from the minimum and maximum of the day's running balance of arrivals and departures.
    Events with the same timestamp are applied together.
    """
    join_keys = ["station_id", "minute"]
    events = station_events(rides).withColumn(
        "minute", clock.time_bucket("event_time", clock.MINUTE)
    )
    minute_balances = materialize(
        _compute_minute_balances(events).filter(col("is_first") | col("may_exceed"))
    )

    candidate_minutes = minute_balances.filter("may_exceed").select(
        *join_keys, "flow_date", "opening"
    )
    balance = col("opening") + F.sum("net").over(
        Window.partitionBy(*join_keys).orderBy("event_time")
    )
    event_balances = (
        lookup_join(events, candidate_minutes, join_keys)
        .groupBy(*candidate_minutes.columns, "event_time")
        .agg(F.sum("bikes").alias("net"))
        .withColumns({"low": balance, "high": balance})
    )
    return (
        minute_balances.unionByName(event_balances, allowMissingColumns=True)
        .groupBy("station_id", "flow_date")
        .agg(
            (-F.min("low")).alias("bikes_needed"),
            F.max("high").alias("free_docks_needed"),
            F.max("closing_balance").alias("closing_balance"),
        )
    )


def _find_candidate_minutes(departures: DataFrame, window_minutes: int) -> DataFrame:
    """Find the minutes in which a station's earliest peak window could start.

    ``whole`` counts departures in the minutes fully covered by the window starting at a minute's
    first departure, a lower bound for that window. ``at_most`` adds the following minute, giving
    an upper bound for any window that starts in the same minute.
    """
    station_window = Window.partitionBy("start_station_id")

    def sum_departures(end_offset: int) -> Column:
        return F.sum("count").over(
            station_window.orderBy("minute").rangeBetween(0, end_offset)
        )

    def rank_key(count_col: str) -> Column:
        return struct(
            col(count_col).alias("departures"), (-col("minute")).alias("earliness")
        )

    return (
        departures.groupBy("start_station_id", "minute")
        .count()
        .withColumns(
            {
                "whole": sum_departures(window_minutes - 1),
                "at_most": sum_departures(window_minutes),
            }
        )
        .withColumns(
            {
                "assured": F.max(rank_key("whole")).over(station_window),
                "total_rides": F.sum("count").over(station_window),
            }
        )
        .filter(rank_key("at_most") >= col("assured"))
        .select(
            "start_station_id",
            col("minute").alias("first_minute"),
            "whole",
            "total_rides",
        )
    )


def find_busiest_window(rides: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Find each station's earliest window with the most departures, not aligned to clock hours.

    Per-minute counts prune most start times. For each remaining candidate, the window slides across
    its first minute, subtracting that minute's departures and adding those one window length later.
    """
    departures = rides.select(
        "start_station_id",
        "started_at",
        clock.time_bucket("started_at", clock.MINUTE).alias("minute"),
    )
    boundary_minutes = _find_candidate_minutes(departures, window_minutes).select(
        "*",
        explode_rows(
            {"minute": "first_minute", "leaves": lit(True)},
            {"minute": col("first_minute") + window_minutes, "leaves": lit(False)},
        ),
    )
    exits_window = col("leaves")
    enters_at = clock.add_seconds("started_at", -window_minutes * clock.MINUTE)
    deltas = (
        lookup_join(departures, boundary_minutes, ["start_station_id", "minute"])
        .withColumn(
            "window_start", when(exits_window, col("started_at")).otherwise(enters_at)
        )
        .groupBy(
            "start_station_id", "total_rides", "first_minute", "whole", "window_start"
        )
        .agg(
            F.sum(when(exits_window, -1).otherwise(1)).alias("change"),
            bool_or(exits_window).alias("is_departure"),
        )
    )
    preceding_window = (
        Window.partitionBy("start_station_id", "first_minute")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    departure_count = col("whole") + zeroifnull(F.sum("change").over(preceding_window))
    peak_sort_key = struct(-col("departures"), "window_start")
    return (
        deltas.withColumn("departures", departure_count)
        .filter("is_departure")
        .groupBy("start_station_id")
        .agg(
            min_by("window_start", peak_sort_key).alias("window_start"),
            F.max("departures").alias("peak_departures"),
            F.max("total_rides").alias("total_rides"),
        )
    )


def find_event_gaps(events: DataFrame) -> DataFrame:
    """Return the length and ``end`` of each ``gap`` between a station's consecutive active seconds.

    Events are aggregated to one bitmask per station and minute before the shuffle, with a bit set
    for each second that has an event.
    """
    minute = col("minute")
    second = col("second")
    active_mask = col("active")

    def bit_mask(position: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))

    def last_active_second(mask: Column) -> Column:
        return when(mask != 0, minute * clock.MINUTE + length(F.bin(mask)) - 1)

    event_second = pmod(clock.to_clock_second("event_time"), clock.MINUTE)
    prev_in_earlier_minute = lag(last_active_second(active_mask)).over(
        Window.partitionBy("station_id").orderBy(minute)
    )
    prev_in_same_minute = last_active_second(
        active_mask.bitwiseAND(bit_mask(second) - 1)
    )
    first_second = bit_count(active_mask.bitwiseAND(-active_mask) - 1)
    gap_end = minute * clock.MINUTE + second
    return (
        events.groupBy(
            "station_id", clock.time_bucket("event_time", clock.MINUTE).alias("minute")
        )
        .agg(bit_or(bit_mask(event_second)).alias("active"))
        .withColumn("earlier", prev_in_earlier_minute)
        .withColumn(
            "second", explode(sequence(first_second, length(F.bin(active_mask)) - 1))
        )
        .filter(bit_get(active_mask, second) == 1)
        .withColumns(
            {"end": gap_end, "gap": gap_end - coalesce(prev_in_same_minute, "earlier")}
        )
        .filter(isnotnull("gap"))
    )


def summarize_idle_gaps(rides: DataFrame) -> DataFrame:
    """Compute each station's longest and median idle gap and count its gaps of a day or more."""
    max_gap = F.max("gap")
    max_gap_end = max_by("first_end", "gap")
    day_long_count = when(col("gap") >= clock.DAY, col("frequency")).otherwise(0)
    all_gaps = find_event_gaps(station_events(rides))
    return (
        build_ranked_histogram(
            all_gaps, ["station_id"], "gap", F.min("end").alias("first_end")
        )
        .groupBy("station_id")
        .agg(
            max_gap.alias("longest_gap_seconds"),
            clock.from_clock_second(max_gap_end - max_gap).alias("gap_start"),
            clock.from_clock_second(max_gap_end).alias("gap_end"),
            quantile("gap").alias("median_gap_seconds"),
            F.sum(day_long_count).alias("day_long_gaps"),
        )
    )
