"""Unmet demand at stations that have too few docks or are closed.

Events are pre-aggregated per station and second, or at a coarser grain where the result is the
same. No task then sorts more than one day of those counts, or one total per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from spokewise.functions import clock
from spokewise.operators import places
from spokewise.operators.features import station_events
from spokewise.operators.station_activity import find_event_gaps
from spokewise.primitives.joins import lookup_join
from spokewise.sources.workspace import materialize, stores_result

_SHORTAGE_COLUMNS = (
    "missed_departures",
    "missed_arrivals",
    "empty_seconds",
    "full_seconds",
)


def _get_events_with_second(rides: DataFrame) -> DataFrame:
    return station_events(rides).withColumn(
        "second", clock.to_clock_second("event_time")
    )


def _aggregate_by_second(events: DataFrame) -> DataFrame:
    return events.groupBy("station_id", "second").agg(
        count("*").alias("events"), F.sum("bikes").alias("gain")
    )


def simulate_dock_sizes(
    rides: DataFrame, sizes: Sequence[int] = (10, 20, 40)
) -> DataFrame:
    """Simulate missed events and seconds spent empty or full, per station and ``docks`` count.

    Each station resets to half full at midnight, and arrivals and departures in the same second
    are netted. A missed departure or arrival does not affect any other event.
    """
    if min(sizes) < 2:
        raise ValueError("A station needs two docks to be half full")
    docks = col("docks")

    def long_struct(**fields: Column | int) -> Column:
        return struct(
            *(lit(value).cast("long").alias(name) for name, value in fields.items())
        )

    def apply_step(state: Column, step: Column) -> Column:
        elapsed = step["second"] - state["second"]
        raw_stock = state["stock"] + step["gain"]
        return long_struct(
            second=step["second"],
            stock=least(greatest(raw_stock, lit(0)), docks),
            missed_departures=state["missed_departures"] + greatest(-raw_stock, lit(0)),
            missed_arrivals=state["missed_arrivals"]
            + greatest(raw_stock - docks, lit(0)),
            empty_seconds=state["empty_seconds"]
            + elapsed * (state["stock"] == 0).cast("int"),
            full_seconds=state["full_seconds"]
            + elapsed * (state["stock"] == docks).cast("int"),
        )

    steps = collect_list(
        long_struct(second=pmod("second", lit(clock.DAY)), gain=col("gain"))
    )
    daily_steps = array_append(sort_array(steps), long_struct(second=clock.DAY, gain=0))
    initial_state = long_struct(
        second=0, stock=floor(docks / 2), **dict.fromkeys(_SHORTAGE_COLUMNS, 0)
    )
    return (
        _aggregate_by_second(_get_events_with_second(rides))
        .groupBy("station_id", floor(col("second") / clock.DAY))
        .agg(daily_steps.alias("steps"))
        .withColumn("docks", explode(lit(sorted(set(sizes)))))
        .select(
            "station_id",
            docks,
            inline(array(aggregate("steps", initial_state, apply_step))),
        )
        .groupBy("station_id", docks)
        .agg(*(F.sum(name).alias(name) for name in _SHORTAGE_COLUMNS))
    )


def _day_index(second_col: str) -> Column:
    return floor(col(second_col) / clock.DAY)


def _aggregate_event_spans(events: DataFrame, bucket_seconds: int) -> DataFrame:
    """Count ``events`` per station, ``day`` and time bucket, with the first and last second."""
    time_bucket = floor(col("second") / max(bucket_seconds, 1))
    return (
        events.groupBy(
            "station_id", _day_index("second").alias("day"), time_bucket.alias("slice")
        )
        .agg(
            count("*").alias("events"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
        )
        .drop("slice")
    )


def _compute_daily_running_totals(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's daily ``opening`` and ``closing`` running event counts and ``total``."""
    key_window = Window.partitionBy(*keys)
    event_count = F.sum("events")
    return (
        spans.groupBy(*keys, "day")
        .agg(event_count.alias("events"))
        .withColumns(
            {
                "closing": event_count.over(key_window.orderBy("day")),
                "total": event_count.over(key_window),
            }
        )
        .selectExpr(*keys, "day", "closing - events AS opening", "closing", "total")
    )


def _find_candidate_closures(
    spans: DataFrame, system_daily_totals: DataFrame, min_seconds: int, min_lost: int
) -> DataFrame:
    """Find long gaps that could be closures, using whole-day event totals as an upper bound.

    Each row has a ``start``, an ``end`` and its station's ``own`` event count. Spans are shorter
    than ``min_seconds``, so a long gap runs from the end of one span to the start of the next.
    """
    span_bounds = explode(
        array(clock.from_clock_second("first"), clock.from_clock_second("last"))
    )
    max_gap_events = (col("closing") - col("opening")).cast("double")
    return (
        find_event_gaps(spans.select("station_id", span_bounds.alias("event_time")))
        .filter(col("gap") >= min_seconds)
        .withColumn("start", col("end") - col("gap"))
        .withColumns({"first_day": _day_index("start"), "last_day": _day_index("end")})
        .join(
            spans.groupBy("station_id").agg(F.sum("events").alias("own")), "station_id"
        )
        .join(
            system_daily_totals.selectExpr("day AS first_day", "opening"), "first_day"
        )
        .join(
            system_daily_totals.selectExpr("day AS last_day", "closing", "total"),
            "last_day",
        )
        .filter(
            col("own") * max_gap_events >= min_lost * (col("total") - max_gap_events)
        )
        .select("station_id", "start", "end", "own")
    )


def _explode_period_bounds(periods: DataFrame) -> DataFrame:
    return periods.withColumn("second", explode(array("start", "end")))


def _coarsen_event_times(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Reduce events to the granularity needed to count them before and after each period bound.

    Times are truncated to the minute unless that minute contains a bound. ``station_id`` is set to
    null except on days when a period with that station as ``neighbour_id`` starts or ends.
    """
    second = col("second")
    time_cols = {
        "day": _day_index("second"),
        "minute_start": second - pmod(second, clock.MINUTE),
    }
    bounds = _explode_period_bounds(periods).withColumns(time_cols)
    boundary_minutes = bounds.selectExpr("minute_start", "true AS keeps_second")
    boundary_days = bounds.selectExpr(
        "neighbour_id AS station_id", "day", "true AS keeps_station"
    )
    events = events.select("station_id", "second", "bikes").withColumns(time_cols)
    events = lookup_join(events, boundary_minutes.distinct(), ["minute_start"], "left")
    events = lookup_join(
        events, boundary_days.distinct(), ["station_id", "day"], "left"
    )
    return events.select(
        when(col("keeps_station"), col("station_id")).alias("station_id"),
        when(col("keeps_second"), second)
        .otherwise(col("minute_start"))
        .alias("second"),
        "bikes",
    )


def _with_running_counts(
    bounds: DataFrame, counts: DataFrame, daily_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the key's event counts ``before`` and ``through`` each bound, and its ``total``.

    The per-second ``counts`` need only cover days with a bound; ``daily_totals`` covers the rest.
    """
    day_window = Window.partitionBy(*keys, "day").orderBy("second")
    event_count = F.sum("events")
    preceding_window = day_window.rangeBetween(Window.unboundedPreceding, -1)
    running_counts = {
        "before": event_count.over(preceding_window),
        "through": event_count.over(day_window),
    }
    return (
        bounds.withColumn("is_bound", lit(True))
        .unionByName(counts, allowMissingColumns=True)
        .withColumn("day", _day_index("second"))
        .withColumns(running_counts)
        .filter("is_bound")
        .join(daily_totals, [*keys, "day"])
        .withColumns(
            {name: col("opening") + zeroifnull(name) for name in running_counts}
        )
        .select(*bounds.columns, *running_counts, "total")
    )


def _with_period_event_counts(
    periods: DataFrame,
    counts: DataFrame,
    daily_totals: DataFrame,
    keys: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct of the key's event counts strictly ``inside`` each period and ``outside`` it."""
    running_counts = _with_running_counts(
        _explode_period_bounds(periods), counts, daily_totals, keys
    )
    inside = max_by("before", "second") - min_by("through", "second")
    period_counts = struct(
        inside.alias("inside"), (F.max("total") - inside).alias("outside")
    )
    return running_counts.groupBy(*periods.columns).agg(period_counts.alias(output_col))


@stores_result
def outage_diversion(
    rides: DataFrame,
    min_seconds: int = clock.DAY,
    min_lost: int = 15,
    radius_km: float = 0.5,
) -> DataFrame:
    """Compare each neighbour's actual and expected event counts while a station is closed.

    A station's expected count for a period is its share of system events outside the period times
    the system events inside it. A closure is a gap of at least ``min_seconds`` in which at least
    ``min_lost`` events were expected.
    """
    events = _get_events_with_second(rides)
    spans = materialize(_aggregate_event_spans(events, min_seconds))
    system_daily_totals = materialize(_compute_daily_running_totals(spans, []))
    candidates = _find_candidate_closures(
        spans, system_daily_totals, min_seconds, min_lost
    )
    periods = materialize(
        candidates.join(places.neighbours(rides, radius_km), "station_id")
    )
    counts = materialize(
        _aggregate_by_second(_coarsen_event_times(events, periods)).drop("gain")
    )

    def estimate_events(outside_col: str) -> Column:
        return (
            col(outside_col).cast("double")
            * col("system.inside")
            / col("system.outside")
        )

    system_counts = counts.groupBy("second").agg(F.sum("events").alias("events"))
    period_counts = _with_period_event_counts(
        periods, system_counts, system_daily_totals, [], "system"
    )
    closures = period_counts.filter(estimate_events("own") >= min_lost)

    key = "neighbour_id"
    neighbour_counts = counts.withColumnRenamed("station_id", key).filter(
        isnotnull(key)
    )
    active_days = spans.select(col("station_id").alias(key), "day", "events")
    # Add zero counts, since a neighbour may have no events on the day a closure starts or ends.
    boundary_days = _explode_period_bounds(periods).select(
        key, _day_index("second"), lit(0)
    )
    neighbour_daily_totals = _compute_daily_running_totals(
        active_days.union(boundary_days).repartition(key), [key]
    )
    return _with_period_event_counts(
        closures, neighbour_counts, neighbour_daily_totals, [key], "neighbour"
    ).select(
        "station_id",
        clock.from_clock_second("start").alias("closed_from"),
        clock.from_clock_second("end").alias("closed_to"),
        estimate_events("own").alias("lost_rides"),
        "neighbour_id",
        "distance_km",
        col("neighbour.inside").alias("actual_rides"),
        estimate_events("neighbour.outside").alias("expected_rides"),
        (col("neighbour.inside") - estimate_events("neighbour.outside")).alias(
            "gained_rides"
        ),
    )
