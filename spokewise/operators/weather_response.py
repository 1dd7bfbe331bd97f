"""Effects of weather on ridership over the full date range.

``hours`` is always the output of :func:`spokewise.operators.weather.deduplicate_by_hour`.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from spokewise.functions import clock, labels
from spokewise.functions.columns import explode_rows
from spokewise.operators.cleaning import DEFAULT_RULES, CleaningRules
from spokewise.operators.weather import MEASURES, rain_spells
from spokewise.primitives.joins import lookup_join
from spokewise.primitives.quantiles import (
    quantile,
    build_ranked_histogram,
    value_at_rank,
)
from spokewise.sources.workspace import materialize_and_measure


def join_on_start_hour(
    rides: DataFrame, hourly_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rides to an hourly lookup table on the ``clock_hour`` in which they start."""
    keyed_rides = rides.withColumn("clock_hour", clock.clock_hour("started_at"))
    return lookup_join(keyed_rides, hourly_lookup, ["clock_hour"], how)


def _filter_to_period(hours: DataFrame, period: dict[str, int | None]) -> DataFrame:
    return hours.filter(
        col("clock_hour").between(lit(period["first"]), lit(period["last"]))
    )


def compute_hourly_demand(
    rides: DataFrame, hours: DataFrame, **count_exprs: Column
) -> DataFrame:
    """Return the weather hours from the first ride to the last, with zero-filled ride counts."""
    rides_by_hour = rides.groupBy(clock.clock_hour("started_at").alias("clock_hour"))
    demand, period = materialize_and_measure(
        rides_by_hour.agg(*(expr.alias(name) for name, expr in count_exprs.items())),
        first=F.min("clock_hour"),
        last=F.max("clock_hour"),
    )
    return (
        _filter_to_period(hours, period)
        .join(demand, "clock_hour", "left")
        .fillna(0, list(count_exprs))
    )


def build_asof_lookup(hours: DataFrame, max_age_hours: int = 3) -> DataFrame:
    """Map each ``clock_hour`` to the latest ``weather_hour`` less than ``max_age_hours`` old."""
    hour = col("clock_hour")
    return (
        hours.withColumn(
            "clock_hour", explode(sequence(hour, hour + (max_age_hours - 1)))
        )
        .groupBy("clock_hour")
        .agg(
            F.max(struct(col("local_hour").alias("weather_hour"), *MEASURES)).alias(
                "latest"
            )
        )
        .select("clock_hour", "latest.*")
    )


def with_latest_weather(
    rides: DataFrame, hours: DataFrame, max_age_hours: int = 3
) -> DataFrame:
    """Left-join each ride to the latest weather less than ``max_age_hours`` old at its start.

    The as-of match is precomputed once per hour, so the rides only need an equi-join.
    """
    return join_on_start_hour(
        rides, build_asof_lookup(hours, max_age_hours), "left"
    ).drop("clock_hour")


def compute_monthly_impact(rides: DataFrame, hours: DataFrame) -> DataFrame:
    """Compute ride count and mean seconds by month, rider type, weather factor and condition.

    Each ride is counted once per ``factor``; its ``condition`` is null if the reading is missing.
    """
    factors = {
        "rain": ("prcp", labels.rain_condition),
        "temperature": ("temp", labels.temperature_category),
        "wind": ("wspd", labels.wind_condition),
    }
    conditions = explode_rows(
        *(
            {
                "factor": lit(factor),
                "condition": when(isnotnull(measure), label_fn(measure)),
            }
            for factor, (measure, label_fn) in factors.items()
        )
    )
    month = clock.month_start(clock.from_clock_hour("clock_hour")).alias("start_month")
    return (
        rides.groupBy(
            clock.clock_hour("started_at").alias("clock_hour"), "member_casual"
        )
        .agg(count("*").alias("rides"), F.sum("duration_seconds").alias("seconds"))
        .join(hours, "clock_hour", "left")
        .select("*", conditions)
        .groupBy(month, "factor", "condition", "member_casual")
        .agg(
            F.sum("rides").alias("total_rides"),
            (F.sum("seconds") / F.sum("rides")).alias("avg_seconds"),
        )
    )


def compute_ride_rates(rides: DataFrame, hours: DataFrame) -> DataFrame:
    """Compute rides per hour by weather condition, so rare and common conditions are comparable."""
    return (
        compute_hourly_demand(rides, hours, rides_started=count("*"))
        .groupBy(
            clock.is_weekend("local_hour").alias("is_weekend"),
            labels.temperature_band("temp").alias("temp_band"),
            labels.rain_condition("prcp").alias("rain_condition"),
        )
        .agg(
            count("*").alias("weather_hours"),
            F.sum("rides_started").alias("total_rides"),
            avg("rides_started").alias("rides_per_hour"),
        )
    )


def station_rain_sensitivity(rides: DataFrame, hours: DataFrame) -> DataFrame:
    """Compare each station's rides in rain with its dry-hour baseline for the same time of week."""
    labelled_hours = hours.select(
        "clock_hour",
        clock.hour_slot("local_hour").alias("slot"),
        labels.is_rainy("prcp").alias("is_rainy"),
    )
    departure_counts, period = materialize_and_measure(
        join_on_start_hour(rides, labelled_hours, "left")
        .groupBy("start_station_id", "slot")
        .agg(
            count_if("is_rainy").alias("rainy_rides"),
            count_if(~col("is_rainy")).alias("dry_rides"),
            F.min("clock_hour").alias("first"),
            F.max("clock_hour").alias("last"),
        ),
        first=F.min("first"),
        last=F.max("last"),
    )
    rainy_per_dry_hour = try_divide(count_if("is_rainy"), count_if(~col("is_rainy")))
    slot_odds = (
        _filter_to_period(labelled_hours, period)
        .groupBy("slot")
        .agg(rainy_per_dry_hour.alias("odds"))
        .dropna()
    )
    return (
        departure_counts.join(slot_odds, "slot")
        .groupBy("start_station_id")
        .agg(
            F.sum("rainy_rides").alias("rainy_rides"),
            F.sum(col("dry_rides") * col("odds")).alias("expected_rides"),
        )
        .filter(col("expected_rides") > 0)
        .withColumn("rain_ratio", col("rainy_rides") / col("expected_rides"))
    )


def count_rides_around_rain_spells(
    rides: DataFrame, hours: DataFrame, margin_hours: int = 3
) -> DataFrame:
    """Count the rides that start before, during and after each run of consecutive rainy hours."""
    offset = col("offset")
    spell_hours = col("spell_hours")
    phase_conditions = {
        "rides_before": offset < 0,
        "rides_during": offset.between(0, spell_hours - 1),
        "rides_after": offset >= spell_hours,
    }
    offsets = sequence(lit(-margin_hours), spell_hours + (margin_hours - 1))
    demand = rides.groupBy(clock.clock_hour("started_at").alias("clock_hour")).count()
    return (
        rain_spells(hours)
        .withColumn("offset", explode(offsets))
        .withColumn("clock_hour", col("first_hour") + offset)
        .join(demand, "clock_hour")
        .groupBy(clock.from_clock_hour("first_hour").alias("spell_start"))
        .agg(
            F.max("spell_hours").alias("spell_hours"),
            F.max("total_prcp").alias("total_prcp"),
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in phase_conditions.items()
            ),
        )
    )


def compute_rain_exposure(
    rides: DataFrame, hours: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return rides that overlap a rainy hour, with the seconds they spend in rain.

    A lookup maps each start hour to the rainy hours a ride could overlap under the cleaning rules
    (at most 25 by default). Each ride then needs one lookup, with no range join or re-aggregation.
    """
    max_ride_hours = math.ceil(rules.max_seconds / clock.HOUR)
    hour = col("clock_hour")
    rain_lookup = (
        hours.filter(labels.is_rainy("prcp"))
        .select(
            (hour * clock.HOUR).alias("rain_from"),
            explode(sequence(hour - max_ride_hours, hour)).alias("clock_hour"),
        )
        .groupBy("clock_hour")
        .agg(
            collect_list("rain_from").alias("rains"),
            F.min("rain_from").alias("next_rain"),
        )
    )
    start = col("start")
    end = col("start") + col("duration_seconds")

    def add_overlap(acc: Column, rain_start: Column) -> Column:
        overlap = least(end, rain_start + clock.HOUR) - greatest(start, rain_start)
        return acc + greatest(overlap, lit(0))

    return (
        join_on_start_hour(
            rides.withColumn("start", clock.to_clock_second("started_at")), rain_lookup
        )
        .filter(col("next_rain") < end)
        .select(
            "ride_id",
            "started_at",
            "duration_seconds",
            aggregate("rains", lit(0).cast("bigint"), add_overlap).alias(
                "rainy_seconds"
            ),
            (col("next_rain") > start).alias("caught_by_rain"),
        )
    )


def compute_duration_confidence_intervals(
    rides: DataFrame, hours: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute median duration and its confidence interval by rider type and rain condition.

    The number of rides below the true median is binomial, so two order statistics give a
    distribution-free interval and no resampling is needed.
    """
    keys = ["member_casual", "rain_condition"]
    duration_col = "duration_seconds"
    conditions = hours.select(
        "clock_hour", labels.rain_condition("prcp").alias("rain_condition")
    )
    median_rank = col("ranked") / 2
    half_width = sqrt("ranked") * (NormalDist().inv_cdf((1 + confidence) / 2) / 2)
    return (
        build_ranked_histogram(
            join_on_start_hour(rides, conditions), keys, duration_col
        )
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("total_rides"),
            quantile(duration_col).alias("median_seconds"),
            value_at_rank(duration_col, floor(median_rank - half_width)).alias(
                "low_seconds"
            ),
            value_at_rank(duration_col, ceil(median_rank + half_width) + 1).alias(
                "high_seconds"
            ),
        )
    )
