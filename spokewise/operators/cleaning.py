"""Data quality rules for filtering invalid trips, and reports on the rejected rows."""

import operator
from dataclasses import dataclass
from functools import cache, cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    split,
    to_date,
    when,
)

from spokewise.errors import EmptyInputError
from spokewise.functions.clock import DAY, MINUTE, seconds_between
from spokewise.functions.geo import SERVICE_AREA, BoundingBox
from spokewise.functions.numeric import percentage

REQUIRED_COLUMNS = (
    "ride_id",
    "started_at",
    "ended_at",
    "start_station_id",
    "end_station_id",
)


@cache
def trip_seconds() -> Column:
    """Return the wall-clock trip duration, with both timestamps first truncated to seconds."""
    return seconds_between("started_at", "ended_at")


@dataclass(frozen=True)
class CleaningRules:
    """Trip validation rules: required columns, exclusive duration bounds and start location."""

    min_seconds: int = MINUTE
    max_seconds: int = DAY
    area: BoundingBox = SERVICE_AREA

    @cached_property
    def conditions(self) -> dict[str, Column]:
        """Predicates by rule name: true on pass, false on failure, null if not evaluable."""
        seconds = trip_seconds()
        return {name: isnotnull(name) for name in REQUIRED_COLUMNS} | {
            "min_duration": seconds > self.min_seconds,
            "max_duration": seconds < self.max_seconds,
            "start_lat": self.area.spans_lat("start_lat"),
            "start_lng": self.area.spans_lng("start_lng"),
        }

    def is_clean(self) -> Column:
        """Return whether a trip passes all rules. The result is never null."""
        return reduce(operator.and_, self.conditions.values())

    def failed_rules(self) -> Column:
        """Return the comma-separated names of failed rules, or an empty string for a clean trip."""
        return concat_ws(
            ",", *(when(~passed, name) for name, passed in self.conditions.items())
        )


DEFAULT_RULES = CleaningRules()


def clean(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Filter to valid trips and add ``trip_duration_seconds``. Does not deduplicate."""
    return trips.filter(rules.is_clean()).withColumn(
        "trip_duration_seconds", trip_seconds()
    )


def get_rejected_trips(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the trips that :func:`clean` removes, with their ``failed_rules``."""
    return trips.filter(~rules.is_clean()).withColumn(
        "failed_rules", rules.failed_rules()
    )


def quality_counts(rules: CleaningRules = DEFAULT_RULES) -> list[Column]:
    """Return aggregates for the original, cleaned and removed counts and the percent removed."""
    original = count("*")
    cleaned = count_if(rules.is_clean())
    return [
        original.alias("original_count"),
        cleaned.alias("cleaned_count"),
        (original - cleaned).alias("removed_count"),
        percentage(original - cleaned, original).alias("percent_removed"),
    ]


def quality_report(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Compute one row of :func:`quality_counts` in a single pass. Raise if the input is empty."""
    if trips.isEmpty():
        raise EmptyInputError("There are no trips to report on")
    return trips.agg(*quality_counts(rules))


def daily_rule_failures(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count, per start date and rule, the rows that fail it and those that fail only that rule."""
    failure_counts = trips.groupBy(
        to_date("started_at").alias("start_date"),
        rules.failed_rules().alias("failed_rules"),
    ).count()
    is_sole_cause = col("failed_rules") == col("rule_name")
    return (
        failure_counts.withColumn(
            "day_rows", F.sum("count").over(Window.partitionBy("start_date"))
        )
        .filter(col("failed_rules") != "")
        .withColumn("rule_name", explode(split("failed_rules", ",")))
        .groupBy("start_date", "rule_name")
        .agg(
            F.sum("count").alias("failed_rows"),
            F.sum(when(is_sole_cause, col("count")).otherwise(0)).alias(
                "sole_cause_rows"
            ),
            F.max("day_rows").alias("day_rows"),
        )
    )
