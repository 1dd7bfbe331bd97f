"""Hourly weather: time zone conversion, labelling, deduplication, gap filling and rain spells.

Weather records are in UTC and trips are in local time. The join key is ``clock_hour``, the index
of the local hour.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    sum_distinct,
    try_divide,
    try_make_timestamp_ntz,
    when,
)

from spokewise.functions import clock, labels
from spokewise.functions.columns import nulls_last
from spokewise.sources.workspace import materialize

MEASURES = ("temp", "prcp", "wspd")

_HOURS_PER_BLOCK = 24 * 30


@dataclass(frozen=True)
class WeatherMonth:
    """A calendar month of UTC weather records, and the time zone of the trips they join to."""

    year: int
    month: int
    zone: str = clock.LOCAL_ZONE

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    def contains_record(self) -> Column:
        """Return a predicate for records whose UTC year and month match this month."""
        return (col("year") == self.year) & (col("month") == self.month)


DEFAULT_MONTH = WeatherMonth(2024, 10)


def _utc_hour() -> Column:
    """Build the record's UTC timestamp, or null if its date parts are missing or invalid."""
    zero = lit(0)
    timestamp = try_make_timestamp_ntz("year", "month", "day", "hour", zero, zero)
    return when(col("year").between(date.min.year, date.max.year), timestamp)


def with_hour_columns(weather: DataFrame, zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Add ``utc_hour`` and ``clock_hour``, both null if the record has no valid timestamp."""
    local_second = clock.to_local_second(clock.to_clock_second("utc_hour"), zone)
    return weather.withColumn("utc_hour", _utc_hour()).withColumn(
        "clock_hour", floor(local_second / clock.HOUR)
    )


def get_valid_records(weather: DataFrame, zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Return records with a valid timestamp, adding ``utc_hour`` and ``clock_hour``."""
    return with_hour_columns(weather, zone).filter(isnotnull("utc_hour"))


def get_invalid_records(weather: DataFrame) -> DataFrame:
    """Return records with a missing or invalid timestamp."""
    return weather.filter(_utc_hour().isNull())


def label_records(weather: DataFrame, month: WeatherMonth = DEFAULT_MONTH) -> DataFrame:
    """Return the month's records, including duplicates, with local hour and weather labels."""
    return with_hour_columns(
        weather.filter(month.contains_record()), month.zone
    ).select(
        "clock_hour",
        clock.from_clock_hour("clock_hour").alias("ts_join_key"),
        "temp",
        labels.temperature_category("temp").alias("temp_category"),
        "prcp",
        labels.rain_condition("prcp").alias("rain_condition"),
        "wspd",
        labels.wind_condition("wspd").alias("wind_condition"),
    )


def prepare_month(weather: DataFrame, month: WeatherMonth = DEFAULT_MONTH) -> DataFrame:
    """Return labelled records in the published schema, keyed by local time ``ts_join_key``."""
    return label_records(weather, month).drop("clock_hour")


def deduplicate_by_hour(weather: DataFrame, zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Keep exactly one record per local hour, so that a join never duplicates a ride.

    Duplicates, revised records and the end of daylight saving time can put several records in one
    hour. The one with the earliest UTC hour is kept, with ties broken by the lowest readings.
    """
    return (
        get_valid_records(weather, zone)
        .groupBy("clock_hour")
        .agg(
            F.min(struct("utc_hour", *nulls_last(*MEASURES))).alias("first"),
            count("*").alias("source_rows"),
        )
        .select(
            "clock_hour",
            clock.from_clock_hour("clock_hour").alias("local_hour"),
            *(f"first.{name}" for name in ("utc_hour", *MEASURES)),
            "source_rows",
        )
    )


def _generate_hour_range(hours: DataFrame) -> DataFrame:
    """Generate every ``hour`` from the minimum to the maximum, in fixed-size blocks."""
    block_start = col("first")
    last_hour = col("last")
    block_end = least(block_start + (_HOURS_PER_BLOCK - 1), last_hour)
    return (
        hours.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .withColumn(
            "first", explode(sequence(block_start, last_hour, lit(_HOURS_PER_BLOCK)))
        )
        .repartition("first")
        .select(explode(sequence(block_start, block_end)).alias("hour"))
    )


def fill_temperature_gaps(weather: DataFrame, max_span_hours: int = 6) -> DataFrame:
    """Return a continuous hourly UTC series of temperatures marked observed, filled or missing.

    A gap is interpolated if the readings on both sides are at most ``max_span_hours`` apart.
    Each reading is exploded to the hours within that range, which avoids a global sort.
    """
    hourly_temps = materialize(
        get_valid_records(weather)
        .groupBy(clock.clock_hour("utc_hour").alias("hour"))
        .agg(try_divide(sum_distinct("temp"), count_distinct("temp")).alias("temp"))
    )
    age = col("age")
    max_age = max(max_span_hours - 1, 0)
    reading = struct(F.abs(age).alias("hours_away"), "temp")
    nearest_readings = (
        hourly_temps.filter(isnotnull("temp"))
        .withColumn("age", explode(sequence(lit(-max_age), lit(max_age))))
        .groupBy((col("hour") + age).alias("hour"))
        .agg(
            F.min(when(age >= 0, reading)).alias("before"),
            F.min(when(age <= 0, reading)).alias("after"),
        )
    )
    elapsed = col("before.hours_away")
    prev_temp = col("before.temp")
    next_temp = col("after.temp")
    span = elapsed + col("after.hours_away")
    is_observed = span == 0
    is_filled = span <= max_span_hours
    temp = when(is_observed, prev_temp).when(
        is_filled, prev_temp + (next_temp - prev_temp) * elapsed / span
    )
    origin = (
        when(is_observed, "observed").when(is_filled, "filled").otherwise("missing")
    )
    return (
        _generate_hour_range(hourly_temps)
        .join(nearest_readings, "hour", "left")
        .select(
            clock.from_clock_hour("hour").alias("utc_hour"),
            F.round(temp, 6).alias("temp"),
            origin.alias("origin"),
        )
    )


def rain_spells(hours: DataFrame) -> DataFrame:
    """Return ``first_hour``, ``spell_hours`` and ``total_prcp`` per run of consecutive rainy hours.

    ``hours`` must have one row per hour. Each rainy hour is assigned to the most recent onset of
    rain, looked up in its own block of hours with a fallback to the last onsets of earlier blocks.
    """
    hour = col("clock_hour")
    rainy_hours = hours.filter(labels.is_rainy("prcp")).select("clock_hour", "prcp")
    hours_after_rain = rainy_hours.select(
        (hour + 1).alias("clock_hour"), lit(True).alias("follows_rain")
    )
    hours_with_onsets = materialize(
        rainy_hours.join(hours_after_rain, "clock_hour", "left").select(
            "clock_hour",
            "prcp",
            floor(hour / _HOURS_PER_BLOCK).alias("block"),
            when(isnull("follows_rain"), hour).alias("onset"),
        )
    )
    last_onsets = hours_with_onsets.groupBy("block").agg(F.max("onset").alias("onset"))
    onset_in_block = F.max("onset").over(
        Window.partitionBy("block").orderBy("clock_hour")
    )
    onset_in_earlier_block = array_max(
        F.filter("last_onsets", lambda onset: onset < hour)
    )
    return (
        hours_with_onsets.withColumn("first_hour", onset_in_block)
        .withColumn("last_onsets", last_onsets.agg(collect_list("onset")).scalar())
        .withColumn("first_hour", coalesce("first_hour", onset_in_earlier_block))
        .groupBy("first_hour")
        .agg(count("*").alias("spell_hours"), F.sum("prcp").alias("total_prcp"))
    )
