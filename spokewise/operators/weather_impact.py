"""Monthly weather reports that join each ride to every weather record for its start hour.

Rides with no matching record are dropped, and rides with several are counted once per record;
:func:`compute_match_coverage` reports how often each case occurs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from spokewise.functions import clock, labels
from spokewise.functions.columns import explode_rows
from spokewise.functions.numeric import mean_minutes
from spokewise.operators.weather import (
    DEFAULT_MONTH,
    WeatherMonth,
    label_records,
    deduplicate_by_hour,
    get_valid_records,
)
from spokewise.primitives.joins import lookup_join

MISSING_LABEL = "Missing"

_LABEL_FUNCTIONS = {
    "temp": labels.temperature_category,
    "prcp": labels.rain_condition,
    "wspd": labels.wind_condition,
}


def _prefilter_rides_by_month(rides: DataFrame, month: WeatherMonth) -> DataFrame:
    """Filter to rides that could match the month in any time zone, so scans can skip the rest."""
    earliest, latest = (
        clock.midnight(month.first_day + timedelta(days)) for days in (-1, 32)
    )
    return rides.filter(col("started_at").between(earliest, latest)).withColumn(
        "clock_hour", clock.clock_hour("started_at")
    )


def with_weather(
    rides: DataFrame, weather: DataFrame, month: WeatherMonth = DEFAULT_MONTH
) -> DataFrame:
    """Join each ride to every labelled weather record for its start hour."""
    joined = lookup_join(
        _prefilter_rides_by_month(rides, month),
        label_records(weather, month),
        ["clock_hour"],
    )
    return joined.drop("clock_hour")


def _aggregate_impact(
    rides: DataFrame,
    weather: DataFrame,
    month: WeatherMonth,
    label_col: str,
    keys: list[str],
) -> DataFrame:
    """Compute joined row count and mean minutes by ``keys``, which include ``label_col``."""
    # Safe to broadcast at any input size: a month has at most 744 hours and a label five values.
    weights = (
        label_records(weather, month)
        .groupBy("clock_hour", label_col)
        .agg(count("*").alias("records"))
    )
    return (
        _prefilter_rides_by_month(rides, month)
        .join(broadcast(weights), "clock_hour")
        .groupBy(*keys)
        .agg(
            F.sum("records").alias("total_rides"),
            mean_minutes("duration_seconds", "records").alias("avg_duration_min"),
        )
    )


def compute_rain_impact(
    rides: DataFrame, weather: DataFrame, month: WeatherMonth = DEFAULT_MONTH
) -> DataFrame:
    """Compute ride count and mean minutes by day type, rider type and rain condition.

    ``rides`` may be a streaming DataFrame.
    """
    labelled_rides = rides.withColumn("day_type", labels.day_type("is_weekend"))
    keys = ["day_type", "member_casual", "rain_condition"]
    return _aggregate_impact(labelled_rides, weather, month, "rain_condition", keys)


def compute_temperature_impact(
    rides: DataFrame, weather: DataFrame, month: WeatherMonth = DEFAULT_MONTH
) -> DataFrame:
    """Compute ride count and mean minutes by temperature category and rider type."""
    return _aggregate_impact(
        rides, weather, month, "temp_category", ["temp_category", "member_casual"]
    )


def compute_wind_impact(
    rides: DataFrame, weather: DataFrame, month: WeatherMonth = DEFAULT_MONTH
) -> DataFrame:
    """Compute ride count and mean minutes by wind condition, bike type and rider type."""
    keys = ["wind_condition", "rideable_type", "member_casual"]
    return _aggregate_impact(rides, weather, month, "wind_condition", keys)


def compute_match_coverage(
    rides: DataFrame, weather: DataFrame, month: WeatherMonth = DEFAULT_MONTH
) -> DataFrame:
    """Count the weather join's matched rides, output rows and unmatched rides by cause per date."""
    record_counts = (
        get_valid_records(weather, month.zone)
        .groupBy("clock_hour")
        .agg(count_if(month.contains_record()).alias("records"))
    )
    records_in_month = col("records")
    ride_count = col("count")
    return (
        rides.groupBy(clock.clock_hour("started_at").alias("clock_hour"))
        .count()
        .join(record_counts, "clock_hour", "left")
        .groupBy(to_date(clock.from_clock_hour("clock_hour")).alias("start_date"))
        .agg(
            F.sum(ride_count).alias("total_rides"),
            F.sum(when(records_in_month > 0, ride_count)).alias("matched_rides"),
            F.sum(ride_count * records_in_month).alias("joined_rows"),
            F.sum(when(records_in_month == 0, ride_count)).alias("other_month_rides"),
            F.sum(when(records_in_month.isNull(), ride_count)).alias(
                "no_weather_rides"
            ),
        )
        .fillna(0)
    )


def compute_site_agreement(
    rides: DataFrame,
    first_site: DataFrame,
    second_site: DataFrame,
    zone: str = clock.LOCAL_ZONE,
) -> DataFrame:
    """Count hours and rides per ``measure`` and pair of labels from two weather sites.

    Covers every local hour with a record at either site or a ride start. A site with no record for
    the hour gets :data:`MISSING_LABEL`. The mean difference uses only hours with both readings.
    """
    hours = rides.groupBy(clock.clock_hour("started_at").alias("clock_hour")).count()
    for site, records in {"first": first_site, "second": second_site}.items():
        readings = deduplicate_by_hour(records, zone).select(
            "clock_hour", struct(*_LABEL_FUNCTIONS).alias(site)
        )
        hours = hours.join(readings, "clock_hour", "full")

    def label_reading(site: str, measure: str) -> Column:
        return when(isnull(site), MISSING_LABEL).otherwise(
            _LABEL_FUNCTIONS[measure](col(site)[measure])
        )

    comparisons = (
        {
            "measure": lit(measure),
            "first_label": label_reading("first", measure),
            "second_label": label_reading("second", measure),
            "difference": F.abs(col("first")[measure] - col("second")[measure]),
        }
        for measure in _LABEL_FUNCTIONS
    )
    return (
        hours.select("count", explode_rows(*comparisons))
        .groupBy("measure", "first_label", "second_label")
        .agg(
            count("*").alias("hours"),
            zeroifnull(F.sum("count")).alias("total_rides"),
            avg("difference").alias("mean_abs_difference"),
        )
    )
