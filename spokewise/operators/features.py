"""Row-level trip features. All transformations also support streaming DataFrames."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, dayofweek, hour, lit, when

from spokewise.functions import clock
from spokewise.functions.columns import explode_rows
from spokewise.functions.geo import haversine_km
from spokewise.functions.numeric import minutes
from spokewise.operators.cleaning import DEFAULT_RULES, CleaningRules, clean


@cache
def _feature_expressions() -> dict[str, Column]:
    return {
        "duration_seconds": col("trip_duration_seconds"),
        "duration_minutes": minutes("trip_duration_seconds"),
        "start_hour": hour("started_at"),
        "day_of_week": dayofweek("started_at"),
        "is_weekend": clock.is_weekend("started_at"),
        "is_round_trip": col("start_station_id") == col("end_station_id"),
        "distance_km": haversine_km("start_lat", "start_lng", "end_lat", "end_lng"),
    }


def add_features(clean_trips: DataFrame) -> DataFrame:
    """Add duration, time of day and week, the round-trip flag and the haversine distance."""
    return clean_trips.withColumns(_feature_expressions())


def to_rides(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean trips and add features, producing the input for most analyses."""
    return add_features(clean(trips, rules))


def station_events(rides: DataFrame) -> DataFrame:
    """Explode each ride into a departure (``bikes`` is -1) and an arrival (``bikes`` is 1)."""
    exploded = rides.select("*", explode_rows({"bikes": lit(-1)}, {"bikes": lit(1)}))
    source_columns = {
        "station_id": ("start_station_id", "end_station_id"),
        "station_name": ("start_station_name", "end_station_name"),
        "event_time": ("started_at", "ended_at"),
    }
    is_departure = col("bikes") < 0
    return exploded.select(
        *(
            when(is_departure, col(start_col)).otherwise(col(end_col)).alias(name)
            for name, (start_col, end_col) in source_columns.items()
        ),
        "bikes",
    )


def utc_times(trips: DataFrame, zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Convert start and end times to UTC and compute wall-clock and elapsed durations.

    An ambiguous local time at the end of daylight saving time (DST) resolves to its first
    occurrence, unless that would end the trip before it starts.
    """
    start, end = col("start"), col("end")
    local_trips = trips.dropna(subset=["started_at", "ended_at"]).withColumns(
        {
            "start": clock.to_clock_second("started_at"),
            "end": clock.to_clock_second("ended_at"),
        }
    )
    utc_trips = local_trips.withColumns(
        {
            "started_utc": clock.add_seconds(
                "started_at", clock.to_utc_second(start, zone) - start
            ),
            "ended_utc": clock.add_seconds(
                "ended_at", clock.to_utc_second(end, zone) - end
            ),
        }
    )
    # Convert the end time with the next day's UTC offset, which applies after any DST transition.
    later_end = clock.to_utc_second(end + clock.DAY, zone) - clock.DAY
    use_later_end = (col("ended_utc") < col("started_utc")) & (
        clock.to_local_second(later_end, zone) == end
    )
    ended_utc = when(use_later_end, clock.add_seconds("ended_at", later_end - end))
    return utc_trips.withColumn("ended_utc", coalesce(ended_utc, "ended_utc")).select(
        "ride_id",
        "started_utc",
        "ended_utc",
        (end - start).alias("clock_seconds"),
        clock.seconds_between("started_utc", "ended_utc").alias("elapsed_seconds"),
    )
