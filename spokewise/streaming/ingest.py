"""Streaming ingestion jobs that enrich trips, deduplicate them or join them with weather data."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from spokewise.functions import clock
from spokewise.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean,
    quality_counts,
)
from spokewise.operators.features import to_rides
from spokewise.operators.weather import MEASURES, get_valid_records
from spokewise.operators.weather_response import join_on_start_hour
from spokewise.sources.filesystem import join, write_note
from spokewise.streaming.deliveries import deduplicate_stream
from spokewise.streaming.job import BatchLog, StreamJob

logger = logging.getLogger(__name__)


def enrich_trips(
    trips: DataFrame, output_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> StreamJob:
    """Append cleaned trips with features to ``rides``, and per-batch counts to ``quality``."""
    spark = trips.sparkSession
    table = BatchLog(spark, join(output_dir, "rides"), to_rides(trips, rules).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        table.append(
            to_rides(batch_df.observe(observation, *quality_counts(rules)), rules),
            batch_id,
        )
        metrics = {"batch": batch_id, **observation.get}
        write_note(spark, join(output_dir, "quality", f"{batch_id}.json"), metrics)
        logger.info("Enriched a batch of trips: %s", metrics)

    return StreamJob(trips, process_batch, table.read, output_dir)


def deduplicate_trips(trips: DataFrame, output_dir: str) -> StreamJob:
    """Append the first occurrence of each distinct record with a non-null ride ID to ``records``."""
    records = deduplicate_stream(trips.filter(isnotnull("ride_id")))
    table = BatchLog(trips.sparkSession, join(output_dir, "records"), records.schema)
    return StreamJob(records, table.append, table.read, output_dir)


def join_weather(
    trips: DataFrame,
    weather: DataFrame,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    time_zone: str = clock.LOCAL_ZONE,
) -> StreamJob:
    """Join cleaned trips with all weather records for their start hour and append to ``pairs``.

    Either side may arrive first, and a weather record may be reissued at any time, so Spark's
    stream-stream join would have to shuffle all trips by hour and keep them in state indefinitely.
    Instead, both sides are stored as tables: new trips are joined with all weather records, and new
    weather records are joined with previously ingested trips in their time range.
    """
    spark = trips.sparkSession
    trip_starts = clean(trips, rules).select("ride_id", "started_at")
    valid_weather = get_valid_records(weather, time_zone).select(
        "clock_hour", "utc_hour", *MEASURES
    )
    events = trip_starts.unionByName(valid_weather, allowMissingColumns=True)
    trip_log = BatchLog(spark, join(output_dir, "starts"), trip_starts.schema)
    weather_log = BatchLog(spark, join(output_dir, "records"), valid_weather.schema)
    joined_log = BatchLog(
        spark, join(output_dir, "pairs"), events.drop("clock_hour").schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_trip = isnotnull("ride_id")
        new_trips = trip_log.append(
            batch_df.filter(is_trip).select(*trip_starts.columns), batch_id
        )
        new_weather = weather_log.append(
            batch_df.filter(~is_trip).select(*valid_weather.columns), batch_id
        )

        joined = join_on_start_hour(new_trips, weather_log.read(before=batch_id + 1))
        min_hour, max_hour = new_weather.agg(
            F.min("clock_hour"), F.max("clock_hour")
        ).first()
        if min_hour is not None:
            time_range = (
                clock.from_clock_hour(lit(hour)) for hour in (min_hour, max_hour + 1)
            )
            prior_trips = trip_log.read(before=batch_id).filter(
                col("started_at").between(*time_range)
            )
            joined = joined.union(join_on_start_hour(prior_trips, new_weather))
        joined_log.append(joined.drop("clock_hour"), batch_id)

    return StreamJob(events, process_batch, joined_log.read, output_dir)
