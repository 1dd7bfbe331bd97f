"""Load trips into tables: incremental file ingestion, quality splits and date partitioning."""

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, to_date
from pyspark.sql.types import StringType

from spokewise.functions.clock import midnight
from spokewise.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean,
    get_rejected_trips,
)
from spokewise.sources.csv_files import read_trip_files, stream_csv_paths
from spokewise.sources.filesystem import join
from spokewise.sources.schemas import TRIPS, extend_schema
from spokewise.sources.tables import read_table, write_partitions, write_table
from spokewise.streaming.job import BatchLog, StreamJob

logger = logging.getLogger(__name__)


def load_new_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int = 10_000,
    stored_name: Callable[[str], Column] = col,
) -> DataFrame:
    """Append new trip files to the ``trips`` table and return the table.

    ``stored_name`` takes the name of the file path column and returns the expression to store in
    it. Loaded files are checkpointed in the ``progress`` directory. Batch writes are idempotent,
    so an interrupted run resumes without losing or duplicating rows.
    """
    table = BatchLog(
        spark, join(output_dir, "trips"), extend_schema(TRIPS, file_path=StringType())
    )

    def load_batch(files: DataFrame, batch_id: int) -> None:
        if paths := [row.path for row in files.collect()]:
            trips = read_trip_files(spark, paths)
            table.append(
                trips.withColumn("file_path", stored_name("file_path")), batch_id
            )

    path_stream = stream_csv_paths(spark, landing_dir, files_per_batch)
    return StreamJob(path_stream, load_batch, table.read, output_dir).catch_up()


def summarize_files(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return total and clean row counts and the first and last start time per loaded file."""
    return trips.groupBy("file_path").agg(
        count("*").alias("loaded_rows"),
        count_if(rules.is_clean()).alias("clean_rows"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
    )


def split_by_quality(
    trips: DataFrame, output_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the ``clean_trips`` and ``quarantine`` tables and return both as written."""
    valid = write_table(clean(trips, rules), join(output_dir, "clean_trips"))
    quarantined = write_table(
        get_rejected_trips(trips, rules), join(output_dir, "quarantine")
    )
    total = trips.count()
    passed = valid.count()
    failed = quarantined.count()
    if passed + failed != total:
        raise RuntimeError(
            f"{passed} clean and {failed} rejected trips do not add up to {total}"
        )
    logger.info("Of %d trips, %d are clean and %d in quarantine", total, passed, failed)
    return valid, quarantined


def _with_start_date(rides: DataFrame) -> DataFrame:
    return rides.withColumn("start_date", to_date("started_at"))


def store_by_date(rides: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with the rides, partitioned by start date."""
    write_partitions(_with_start_date(rides), path, "start_date", keep_others=False)


def reload_month(rides: DataFrame, path: str, year: int, month: int) -> DataFrame:
    """Overwrite the date partitions present in the month's rides and return the full table."""
    first_day = date(year, month, 1)
    next_month = (first_day + timedelta(days=31)).replace(day=1)
    started_at = col("started_at")
    month_rides = _with_start_date(
        rides.filter(
            (started_at >= midnight(first_day)) & (started_at < midnight(next_month))
        )
    )
    write_partitions(month_rides, path, "start_date", keep_others=True)
    return read_table(rides.sparkSession, path, month_rides.schema)


def summarize_dates(rides: DataFrame) -> DataFrame:
    """Compute control totals for each date of a table written by :func:`store_by_date`."""
    return rides.groupBy("start_date").agg(
        count("*").alias("total_rides"),
        count_distinct("ride_id").alias("distinct_ride_ids"),
        count_if("is_round_trip").alias("round_trips"),
        F.sum("duration_seconds").alias("total_seconds"),
    )
