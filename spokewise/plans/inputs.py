"""Input readers and output directory resolution shared by the named queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators.features import to_rides
from spokewise.operators.weather import deduplicate_by_hour
from spokewise.sources.tables import read_input
from spokewise.sources.workspace import new_temp_path

logger = logging.getLogger(__name__)


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trip records."""
    return read_input(spark, data_dir, "trips")


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned trips with derived features; a query computes only the features it uses."""
    return to_rides(read_trips(spark, data_dir))


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw weather records."""
    return read_input(spark, data_dir, "weather")


def read_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather records, deduplicated to one per local hour."""
    return deduplicate_by_hour(read_weather(spark, data_dir))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new temporary path in the shared workspace."""
    resolved_dir = output_dir or new_temp_path(spark, "output")
    logger.info("Writing to %s", resolved_dir)
    return resolved_dir
