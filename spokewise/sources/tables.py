"""Parquet I/O for input tables and job outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokewise.sources import filesystem, schemas

INPUT_SCHEMAS = {
    "trips": schemas.TRIPS,
    "trip_updates": schemas.TRIP_UPDATES,
    "trip_lines": schemas.TRIP_LINES,
    "weather": schemas.WEATHER,
    "weather_lines": schemas.WEATHER_LINES,
}

# Spark splits input by size in bytes, and duplicate rows compress to almost nothing. Capping the
# rows per file prevents a later scan from assigning billions of them to one task.
_MAX_ROWS_PER_FILE = 2_000_000


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return filesystem.join(data_dir, f"{table_name}.parquet")


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = get_input_path(data_dir, table_name)
    filesystem.require_path(spark, path)
    return read_table(spark, path, INPUT_SCHEMAS[table_name])


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at ``path``."""
    return spark.read.schema(schema).parquet(filesystem.literal(path))


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the table at ``path``, creating an empty one if it does not exist yet."""
    if not filesystem.exists(spark, path):
        filesystem.make_dirs(spark, path)
    return read_table(spark, path, schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the data read back from it."""
    df.write.mode("overwrite").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def write_partitions(
    df: DataFrame, path: str, partition_col: str, *, keep_others: bool
) -> None:
    """Overwrite a partitioned table, or only the partitions in ``df`` if ``keep_others`` is set.

    Rebalancing writes one file per small partition and splits large partitions across tasks.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .option("maxRecordsPerFile", _MAX_ROWS_PER_FILE)
        .partitionBy(partition_col)
        .parquet(path)
    )
