"""Readers for raw trip and weather CSV files.

Parsing is permissive: empty, missing or malformed fields become null, extra fields are ignored,
and the rest of the row is kept. Nulls are handled later, during cleaning. Fields are validated with
the same patterns as the landing directory audit.
"""

import csv
import logging
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    replace,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from spokewise.errors import EmptyInputError, InputError, MissingColumnError
from spokewise.functions.text import typed_cell
from spokewise.sources import filesystem, schemas

logger = logging.getLogger(__name__)

# The parser preallocates its fields and fails on a line with more than maxColumns.
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "maxColumns": 1_000_000}
_RAW_TRIP_SCHEMA = schemas.build_schema(
    **dict.fromkeys(schemas.TRIP_COLUMNS, StringType())
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Spark's CSV reader skips lines that contain only these characters.
_BLANK_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def _is_blank() -> Column:
    return ltrim("value", lit(_BLANK_CHARS)) == ""


def _cast_columns(schema: StructType) -> list[Column]:
    return [
        typed_cell(col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]


def _parse_trips_with_file_path(raw_df: DataFrame) -> DataFrame:
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return raw_df.select(*_cast_columns(schemas.TRIPS), file_name.alias("file_path"))


def _make_csv_loader(
    spark: SparkSession, input_dir: str
) -> Callable[[DataFrameReader | DataStreamReader], DataFrame]:
    """Return a function that applies a reader to the top-level ``*.csv`` files in ``input_dir``."""
    filesystem.require_path(spark, input_dir)
    if hidden_files := filesystem.glob_paths(spark, input_dir, "[_.]*.csv"):
        file_name = posixpath.basename(hidden_files[0])
        raise InputError(
            f"Rename {file_name} in {input_dir}: Spark skips names that begin with _ or ."
        )
    # Recursive lookup disables partition discovery for subdirectories such as year=2023. The path
    # filter then prunes their files from the listing, so they are never opened.
    file_depth = filesystem.depth(spark, input_dir) + 1
    is_top_level = col("_metadata.file_path").rlike(
        rf"^[^/]*(//[^/]*)?+(/[^/]+){{{file_depth}}}$"
    )
    options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
    return lambda reader: reader.load(filesystem.literal(input_dir), **options).filter(
        is_top_level
    )


def _read_trips_skipping_header(
    spark: SparkSession, load: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Read trips with their ``file_path``, mapping fields to columns by position.

    Spark treats the first non-blank line as the header. Files whose first line is blank are
    detected by scanning their first block and read without a header, so that no ride is lost.
    """
    file_path = col("_metadata.file_path")
    first_lines = (
        load(spark.read.format("text"))
        .filter(col("_metadata.file_block_start") == 0)
        .select(
            file_path,
            monotonically_increasing_id().alias("line"),
            _is_blank().alias("is_blank"),
        )
        .groupBy("file_path")
        .agg(min_by("is_blank", "line").alias("is_blank"))
    )
    headerless_paths = [
        row.file_path for row in first_lines.filter("is_blank").collect()
    ]

    def read_trips(has_header: bool, file_filter: Column) -> DataFrame:
        reader = (
            spark.read.format("csv")
            .schema(_RAW_TRIP_SCHEMA)
            .options(header=has_header, **_CSV_OPTIONS)
        )
        return _parse_trips_with_file_path(load(reader).filter(file_filter))

    trips = read_trips(True, ~file_path.isin(headerless_paths))
    return (
        trips.union(read_trips(False, file_path.isin(headerless_paths)))
        if headerless_paths
        else trips
    )


def read_trip_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read trips from the given files, adding the source file name as ``file_path``."""
    return _read_trips_skipping_header(
        spark, lambda reader: reader.load([*map(filesystem.literal, paths)])
    )


def read_trip_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read trips from the top-level ``*.csv`` files in ``input_dir``, skipping line 1 of each."""
    return _read_trips_skipping_header(spark, _make_csv_loader(spark, input_dir)).drop(
        "file_path"
    )


def load_trip_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Like :func:`read_trip_csv`, but log the schema and row count and raise on empty input."""
    trips = read_trip_csv(spark, input_dir)
    row_count = trips.count()
    if row_count == 0:
        raise EmptyInputError(f"No trips were found in the *.csv files in {input_dir}")
    logger.info(
        "Loaded %d trips from %s as %s",
        row_count,
        input_dir,
        trips.schema.simpleString(),
    )
    return trips


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": filesystem.ANY_FILE_AGE,
    }
    return spark.readStream.options(**options)


def stream_csv_paths(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path`` of each top-level ``*.csv`` file that arrives in ``input_dir``."""
    reader = (
        _create_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return _make_csv_loader(spark, input_dir)(reader).select("path")


def stream_trip_csv(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream trips from ``input_dir``, adding the source file name as ``file_path``.

    A stream cannot inspect files up front, so this drops rows whose first field is ``ride_id``
    instead of skipping line 1. Any other header is left for cleaning to remove, and no ride is lost.
    """
    reader = (
        _create_stream_reader(spark, files_per_batch)
        .format("csv")
        .schema(_RAW_TRIP_SCHEMA)
        .options(**_CSV_OPTIONS)
    )
    raw_df = _make_csv_loader(spark, input_dir)(reader)
    return _parse_trips_with_file_path(
        raw_df.filter(~col("ride_id").eqNullSafe("ride_id"))
    )


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one weather record per non-empty data line, matching columns by exact header name.

    ``path`` may also be a directory of files with the same header.
    """
    filesystem.require_path(spark, path)
    lines = spark.read.text(filesystem.literal(path))
    first_line = lines.head()
    header = next(csv.reader([first_line.value])) if first_line else []
    if missing_columns := [
        name for name in schemas.WEATHER.names if name not in header
    ]:
        raise MissingColumnError(
            f"The weather file {path} has no column {', '.join(missing_columns)}"
        )

    column_names = [f"unused_{position}" for position in range(len(header))]
    for name in schemas.WEATHER.names:
        column_names[header.index(name)] = name
    reader = spark.read.schema(
        schemas.build_schema(**dict.fromkeys(column_names, StringType()))
    )
    raw_df = reader.csv(filesystem.literal(path), header=True, **_CSV_OPTIONS)
    blank_rows = lines.filter((col("value") != "") & _is_blank()).drop("value")
    return raw_df.select(_cast_columns(schemas.WEATHER)).unionByName(
        blank_rows, allowMissingColumns=True
    )
