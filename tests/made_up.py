"""Builders for small test inputs. All rides, stations and weather readings in the tests are synthetic."""

import csv
import io
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokewise.operators.features import to_rides
from spokewise.sources import schemas

Record = dict[str, Any]

WEDNESDAY_MORNING = datetime(2024, 10, 2, 8)
TRIP_HEADER = ",".join(schemas.TRIP_COLUMNS)


def time_after_start(**offset: float) -> datetime:
    """Return the default trip start time plus the given offset."""
    return WEDNESDAY_MORNING + timedelta(**offset)


def make_trip(
    start: str | None = "A",
    end: str | None = "B",
    at: datetime = WEDNESDAY_MORNING,
    seconds: float = 600,
    **overrides,
) -> Record:
    """Build a trip record whose default values pass all cleaning rules."""
    return {
        "ride_id": "R1",
        "rideable_type": "classic_bike",
        "started_at": at,
        "ended_at": at + timedelta(seconds=seconds),
        "start_station_name": f"{start} Street",
        "start_station_id": start,
        "end_station_name": f"{end} Street",
        "end_station_id": end,
        "start_lat": 40.7,
        "start_lng": -74.0,
        "end_lat": 40.71,
        "end_lng": -74.0,
        "member_casual": "member",
    } | overrides


def update(number: int, received: datetime, **overrides) -> Record:
    """Build a record for the trip update feed."""
    return make_trip(**overrides) | {"update_id": number, "received_at": received}


def reading(utc_time: datetime, **overrides) -> Record:
    """Build an hourly weather record that defaults to mild, dry and calm conditions."""
    time_parts = {
        name: getattr(utc_time, name) for name in ("year", "month", "day", "hour")
    }
    return time_parts | {"temp": 12.0, "prcp": 0.0, "wspd": 5.0} | overrides


def format_csv_line(values: Iterable[Any], quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Format values as a CSV line without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(values)
    return buffer.getvalue()


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_trip_file(path: Path, trips: Iterable[Record]) -> str:
    """Write a well-formed trip CSV file and return its path."""
    return write_lines(
        path, [TRIP_HEADER, *(format_csv_line(row.values()) for row in trips)]
    )


def _to_arrow_table(rows: Iterable[Record | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_parquet(
    path: Path, rows: Iterable[Record | tuple], schema: StructType
) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def make_df(
    spark: SparkSession,
    rows: Iterable[Record | tuple],
    schema: StructType | str = schemas.TRIPS,
) -> DataFrame:
    """Create a DataFrame from rows, using the trips schema by default."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_rides_df(spark: SparkSession, trips: Iterable[Record]) -> DataFrame:
    """Create a DataFrame of the valid trips with their derived feature columns."""
    return to_rides(make_df(spark, trips))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row over the given columns (all by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples (nulls first), or as sorted values if one column is given."""
    sorted_rows = sorted(
        collect_row_counts(df, *columns).elements(),
        key=lambda row: [(cell is not None, cell) for cell in row],
    )
    return [value for (value,) in sorted_rows] if len(columns) == 1 else sorted_rows
