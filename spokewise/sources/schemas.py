"""Explicit input schemas, which avoid the extra scan needed for schema inference."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable columns appended."""
    return StructType(
        [
            *schema,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return extend_schema(StructType(), **columns)


# The columns of a trip export, in file order. Timestamps are in local time.
TRIPS = build_schema(
    ride_id=StringType(),
    rideable_type=StringType(),
    started_at=TimestampNTZType(),
    ended_at=TimestampNTZType(),
    start_station_name=StringType(),
    start_station_id=StringType(),
    end_station_name=StringType(),
    end_station_id=StringType(),
    start_lat=DoubleType(),
    start_lng=DoubleType(),
    end_lat=DoubleType(),
    end_lng=DoubleType(),
    member_casual=StringType(),
)
TRIP_COLUMNS = tuple(TRIPS.names)

# A late-arriving or corrected ride, with its message ID and the time it was first received.
TRIP_UPDATES = extend_schema(
    TRIPS, update_id=LongType(), received_at=TimestampNTZType()
)

# Hourly observations in UTC: temperature (Celsius), precipitation (mm) and wind speed (km/h).
WEATHER = build_schema(
    year=IntegerType(),
    month=IntegerType(),
    day=IntegerType(),
    hour=IntegerType(),
    temp=DoubleType(),
    prcp=DoubleType(),
    wspd=DoubleType(),
)

# Text files stored as one row per line, numbered from 1.
TRIP_LINES = build_schema(
    file_path=StringType(), line_no=LongType(), line_text=StringType()
)
WEATHER_LINES = build_schema(line_no=LongType(), line_text=StringType())
