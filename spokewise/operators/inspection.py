"""Inspection of raw input data: column profiling, CSV audits and sampling."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    regexp_extract,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField

from spokewise.functions import text
from spokewise.functions.clock import month_start
from spokewise.primitives.sampling import stratified_sample
from spokewise.sources.schemas import TRIP_COLUMNS, TRIPS
from spokewise.sources.workspace import materialize

WRONG_WIDTH = "wrong_width"
BAD_VALUE = "bad_value"

_HEADER_PATTERN = (
    r"\A\uFEFF?" + ",".join(f'(?:{name}|"{name}")' for name in TRIP_COLUMNS) + r"\z"
)
_FIELD_COUNT_PATTERN = r"\A" + ",".join([text.ANY_CELL] * len(TRIP_COLUMNS)) + r"\z"
# Matches a CSV line in the trip schema. The only capture group holds the two timestamp fields.
_WELL_FORMED_PATTERN = r"\A{},{},({},{}),{},{},{},{},{},{},{},{},{}\z".format(
    *(text.cell_pattern(field.dataType) for field in TRIPS)
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts and the top value's frequency for every column.

    Each column is aggregated separately, so a columnar source is still read only once overall,
    and partial aggregation reduces a skewed value to one count per task before the shuffle.
    """
    value, count = col("value"), col("count")

    def profile_column(field: StructField) -> DataFrame:
        is_empty = value == "" if isinstance(field.dataType, StringType) else lit(False)
        frequencies = df.groupBy(col(field.name).alias("value")).count()
        return frequencies.agg(
            lit(field.name).alias("column_name"),
            F.sum(count).alias("total_rows"),
            F.sum(when(value.isNull(), count)).alias("null_rows"),
            F.sum(when(is_empty, count)).alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            F.max(when(value.isNotNull(), count)).alias("top_value_rows"),
        )

    return reduce(DataFrame.union, map(profile_column, df.schema)).fillna(0)


def _with_malformed_reason(lines: DataFrame, is_data: Column) -> DataFrame:
    """Add a ``reason`` column that classifies malformed data lines and is null otherwise."""
    line = col("line_text")
    timestamps = col("times")
    start, end = (substring_index(timestamps, ",", side) for side in (1, -1))
    is_valid = (
        (timestamps != "")
        & text.is_real_time_or_empty(start)
        & text.is_real_time_or_empty(end)
    )
    reason = when(line.rlike(_FIELD_COUNT_PATTERN), BAD_VALUE).otherwise(WRONG_WIDTH)
    return lines.withColumn(
        "times", regexp_extract(line, _WELL_FORMED_PATTERN, 1)
    ).withColumn("reason", when(is_data & ~is_valid, reason))


def audit_trip_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a per-file audit of a landing directory and its malformed lines with their ``reason``.

    Lines are parsed once. Valid lines are reduced to a count per file before the shuffle.
    """
    is_header = col("line_no") == 1
    reason = col("reason")
    is_data = ~is_header & (col("line_text") != "")
    line_counts = materialize(
        _with_malformed_reason(lines, is_data)
        .groupBy(
            "file_path",
            "reason",
            is_data.alias("is_data"),
            (is_header & col("line_text").rlike(_HEADER_PATTERN)).alias(
                "is_right_header"
            ),
            when(reason.isNotNull(), col("line_no")).alias("line_no"),
            when(reason.isNotNull(), col("line_text")).alias("line_text"),
        )
        .count()
    )

    def count_lines(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    path = col("file_path")
    file_summary = line_counts.groupBy("file_path").agg(
        (~path.contains("/") & path.endswith(".csv")).alias("is_input"),
        bool_or("is_right_header").alias("header_ok"),
        count_lines(col("is_data")).alias("data_lines"),
        count_lines(reason == WRONG_WIDTH).alias("wrong_width_lines"),
        count_lines(reason == BAD_VALUE).alias("bad_value_lines"),
    )
    malformed = line_counts.filter(reason.isNotNull())
    return file_summary, malformed.select("file_path", "line_no", "reason", "line_text")


def first_trips(trips: DataFrame, count: int = 100) -> DataFrame:
    """Return the trips with the lowest ride ids as a deterministic preview."""
    return trips.orderBy(*TRIP_COLUMNS).limit(count)


def representative_sample(
    clean_trips: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample stratified by rider type, bike type and month."""
    strata = [
        "member_casual",
        "rideable_type",
        month_start("started_at").alias("start_month"),
    ]
    return stratified_sample(
        clean_trips.select(*TRIP_COLUMNS), strata, one_in, seed=seed
    )
