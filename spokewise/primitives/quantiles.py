"""Exact quantiles from histograms.

Rows are first counted by group and value. Counts are partially aggregated before the shuffle, and
including the value in the key distributes a hot group across tasks. Only the histogram is ranked:
clean trips last between a minute and a day, so any group has fewer than 86,400 distinct durations.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, least, when

from spokewise.sources.workspace import materialize

MEDIAN = Fraction(1, 2)


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggs: Column
) -> DataFrame:
    """Compute the ``frequency`` of each value in each group, with any extra aggregates."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("frequency"), *aggs)


def with_ranks(histogram: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``last_rank``, the cumulative frequency of each value, and ``ranked``, its group's size.

    Rows with null values are retained but have no rank and do not count towards the size.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = F.sum(when(isnotnull(value_col), col("frequency")))
    start = Window.unboundedPreceding
    return histogram.select(
        "*",
        non_null_count.over(window.rowsBetween(start, Window.currentRow)).alias(
            "last_rank"
        ),
        non_null_count.over(window.rowsBetween(start, Window.unboundedFollowing)).alias(
            "ranked"
        ),
    )


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggs: Column
) -> DataFrame:
    """Build a ranked histogram to group by ``keys`` and aggregate with :func:`quantile`."""
    return with_ranks(build_histogram(df, keys, value_col, *aggs), keys, value_col)


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Return an aggregate for the value at an ascending rank, clamped to the group's rank range."""
    return F.min(when(col("last_rank") >= least(rank, "ranked"), col(value_col)))


def _reaches_quantile(rank: Column, probability: Fraction) -> Column:
    return rank * probability.denominator >= col("ranked") * probability.numerator


def quantile(value_col: str, probability: Fraction = MEDIAN) -> Column:
    """Return an aggregate for the nearest-rank quantile, without interpolation.

    For a group of ``n`` values, this is the value at rank ``ceil(probability * n)``.
    """
    return F.min(when(_reaches_quantile(col("last_rank"), probability), col(value_col)))


def compute_bucketed_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_width: float
) -> DataFrame:
    """Compute the exact lower median of a high-cardinality column for each group.

    The histogram of such a column can be as large as the group, so it is ranked in two steps: first
    buckets of values, then only the values in the bucket that contains the median.
    """
    histogram = materialize(
        build_histogram(df.filter(isnotnull(value_col)), keys, value_col)
    )
    histogram = histogram.withColumn("bucket", floor(col(value_col) / bucket_width))
    bucket_counts = histogram.groupBy(*keys, "bucket").agg(
        F.sum("frequency").alias("frequency")
    )

    rank_offset = col("last_rank") - col("frequency")
    median_buckets = (
        with_ranks(bucket_counts, keys, "bucket")
        .filter(
            _reaches_quantile(col("last_rank"), MEDIAN)
            & ~_reaches_quantile(rank_offset, MEDIAN)
        )
        .select(
            *keys,
            "bucket",
            (ceil(col("ranked") / 2) - rank_offset).alias("rank_in_bucket")
        )
    )
    return (
        with_ranks(histogram.join(median_buckets, [*keys, "bucket"]), keys, value_col)
        .groupBy(*keys)
        .agg(value_at_rank(value_col, col("rank_in_bucket")).alias(value_col))
    )
