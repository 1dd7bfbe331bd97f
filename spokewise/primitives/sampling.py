"""Exact-size stratified sampling.

Each row gets a sort key between 0 and 1 from a hash of its values, and the lowest keys in each
stratum are selected. As in Meng, "Scalable Simple Random Sampling and Stratified Sampling"
(ICML 2013), keys far below the sampling rate are accepted and those far above are rejected, so a
sample of ``k`` rows only requires sorting ``O(sqrt(k))`` keys. Sampling runs on 128-bit row
fingerprints, and only the selected rows are fetched in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from spokewise.functions.columns import ColumnOrName
from spokewise.primitives.joins import lookup_join
from spokewise.sources.workspace import (
    materialize,
    materialize_and_measure,
    stores_result,
)

_COPIES_PER_CHUNK = 100_000
_FINGERPRINT_COLUMNS = ("first_hash", "second_hash")


@stores_result
def stratified_sample(
    rows: DataFrame,
    strata: Sequence[ColumnOrName],
    one_in: int,
    *,
    seed: int = 0,
    margin: float = 6.0,
) -> DataFrame:
    """Uniformly sample exactly ``ceil(n / one_in)`` of the ``n`` rows in each stratum.

    The sample depends on the row values and the seed, not on row order. ``margin`` is the
    half-width of the sorted key range in standard deviations. It only affects performance: the
    range is widened if it turns out to be too narrow.
    """
    # Hashing skips nulls, so add null flags to distinguish (null, "a") from ("a", null).
    hash_inputs = [lit(seed), *rows.columns, *map(isnull, rows.columns)]
    hashed = rows.withColumns(
        {name: xxhash64(lit(name), *hash_inputs) for name in _FINGERPRINT_COLUMNS}
    )
    stratum = struct(*strata).alias("stratum")
    stratum_sizes = materialize(
        rows.groupBy(stratum)
        .agg(count("*").alias("size"))
        .withColumn("quota", ceil(col("size") / one_in))
    )
    # Duplicate rows get evenly spaced sort keys: (offset + 0, 1, 2, ...) / copies.
    offset = shiftrightunsigned(_FINGERPRINT_COLUMNS[0], 24) / float(2**40)
    records = hashed.groupBy(stratum, *_FINGERPRINT_COLUMNS).agg(
        count("*").alias("copies")
    )
    records = lookup_join(
        records.withColumn("offset", offset), stratum_sizes, ["stratum"]
    )

    while True:
        candidates = materialize(_candidates(records, margin))
        remaining_quotas, metrics = materialize_and_measure(
            _compute_remaining_quotas(stratum_sizes, candidates),
            missed=count_if(~col("places").between(0, col("waiting"))),
        )
        if not metrics["missed"]:
            break
        margin *= 2

    sort_key = (col("offset") + col("copy")) / col("copies")
    stratum_window = Window.partitionBy("stratum").orderBy(
        sort_key, *_FINGERPRINT_COLUMNS
    )
    selected_by_rank = (
        candidates.filter(col("possible") > col("certain"))
        .withColumn("copy", explode(sequence("certain", col("possible") - 1)))
        .withColumn("position", row_number().over(stratum_window))
        .join(remaining_quotas, "stratum")
        .filter(col("position") <= col("places"))
    )
    sample_counts = (
        candidates.filter(col("certain") > 0)
        .select(*_FINGERPRINT_COLUMNS, "certain")
        .union(selected_by_rank.select(*_FINGERPRINT_COLUMNS, lit(1)))
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(F.sum("certain").alias("wins"))
    )
    sampled = lookup_join(hashed, sample_counts, _FINGERPRINT_COLUMNS).distinct()
    return _replicate_rows(sampled.drop(*_FINGERPRINT_COLUMNS), "wins")


def _candidates(records: DataFrame, margin: float) -> DataFrame:
    """Return candidates with their accepted (``certain``) and maximum (``possible``) copy counts."""

    def count_keys_below(rank: Column) -> Column:
        key_count = ceil(rank / col("size") * col("copies") - col("offset"))
        return least(greatest(key_count, lit(0)), "copies")

    half_width = margin * (sqrt("quota") + margin)
    return records.select(
        "*",
        count_keys_below(col("quota") - half_width).alias("certain"),
        count_keys_below(col("quota") + half_width).alias("possible"),
    ).filter(col("possible") > 0)


def _compute_remaining_quotas(
    stratum_sizes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each stratum's unfilled quota (``places``) and undecided row count (``waiting``)."""
    totals = candidates.groupBy("stratum").agg(
        F.sum("certain").alias("certain"), F.sum("possible").alias("possible")
    )
    return stratum_sizes.join(totals, "stratum", "left").select(
        "stratum",
        (col("quota") - zeroifnull("certain")).alias("places"),
        zeroifnull(col("possible") - col("certain")).alias("waiting"),
    )


def _replicate_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts across tasks to avoid skew."""
    chunk_starts = sequence(lit(1), count_col, lit(_COPIES_PER_CHUNK))
    chunk_end = least(col("chunk") + (_COPIES_PER_CHUNK - 1), count_col)
    return (
        rows.withColumn("chunk", explode(chunk_starts))
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, "chunk", *rows.columns
        )
        .withColumn("copy", explode(sequence("chunk", chunk_end)))
        .drop(count_col, "chunk", "copy")
    )
