"""Joins between a large, possibly skewed DataFrame and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from spokewise.sources.workspace import materialize, materialize_and_measure

BROADCAST_LIMIT_SETTING = "spark.spokewise.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# A key is hot if it has more than 1 / MAX_HOT_KEYS of all rows, which bounds the hot key count.
MAX_HOT_KEYS = 1000
NUM_SALT_BUCKETS = 512

# Bloom filter size in 64-bit words. The false positive rate is about 6% with ten million keys.
BLOOM_FILTER_WORDS = 1 << 20

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    skewed: bool = True,
) -> DataFrame:
    """Equi-join ``df`` to ``lookup``, choosing the join strategy from the lookup's size.

    The lookup is eagerly materialized to estimate its size. If it fits the broadcast limit, it is
    broadcast and ``df`` is not shuffled; otherwise both sides are shuffled and hot keys are salted.
    Pass ``skewed=False`` to skip hot key detection when the join keys in ``df`` are unique.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"Unsupported join type {how!r}; choose from {_JOIN_TYPES}")
    limit_bytes = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    lookup, metrics = materialize_and_measure(
        lookup, size=F.sum(_estimate_row_bytes(lookup.schema))
    )
    if (metrics["size"] or 0) <= int(limit_bytes):
        return df.join(broadcast(lookup), list(on), how)
    if skewed:
        return _salted_join(df, lookup, list(on), how)
    return df.join(lookup.hint("shuffle_hash"), list(on), how)


def split_by_bloom_filter(
    df: DataFrame, row_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches by its 64-bit ``row_hash``.

    The single-column ``hashes`` is broadcast as a Bloom filter of bounded size, so ``df`` is not
    shuffled. The first result contains every match plus some false positives. Nulls never match.
    """
    word_index, mask = _bloom_word_and_mask(col("hash"))
    bloom_filter = materialize(
        hashes.toDF("hash")
        .groupBy(word_index.alias("filter_word"))
        .agg(bit_or(mask).alias("filter_bits"))
    )
    word_index, mask = _bloom_word_and_mask(row_hash)
    probed = df.join(broadcast(bloom_filter), word_index == col("filter_word"), "left")
    may_match = coalesce(col("filter_bits").bitwiseAND(mask) == mask, lit(False))
    candidates = probed.filter(may_match)
    non_matches = probed.filter(~may_match)
    return candidates.drop(*bloom_filter.columns), non_matches.drop(
        *bloom_filter.columns
    )


def _bloom_word_and_mask(hash_col: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index for a hash and the mask of its three bit positions."""
    low_bit, mask = lit(1).cast("long"), lit(0)
    for shift in (0, 6, 12):
        bit_index = shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", low_bit, bit_index))
    return pmod(shiftright(hash_col, 18), lit(BLOOM_FILTER_WORDS)), mask


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size: 8 bytes per column, plus overhead and variable-width data."""
    size = lit(8 * (len(schema) + 1))
    for field in schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            size += zeroifnull(octet_length(col(field.name).cast("string")))
    return size


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating their lookup rows for each salt."""
    key_counts = df.groupBy(*on).agg(count("*").alias("key_rows"))
    is_hot = col("key_rows") * MAX_HOT_KEYS > key_counts.agg(F.sum("key_rows")).scalar()
    hot_keys = materialize(
        key_counts.filter(is_hot).select(*on, lit(NUM_SALT_BUCKETS).alias("salts"))
    )
    num_salts = coalesce("salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(broadcast(hot_keys), on, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    # Hashing row values spreads a key's rows within a partition; the partition id also separates
    # identical rows across partitions. A retried task gets the same salts regardless of row order.
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salt_hash = xxhash64(spark_partition_id(), *hashable_cols)
    salted_df = add_salt(
        df, when(num_salts > 1, pmod(salt_hash, num_salts).cast("int")).otherwise(0)
    )
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup.hint("merge"), [*on, "salt"], how).drop(
        "salt"
    )
