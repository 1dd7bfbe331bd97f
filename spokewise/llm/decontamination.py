"""Detect benchmark contamination despite word substitutions, using only DataFrame functions.

A spaced seed hashes the words at a mask's ones and ignores those at its zeros. The masks are
chosen so that at least one avoids the allowed substitutions wherever they fall within a window.
Documents and benchmark items are equi-joined on these hashes, and the words around the hits
are then compared. See Kucherov, Noé and Roytberg, "Multiseed lossless filtration" (2005).

An item shorter than a window that allows k substitutions is split into k + 1 parts. At least one
part must then match exactly, so each is used as a contiguous seed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from spokewise.llm.corpus import corpus_operator, join_by_id, select_texts
from spokewise.primitives.joins import lookup_join
from spokewise.sources.workspace import materialize, materialize_and_measure

_WORD = r"[\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class SeedFamily:
    """Masks that detect every overlap of ``window`` words with at most ``substitutions`` changed."""

    masks: tuple[str, ...] = ("11111011", "11000110111", "11011000111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"No mask survives substitutions at {mismatches}")


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@corpus_operator
def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Find the passages that documents share with the ``text`` of benchmark items.

    Words are lowercased runs of letters and digits. An overlap has at least ``family.window``
    words, of which at most ``family.substitutions`` differ. A shorter item, even a single word,
    must match over its full length, with at most the same substitution rate.

    Returns the longest overlap for each item-document alignment, breaking ties by earliest start:
    ``doc_id``, ``item_id``, the word positions ``doc_start`` and ``item_start``, ``n_words`` and
    ``n_substituted``. Null texts are treated as empty, and texts are never truncated. Items with
    the same words are deduplicated, keeping the lowest id. Rows with a null ``doc_id`` are dropped,
    and rows that share one are deduplicated, keeping the greatest text. Other columns are
    ignored; an empty input yields no rows.
    """
    texts = select_texts(documents)
    item_length = size("expected")
    is_short = item_length.between(1, family.window - 1)
    items, metrics = materialize_and_measure(
        benchmark.groupBy(_words().alias("expected"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("expected"))
        .withColumn(
            "part",
            when(is_short, floor(item_length / (_max_substitutions(family) + 1))),
        ),
        parts=collect_set("part"),
    )
    part_lengths = sorted(metrics["parts"])
    masks = [*family.masks, *("1" * length for length in part_lengths)]
    mask_part_length = get(lit([0] * len(family.masks) + part_lengths), "mask")
    item_seeds = (
        _generate_seeds(items, ["item", "part"], col("expected"), masks)
        .filter(col("whole") & (mask_part_length == zeroifnull("part")))
        .filter(col("at") % coalesce("part", lit(1)) == 0)
        .select("item", col("at").alias("item_at"), "seed")
    )
    doc_seeds = _generate_seeds(texts, ["doc_id"], _words(), masks).select(
        "doc_id", "at", "seed"
    )
    hits = lookup_join(doc_seeds, item_seeds, ["seed"])
    alignments = (
        hits.groupBy("doc_id", "item", (col("at") - col("item_at")).alias("shift"))
        .agg(F.min("item_at").alias("first_hit"), F.max("item_at").alias("last_hit"))
        .groupBy("doc_id")
        .agg(
            collect_list(struct("item", "shift", "first_hit", "last_hit")).alias("hits")
        )
    )

    context_start = greatest(col("first_hit") - family.window, -col("shift"), lit(0))
    context_length = col("last_hit") + 2 * family.window - context_start
    contexts = materialize(
        join_by_id(texts, alignments)
        .select("doc_id", _words().alias("words"), "hits")
        .select("doc_id", "words", inline("hits"))
        .select(
            "doc_id",
            "item",
            "shift",
            context_start.alias("begin"),
            F.slice("words", context_start + col("shift") + 1, context_length).alias(
                "found"
            ),
        )
    )
    return _verify_alignments(lookup_join(contexts, items, ["item"]), family)


def _words() -> Column:
    return regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD), 0)


def _max_substitutions(family: SeedFamily) -> Column:
    """Return the number of substitutions allowed in an overlap with the ``expected`` words."""
    num_words = least(size("expected"), lit(family.window))
    return floor(num_words * family.substitutions / family.window).cast("int")


def _generate_seeds(
    df: DataFrame, keys: list[str], words: Column, masks: Sequence[str]
) -> DataFrame:
    """Emit a ``seed`` per ``mask`` and position ``at``; ``whole`` flags seeds fully in bounds."""
    hashed = df.select(
        *keys, transform(words, lambda word: xxhash64(word)).alias("hashes")
    )
    max_mask_length = max(map(len, masks))
    positions = hashed.select(
        "*", explode(sequence(lit(0), size("hashes"))).alias("at")
    )
    windows = positions.select(
        *keys,
        "at",
        (size("hashes") - col("at")).alias("left"),
        *(
            get("hashes", col("at") + i).alias(f"word_{i}")
            for i in range(max_mask_length)
        ),
    )
    seeds = [
        xxhash64(lit(mask_index), *(f"word_{i}" for i in _mask_positions(mask)))
        for mask_index, mask in enumerate(masks)
    ]
    mask_lengths = lit([len(mask) for mask in masks])
    return windows.select(
        *keys, "at", "left", posexplode(array(*seeds)).alias("mask", "seed")
    ).select(
        *keys,
        "at",
        "mask",
        "seed",
        (get(mask_lengths, "mask") <= col("left")).alias("whole"),
    )


def _verify_alignments(alignments: DataFrame, family: SeedFamily) -> DataFrame:
    """Return each alignment's longest span within the substitution limit, if it is long enough."""
    candidates = alignments.withColumns(
        {
            "length": least(size("found"), size("expected") - col("begin")),
            "allowed": _max_substitutions(family),
            "needed": least(size("expected"), lit(family.window)),
        }
    )
    # The positions just outside the compared range act as sentinel mismatches that end a span.
    mismatches = F.filter(
        sequence(lit(-1), "length"),
        lambda i: coalesce(
            get("found", i) != get("expected", col("begin") + i), lit(True)
        ),
    )

    def get_span_after(position: Column, index: Column) -> Column:
        end_index = least(index + col("allowed") + 1, size("breaks") - 1)
        return struct(
            (get("breaks", end_index) - position - 1).alias("n_words"),
            (-position - 1).alias("earliness"),
            (end_index - index - 1).alias("n_substituted"),
        )

    item_start = col("begin") - col("best.earliness")
    return (
        candidates.withColumn("breaks", mismatches)
        .withColumn(
            "best", explode(array(array_max(transform("breaks", get_span_after))))
        )
        .filter("best.n_words >= needed")
        .select(
            "doc_id",
            "item_id",
            (item_start + col("shift")).alias("doc_start"),
            item_start.alias("item_start"),
            "best.n_words",
            "best.n_substituted",
        )
    )
