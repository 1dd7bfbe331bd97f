"""Group near-duplicate documents using fast similarity sketching, LSH banding and exact checks.

Pairs within a bucket are never enumerated. Documents with identical shingle sets are deduplicated
first. Each bucket's most central document is its leader, and all buckets with the same leader form
a candidate group. One exact comparison per document, against its most central leader, connects
nearly all of a duplicate cluster, regardless of size. Only documents still disconnected from one of
their leaders are compared with the rest of that candidate group, in bounded-size tiles that each
emit a spanning forest.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spokewise.graph.components import with_components
from spokewise.graph.links import get_nodes
from spokewise.llm.corpus import corpus_operator, join_by_id, select_texts, word_content
from spokewise.llm.kernels import sketching
from spokewise.llm.kernels.forests import find_roots
from spokewise.llm.kernels.ragged import Ragged
from spokewise.llm.kernels.words import split_on_whitespace, lower_ascii
from spokewise.llm.tasks import Columns, map_chunks, map_groups
from spokewise.primitives.joins import lookup_join
from spokewise.sources.workspace import (
    materialize,
    materialize_and_measure,
    stores_result,
)

# Per-document overhead in a tile, added to its shingle count. Also bounds the documents per tile.
_DOCUMENT_WEIGHT = 256


@dataclass(frozen=True)
class Similarity:
    """Settings for linking documents whose shingle Jaccard similarity is at least ``percent``.

    With the default bands, the probability that a pair shares no bucket is 3e-6 at 80% similarity
    and 7e-9 at 85%. Lower thresholds need more bands or fewer rows per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows_per_band: int = 5

    def is_reached(self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray):
        """Check the Jaccard threshold, given the intersection size and the sum of the set sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def sets_of(self, chunk: pa.RecordBatch) -> Ragged:
        """Return the shingle set of each row's ``content``."""
        words = split_on_whitespace(lower_ascii(Ragged.of(chunk["content"])))
        return sketching.shingle_sets(words.hashes(), self.shingle_words)


@corpus_operator
def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    shingles_per_block: int = 200_000,
) -> DataFrame:
    """Group documents into connected components, linking pairs that meet the similarity threshold.

    Texts are split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit
    hash. A text shorter than the shingle size forms one shingle. Every link is verified on the full
    sets. ``shingles_per_block`` bounds task memory and does not affect the result.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its group), and ``kept`` (true for the document with that id). A null or blank text has no
    shingles and is never linked, and long texts are never truncated. Rows with a null ``doc_id``
    are dropped, and rows are deduplicated by ``doc_id``, keeping the greatest text. Other columns
    are ignored; empty input returns no rows.
    """
    contents = select_texts(documents).select("doc_id", word_content())
    sketches = materialize(_compute_sketches(contents, similarity))
    exact_duplicates = _find_identical_sets(sketches.filter("n_shingles > 0"))
    deduplicated = join_by_id(
        sketches.filter("n_shingles > 0"), exact_duplicates, "left_anti"
    )

    groups = _build_candidate_groups(deduplicated)
    candidates = join_by_id(contents, groups.select("doc_id"), "left_semi")
    shingle_sets = materialize(_compute_shingle_sets(candidates, similarity))
    labels = _label_trees(_verify_leader_links(groups, shingle_sets, similarity))

    unresolved, metrics = materialize_and_measure(
        _filter_unresolved_groups(
            _with_component_labels(groups, labels),
            shingle_sets,
            similarity,
            shingles_per_block,
        ),
        members=count("*"),
    )
    labeled = sketches.select("doc_id", "n_shingles", col("doc_id").alias("label"))
    labeled = _remap_column(_remap_column(labeled, exact_duplicates), labels)
    if metrics["members"]:
        tiles = join_by_id(shingle_sets, _assign_tiles(unresolved, shingles_per_block))
        links = _find_links_in_tiles(tiles, similarity)
        labeled = _remap_column(labeled, with_components(get_nodes(links), links))
    return labeled.selectExpr(
        "doc_id", "n_shingles", "label component_id", "doc_id = label kept"
    )


def _compute_sketches(contents: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each document's shingle count, shingle set ``digest`` and LSH ``buckets``."""

    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = similarity.sets_of(chunk)
        signatures = sketching.sketch(
            shingle_sets, similarity.bands * similarity.rows_per_band
        )
        band_keys = sketching.band_keys(signatures, similarity.bands)
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ]
        return (
            chunk["doc_id"],
            shingle_sets.lengths,
            digests,
            Ragged.of_rows(band_keys).signed(),
        )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return map_chunks(contents, sketch_chunk, schema)


@stores_result
def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate to ``twin``, the smallest ``doc_id`` with an identical shingle set."""
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("twin"), count("*").alias("n")
    )
    duplicates = lookup_join(
        sketches.select("doc_id", "digest"), groups.filter("n > 1"), ["digest"]
    )
    return duplicates.filter("doc_id != twin").select("doc_id", "twin")


def _compute_shingle_sets(contents: DataFrame, similarity: Similarity) -> DataFrame:
    def shingle_chunk(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = similarity.sets_of(chunk)
        return chunk["doc_id"], shingle_sets.lengths, shingle_sets.signed()

    return map_chunks(
        contents, shingle_chunk, "doc_id long, size long, shingles array<long>"
    )


@stores_result
def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with every ``leader`` of its shared buckets.

    ``is_foremost`` marks its top-ranked leader. Documents are ranked by centrality (``standing``),
    the total size of their buckets, which is highest for the original in a group of edited copies.
    """
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    members = materialize(
        lookup_join(entries, shared_buckets, ["bucket"]).withColumn(
            "standing", centrality
        )
    )
    most_central = F.max(struct("standing", col("doc_id").alias("leader"))).alias(
        "best"
    )
    leaders = members.groupBy("bucket").agg(most_central)
    ranked_leaders = sort_array(collect_set("best"), asc=False)["leader"].alias(
        "leaders"
    )
    return (
        lookup_join(members, leaders, ["bucket"])
        .groupBy("doc_id")
        .agg(ranked_leaders)
        .select("doc_id", posexplode("leaders").alias("rank", "leader"))
        .selectExpr("doc_id", "leader", "rank = 0 is_foremost")
    )


def _verify_leader_links(
    groups: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Link each document to its top-ranked leader if their exact similarity meets the threshold."""
    members = groups.filter("is_foremost and doc_id != leader").select(
        "doc_id", "leader"
    )
    leader_sets = join_by_id(
        shingle_sets, members.selectExpr("leader doc_id"), "left_semi"
    )
    pairs = join_by_id(shingle_sets, members).join(
        leader_sets.toDF("leader", "leader_size", "leader_shingles"), "leader"
    )
    overlap = size(array_intersect("shingles", "leader_shingles")).cast("long")
    pair_stats = materialize(
        pairs.select(
            col("doc_id").alias("src"),
            col("leader").alias("dst"),
            overlap.alias("shared"),
            (col("size") + col("leader_size")).alias("both_sizes"),
        )
    )
    verified = pair_stats.filter(
        similarity.is_reached(col("shared"), col("both_sizes"))
    )
    return verified.select("src", "dst")


@stores_result
def _label_trees(links: DataFrame) -> DataFrame:
    """Map each linked document to the smallest id in its tree, omitting self-mappings.

    A document links to at most one leader, which has higher centrality, so the links form a forest.
    Pointer jumping halves the distance to the root in every iteration.
    """
    while True:
        two_hop = links.join(links.toDF("dst", "onward"), "dst", "left")
        if not two_hop.filter(isnotnull("onward")).count():
            break
        links = materialize(
            two_hop.select("src", coalesce("onward", "dst").alias("dst"))
        )
    min_ids = links.groupBy("dst").agg(least(F.min("src"), "dst").alias("lowest"))
    # The root has no outgoing link, so it reuses the row of the smallest id, which needs no mapping.
    labeled = lookup_join(links, min_ids, ["dst"])
    return labeled.select(
        coalesce(nullif("src", "lowest"), "dst").alias("node"), "lowest"
    )


def _remap_column(
    df: DataFrame, mapping: DataFrame, column: str = "label"
) -> DataFrame:
    """Remap ``column`` using the first two columns of ``mapping``, keeping unmatched values."""
    mapped = df.join(
        mapping.select(mapping.columns[:2]).toDF(column, "onward"), column, "left"
    )
    return mapped.withColumn(column, coalesce("onward", column)).drop("onward")


def _with_component_labels(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the component ``label``, and flag members disconnected from the leader as ``stray``."""
    members = groups.withColumns(
        {"label": col("doc_id"), "leader_label": col("leader")}
    )
    members = _remap_column(_remap_column(members, labels), labels, "leader_label")
    return members.selectExpr(*groups.columns, "label", "label != leader_label stray")


def _filter_unresolved_groups(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    shingles_per_block: int,
) -> DataFrame:
    """Keep groups with a disconnected member left to compare, adding each member's tile ``weight``.

    Groups that need several tiles are first pruned of documents that provably have no match in the
    group, because too many of their shingles occur in no other member of such a group. This
    eliminates large groups that only share boilerplate.
    """
    members = materialize(
        members.join(shingle_sets.select("doc_id", "size"), "doc_id").withColumn(
            "weight", col("size") + _DOCUMENT_WEIGHT
        )
    )
    already_compared = (count("*") == 2) & bool_or(col("stray") & col("is_foremost"))
    group_stats = members.groupBy("leader").agg(
        (bool_or("stray") & ~already_compared).alias("is_open"),
        (F.sum("weight") > shingles_per_block).alias("is_crowded"),
        F.min("size").alias("smallest"),
    )
    members = lookup_join(members, group_stats.filter("is_open"), ["leader"])
    unique_shingle_counts = (
        join_by_id(
            shingle_sets, members.filter("is_crowded").select("doc_id"), "left_semi"
        )
        .select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    max_overlap = col("size") - when(
        col("is_crowded"), zeroifnull("private")
    ).otherwise(0)
    can_match = similarity.is_reached(
        max_overlap, col("size") + greatest("smallest", max_overlap)
    )
    candidates = members.join(unique_shingle_counts, "doc_id", "left").filter(can_match)
    return candidates.select("leader", "doc_id", "label", "stray", "weight")


def _assign_tiles(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Hash members into blocks, numbering the blocks of unlinked (``stray``) members first.

    A ``tile`` pairs a block of unlinked members with itself or a later block.
    """

    def count_blocks(condition: Column) -> Column:
        weight = F.sum(
            when(condition, least("weight", lit(shingles_per_block))).otherwise(0)
        )
        return ceil(weight / shingles_per_block)

    block_counts = members.groupBy("leader").agg(
        count_blocks(col("stray")).alias("stray_blocks"),
        count_blocks(~col("stray")).alias("other_blocks"),
    )
    doc_hash = xxhash64("doc_id")
    n_unlinked = col("stray_blocks")
    n_linked = col("other_blocks")
    block = when(col("stray"), pmod(doc_hash, n_unlinked)).otherwise(
        n_unlinked + pmod(doc_hash, n_linked)
    )
    n_tiles = when(col("stray"), n_unlinked + n_linked).otherwise(n_unlinked)
    tile_id = xxhash64(
        "leader", least("block", "partner"), greatest("block", "partner")
    )
    return (
        lookup_join(members, block_counts.filter(n_unlinked > 0), ["leader"])
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
        .select(
            tile_id.alias("tile"),
            expr("block <= partner").alias("asks"),
            "doc_id",
            "label",
        )
    )


def _find_links_in_tiles(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Run exact comparisons within each tile and link the labels of connected documents."""

    def compare_tiles(
        batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[Columns]:
        shingle_sets = Ragged.of(batch["shingles"])
        labels = batch["label"].to_numpy()
        is_query = batch["asks"].to_numpy(zero_copy_only=False)
        root_labels = labels.copy()
        for start, end in pairwise(tile_offsets.tolist()):
            n_queries = np.count_nonzero(is_query[start:end])
            rows = start + np.argsort(~is_query[start:end])
            tile = shingle_sets.take(rows)
            size_sums = tile.lengths[:n_queries, None] + tile.lengths
            linked = similarity.is_reached(
                sketching.intersection_sizes(tile, n_queries), size_sums
            )
            root_labels[rows] = labels[rows[find_roots(len(rows), *np.nonzero(linked))]]
        yield labels[labels != root_labels], root_labels[labels != root_labels]

    return materialize(map_groups(tiles, "tile", compare_tiles, "src long, dst long"))
