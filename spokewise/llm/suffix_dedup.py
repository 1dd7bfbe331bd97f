"""Exact deduplication of long byte strings using merged Burrows-Wheeler transforms (BWTs).

Identical windows have identical anchors, so no global suffix array is needed. The passage around
each shared anchor is extracted and shuffled by anchor. Each task distributes its passages
round-robin into shards, computes a BWT per shard, and merges them. Repeats are the intervals of the
merged suffix order whose longest common prefix is at least the window length.

Exact duplicate passages are counted before the shuffle and added to a shard only once. Hot anchors
that still have too many passages for one merge are repartitioned using longer anchors.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    size,
    when,
)

from spokewise.llm import anchors
from spokewise.llm.corpus import (
    corpus_operator,
    join_by_id,
    deduplicate_by_key,
    select_texts,
)
from spokewise.llm.kernels.bwt import find_repeated_starts
from spokewise.llm.kernels.minimizers import find_anchor_runs
from spokewise.llm.kernels.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from spokewise.llm.kernels.words import is_continuation
from spokewise.llm.tasks import Columns, chunk_bounds, map_chunks, map_groups, map_tasks
from spokewise.primitives.joins import lookup_join
from spokewise.sources.workspace import materialize, materialize_and_measure

_NUM_SHARDS = 4
_MAX_UTF8_CHAR_BYTES = 4


@corpus_operator
def repeated_byte_spans(
    documents: DataFrame, min_bytes: int = 200, passages_per_merge: int = 2000
) -> DataFrame:
    """Find the spans covered by substrings of ``min_bytes`` bytes that occur more than once.

    Returns one row per document: ``doc_id``, ``n_bytes``, and the ``starts`` and exclusive ``ends``
    of the maximal spans. Every occurrence counts, including overlapping ones in the same document;
    matches never cross document boundaries. ``passages_per_merge`` bounds task memory and does not
    affect the result.

    Null text is treated as empty, and long text is never truncated. Rows with a null ``doc_id``
    are dropped, and duplicate ids keep the maximum text. Other columns are ignored; empty input
    returns no rows.
    """
    if min_bytes < 2:
        raise ValueError("A repeat needs at least two bytes")
    contents = select_texts(documents).select(
        "doc_id", col("text").cast("binary").alias("content")
    )
    anchor_lengths = sorted(
        {max(min_bytes * quarters // 4, 1) for quarters in (1, 3, 4)}
    )
    unique_runs = _find_unique_runs(
        anchors.to_passages(contents), min_bytes, anchor_lengths, passages_per_merge
    )

    sizes = contents.select("doc_id", length("content").alias("n_bytes"))
    doc_runs = anchors.with_runs(
        sizes, anchors.merge_adjacent_runs(unique_runs, ["doc_id"]), ["doc_id"]
    )

    def compute_spans(batch: pa.RecordBatch) -> Columns:
        n_bytes = batch["n_bytes"].to_numpy()
        runs = Ragged.of(batch["starts"]), Ragged.of(batch["ends"])
        doc_idx, starts, ends = anchors.find_gaps(*runs, 0, n_bytes - min_bytes + 1)
        spans = anchors.covered_spans(
            Ragged.grouped(starts, doc_idx, len(batch)), ends, min_bytes
        )
        return batch["doc_id"], n_bytes, *spans

    schema = "doc_id long, n_bytes long, starts array<int>, ends array<int>"
    return map_tasks(doc_runs, lambda batches: map(compute_spans, batches), schema)


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 200,
    *,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove the spans found by :func:`repeated_byte_spans` from every document.

    Returns that function's columns, the remaining bytes as ``kept``, and the passthrough columns
    of ``documents`` listed in ``carry``. A span may start or end inside a multibyte character;
    ``whole_characters`` removes the rest of that character too, so ``kept`` is valid UTF-8.
    """
    spans = repeated_byte_spans(documents, min_bytes)
    deduplicated = deduplicate_by_key(
        documents, "doc_id", *dict.fromkeys(["text", *carry])
    )
    joined = join_by_id(
        deduplicated, spans.drop("n_bytes").filter("size(starts) > 0"), "left"
    )
    content = coalesce("text", lit("")).cast("binary")
    docs_with_spans = anchors.fill_null_runs(joined).select(
        col("doc_id").cast("long"),
        length(content).cast("long").alias("n_bytes"),
        "starts",
        "ends",
        content.alias("kept"),
        *carry,
    )

    @arrow_udf("binary")
    def remove_spans(contents: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        texts = Ragged.of(contents)
        doc_idx, gap_starts, gap_ends = anchors.find_gaps(
            Ragged.of(starts), Ragged.of(ends), 0, texts.lengths
        )
        gap_starts = texts.offsets[doc_idx] + gap_starts
        gap_ends = texts.offsets[doc_idx] + gap_ends
        if whole_characters:
            is_mid_char = np.append(is_continuation(texts.values), False)
            for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
                gap_starts = gap_starts + is_mid_char[gap_starts]
                gap_ends = gap_ends - is_mid_char[gap_ends]
        parts = texts.cut(gap_starts, np.maximum(gap_starts, gap_ends))
        return parts.joined(doc_idx, len(texts)).to_arrow(pa.binary())

    has_spans = size("starts") > 0
    original = col("kept")
    remaining = remove_spans(
        when(has_spans, original).otherwise(lit(b"")), "starts", "ends"
    )
    return docs_with_spans.withColumn(
        "kept", when(has_spans, remaining).otherwise(original)
    )


def _find_unique_runs(
    passages: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    passages_per_merge: int,
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for each run of windows that occur only once."""
    anchor_len, *longer_lengths = anchor_lengths
    unique_anchor_runs = materialize(
        anchors.find_unique_anchor_runs(
            passages, lambda content: content, window, anchor_len
        )
    )
    runs = unique_anchor_runs.select(
        "doc_id", inline(arrays_zip("starts", "ends")).alias("start", "end")
    )
    candidates = anchors.with_runs(passages, unique_anchor_runs, ["doc_id", "offset"])
    deduplicated = materialize(_deduplicate_passages(candidates, window, anchor_len))

    hot_anchors, metrics = materialize_and_measure(
        deduplicated.groupBy("anchor")
        .count()
        .filter(col("count") > passages_per_merge)
        .drop("count"),
        anchors=count("*"),
    )
    if metrics["anchors"] and longer_lengths:
        hot_passages = lookup_join(
            deduplicated, hot_anchors, ["anchor"], "left_semi"
        ).drop("anchor")
        runs = runs.union(
            _find_unique_runs(hot_passages, window, longer_lengths, passages_per_merge)
        )
        deduplicated = lookup_join(deduplicated, hot_anchors, ["anchor"], "left_anti")
    return runs.union(_find_unique_runs_by_merge(deduplicated, window))


def _deduplicate_passages(
    candidates: DataFrame, window: int, anchor_len: int
) -> DataFrame:
    """Deduplicate the text of each run of windows with a shared anchor, counting its copies."""

    def extract_passages(chunk: pa.RecordBatch) -> Columns:
        texts = Ragged.of(chunk["content"])
        offsets = chunk["offset"].to_numpy()
        unique_runs = Ragged.of(chunk["starts"]), Ragged.of(chunk["ends"])
        rows, starts, ends = anchors.find_gaps(
            *unique_runs, offsets, offsets + texts.lengths - window + 1
        )
        shift = (texts.offsets[:-1] - offsets)[rows]
        segments = texts.cut(shift + starts, shift + ends + window - 1)

        runs = find_anchor_runs(segments, window, anchor_len)
        base_offsets = segments.offsets[runs.owners]
        rows = rows[runs.owners]
        return (
            runs.anchors,
            segments.cut(
                base_offsets + runs.starts, base_offsets + runs.ends + window - 1
            ),
            chunk["copies"].to_numpy()[rows],
            chunk["doc_id"].to_numpy()[rows],
            starts[runs.owners] + runs.starts,
        )

    schema = "anchor long, content binary, copies long, doc_id long, offset int"
    # Positions are only reported for single-copy passages. Duplicates get a sentinel offset of -1
    # so that they cannot collide with a real position.
    copies = F.sum("copies")
    return (
        map_chunks(candidates, extract_passages, schema)
        .groupBy("anchor", "content")
        .agg(
            copies.alias("copies"),
            F.min("doc_id").alias("doc_id"),
            when(copies == 1, F.min("offset")).otherwise(-1).alias("offset"),
        )
    )


def _find_unique_runs_by_merge(passages: DataFrame, window: int) -> DataFrame:
    """Find runs of windows in single-copy passages that the BWT merge does not flag as repeated."""

    def merge_groups(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[Columns]:
        texts = Ragged.of(batch["content"])
        doc_ids = batch["doc_id"].to_numpy()
        offsets = batch["offset"].to_numpy()
        is_singleton = batch["copies"].to_numpy() == 1
        # Skip groups where every passage is duplicated, since they cannot contain a unique window.
        needs_merge = np.logical_or.reduceat(is_singleton, group_offsets[:-1])
        group_starts = group_offsets[:-1][needs_merge]
        group_sizes = np.diff(group_offsets)[needs_merge]
        for start, end in chunk_bounds(
            lengths_to_offsets(np.diff(texts.offsets[group_offsets])[needs_merge])
        ):
            chunk_rows = concat_ranges(group_starts[start:end], group_sizes[start:end])
            shards = [
                chunk_rows[i::_NUM_SHARDS]
                for i in range(min(_NUM_SHARDS, len(chunk_rows)))
            ]
            is_repeated = find_repeated_starts(
                [texts.take(rows) for rows in shards], window
            )

            rows = np.concatenate(shards)
            is_unique = Ragged(
                np.zeros(len(is_repeated), bool),
                lengths_to_offsets(texts.lengths[rows]),
            )
            window_starts = concat_ranges(
                is_unique.offsets[:-1],
                (is_unique.lengths - window + 1) * is_singleton[rows],
            )
            is_unique.values[window_starts] = ~is_repeated[window_starts]
            starts, ends = find_true_runs(is_unique.values)
            passage_idx = is_unique.owners_at(starts)
            shift = offsets[rows[passage_idx]] - is_unique.offsets[passage_idx]
            yield doc_ids[rows[passage_idx]], shift + starts, shift + ends

    return map_groups(
        passages, "anchor", merge_groups, "doc_id long, start int, end int"
    )
