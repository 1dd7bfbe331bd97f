"""Exact deduplication of long word sequences using a compacted de Bruijn graph.

Each word window is an edge, and each document is a walk through the graph. Among edges traversed
more than once, a join identifies the nodes where no walk branches, merges or ends. Compacting
these nodes leaves paths that are always traversed in full. Each traversal is then mapped back to
its document and verified against the text to confirm that it is a duplicate.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from spokewise.llm import anchors
from spokewise.llm.corpus import corpus_operator, join_by_id, select_texts, word_content
from spokewise.llm.kernels.hashing import hash_spans, windows_of
from spokewise.llm.kernels.ragged import Ragged, lengths_to_offsets, concat_ranges
from spokewise.llm.kernels.words import split_on_whitespace, join_with_spaces
from spokewise.llm.tasks import Columns, map_chunks
from spokewise.primitives.joins import lookup_join
from spokewise.sources.workspace import (
    materialize,
    materialize_and_measure,
    stores_result,
)


@corpus_operator
def repeated_windows(documents: DataFrame, window: int = 35) -> DataFrame:
    """Find the windows of ``window`` words that occur more than once in the corpus.

    Returns ``doc_id`` and the ``starts`` and exclusive ``ends`` of the runs of repeated windows,
    omitting documents with none. Words are split on ASCII whitespace and matched exactly. Every
    occurrence counts, including overlapping ones in the same document.

    Null text is treated as empty, and long text is never truncated. Rows with a null ``doc_id``
    are dropped, and duplicate ids keep the maximum text. Other columns are ignored; empty input
    returns no rows.
    """
    contents = select_texts(documents).select("doc_id", word_content())
    spans = materialize(
        _with_digests(contents, _find_repeated_path_spans(contents, window), window)
    )
    colliding_paths, metrics = materialize_and_measure(
        _find_unconfirmed_spans(spans).select("path").distinct(), paths=count("*")
    )
    if metrics["paths"]:
        # Hash collision: different windows share an edge. Verify each window on the affected paths.
        start = explode(sequence("start", col("end") - 1)).alias("start")
        windows = spans.join(colliding_paths, "path", "left_semi").select(
            "doc_id", "path", start
        )
        windows = windows.withColumn("end", col("start") + 1)
        windows = materialize(_with_digests(contents, windows, window))
        confirmed = windows.join(
            _find_unconfirmed_spans(windows), "digest", "left_anti"
        )
        spans = spans.join(colliding_paths, "path", "left_anti").unionByName(confirmed)
    return anchors.merge_adjacent_runs(spans, ["doc_id"])


def remove_repeated_words(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove the words covered by :func:`repeated_windows` from every document.

    Returns one row per document: ``doc_id``, ``n_words``, the ``starts`` and exclusive ``ends``
    of the removed word spans, and the remaining words, joined by single spaces, as ``kept``.
    """

    def remove_spans(chunk: pa.RecordBatch) -> Columns:
        words = split_on_whitespace(Ragged.of(chunk["content"]))
        n_words = np.diff(words.offsets)
        spaced = join_with_spaces(words)
        runs = Ragged.of(chunk["starts"]), Ragged.of(chunk["ends"]).values
        spans = anchors.covered_spans(*runs, window)
        doc_idx, starts, ends = anchors.find_gaps(*spans, 0, n_words)
        doc_offsets = words.offsets[doc_idx]
        parts = spaced.cut(
            spaced.offsets[doc_offsets + starts], spaced.offsets[doc_offsets + ends]
        )
        bounds = parts.joined(doc_idx, len(chunk)).offsets
        remaining_text = parts.cut(bounds[:-1], np.maximum(bounds[1:] - 1, bounds[:-1]))
        return chunk["doc_id"], n_words, *spans, remaining_text

    contents = select_texts(documents).select("doc_id", word_content())
    contents_with_runs = join_by_id(
        contents, repeated_windows(documents, window), "left"
    )
    schema = (
        "doc_id long, n_words long, starts array<int>, ends array<int>, kept string"
    )
    return map_chunks(anchors.fill_null_runs(contents_with_runs), remove_spans, schema)


@stores_result
def _find_repeated_path_spans(contents: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` per traversal of a compacted repeated ``path``."""
    walks = materialize(_find_candidate_walks(contents, window))
    steps = walks.select("*", posexplode("edges").alias("step", "edge")).select(
        "doc_id",
        (col("start") + col("step")).alias("start"),
        "edge",
        get("edges", col("step") + 1).alias("next"),
    )
    endpoints = lookup_join(
        steps.drop("next"), _find_path_endpoints(_find_repeated_edges(steps)), ["edge"]
    )
    by_start_desc = Window.partitionBy("doc_id").orderBy(desc("start"))
    return (
        endpoints.withColumn(
            "end", F.min(when(~col("opens"), col("start") + 1)).over(by_start_desc)
        )
        .filter("opens")
        .select("doc_id", col("edge").alias("path"), "start", "end")
    )


def _find_candidate_walks(contents: DataFrame, window: int) -> DataFrame:
    """Return the ``edges`` of each run of windows not ruled out by a unique anchor."""
    passages = anchors.to_passages(contents)
    anchor_len = max(window // 4, 1)
    unique_runs = anchors.find_unique_anchor_runs(
        passages, lambda text: split_on_whitespace(text).hashes(), window, anchor_len
    )

    def build_edges(chunk: pa.RecordBatch) -> Columns:
        words = split_on_whitespace(Ragged.of(chunk["content"]))
        runs = Ragged.of(chunk["starts"]), Ragged.of(chunk["ends"])
        doc_idx, starts, ends = anchors.find_gaps(
            *runs, 0, np.diff(words.offsets) - window + 1
        )
        lengths = ends - starts + window - 1
        idx = concat_ranges(words.offsets[doc_idx] + starts, lengths)
        hashes = hash_spans(
            words.data, words.starts[idx], words.ends[idx] - words.starts[idx]
        )
        edges = windows_of(Ragged(hashes, lengths_to_offsets(lengths)), window)
        return chunk["doc_id"].to_numpy()[doc_idx], starts, edges.signed()

    candidates = anchors.with_runs(
        contents, materialize(unique_runs.drop("offset")), ["doc_id"]
    )
    return map_chunks(
        candidates, build_edges, "doc_id long, start int, edges array<long>"
    )


def _find_repeated_edges(steps: DataFrame) -> DataFrame:
    """Find edges traversed more than once; ``next`` is set if all traversals share a successor."""
    has_same_successor = (count("next") == count("*")) & (
        F.min("next") == F.max("next")
    )
    edges = steps.groupBy("edge").agg(
        count("*").alias("walks"),
        F.min("doc_id").alias("first_doc"),
        when(has_same_successor, F.min("next")).alias("next"),
    )
    return materialize(edges.filter("walks > 1"))


def _find_path_endpoints(edges: DataFrame) -> DataFrame:
    """Return the first and last ``edge`` of each nonbranching path; ``opens`` flags the first.

    Two edges are on the same path if the first is always followed by the second, and the second
    has no other traversals. They then also share ``first_doc``, which is included in the join key
    to reduce skew from hot edges.
    """
    incoming = edges.select(
        col("edge").alias("previous"), col("next").alias("edge"), "walks", "first_doc"
    )
    nodes = edges.withColumn("next", lit(True)).join(
        incoming.filter("edge is not null"), ["edge", "walks", "first_doc"], "full"
    )
    branch_nodes = nodes.filter("previous is null or next is null").select(
        "previous", "edge"
    )
    return branch_nodes.union(
        incoming.filter("edge is null").select("previous", "edge")
    ).select(
        coalesce("previous", "edge").alias("edge"), isnull("previous").alias("opens")
    )


def _with_digests(contents: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """Add a ``digest`` of the words that each run of windows covers in its document."""

    def compute_digests(chunk: pa.RecordBatch) -> Columns:
        words = split_on_whitespace(Ragged.of(chunk["content"]))
        spaced = join_with_spaces(words)
        paths, starts, ends = (
            Ragged.of(chunk[name]) for name in ("path", "start", "end")
        )
        doc_offsets = words.offsets[paths.owners]
        data = memoryview(spaced.values)
        byte_starts = spaced.offsets[doc_offsets + starts.values].tolist()
        byte_ends = spaced.offsets[doc_offsets + ends.values + window - 1].tolist()
        digests = [
            hashlib.blake2b(data[start:end], digest_size=16).digest()
            for start, end in zip(byte_starts, byte_ends)
        ]
        doc_ids = chunk["doc_id"].to_numpy()[paths.owners]
        return doc_ids, paths.values, starts.values, ends.values, digests

    doc_spans = (
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("path", "start", "end")).alias("spans"))
        .select("doc_id", "spans.path", "spans.start", "spans.end")
    )
    schema = "doc_id long, path long, start int, end int, digest binary"
    return map_chunks(
        contents.join(doc_spans.hint("shuffle_hash"), "doc_id"), compute_digests, schema
    )


def _find_unconfirmed_spans(spans: DataFrame) -> DataFrame:
    """Return the ``digest`` and ``path`` of spans whose digest occurs only once."""
    counts = spans.groupBy("digest").agg(
        count("*").alias("spans"), F.min("path").alias("path")
    )
    return counts.filter("spans = 1").drop("spans")
