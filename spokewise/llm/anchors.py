"""Prune windows that cannot be duplicates before any text is indexed.

A window whose anchor is unique in the corpus is itself unique. This applies to most windows, and
a run of them is represented by one narrow row. Duplicates are never pruned: hash collisions only
leave more candidate windows to check.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    collect_list,
    lit,
    sort_array,
    zip_with,
)

from spokewise.llm.kernels.minimizers import MAX_WINDOW, find_anchor_runs
from spokewise.llm.kernels.ragged import Ragged
from spokewise.llm.tasks import Columns, map_chunks


def to_passages(documents: DataFrame) -> DataFrame:
    """Convert documents to passages: spans that start at ``offset`` and occur ``copies`` times."""
    return documents.withColumns({"offset": lit(0), "copies": lit(1).cast("long")})


def find_unique_anchor_runs(
    passages: DataFrame,
    tokenize: Callable[[Ragged], Ragged],
    window_size: int,
    anchor_size: int,
) -> DataFrame:
    """Return ``starts`` and ``ends`` of each passage's runs of windows with a unique anchor.

    ``tokenize`` splits content into the bytes or words that make up a window. Positions are
    relative to the document start. Anchors are pre-aggregated before the shuffle, so a hot key
    produces only one row per task.
    """
    if not 1 <= anchor_size <= window_size <= MAX_WINDOW:
        raise ValueError(
            f"A window needs a length of 1 to {MAX_WINDOW}, not {window_size}"
        )

    def extract_runs(chunk: pa.RecordBatch) -> Columns:
        runs = find_anchor_runs(
            tokenize(Ragged.of(chunk["content"])), window_size, anchor_size
        )
        doc_ids, offsets, copies = (
            chunk[name].to_numpy()[runs.owners]
            for name in ("doc_id", "offset", "copies")
        )
        starts = offsets + runs.starts
        ends = offsets + runs.ends
        return runs.anchors, copies * runs.occurrences, doc_ids, offsets, starts, ends

    schema = "anchor long, seen long, doc_id long, offset int, start int, end int"
    location_aggs = [
        F.min(name).alias(name) for name in ("doc_id", "offset", "start", "end")
    ]
    anchors = (
        map_chunks(passages, extract_runs, schema)
        .groupBy("anchor")
        .agg(F.sum("seen").alias("seen"), *location_aggs)
    )
    return merge_adjacent_runs(anchors.filter("seen = 1"), ["doc_id", "offset"])


def merge_adjacent_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect disjoint runs into sorted ``starts`` and ``ends`` arrays, merging adjacent runs."""
    starts = collect_list("start")
    ends = collect_list("end")
    return (
        runs.repartition(*keys)
        .groupBy(*keys)
        .agg(
            sort_array(array_except(starts, ends)).alias("starts"),
            sort_array(array_except(ends, starts)).alias("ends"),
        )
    )


def with_runs(passages: DataFrame, runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``starts`` and ``ends`` to each passage, using empty arrays if it has no runs."""
    return fill_null_runs(passages.join(runs.hint("shuffle_hash"), list(keys), "left"))


def fill_null_runs(df: DataFrame) -> DataFrame:
    """Replace null ``starts`` and ``ends`` from an outer join with empty arrays."""
    empty_array = array().cast("array<int>")
    return df.withColumns(
        {name: coalesce(name, empty_array) for name in ("starts", "ends")}
    )


def total_length() -> Column:
    """Sum the lengths of the spans defined by ``starts`` and ``ends``."""
    lengths = zip_with("starts", "ends", lambda start, end: end - start)
    return aggregate(lengths, lit(0).cast("long"), lambda total, length: total + length)


def find_gaps(
    starts: Ragged,
    ends: Ragged,
    lower_bounds: np.ndarray | int,
    upper_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each gap left by sorted runs within the bounds."""
    gap_starts = np.insert(
        ends.values.astype(np.int64), ends.offsets[:-1], lower_bounds
    )
    gap_ends = np.insert(
        starts.values.astype(np.int64), starts.offsets[1:], upper_bounds
    )
    row_indices = np.repeat(np.arange(len(starts)), starts.lengths + 1)
    is_nonempty = gap_starts < gap_ends
    return row_indices[is_nonempty], gap_starts[is_nonempty], gap_ends[is_nonempty]


def covered_spans(
    starts: Ragged, ends: np.ndarray, window_size: int
) -> tuple[Ragged, Ragged]:
    """Return the starts and ends of the maximal spans covered by sorted runs of windows."""
    row_indices = starts.owners
    ends = ends + (window_size - 1)
    is_span_start = np.ones(len(row_indices), bool)
    is_span_start[1:] = (row_indices[1:] != row_indices[:-1]) | (
        starts.values[1:] > ends[:-1]
    )
    span_starts = Ragged.grouped(
        starts.values[is_span_start], row_indices[is_span_start], len(starts)
    )
    return span_starts, Ragged(ends[np.roll(is_span_start, -1)], span_starts.offsets)
