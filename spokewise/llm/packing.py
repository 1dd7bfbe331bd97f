"""Bin-pack tokenized documents into training sequences, splitting only oversized documents.

Pieces are hash-partitioned into regions of bounded size, each with a representative length
distribution. An island-model genetic algorithm optimizes each region in separate tasks. Between
epochs, a shuffle migrates each island's best packing to the next island. After the last epoch, the
best packing per region is selected.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from spokewise.errors import InputError
from spokewise.llm.corpus import corpus_operator, select_texts, word_content
from spokewise.llm.kernels.genetic import Island
from spokewise.llm.kernels.ragged import Ragged, concat_ranges
from spokewise.llm.kernels.tokenizing import TextEncoder, encoder_for
from spokewise.llm.tasks import (
    Batches,
    Columns,
    iter_chunks,
    map_tasks,
    broadcast_object,
)
from spokewise.sources.workspace import materialize, materialize_and_measure


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm search budget for each region of about ``region_pieces`` pieces."""

    region_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 6
    children_per_epoch: int = 80


@dataclass
class _SharedEncoder:
    """Lazily builds one encoder per Python worker from a tokenizer definition.

    A discarded tokenizer leaks its cache, so creating one per task would exhaust memory.
    """

    definition: str
    _encoder: TextEncoder | None = field(default=None, init=False)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        if self._encoder is None:
            self._encoder = encoder_for(self.definition)
        return self._encoder.encode(texts)


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    The tokenizer JSON file only needs to be readable on the driver. Returns ``doc_id``, the
    zero-based ``piece`` index, its ``start`` and ``length`` in tokens, and its ``ids`` as
    little-endian uint32 values. Null or empty text yields only ``eos_id``, and long text is never
    truncated. Rows with a null ``doc_id`` are dropped, and duplicate ids keep the maximum text.
    Other columns are ignored; empty input returns no rows.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = broadcast_object(documents.sparkSession, _SharedEncoder(definition))

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            tokens = encoder.value.encode(Ragged.of(chunk["content"]))
            ids = np.insert(tokens.values, tokens.offsets[1:], eos_id)
            counts = tokens.lengths // capacity + 1
            doc_idx = np.repeat(np.arange(len(tokens)), counts)
            piece_idx = concat_ranges(0, counts)
            piece_starts = tokens.offsets[doc_idx] + doc_idx + piece_idx * capacity
            pieces = Ragged(ids, np.append(piece_starts, len(ids)))
            doc_ids = chunk["doc_id"].to_numpy()[doc_idx]
            yield doc_ids, piece_idx, piece_idx * capacity, pieces.lengths, pieces

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_tasks(
        select_texts(documents).select("doc_id", word_content()),
        tokenize_partition,
        schema,
    )


@corpus_operator
def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``; pieces are contiguous from offset 0.

    Pieces are keyed by ``doc_id`` and ``piece``, and must have a ``length`` of 1 to ``capacity``.
    Other columns are preserved. The result is deterministic, even for pieces of equal length, and
    each region is packed at least as tightly as best-fit decreasing. Empty input returns no rows.
    """
    is_valid = (
        col("length").between(1, capacity) & isnotnull("doc_id") & isnotnull("piece")
    )
    pieces, metrics = materialize_and_measure(
        pieces.drop("sequence_id", "offset"),
        pieces=count("*"),
        fitting=count_if(is_valid),
    )
    if metrics["fitting"] < metrics["pieces"]:
        raise InputError(f"Every piece needs its ids and a length of 1 to {capacity}")

    n_regions = metrics["pieces"] // evolution.region_pieces + 1
    member = struct(col("length").cast("int").alias("length"), "doc_id", "piece")
    regions = materialize(
        pieces.groupBy(
            pmod(xxhash64("doc_id", "piece"), n_regions).alias("region")
        ).agg(sort_array(collect_list(member)).alias("members"))
    )
    binned = regions.join(
        _select_best_packings(regions, capacity, evolution), "region"
    ).select("region", inline(arrays_zip("members", "packing")).alias("member", "bin"))
    preceding_window = (
        Window.partitionBy("sequence_id")
        .orderBy("doc_id", "piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assignments = binned.select(
        "member.*",
        (col("bin").cast("long") * n_regions + col("region")).alias("sequence_id"),
    ).withColumn("offset", zeroifnull(F.sum("length").over(preceding_window)))
    return pieces.join(assignments.drop("length"), ["doc_id", "piece"])


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        aggregate(parts["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
    )


def _select_best_packings(
    regions: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Run the genetic algorithm and return the best ``packing`` per ``region`` across islands."""
    islands = regions.select(
        "region",
        explode(sequence(lit(0), lit(evolution.islands - 1))).alias("island"),
        col("members.length").alias("lengths"),
    )
    # These rows are small but CPU-heavy, so their partitions must not be coalesced by size.
    n_partitions = int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seeded_islands = islands.withColumn("settlers", array().cast("array<array<int>>"))
    for epoch in range(evolution.epochs):
        repartitioned = seeded_islands.repartition(n_partitions, "region", "island")
        packings = materialize(
            _evolve_islands(repartitioned, capacity, evolution, epoch)
        )
        populations = packings.groupBy("region", "island").agg(
            sort_array(collect_list("packing")).alias("settlers")
        )
        seeded_islands = islands.join(populations, ["region", "island"])
    best_packing = F.min(struct("bins", "emptiness", "packing"))["packing"]
    return packings.groupBy("region").agg(best_packing.alias("packing"))


def _evolve_islands(
    islands: DataFrame, capacity: int, evolution: EvolutionConfig, epoch: int
) -> DataFrame:
    """Run one epoch, returning each island's survivors and copying its best to the next island."""

    def evolve_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            island_keys = zip(batch["region"].to_pylist(), batch["island"].to_pylist())
            for row_idx, (region, island_id) in enumerate(island_keys):
                lengths = batch["lengths"][row_idx].values.to_numpy()
                island = Island(lengths, capacity, seed=(region, island_id, epoch))
                parents = list(Ragged.of(batch["settlers"][row_idx].values))
                ranked = island.evolve(
                    parents, evolution.population, evolution.children_per_epoch
                )
                packings = np.stack([*ranked, ranked[0]])
                targets = [island_id] * len(ranked) + [
                    (island_id + 1) % evolution.islands
                ]
                bins, emptiness = zip(*map(island.cost, packings))
                yield [region] * len(targets), targets, bins, emptiness, Ragged.of_rows(
                    packings
                )

    schema = "region long, island int, bins int, emptiness double, packing array<int>"
    return map_tasks(islands, evolve_partition, schema)
