"""Score documents with a maximum-entropy language model trained on the corpus itself.

The model is described in :mod:`spokewise.llm.kernels.maxent`. Its vocabulary is a Spark table of
every training word with its count. The frequent words are broadcast, and tasks predict either one
of them or a catch-all "other" class. The remaining tokens are joined to the vocabulary with their
contexts, and a second class tree distinguishes them, so every word is predicted from its context.
Each task runs gradient descent on its own examples, and Spark averages the updates after every
round.

The driver holds neither the weights nor the rare words. The averaged updates are stored as tables
in the shared directory, and tasks sum them to reconstruct the weights. The second tree is built
from a histogram of word counts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    floor,
    get,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from spokewise.llm.corpus import corpus_operator, select_texts, word_content
from spokewise.llm.kernels import maxent
from spokewise.llm.kernels.counting import count_keys
from spokewise.llm.kernels.hashing import HashIndex
from spokewise.llm.kernels.maxent import (
    Architecture,
    ClassTree,
    Softmax,
    tokenize_texts,
)
from spokewise.llm.kernels.ragged import Ragged, changes, lengths_to_offsets
from spokewise.llm.tasks import (
    Batches,
    Columns,
    iter_chunks,
    map_chunks,
    map_tasks,
    broadcast_object,
    iter_stored_rows,
)
from spokewise.sources.workspace import materialize, materialize_and_measure

SMOOTHING = 0.1

_ROWS_PER_BLOCK = 1 << 13
_REDUCE_FAN_IN = 256
_UPDATE_SCHEMA = "block long, rows binary, values binary"
# monotonically_increasing_id stores the row number in this many low bits, the partition id above.
_ROW_ID_BITS = 33

# Converts a task's rows into per-template features and target word ids.
_Reader = Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]]


@dataclass
class _Model:
    """A classifier over words, indexed by rank, with a final catch-all class for other words.

    Its weights are the sum of the updates in ``files``. Without updates it predicts from counts.
    """

    tree: ClassTree
    architecture: Architecture
    train_tokens: int
    files: tuple[str, ...] = ()
    _weights: np.ndarray | None = field(default=None, init=False)

    def changes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield weight row indices and their average deltas for each round and block."""
        for update in iter_stored_rows(self.files):
            rows, sums = _deserialize_block(update["rows"], update["values"])
            yield update["block"] + rows, sums[:, :-1] / sums[:, -1:]

    def read_weights(self) -> np.ndarray:
        """Build a task-local copy of the weights from the stored updates."""
        weights = self.architecture.zero_weights(self.train_tokens)
        for rows, delta in self.changes():
            _add_rows(weights, rows, delta)
        return weights

    def log10_likelihoods(
        self, features: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each word given its context."""
        if self._weights is None:
            self._weights = self.read_weights()
        total = np.zeros(len(word_ids))
        # Scores are independent of batch size, so use large batches to minimize call overhead.
        steps = self.tree.steps(
            features, word_ids, len(self._weights), maxent.TOKENS_AT_ONCE
        )
        for indices, batch in steps:
            np.add.at(
                total,
                indices,
                maxent.log10_likelihoods(self._weights, *batch).astype(float),
            )
        return total


@corpus_operator
def score_documents(
    documents: DataFrame,
    held_out: Column,
    architecture: Architecture = Architecture(),
    rounds: int = 2,
    frequent_words: int = 500_000,
) -> DataFrame:
    """Train on the documents not matching ``held_out``, a predicate on ``doc_id``, and score all.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Tokens
    are compared by hash. Every training token is used once, in one of ``rounds`` rounds. At most
    ``frequent_words`` words are broadcast, and the rest are looked up with a join.

    Returns one row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in
    training), the corpus's ``train_tokens``, and log10 probabilities: ``base_score`` from smoothed
    unigram counts, and ``score`` from the model. In both, an unknown word has the count
    :data:`SMOOTHING`. A null or empty text has only the end token, and long texts are never
    truncated. Rows with a null ``doc_id`` are dropped, and rows are deduplicated by ``doc_id``,
    keeping the greatest text. Other columns are ignored; empty input returns no rows.
    """
    contents = select_texts(documents).select("doc_id", word_content())
    training = contents.filter(~held_out)
    vocabulary, metrics = materialize_and_measure(
        _count_tokens(training), tokens=zeroifnull(F.sum("count")), words=F.count("*")
    )
    total = metrics["tokens"] + SMOOTHING * (metrics["words"] + 1)
    round_filters = [
        ~held_out & (pmod(xxhash64("doc_id"), rounds) == n) for n in range(rounds)
    ]

    tokens, counts = _get_top_tokens(vocabulary, frequent_words)
    rare_words = (
        vocabulary.filter(col("count") < int(counts[-1])) if len(counts) else vocabulary
    )
    other_mass = (
        metrics["tokens"]
        - counts.sum()
        + SMOOTHING * (metrics["words"] - len(counts) + 1)
    )
    if not metrics["words"]:
        # The model needs the end token even when the training set is empty.
        tokens = np.array([maxent.END_TOKEN])
        counts = np.zeros(1, np.int64)
    scored = _score_frequent_tokens(
        contents, round_filters, architecture, tokens, counts, other_mass
    )
    rare_scores = _score_rare_tokens(scored, round_filters, architecture, rare_words)

    log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    return scored.join(rare_scores, "doc_id", "left").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        (col("n_frequent") + zeroifnull("n_rare_known")).alias("n_known"),
        lit(metrics["tokens"]).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * math.log10(total)).alias("base_score"),
        (col("score") + zeroifnull("rare_score")).alias("score"),
    )


def _count_tokens(contents: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        return count_keys(
            tokenize_texts(Ragged.of(chunk["content"])).values
            for chunk in iter_chunks(batches)
        )

    counts = map_tasks(contents, count_partition, "token long, count long")
    # Counts are already combined per task, so skip Spark's partial aggregation before the shuffle.
    return (
        counts.repartition("token").groupBy("token").agg(F.sum("count").alias("count"))
    )


def _get_top_tokens(vocabulary: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``limit`` tokens and counts, most frequent first, using a histogram cutoff."""
    log_bucket = floor(8 * log2("count"))
    histogram = (
        vocabulary.groupBy(log_bucket).agg(F.min("count"), F.count("*")).collect()
    )
    min_count, n_selected = math.inf, 0
    for _, count, n_words in sorted(histogram, reverse=True):
        if (n_selected := n_selected + n_words) > limit:
            break
        min_count = count
    table = vocabulary.filter(col("count") >= min_count).toArrow()
    tokens = table["token"].to_numpy().view(np.uint64)
    counts = table["count"].to_numpy()
    order = np.lexsort((tokens, -counts))
    return tokens[order], counts[order]


def _rank_vocabulary(vocabulary: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the words with a 0-based frequency ``rank``, and run-length encoded counts by rank."""
    ordered = vocabulary.orderBy(
        desc("count"), pmod("token", lit(maxent.ENDINGS)), "token"
    )
    numbered = materialize(ordered.withColumn("id", monotonically_increasing_id()))
    partition_id = shiftright("id", _ROW_ID_BITS).cast("int")
    runs = numbered.groupBy(partition_id, "count").agg(F.count("*")).collect()
    partition_ids, counts, run_lengths = np.array(runs, np.int64).reshape(-1, 3).T
    offsets = lengths_to_offsets(
        np.bincount(partition_ids, run_lengths).astype(np.int64)
    )
    rank = get(lit(offsets.tolist()), partition_id) + col("id") % (1 << _ROW_ID_BITS)
    order = np.argsort(-counts)
    return (
        numbered.withColumn("rank", rank).drop("id"),
        counts[order],
        run_lengths[order],
    )


def _train_round(model: _Model, examples: DataFrame, read_examples: _Reader) -> _Model:
    """Train one round, averaging the tasks' updates to each weight row, weighted by usage count."""
    model_bc = broadcast_object(examples.sparkSession, model)
    # A task's update can be as large as the model, so coalesce to one task per core.
    examples = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)

    def train_partition(batches: Batches) -> Iterator[Columns]:
        base_model = model_bc.value
        weights = base_model.read_weights()
        softmax = Softmax.starting_from(weights)
        softmax.learn(
            batch
            for features, word_ids in read_examples(batches)
            for _, batch in base_model.tree.steps(features, word_ids, len(weights))
        )
        # Subtract earlier updates to get this task's delta without a second copy of the weights.
        for rows, delta in base_model.changes():
            _add_rows(weights, rows, -delta)
        for block in range(0, len(weights), _ROWS_PER_BLOCK):
            if len(
                rows := np.flatnonzero(softmax.uses[block : block + _ROWS_PER_BLOCK])
            ):
                usage_counts = softmax.uses.take(block + rows)[:, None]
                delta = weights.take(block + rows, axis=0)
                yield _serialize_block(
                    block, rows, np.hstack([delta * usage_counts, usage_counts])
                )

    updates = map_tasks(examples, train_partition, _UPDATE_SCHEMA)
    sums = materialize(_tree_sum_updates(updates, examples.rdd.getNumPartitions()))
    model_bc.destroy()
    return replace(model, files=(*model.files, *sums.inputFiles()))


def _add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to distinct ``rows`` in place, copying whole rows rather than elements."""
    sums = matrix.take(rows, axis=0)
    sums += values
    row_view = matrix.view(f"V{matrix.strides[0]}")
    row_view.put(rows, sums.view(row_view.dtype))


def _serialize_block(block: int, rows: np.ndarray, values: np.ndarray) -> Columns:
    return [block], [rows.astype(np.uint16).tobytes()], [values.tobytes()]


def _deserialize_block(rows: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
    row_indices = np.frombuffer(rows, np.uint16).astype(np.int64)
    return row_indices, np.frombuffer(values, np.float32).reshape(len(row_indices), -1)


def _tree_sum_updates(updates: DataFrame, n_branches: int) -> DataFrame:
    """Sum the tasks' update blocks with a tree reduction to bound each reducer's fan-in."""

    def sum_blocks(batches: Batches) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for update in batch.to_pylist():
                rows, values = _deserialize_block(update["rows"], update["values"])
                if update["block"] not in sums:
                    sums[update["block"]] = np.zeros(
                        (_ROWS_PER_BLOCK, values.shape[1]), np.float32
                    )
                _add_rows(sums[update["block"]], rows, values)
        for block, values in sums.items():
            rows = np.flatnonzero(values[:, -1])
            yield _serialize_block(block, rows, values[rows])

    while n_branches > 1:
        n_branches = math.ceil(n_branches / _REDUCE_FAN_IN)
        salted = updates.withColumn("branch", spark_partition_id() % n_branches)
        updates = map_tasks(
            salted.repartition("block", "branch"), sum_blocks, _UPDATE_SCHEMA
        )
    return updates


def _score_frequent_tokens(
    contents: DataFrame,
    round_filters: list[Column],
    architecture: Architecture,
    frequent_tokens: np.ndarray,
    counts: np.ndarray,
    other_mass: float,
) -> DataFrame:
    """Sum scores per document with ``rare`` tokens as one class; keep them and their ``contexts``."""
    vocab_bc = broadcast_object(
        contents.sparkSession, (HashIndex(frequent_tokens), np.append(counts, 0))
    )
    other_id = len(counts)

    def build_examples(tokens: Ragged) -> tuple[np.ndarray, np.ndarray]:
        ranks = vocab_bc.value[0].find(tokens.values)
        return architecture.features(tokens), np.where(ranks < 0, other_id, ranks)

    def read_examples(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            build_examples(tokenize_texts(Ragged.of(chunk["content"])))
            for chunk in iter_chunks(batches)
        )

    masses = np.append(counts + SMOOTHING, other_mass)
    groups = np.append(architecture.groups_of(frequent_tokens), -1)
    tree = ClassTree.over(masses, groups, architecture.class_size)
    model = _Model(tree, architecture, int(counts.sum() + other_mass))
    for round_filter in round_filters:
        model = _train_round(model, contents.filter(round_filter), read_examples)
    model_bc = broadcast_object(contents.sparkSession, model)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        tokens = tokenize_texts(Ragged.of(chunk["content"]))
        features, word_ids = build_examples(tokens)
        rare_idx = np.flatnonzero(word_ids == other_id)
        rare_tokens = Ragged(
            tokens.values[rare_idx], np.searchsorted(rare_idx, tokens.offsets)
        )
        contexts = Ragged.of_rows(features[:, rare_idx].T).to_arrow(pa.binary())
        train_counts = vocab_bc.value[1][word_ids]
        starts = tokens.offsets[:-1]
        return (
            chunk["doc_id"],
            tokens.lengths,
            np.add.reduceat(train_counts > 0, starts),
            np.add.reduceat(
                np.log10(train_counts + SMOOTHING) * (word_ids != other_id), starts
            ),
            np.add.reduceat(
                model_bc.value.log10_likelihoods(features, word_ids), starts
            ),
            rare_tokens.signed(),
            pa.ListArray.from_arrays(
                pa.array(rare_tokens.offsets, pa.int32()), contexts
            ),
        )

    schema = (
        "doc_id long, n_tokens long, n_frequent long, log_counts double, score double, "
        "rare array<long>, contexts array<binary>"
    )
    scored = materialize(map_chunks(contents, score_chunk, schema))
    model_bc.destroy()
    vocab_bc.destroy()
    return scored


def _score_rare_tokens(
    scored: DataFrame,
    round_filters: list[Column],
    architecture: Architecture,
    rare_words: DataFrame,
) -> DataFrame:
    """Sum scores per document from a second model that distinguishes rare and unknown words."""
    ranked, counts, run_lengths = _rank_vocabulary(rare_words)
    tokens = materialize(
        scored.select("doc_id", inline(arrays_zip("rare", "contexts")))
        .toDF("doc_id", "token", "context")
        .join(ranked.hint("shuffle_hash"), "token", "left")
        .fillna({"rank": int(run_lengths.sum()), "count": 0})
        .drop("token")
        # The join partitions by token, but each task must train on a representative mix of words.
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
    )

    def build_examples(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        contexts = Ragged.of(batch["context"]).values.view(np.uint32)
        return contexts.reshape(len(batch), -1).T.copy(), batch["rank"].to_numpy()

    masses = np.append(counts, 0) + SMOOTHING
    tree = ClassTree.over_runs(
        masses, np.append(run_lengths, 1), architecture.class_size
    )
    model = _Model(tree, architecture, int(counts @ run_lengths))
    for round_filter in round_filters if len(counts) else []:
        round_examples = tokens.filter(round_filter).select("context", "rank")
        model = _train_round(
            model, round_examples, lambda batches: map(build_examples, batches)
        )
    model_bc = broadcast_object(scored.sparkSession, model)

    def score_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            train_counts = batch["count"].to_numpy()
            starts = np.flatnonzero(changes(doc_ids))
            yield (
                doc_ids[starts],
                np.add.reduceat(train_counts > 0, starts),
                np.add.reduceat(np.log10(train_counts + SMOOTHING), starts),
                np.add.reduceat(
                    model_bc.value.log10_likelihoods(*build_examples(batch)), starts
                ),
            )

    schema = "doc_id long, n_rare_known long, rare_log_counts double, rare_score double"
    partials = map_tasks(tokens, score_partition, schema)
    sums = materialize(
        partials.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in partials.columns[1:])
        )
    )
    model_bc.destroy()
    return sums
