"""Score document toxicity from the clauses matched by a weighted pattern grammar.

A matched clause's path weight is its log-odds of being toxic, and a document is toxic if any of its
clauses is (noisy-OR). Training on labelled documents extends the grammar's insult lexicon and fits
its weights; patterns absent from the training data keep their prior weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    log,
    xxhash64,
)

from spokewise.errors import ConvergenceError
from spokewise.llm.corpus import (
    SETTINGS,
    corpus_operator,
    deduplicate_by_key,
    select_texts,
    word_content,
)
from spokewise.llm.kernels.counting import count_keys
from spokewise.llm.kernels.hashing import HashIndex
from spokewise.llm.kernels.ragged import Ragged
from spokewise.llm.kernels.words import split_alphanumeric
from spokewise.llm.tasks import Batches, Columns, iter_chunks, map_chunks, map_tasks
from spokewise.llm.toxicity_grammar import PRIOR_WEIGHTS, Grammar, term_hashes
from spokewise.primitives.joins import lookup_join
from spokewise.session import settings_applied
from spokewise.sources.workspace import materialize_and_measure, temporary_tables

_PRIOR_BACKGROUND = -4.0
_PRIOR_STRENGTH = 0.2
_NEWTON_STEPS, _TOLERANCE = 10_000, 1e-5

# Minimum toxic examples per term, maximum size of the learned lexicon, and maximum candidate
# terms an example can contain while still counting toward their support.
_MIN_SUPPORT = 3
_MAX_TERMS = 100_000
_MAX_SUSPECTS = 16
# Minimum factor by which a term must increase the odds that a document is toxic.
_MIN_ODDS_RATIO = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Learned term hashes, feature log-odds, and the background log-odds for unmatched text."""

    insults: tuple[int, ...] = ()
    ambiguous: tuple[int, ...] = ()
    weights: dict[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    background: float = _PRIOR_BACKGROUND

    def grammar(self) -> Grammar:
        """Build the grammar with this model's terms."""
        return Grammar(self.insults, self.ambiguous)


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.95,
) -> ToxicityModel:
    """Train on at most ``max_examples`` rows of ``doc_id`` and ``toxic``, sampled by hash.

    A word or stem associated with toxicity is classified as an insult if its precision is at least
    ``min_precision``, and as ambiguous otherwise. Null labels are ignored, conflicting labels for
    an id resolve to toxic, and identical examples are deduplicated. Returns the prior model if
    there are no labels. Scores depend only on the text.
    """
    unique_labels = deduplicate_by_key(
        labels.filter(isnotnull("toxic")), "doc_id", "toxic"
    )
    sampled_labels = unique_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    spark = documents.sparkSession
    with settings_applied(spark, SETTINGS), temporary_tables(spark):
        examples, metrics = materialize_and_measure(
            lookup_join(select_texts(documents), sampled_labels, ["doc_id"])
            .groupBy(word_content(), col("toxic").cast("boolean").alias("toxic"))
            .agg(F.min("doc_id").alias("doc_id")),
            examples=F.count("*"),
            toxic=count_if("toxic"),
        )
        base_rate = (metrics["toxic"] + 1) / (metrics["examples"] + 2)
        precisions = _select_toxic_terms(examples, base_rate)
        insults = {
            term for term, precision in precisions.items() if precision >= min_precision
        }
        model = ToxicityModel(
            tuple(sorted(insults)), tuple(sorted(precisions.keys() - insults))
        )
        return _fit_weights(model, examples)


@corpus_operator
def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute each document's toxicity probability as ``score``, along with its matched clauses.

    Returns ``doc_id``, ``score``, ``predicted`` (1 if ``score`` >= 0.5), and the byte ``starts``
    and ``ends`` and ``clause_scores`` of the matched clauses. Null or empty text gets the
    background score, and long text is never truncated. Rows with a null ``doc_id`` are dropped, and
    duplicate ids keep the maximum text. Other columns are ignored; empty input returns no rows.
    """
    grammar = model.grammar()
    weights = np.array([model.weights[name] for name in PRIOR_WEIGHTS])
    background_hazard = np.logaddexp(0, model.background)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        clauses = grammar.match(Ragged.of(chunk["content"]))
        hazards = np.logaddexp(0, clauses.features @ weights)
        scores = -np.expm1(
            -background_hazard - np.bincount(clauses.owners, hazards, len(chunk))
        )
        clause_columns = clauses.starts, clauses.ends, -np.expm1(-hazards)
        grouped = (
            Ragged.grouped(values, clauses.owners, len(chunk))
            for values in clause_columns
        )
        return chunk["doc_id"], scores, (scores >= 0.5).astype(np.int32), *grouped

    schema = (
        "doc_id long, score double, predicted int, "
        "starts array<int>, ends array<int>, clause_scores array<double>"
    )
    return map_chunks(
        select_texts(documents).select("doc_id", word_content()), score_chunk, schema
    )


def _extract_term_sets(chunk: pa.RecordBatch) -> Ragged:
    words = split_alphanumeric(Ragged.of(chunk["content"]))
    return Ragged(
        np.column_stack(term_hashes(words)).ravel(), 2 * words.offsets
    ).distinct()


def _select_toxic_terms(examples: DataFrame, base_rate: float) -> dict[int, float]:
    """Return the precision of each word or stem associated with toxicity, keyed by term hash.

    Near-duplicates of a toxic text make all its rare words look toxic. Candidate terms are
    therefore recounted using only documents with few enough candidates to attribute the label.
    """

    def count_terms(batches: Batches) -> Iterator[Columns]:
        return count_keys(
            _extract_term_sets(chunk).values for chunk in iter_chunks(batches)
        )

    def count_docs_per_term(df: DataFrame, output_col: str) -> DataFrame:
        counts = map_tasks(
            df.select("content"), count_terms, "term long, documents long"
        )
        return counts.groupBy("term").agg(F.sum("documents").alias(output_col))

    toxic_docs = examples.filter("toxic")
    toxic_counts = count_docs_per_term(toxic_docs, "toxic").filter(
        col("toxic") >= _MIN_SUPPORT
    )
    clean_counts = count_docs_per_term(examples.filter("not toxic"), "clean")
    terms, metrics = materialize_and_measure(
        toxic_counts.join(clean_counts, "term", "left").fillna(0, "clean"),
        terms=F.count("*"),
    )
    is_significant = _is_significant(base_rate, metrics["terms"])
    candidates = (
        terms.filter(is_significant).orderBy(desc("toxic"), "term").limit(_MAX_TERMS)
    )
    candidate_index = HashIndex(candidates.toArrow()["term"].to_numpy().view(np.uint64))

    def extract_candidates(chunk: pa.RecordBatch) -> Columns:
        term_sets = _extract_term_sets(chunk)
        match_idx = np.flatnonzero(candidate_index.find(term_sets.values) >= 0)
        doc_idx = term_sets.owners_at(match_idx)
        return (
            term_sets.signed().values[
                match_idx[np.bincount(doc_idx)[doc_idx] <= _MAX_SUSPECTS]
            ],
        )

    support = (
        map_chunks(toxic_docs, extract_candidates, "term long").groupBy("term").count()
    )
    selected = (
        support.toDF("term", "toxic")
        .join(terms.drop("toxic"), "term")
        .filter(is_significant)
    )
    return {row.term: row.toxic / (row.toxic + row.clean) for row in selected.collect()}


def _is_significant(base_rate: float, n_terms: int) -> Column:
    """Test a term's support, odds ratio and likelihood ratio, correcting for multiple testing."""
    toxic, clean = col("toxic"), col("clean")
    log_likelihood_ratio = sum(
        count * log(greatest(count, lit(1)) / (rate * (toxic + clean)))
        for count, rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    meets_odds_ratio = toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * base_rate * clean
    return (
        (toxic >= _MIN_SUPPORT)
        & meets_odds_ratio
        & (log_likelihood_ratio >= math.log(4 * n_terms + 4))
    )


def _fit_weights(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the weights to per-example counts of the grammar's small set of clause patterns."""
    grammar = model.grammar()

    def featurize(chunk: pa.RecordBatch) -> Columns:
        clauses = grammar.match(Ragged.of(chunk["content"]))
        # Model the background as one extra clause per document, with its own feature.
        doc_idx = np.concatenate([clauses.owners, np.arange(len(chunk))])
        features = np.pad(clauses.features, ((0, len(chunk)), (0, 1)))
        features[len(clauses.owners) :, -1] = 1
        return (
            chunk["doc_id"].take(doc_idx),
            chunk["toxic"].take(doc_idx),
            Ragged.of_rows(features),
        )

    clauses = map_chunks(
        examples, featurize, "doc_id long, toxic boolean, features array<int>"
    )
    pattern_counts = clauses.groupBy(*clauses.columns).count().toArrow()
    prior = np.array([*PRIOR_WEIGHTS.values(), _PRIOR_BACKGROUND])
    *weights, background = _fit_noisy_or(
        np.array(pattern_counts["features"].to_pylist(), float).reshape(-1, len(prior)),
        pattern_counts["count"].to_numpy(),
        np.unique(pattern_counts["doc_id"].to_numpy(), return_inverse=True)[1],
        pattern_counts["toxic"].to_numpy(),
        prior,
    ).tolist()
    return replace(
        model, weights=dict(zip(PRIOR_WEIGHTS, weights)), background=background
    )


def _fit_noisy_or(
    features: np.ndarray,
    counts: np.ndarray,
    doc_idx: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Compute the MAP weights using Gauss-Newton with a step-halving line search."""

    def sum_hazards(weights: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, counts * np.logaddexp(0, features @ weights))

    def compute_loss(weights: np.ndarray) -> float:
        hazards = sum_hazards(weights)
        penalty = _PRIOR_STRENGTH / 2 * np.square(weights - prior).sum()
        return (
            penalty
            + hazards[~is_toxic].sum()
            - np.log(-np.expm1(-hazards[is_toxic])).sum()
        )

    weights, is_toxic = prior, np.bincount(doc_idx, labels) > 0
    for _ in range(_NEWTON_STEPS):
        probs, hazards = -np.expm1(-np.logaddexp(0, features @ weights)), sum_hazards(
            weights
        )
        jacobian = np.column_stack(
            [np.bincount(doc_idx, counts * probs * f) for f in features.T]
        )
        inverse_odds = is_toxic * np.exp(-hazards) / -np.expm1(-hazards)
        gradient = (inverse_odds - ~is_toxic) @ jacobian - _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (
            (jacobian.T * inverse_odds * (1 + inverse_odds)) @ jacobian
            + (features.T * ~labels * counts * probs * (1 - probs)) @ features
            + _PRIOR_STRENGTH * np.eye(len(prior))
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        if gradient @ step < _TOLERANCE:
            return weights
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
    raise ConvergenceError(
        f"The toxicity weights did not settle in {_NEWTON_STEPS} steps"
    )
