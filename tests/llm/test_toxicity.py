"""Tests for clause-level toxicity grammar matching and for learning new insults from labels.

All insults and threats here are synthetic test data.
"""

import pytest

from spokewise.llm import toxicity
from spokewise.llm.kernels.words import encode_texts
from spokewise.llm.toxicity_grammar import PRIOR_WEIGHTS
from tests.llm.made_up import (
    collect_by_id,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
    with_substitutions,
)

EXPECTED_RULE_MATCHES = {
    "What an IDIOT": {"direct_insult"},
    "You stupid idiot": {"repeated_insult", "aimed_insult"},
    "An idiot is what you are": {"direct_insult", "aimed_insult"},
    "You are not an idiot": {"negated_insult"},
    "You aren’t stupid": {"negated_insult"},
    "Not one of these helps, idiot": {"direct_insult"},
    "They called you an idiot": {"reported_insult"},
    "The word “idiot” is rude": {"reported_insult"},
    'Forget "fool", you moron': {"direct_insult", "aimed_insult"},
    "I will kill you": {"direct_threat", "aimed_threat"},
    "Kill the process": {"direct_threat"},
    "I would never hurt you": {"negated_threat"},
    "Someone wrote that they would shoot them": {"reported_threat"},
}


@pytest.fixture(scope="module")
def grammar():
    return toxicity.ToxicityModel().grammar()


@pytest.mark.parametrize("clause", EXPECTED_RULE_MATCHES)
def test_clause_matching_ignores_adjacent_clauses(grammar, clause):
    prefix = 'They said "you will not.'
    matches = grammar.match(encode_texts(["you not", f"{prefix}{clause}! You."]))
    counts = dict(zip(PRIOR_WEIGHTS, *matches.features.tolist()))
    assert counts == {
        name: int(name in {"clause", *EXPECTED_RULE_MATCHES[clause]})
        for name in PRIOR_WEIGHTS
    }
    assert (*matches.owners, *matches.starts) == (1, len(prefix))
    assert matches.ends - matches.starts == len(clause.encode())


def test_scores_edge_case_documents_without_training_labels(spark):
    texts = [
        "You idiot",
        None,
        "",
        "You are not an idiot",
        f"{make_random_text(1, 50000)}. I will kill you",
    ]
    documents_df = make_documents_df(spark, texts)
    model = toxicity.train(
        documents_df, spark.createDataFrame([(0, None)], "doc_id long, toxic int")
    )
    actual = collect_by_id(toxicity.score_documents(documents_df, model))
    assert model == toxicity.ToxicityModel()
    assert [actual[doc_id].predicted for doc_id in range(5)] == [1, 0, 0, 0, 1]
    assert (
        0 < actual[1].score == actual[2].score < actual[3].score < actual[0].score < 1
    )
    assert toxicity.score_documents(make_documents_df(spark, []), model).count() == 0


def test_learns_insults_without_overfitting_to_near_duplicate_toxic_text(spark):
    duplicated_text = make_random_text(0, 60)
    examples = [(make_random_text(n, 30), 0) for n in range(1, 200)]
    examples += [
        (f"{make_random_text(n, 30)} snorgle{n % 3}", 1) for n in range(200, 215)
    ]
    examples += [
        (f"{with_substitutions(duplicated_text, [n])} snorgle0", 1) for n in range(20)
    ]
    examples += [
        (f"{make_random_text(n, 30)} bilge. bilge. bilge", 1) for n in range(300, 330)
    ]
    examples += [(f"{make_random_text(n, 30)} bilge", 0) for n in range(400, 415)]
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    labels = spark.createDataFrame(
        [*labels, labels[0], (None, 1)], "doc_id long, toxic int"
    )
    documents_df = make_documents_df(spark, [text for text, _ in examples])

    model = toxicity.train(documents_df, with_conflicting_columns(labels))
    expected = {
        "a snorgle1": 1,
        "so snorgly": 1,
        duplicated_text: 0,
        "bilge pump": 0,
        "bilge, bilge": 1,
    }
    actual = collect_by_id(
        toxicity.score_documents(make_documents_df(spark, list(expected)), model)
    )
    assert {
        text: actual[doc_id].predicted for doc_id, text in enumerate(expected)
    } == expected
