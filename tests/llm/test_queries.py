"""Tests for the named corpus queries on sample tables against SQL, brute force or held-out labels."""

import re
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from spokewise.llm import __main__ as command_line
from spokewise.llm import queries
from tests.llm import brute_force
from tests.llm.made_up import collect_by_id
from tests.sql_comparison import assert_same_rows


@pytest.fixture(scope="module")
def result(spark, sample_tables):
    """Yield a function that returns the result of a query.

    The queries run concurrently because a single small query leaves most cores idle.
    """
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {
        query: pool.submit(query, spark.newSession(), sample_tables)
        for query in queries.QUERIES.values()
    }
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


def read_column(data_dir: str, table_name: str, column: str) -> list:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return table.sort_by(table.column_names[0])[column].to_pylist()


@pytest.fixture(scope="module")
def texts(sample_tables) -> list[str]:
    return read_column(sample_tables, "documents", "text")


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.de_bruijn_substring_dedup, queries.DE_BRUIJN_SUBSTRING_DEDUP_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=["substrings", "urls"],
)
def test_query_matches_reference_sql(result, sample_tables, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{sample_tables}/{name}.parquet").create_view(name)
        assert_same_rows(result(query), conn.sql(statement).to_arrow_table())


def test_suffix_array_dedup_matches_brute_force(result, texts):
    contents = [text.encode() for text in texts]
    actual = collect_by_id(result(queries.suffix_array_dedup))
    for doc_id, flags in enumerate(brute_force.flag_repeated_windows(contents, 200)):
        expected_digest = sha256(
            bytes(brute_force.drop_flagged(contents[doc_id], flags))
        ).hexdigest()
        assert actual[doc_id][1:] == (
            len(flags),
            sum(flags),
            len(brute_force.flags_to_spans(flags)),
            expected_digest,
        )


def test_minhash_near_dedup_matches_brute_force(result, texts):
    shingle_sets = [brute_force.shingle_set(text, 3) for text in texts]
    expected = list(
        zip(map(len, shingle_sets), brute_force.cluster_by_similarity(shingle_sets, 85))
    )
    assert [
        row[1:3] for row in sorted(result(queries.minhash_near_dedup).collect())
    ] == expected


def test_embedding_near_dedup_matches_brute_force(result, sample_tables):
    vectors = np.array(read_column(sample_tables, "embeddings", "embedding"))
    labels = np.array(read_column(sample_tables, "embeddings", "label"))
    actual = collect_by_id(result(queries.embedding_near_dedup), "vec_id")
    assert {
        vec_id: row[:4] for vec_id, row in actual.items()
    } == brute_force.cluster_vectors(vectors, labels)


def test_decontamination_finds_all_verbatim_benchmark_passages(
    result, texts, sample_tables
):
    def extract_ngrams(text: str) -> set[tuple]:
        words = tuple(re.findall(r"[^\W_]+", text.lower()))
        return {words[start : start + 13] for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *map(extract_ngrams, read_column(sample_tables, "benchmark", "text"))
    )
    verbatim_ids = {
        doc_id
        for doc_id, text in enumerate(texts)
        if extract_ngrams(text) & benchmark_ngrams
    }
    actual = result(queries.benchmark_decontamination).collect()
    assert verbatim_ids and verbatim_ids <= {row.doc_id for row in actual}
    assert all(row.doc_id in verbatim_ids or row.n_substituted for row in actual)


def test_license_scan_finds_all_notices(result, texts):
    notice_pattern = re.compile(r"license|rights\W+reserved", re.IGNORECASE)
    expected_ids = {
        doc_id for doc_id, text in enumerate(texts) if notice_pattern.search(text)
    }
    assert (
        expected_ids
        and {row.doc_id for row in result(queries.license_scan).collect()}
        == expected_ids
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(result):
    held_out = result(queries.language_model_scores).where("held_out").toPandas()
    assert (held_out.score - held_out.base_score).sum() > 0.05 * held_out.n_tokens.sum()


def test_toxicity_model_predicts_held_out_labels(result, sample_tables):
    labels = pq.read_table(Path(sample_tables, "labels.parquet")).to_pandas()
    predictions = (
        result(queries.toxicity_scores).where("held_out").toPandas().merge(labels)
    )
    assert (predictions.predicted == predictions.toxic).mean() > 0.92
    assert predictions.predicted[predictions.toxic == 1].mean() > 0.5


def test_packing_is_within_one_sequence_of_lower_bound(result):
    sequence_lengths = (
        result(queries.best_fit_packing).toPandas().groupby("sequence_id").length.sum()
    )
    assert (
        sequence_lengths.max() <= 4096
        and len(sequence_lengths) <= -(-sequence_lengths.sum() // 4096) + 1
    )


def test_cli_saves_query_result(spark, sample_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_path = str(tmp_path / "verdicts")
    command_line.main(
        ["url_verdicts", "--data-dir", sample_tables, "--save", output_path]
    )
    assert spark.read.parquet(output_path).count() == len(
        read_column(sample_tables, "pages", "url")
    )
