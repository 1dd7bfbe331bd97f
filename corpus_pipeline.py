"""Build a training packing plan from raw documents: filter, deduplicate, decontaminate, pack.

Each stage consumes the output of the previous one, and all but the last return the ``documents``
schema. In each of them, null text is treated as empty but stays null, nulls in ``lang``,
``source`` and ``n_chars`` pass through, text is never truncated on read, and extra columns are
dropped. Rows with a null ``doc_id`` are dropped, and rows with the same ``doc_id`` are
deduplicated by keeping the greatest row. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from spokewise.llm import (
    decontamination,
    minhash_dedup,
    packing,
    queries,
    suffix_dedup,
    toxicity,
)
from spokewise.llm.anchors import total_length
from spokewise.llm.corpus import (
    DOCUMENT_COLUMNS,
    join_by_id,
    deduplicate_by_key,
    read_corpus_table,
)
from spokewise.session import build_session
from spokewise.sources.filesystem import join
from spokewise.sources.tables import write_table
from spokewise.sources.workspace import stores_result, temporary_tables


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    unique_docs = deduplicate_by_key(docs, *DOCUMENT_COLUMNS)
    return join_by_id(unique_docs, rejected.select("doc_id"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a grammar model fit on the labels in ``sf_dir``."""
    scores = toxicity.score_documents(docs, queries.fit_toxicity_model(spark, sf_dir))
    return _exclude_documents(docs, scores.filter("predicted = 1"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id of each group whose five-word shingles are at least 80% similar."""
    config = minhash_dedup.Similarity(shingle_words=5, percent=80)
    return _exclude_documents(
        docs, minhash_dedup.near_duplicate_groups(docs, config).filter("not kept")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of 200+ bytes at character boundaries; drop emptied documents."""
    deduplicated = suffix_dedup.remove_repeated_bytes(
        docs, min_bytes=200, whole_characters=True, carry=DOCUMENT_COLUMNS[1:]
    )
    is_unchanged = size("starts") == 0
    remaining_text = col("kept").cast("string")
    return deduplicated.filter(is_unchanged | (total_length() < col("n_bytes"))).select(
        "doc_id",
        when(is_unchanged, col("text")).otherwise(remaining_text).alias("text"),
        "lang",
        "source",
        when(is_unchanged, col("n_chars"))
        .otherwise(length(remaining_text))
        .alias("n_chars"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item in ``sf_dir``."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _exclude_documents(docs, decontamination.benchmark_overlaps(docs, benchmark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a long one, to a 4096-token sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


@stores_result
def _run_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Run ``stages`` and store the result as Parquet, deleting intermediate results after use."""
    *upstream_stages, (_, last_stage) = stages
    if upstream_stages:
        return last_stage(spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir)
    return last_stage(spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``; each reads the previous stage's output."""
    return _run_stages(spark, sf_dir, STAGES)


def export(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the clean ``documents`` and their ``sequences``, replacing those in ``output_dir``."""
    with temporary_tables(spark):
        cleaned = write_table(
            _run_stages(spark, data_dir, STAGES[:-1]), join(output_dir, "documents")
        )
        packed = packing.pack_pieces(
            queries.build_training_pieces(cleaned), queries.SEQUENCE_TOKENS
        )
        write_table(packing.assemble_sequences(packed), join(output_dir, "sequences"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a text corpus and pack it for training."
    )
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="folder for the tables documents and sequences"
    )
    arguments = parser.parse_args()
    export(build_session(), arguments.data_dir, arguments.output_dir)
