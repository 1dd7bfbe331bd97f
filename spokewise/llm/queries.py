"""Named queries that run the corpus operators on a data directory with production parameters."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, crc32, inline, lit, sha2, size, struct

from spokewise.llm import (
    decontamination,
    embedding_dedup,
    language_model,
    licenses,
    minhash_dedup,
    packing,
    substring_dedup,
    suffix_dedup,
    toxicity,
    url_filter,
)
from spokewise.llm.anchors import total_length
from spokewise.llm.corpus import is_held_out, read_corpus_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
TOXICITY_FOLDS, LANGUAGE_MODEL_FOLDS = 5, 10

# URL filter rules as (host, path, verdict).
URL_RULES = [
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
]


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal statistics."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return suffix_dedup.remove_repeated_bytes(documents, min_bytes=200).select(
        "doc_id",
        "n_bytes",
        total_length().alias("n_removed"),
        size("starts").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets are at least 85% similar."""
    config = minhash_dedup.Similarity(shingle_words=3, percent=85)
    documents = read_corpus_table(spark, data_dir, "documents")
    return minhash_dedup.near_duplicate_groups(documents, config)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark passages in documents, allowing for word substitutions."""
    return decontamination.benchmark_overlaps(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license texts and notices in documents, with the coverage and span of each match."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return language_model.score_documents(documents, is_held_out(LANGUAGE_MODEL_FOLDS))


def de_bruijn_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word sequences and return per-document removal statistics."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return substring_dedup.remove_repeated_words(documents, window=35).select(
        "doc_id",
        "n_words",
        total_length().alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


DE_BRUIJN_SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, words[place] AS word, place + 34 <= len(words)
        AND count(*) OVER (PARTITION BY md5(array_to_string(words[place:place + 34], ' '))) > 1
        AS repeats
    FROM split, unnest(range(1, len(words) + 1)) AS places(place)
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM windows
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels outside the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return toxicity.train(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of matched clauses."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_documents(
        documents, fit_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        "predicted",
        size("clause_scores").alias("n_clauses"),
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces; ``tokenizer_dir`` defaults to the TOKENIZER_DIR env var."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.tokenize_and_split(documents, path, END_ID, SEQUENCE_TOKENS)


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each piece a sequence and offset, replacing its token ids with a checksum."""
    pieces = (
        build_training_pieces(documents)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or piece of a long one, in 4096-token sequences."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of at least 0.98."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_dedup.near_duplicate_vectors(embeddings, threshold=0.98)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule and verdict; unmatched pages are allowed."""
    rows = [struct(*map(lit, rule)) for rule in URL_RULES]
    rules = spark.range(1).select(inline(array(*rows))).toDF("host", "path", "verdict")
    return url_filter.judge_urls(read_corpus_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

QUERIES = {
    query.__name__: query
    for query in (
        suffix_array_dedup,
        minhash_near_dedup,
        benchmark_decontamination,
        license_scan,
        language_model_scores,
        de_bruijn_substring_dedup,
        toxicity_scores,
        best_fit_packing,
        embedding_near_dedup,
        url_verdicts,
    )
}
