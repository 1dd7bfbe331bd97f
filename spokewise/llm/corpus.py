"""Input helpers and execution settings shared by all corpus operators."""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, crc32, lit, struct

from spokewise.primitives.joins import lookup_join
from spokewise.session import settings_applied
from spokewise.sources import filesystem
from spokewise.sources.tables import get_input_path
from spokewise.sources.workspace import Parameters, stores_result

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SETTINGS = {
    # Split skewed partitions in every shuffle join, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every step materializes its result, after which its shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and Python workers retain the memory allocated for their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def corpus_operator(
    build: Callable[Parameters, DataFrame],
) -> Callable[Parameters, DataFrame]:
    """Make a DataFrame function run eagerly under :data:`SETTINGS`, retaining only its result."""
    build_and_materialize = stores_result(build)

    @functools.wraps(build)
    def wrapper(*args: Parameters.args, **kwargs: Parameters.kwargs) -> DataFrame:
        with settings_applied((*args, *kwargs.values())[0].sparkSession, SETTINGS):
            return build_and_materialize(*args, **kwargs)

    return wrapper


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, such as ``documents``, from ``data_dir``."""
    return spark.read.parquet(filesystem.literal(get_input_path(data_dir, name)))


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select the key and the given columns, keeping exactly one row per key.

    Rows with a null key are dropped. Among duplicates, the greatest row by ``columns`` is kept.
    If a scan of the key column finds no duplicates, the full rows are not shuffled.
    """
    df = df.select(key, *columns).filter(col(key).isNotNull())
    if not df.groupBy(key).agg(count("*").alias("rows")).filter("rows > 1").count():
        return df
    return (
        df.groupBy(key).agg(F.max(struct(*columns)).alias("row")).select(key, "row.*")
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` via :func:`deduplicate_by_key`; null text becomes empty."""
    return deduplicate_by_key(documents, "doc_id", "text").select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def join_by_id(
    documents: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on the documents' unique ``doc_id``, shuffling them only if ``lookup`` is too large."""
    return lookup_join(documents, lookup, ["doc_id"], how, skewed=False)


def word_content() -> Column:
    """Return ``text`` as bytes with a trailing space, so words cannot span row boundaries."""
    return concat("text", lit(" ")).cast("binary").alias("content")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the first of ``num_folds`` deterministic folds."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 0
