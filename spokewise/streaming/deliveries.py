"""Streaming deduplication with no limit on how late a duplicate can arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate an update-mode stream on all columns, treating nulls as equal.

    ``dropDuplicates`` would send all copies of a record to one task, whereas an aggregation
    combines them before the shuffle. The state holds each record's first and latest batch
    timestamps, which survive restarts. A record is new as long as the two are equal.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
