"""Replay stored tables as streams to backfill a streaming job and then pick up new files."""

import math
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokewise.errors import InputError
from spokewise.sources import filesystem
from spokewise.sources.tables import get_input_path, read_input

MAX_FILES_PER_BATCH = 10_000


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    output_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Stream an input table in about ``num_batches`` batches, or more if it is very large.

    File streams consume whole files. A table with enough files on the first run is read in place;
    otherwise it is split into smaller files under ``output_dir``. This decision is persisted there
    and never changes. In both cases, later runs pick up newly added files.
    """
    table = read_input(spark, data_dir, table_name)
    replay_dir = filesystem.join(output_dir, "replay", table_name)
    source_config = filesystem.read_metadata(
        spark, filesystem.join(replay_dir, "source.json")
    )
    if source_config is None:
        source_config = {"in_place": len(table.inputFiles()) >= max(num_batches, 2)}
        filesystem.write_note(
            spark, filesystem.join(replay_dir, "source.json"), source_config
        )
    source_dir = get_input_path(data_dir, table_name)
    if not source_config["in_place"]:
        source_dir = _split_new_files(table, replay_dir, num_batches)

    path = filesystem.literal(source_dir)
    options = {"recursiveFileLookup": not source_config["in_place"]}
    files = (
        spark.read.schema(table.schema).options(**options).parquet(path).inputFiles()
    )
    files_per_batch = min(math.ceil(len(files) / num_batches), MAX_FILES_PER_BATCH) or 1
    options |= {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": filesystem.ANY_FILE_AGE,
    }
    return spark.readStream.schema(table.schema).options(**options).parquet(path)


def _split_new_files(table: DataFrame, replay_dir: str, num_batches: int) -> str:
    """Split each of the table's files exactly once and return the directory of all splits.

    Each group of new files gets a manifest before it is split and a commit marker afterwards. If a
    run is interrupted in between, the next one splits the same files again before any stream reads
    them.
    """
    spark = table.sparkSession
    splits_dir = filesystem.join(replay_dir, "pieces")
    source_file = col("_metadata.file_path")
    pending_files = dict(table.groupBy(source_file).count().collect())
    filesystem.make_dirs(spark, splits_dir)
    for group_id in count():
        manifest_path, commit_path = (
            filesystem.join(replay_dir, f"{group_id}-{step}.json")
            for step in ("begun", "done")
        )
        manifest = filesystem.read_metadata(spark, manifest_path)
        if manifest is None:
            if not pending_files:
                break
            filesystem.write_note(
                spark, manifest_path, manifest := pending_files.copy()
            )
        for path, row_count in manifest.items():
            if pending_files.pop(path, row_count) != row_count:
                raise InputError(
                    f"{path} has changed since it was replayed; add new files instead"
                )
        if not filesystem.exists(spark, commit_path):
            target_file_count = num_batches * spark.sparkContext.defaultParallelism
            writer = table.filter(source_file.isin(list(manifest))).write.mode(
                "overwrite"
            )
            writer = writer.option(
                "maxRecordsPerFile",
                math.ceil(sum(manifest.values()) / target_file_count),
            )
            writer.parquet(filesystem.join(splits_dir, str(group_id)))
            filesystem.write_note(spark, commit_path, {})
    return splits_dir
