"""Test that intermediate tables use the shared directory and each run cleans up only its own."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from spokewise.sources import filesystem, workspace


def get_table_directory(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_tables_are_materialized_in_checkpoint_dir(spark):
    df, metrics = workspace.materialize_and_measure(spark.range(5), total=F.sum("id"))
    assert get_table_directory(df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert metrics == {"total": 10}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_tables_removes_only_its_own_tables_on_error(spark):
    retained_dir = get_table_directory(workspace.materialize(spark.range(1)))
    with pytest.raises(InterruptedError), workspace.temporary_tables(spark):
        temp_dir = get_table_directory(workspace.materialize(spark.range(1)))
        raise InterruptedError
    assert retained_dir.exists() and not temp_dir.exists()


def test_stores_result_removes_intermediate_tables(spark):
    intermediate_dirs = []

    @workspace.stores_result
    def duplicate_rows(df):
        staged_df = workspace.materialize(df)
        intermediate_dirs.append(get_table_directory(staged_df))
        return staged_df.union(staged_df)

    assert (
        duplicate_rows(spark.range(2)).count() == 4
        and not intermediate_dirs[0].exists()
    )


def test_truncated_metadata_is_treated_as_missing(spark, tmp_path):
    filesystem.write_note(spark, str(tmp_path / "whole.json"), {"number": 1})
    (tmp_path / "short.json").write_text('{"numb')
    assert filesystem.read_metadata(spark, str(tmp_path / "whole.json")) == {
        "number": 1
    }
    assert filesystem.read_metadata(spark, str(tmp_path / "short.json")) is None
    assert filesystem.read_metadata(spark, str(tmp_path / "absent.json")) is None
