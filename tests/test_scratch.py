"""Test the storage location and cleanup of materialized intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from playlog.sources import scratch


def test_results_are_written_to_configured_checkpoint_dir(spark):
    materialized_df, total = scratch.materialize_with_total(spark.range(5), col("id"))
    assert total == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert scratch.materialize_with_total(spark.range(5).limit(0))[1] == 0


def test_temporary_results_cleans_up_only_its_own_files_on_failure(spark):
    existing_df = scratch.materialize(spark.range(5))
    checkpoint_dir = Path(scratch.get_checkpoint_folder(spark))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(InterruptedError), scratch.temporary_results(spark):
        scratch.materialize(existing_df)
        raise InterruptedError
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert existing_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
