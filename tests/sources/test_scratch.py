"""Tests for the location and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from starworks.sources.scratch import (
    checkpoint_dataframe,
    passes,
    new_scratch_path,
    staged,
)


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark).startswith(f"file:{checkpoint_dir}")
    assert checkpoint_dataframe(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    with staged(spark.range(3)) as df:
        assert all(checkpoint_dir in path for path in df.inputFiles())


def test_iterative_staging_retains_only_latest_iteration(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    df = spark.range(1)
    with passes() as stage:
        for _ in range(3):
            df = stage(df.union(df))
            assert len(list(checkpoint_dir.glob("_draft-*"))) == 1
        assert df.count() == 8
    assert not list(checkpoint_dir.glob("_draft-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))
