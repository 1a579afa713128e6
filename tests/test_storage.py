"""Test scratch storage, atomic outputs and updatable tables."""

from __future__ import annotations

from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from lexitally.storage.outputs import new_output
from lexitally.storage.paths import OwnedFolder, SharedPath
from lexitally.storage.scratch import (
    materialize,
    scratch_scope,
    get_scratch_root,
    run_concurrently,
)
from tests.support import DOC_COUNTS_SCHEMA


def _uri_to_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:").removeprefix("//"))


def test_materialized_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(3))
        file = _uri_to_path(scoped_df.inputFiles()[0])
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
        assert materialize(scoped_df) is scoped_df
    assert not file.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_disk(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), new_output(
        spark, tmp_path / "out"
    ) as staging_dir:
        (staging_dir / "half.txt").write_text("half")
        raise ZeroDivisionError
    assert list(tmp_path.iterdir()) == []


def test_concurrent_steps_share_caller_scope_and_preserve_spark_conf(spark):
    start_barrier = Barrier(2, timeout=30)
    original_conf = spark.conf.getAll

    def materialize_range(num_rows):
        start_barrier.wait()
        return materialize(spark.range(num_rows))

    with scratch_scope(spark):
        dfs = run_concurrently(
            spark, lambda: materialize_range(3), lambda: materialize_range(5)
        )
        assert [df.count() for df in dfs] == [3, 5]
        files = [_uri_to_path(df.inputFiles()[0]) for df in dfs]
    assert not any(file.exists() for file in files)
    assert spark.conf.getAll == original_conf


def test_failed_step_raises_only_after_concurrent_writes_finish(spark, tmp_path):
    finished = []
    with pytest.raises(ZeroDivisionError), new_output(
        spark, tmp_path / "out"
    ) as staging_dir:
        writer = spark.range(3).write
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: finished.append(writer.parquet(f"{staging_dir}/rows")),
        )
    assert finished and list(tmp_path.iterdir()) == []


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(SharedPath(spark, tmp_path))
