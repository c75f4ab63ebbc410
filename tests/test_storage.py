"""Tests for intermediate results in the shared checkpoint directory and for atomic commits."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyfence.storage import files, scratch, sizes
from tallyfence.storage.commits import CommitFolder
from tests.support import assert_rows_equal, collect_rows


def test_snapshot_is_materialized_once_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = spark.range(100).withColumn(
        "drawn", expr("reflect('java.lang.Math', 'random')")
    )
    snapshot = scratch.snapshot(df, total=F.sum("id"))
    assert (snapshot.num_rows, snapshot.metrics) == (100, {"total": 4950})
    assert collect_rows(snapshot.table) == collect_rows(snapshot.table.select("*"))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1


def test_store_writes_to_checkpoint_dir(spark):
    paths = scratch.store(spark.range(10)).inputFiles()
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert paths and all(files.is_within(spark, path, checkpoint_dir) for path in paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.master": master}, sparkContext=context, _jvm=object()
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.checkpoint_root(session)


def test_local_session_falls_back_to_warehouse_dir(spark, tmp_path):
    checkpoint_dirs = []
    session = SimpleNamespace(
        conf={"spark.master": "local[2]", "spark.sql.warehouse.dir": str(tmp_path)},
        sparkContext=SimpleNamespace(
            getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
        ),
        _jvm=spark._jvm,
        _jsparkSession=spark._jsparkSession,
    )
    assert (
        [scratch.checkpoint_root(session)]
        == checkpoint_dirs
        == list(map(str, tmp_path.iterdir()))
    )


def test_scratch_folder_and_broadcast_budget_use_only_public_api():
    memory_conf = {"spark.driver.memory": "4G", "spark.executor.memory": "1600"}
    session = SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: "hdfs:///scratch", **memory_conf}
    )
    assert scratch.scratch_folder(session, "x").startswith(
        "hdfs:///scratch/tallyfence-x-"
    )
    assert sizes.broadcast_budget(session) == 100 * 1024**2


def test_incomplete_commit_is_not_visible_to_readers(spark, tmp_path):
    folder = CommitFolder(spark, str(tmp_path))
    schema = spark.range(0).schema
    with folder.commit() as commit:
        commit.write("ids", spark.range(1))
    with pytest.raises(InterruptedError), folder.commit() as commit:
        commit.write("ids", spark.range(50, 60))
        raise InterruptedError
    assert_rows_equal(folder.read_latest("ids", schema), [(0,)])
    with folder.commit() as commit:
        commit.write("ids", spark.range(1, 2))
    assert_rows_equal(folder.read_latest("ids", schema), [(1,)])
    assert_rows_equal(folder.read_all("ids", schema), [(0,), (1,)])


@pytest.mark.parametrize(
    ("path", "within"),
    [
        ("/a/out", True),
        ("file:/a/x/../out/b", True),
        ("/a/outer", False),
        ("/a", False),
    ],
)
def test_is_within_normalizes_paths(spark, path, within):
    assert files.is_within(spark, path, "/a/out/") == within
