"""Test that scratch directories use shared storage and are deleted once no longer needed."""

from types import SimpleNamespace

import pytest

from retailflow.operators import graph
from retailflow.session import run_concurrently
from retailflow.sources import scratch
from retailflow.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialized,
    scratch_scope,
)
from retailflow.streaming.runtime import running
from tests.support.compare import collect_sorted_tuples


def test_scratch_space_uses_shared_checkpoint_directory(watched_spark, tmp_path):
    shared_dir = tmp_path / "shared[1]"
    watched_spark.conf.set(scratch.SHARED_FOLDER_SETTING, str(shared_dir))
    assert materialize(watched_spark.range(3), "numbers").count() == 3
    assert list(shared_dir.glob("numbers-*/*.parquet"))


def test_shared_root_raises_on_cluster_without_shared_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.shared_root(cluster_session)


def test_scope_cleans_up_only_its_own_directories(watched_spark, scratch_in_use):
    df = materialize(watched_spark.range(3), "before")
    with scratch_scope():
        run_concurrently(watched_spark, lambda: materialize(df, "in-a-thread"))
        with pytest.raises(KeyError), scratch_scope():
            materialize(df, "inner")
            raise KeyError
        assert scratch_in_use() == ["before", "in-a-thread"]
        scratch.scratch_folder(watched_spark, "database")
    assert materialize(df, "after").count() == 3
    assert scratch_in_use() == ["after", "before", "database"]


def test_materialized_decorator_cleans_up_intermediate_results(
    watched_spark, scratch_in_use
):
    @materialized("result")
    def to_odd_numbers(df):
        return materialize(df.selectExpr("2 * id AS id"), "doubled").selectExpr(
            "id + 1 AS id"
        )

    with scratch_scope():
        result = to_odd_numbers(materialize(watched_spark.range(2), "input"))
        assert scratch_in_use() == ["input", "result"]
        assert collect_sorted_tuples(result) == [(1,), (3,)]
    assert scratch_in_use() == []


def test_iteration_checkpoint_retains_only_latest_state(watched_spark, scratch_in_use):
    df = watched_spark.range(1)
    checkpoint = IterationCheckpoint("counter")
    for _ in range(3):
        df = checkpoint.advance(df.selectExpr("id + 1 AS id"))
        assert scratch_in_use() == ["counter"]
    assert collect_sorted_tuples(df) == [(3,)]


def test_connected_components_retains_only_required_checkpoints(
    watched_spark, scratch_in_use
):
    labels = graph.connected_components(
        watched_spark.range(30).selectExpr("id a", "id + 1 b")
    )
    assert [name for name in scratch_in_use() if name != "merged-nodes"] == ["links"]
    assert collect_sorted_tuples(labels.groupBy("component").count(), "count") == [
        (31,)
    ]


def test_stream_cleans_up_scratch_space_between_batches(
    watched_spark, scratch_in_use, tmp_path
):
    watched_spark.range(0, 3, 1, 3).write.parquet(f"{tmp_path}/source")
    reader = watched_spark.readStream.schema("id long").option("maxFilesPerTrigger", 1)
    batch_results = []

    def process_batch(batch) -> None:
        batch_results.append((materialize(batch, "batch").count(), scratch_in_use()))

    with running(f"{tmp_path}/checkpoints") as streams:
        streams.each_batch(
            "numbers", reader.parquet(f"{tmp_path}/source"), process_batch
        )
    assert batch_results == [(1, ["batch"])] * 3
    assert scratch_in_use() == []
