"""Tests for atomic multi-table commits and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from offblock.errors import ConcurrentUpdateError
from offblock.scratch import materialize, pinned_step, scratch_scope, get_checkpoint_dir
from offblock.sources.store import PARTITION_COLUMN, SET_ASIDE, Store, source_file
from tests.planning import get_query_plan


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_replace_overwrites_table_and_retains_previous_versions(spark, store):
    for count in range(1, 7):
        with store.update() as update:
            update.replace("numbers", spark.range(count, numPartitions=1))
        assert Store(spark, store.root).snapshot().version == count
    assert ids(store.read("numbers")) == [0, 1, 2, 3, 4, 5]
    assert ids(store.snapshot(2).read("numbers")) == [0, 1]


def test_writes_are_isolated_until_commit(spark, store):
    with store.update() as update:
        update.replace_all({"a": spark.range(1), "b": spark.range(2)})
        assert ids(update.read("b")) == [0, 1]
        assert store.snapshot().names() == []
    assert store.snapshot().names() == ["a", "b"]


def test_failed_write_aborts_entire_update(spark, store):
    with store.update() as update:
        update.replace("a", spark.range(1))
    failing_df = spark.range(1).filter(F.assert_true(F.col("id") > 0).isNull())
    with pytest.raises(PySparkException), store.update() as update:
        update.replace_all({"a": spark.range(5), "b": failing_df})
    assert ids(store.read("a")) == [0]
    with pytest.raises(KeyError, match="no table b"):
        store.read("b")


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentUpdateError), store.update() as stale_update:
        stale_update.replace("a", spark.range(1))
        with Store(spark, store.root).update() as concurrent_update:
            concurrent_update.replace("a", spark.range(2))
    assert ids(store.read("a")) == [0, 1]


def test_replaces_individual_files_and_lists_unreferenced_paths(spark, tmp_path):
    store = Store(spark, tmp_path / "a store é")
    partition_columns = {PARTITION_COLUMN: F.floor(F.col("id") / 10)}
    for _ in range(2):
        with store.update() as update:
            update.replace(
                "numbers",
                spark.range(30, numPartitions=6).withColumns(partition_columns),
            )
    unchanged_paths = store.snapshot().paths("numbers", [0])
    with store.update() as update:
        (file,) = update.read("numbers").filter("id = 17").select(source_file()).first()
        stale_entries = [file, *update.entries("numbers", [2])]
        update.exchange(
            "numbers",
            stale_entries,
            spark.range(25, 45, 10).withColumns(partition_columns),
        )
        with pytest.raises(ValueError, match="does not hold"):
            update.exchange("numbers", [file], spark.range(0))
    assert ids(store.read("numbers")) == [*range(15), 25, 35]
    assert store.read("numbers").columns == ["id"]
    assert store.snapshot().paths("numbers", [0]) == unchanged_paths
    assert ids(store.snapshot().read("numbers", [1])) == [*range(10, 15)]

    first_write_dir = str(Path(store.snapshot(1).paths("numbers")[0]).parent)
    assert list(store.unused_paths(versions_kept=2)) == [first_write_dir]
    assert list(store.unused_paths()) == [
        first_write_dir,
        *(f"{store.root}/{entry}" for entry in stale_entries),
    ]

    store.snapshot().create_views()
    pruned_df = spark.sql("SELECT id FROM numbers WHERE part IN (1, 3)")
    assert ids(pruned_df) == [
        *range(10, 15),
        35,
    ] and "PartitionFilters: [part" in get_query_plan(pruned_df)


@pytest.mark.parametrize("count", [0, 1, 5])
def test_replace_split_populates_two_tables(spark, store, count):
    odd_record = F.when(
        F.col("id") % 2 == 1, F.struct(F.col("id").cast("string").alias("id"))
    )
    with store.update() as update:
        written_df = update.replace_split(
            "even", ["id"], "odd", spark.range(count).withColumn(SET_ASIDE, odd_record)
        )
        assert ids(written_df) == [*range(count)]
        update.append("odd", spark.sql("SELECT '9' AS id"))
    assert ids(store.read("even")) == [*range(0, count, 2)]
    assert ids(store.read("odd")) == [*map(str, range(1, count, 2)), "9"]


def test_table_note_is_invalidated_when_table_changes(spark, store):
    with store.update() as update:
        update.append("numbers", spark.range(1))
        update.set_note("numbers", "checked")
    assert store.snapshot().note("numbers") == "checked"
    with store.update() as update:
        update.append("numbers", spark.range(2))
    assert store.snapshot().note("numbers") is None
    assert ids(store.read("numbers")) == [0, 0, 1]


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    outer_df = materialize(spark.range(2))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert all(
            str(checkpoint_dir) in file
            for file in materialize(spark.range(3)).inputFiles()
        )
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert ids(outer_df) == [0, 1]


def test_pinned_step_cleans_up_intermediate_results(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.iterdir())
    result_df = pinned_step(lambda count: materialize(materialize(spark.range(count))))(
        3
    )
    assert (
        ids(result_df) == [0, 1, 2]
        and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
