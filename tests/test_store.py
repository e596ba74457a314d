"""Tests for atomic publishing, partition overwrites and upserts."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from wardbook import Store, TargetExists
from wardbook.sources import files
from wardbook.sources.keyed import KeyedTable

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "with a blank & 100%")


@pytest.fixture
def monthly(spark):
    return spark.sql(
        "SELECT * FROM VALUES (DATE '2024-01-01', 1), (DATE '2024-02-01', 2), (NULL, 3) AS t (month, id)"
    )


def test_failed_draft_is_rolled_back(spark, store):
    store.start_with("numbers", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.publishing() as draft:
        draft.replace("numbers", spark.range(5))
        draft.replace("more", spark.range(5))
        draft.notes["done"] = True
        assert draft.read("numbers").count() == 5
        raise ZeroDivisionError
    snapshot = Store(spark, store.path).current()
    assert (snapshot.read("numbers").count(), "more" in snapshot, snapshot.notes) == (
        2,
        False,
        {},
    )


def test_rejects_path_with_glob_pattern(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Store(spark, tmp_path / "run[1]")


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    store.start_with("numbers", spark.range(2))
    snapshot_df = store.read("numbers")
    with Store(spark, store.path).publishing() as draft:
        draft.replace("numbers", spark.range(5))
    assert (snapshot_df.count(), store.read("numbers").count()) == (2, 5)


def test_concurrent_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(TargetExists), store.publishing() as stale_draft:
        stale_draft.replace("numbers", spark.range(1))
        Store(spark, store.path).start_with("numbers", spark.range(3))
    assert store.read("numbers").count() == 3


def test_partitions_are_read_overwritten_and_cleared_independently(store, monthly):
    store.start_with("rows", monthly, ["month"])
    assert collect_sorted_rows(store.read("rows")) == [
        (None, 3),
        (JANUARY, 1),
        (FEBRUARY, 2),
    ]
    null_partition_files = store.read("rows", month=[None]).inputFiles()
    with store.publishing() as draft:
        draft.replace_partitions(
            "rows",
            monthly.filter("id = 1").withColumn("id", F.lit(7)),
            month=[JANUARY, FEBRUARY],
        )
    assert collect_sorted_rows(store.read("rows")) == [(None, 3), (JANUARY, 7)]
    assert store.read("rows", month=[None]).inputFiles() == null_partition_files
    assert store.read("rows", month=[FEBRUARY]).dtypes == monthly.dtypes


def test_read_raises_on_unknown_table_or_partition_column(store, monthly):
    store.start_with("rows", monthly)
    with pytest.raises(LookupError, match="no table other"):
        store.read("other")
    with pytest.raises(ValueError, match="not partitioned by month"):
        store.read("rows", month=[JANUARY])


def test_small_appends_are_compacted_and_old_folders_retired(spark, store):
    for i in range(18):
        with store.publishing() as draft:
            draft.append("numbers", spark.range(i, i + 1, 1, 1))
    assert collect_sorted_rows(store.read("numbers")) == [(i,) for i in range(18)]
    assert (len(store.current().folders("numbers")), len(store.retired_folders())) == (
        2,
        17,
    )


def test_route_writes_each_table_with_its_own_columns(store, monthly):
    with store.publishing() as draft:
        destination = F.when(F.col("month").isNull(), "undated").otherwise("dated")
        draft.route(
            monthly,
            destination,
            {"dated": ["id", "month"], "undated": ["id"], "unused": ["id"]},
        )
    assert collect_sorted_rows(store.read("dated")) == [(1, JANUARY), (2, FEBRUARY)]
    assert (
        collect_sorted_rows(store.read("undated")),
        collect_sorted_rows(store.read("unused")),
    ) == ([(3,)], [])


@pytest.fixture
def counters(spark, store):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = KeyedTable("counters", ["id"], sum_by_id, ids_per_shard=50_000)
    table.start_with(store, build_unit_count_rows(spark, 0, 150_000))
    return table


def build_unit_count_rows(spark, start, end):
    return spark.range(start, end).withColumn("n", F.lit(1).cast("bigint"))


def test_upsert_rewrites_hot_shard_and_defers_sparse_changes(spark, store, counters):
    cold_shard_files = set(store.read(counters.settled, shard=[0, 1]).inputFiles())
    for _ in range(2):
        with store.publishing() as draft:
            counters.upsert(
                draft,
                build_unit_count_rows(spark, 5, 6).unionByName(
                    build_unit_count_rows(spark, 120_000, 160_000)
                ),
            )
    assert (
        set(store.read(counters.settled, shard=[0, 1]).inputFiles()) == cold_shard_files
    )
    assert collect_sorted_rows(store.read(counters.waiting), "id") == [(5,), (5,)]
    assert collect_sorted_rows(counters.read(store.current()).groupBy("n").count()) == [
        (1, 119_999),
        (2, 10_000),
        (3, 30_001),
    ]


def test_staged_files_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with files.staging(spark) as stage:
        staged_files = [
            Path(file.removeprefix("file://"))
            for file in stage(spark.range(3)).inputFiles()
        ]
        assert all(
            file.exists()
            and file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in staged_files
        )
    assert not any(file.exists() for file in staged_files)


def test_materialized_files_persist_until_released(spark):
    df = files.materialize(spark.range(3))
    materialized_files = df.inputFiles()
    assert df.count() == 3 and all(
        files.exists(spark, file) for file in materialized_files
    )
    files.release_results(spark)
    assert not any(files.exists(spark, file) for file in materialized_files)


def test_cluster_requires_checkpoint_dir():
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.new_work_folder(unconfigured_spark, "anything")
