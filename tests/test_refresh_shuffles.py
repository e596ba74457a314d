"""Tests that a refresh avoids unnecessary shuffles of large tables without changing the stored views."""

from datetime import datetime
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.building import build_hospital
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from wardbook import Hospital, Store
from wardbook.loads.mirror import MirrorTable
from wardbook.plans import facts, views
from wardbook.refresh.nightly import refresh_for_local_day
from wardbook.refresh.snapshot import ensure_snapshot_tables
from wardbook.sources.schemas import BILL_LINES


@pytest.fixture
def gathered(monkeypatch):
    """Record, for each table written, whether a rebalance shuffle preceded the write."""
    rebalanced_by_table = {}
    explain_lock = Lock()
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        with explain_lock:
            rebalanced_by_table[Path(path).parent.name] = (
                "REBALANCE" in get_physical_plan(writer._df)
            )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return rebalanced_by_table


def test_write_skips_rebalance_after_shuffle_join(
    spark, settings, awkward_source, tmp_path, gathered
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    hospital = Hospital.from_folder(spark, awkward_source)
    hospital = hospital.replacing(change_feed=hospital.change_feed.limit(0))
    refresh_for_local_day(spark, hospital, tmp_path, "UTC", datetime(2024, 3, 10, 12))
    assert {name for name in gathered if gathered[name]} == {
        views.ADMISSIONS,
        views.APPOINTMENTS,
        views.PATIENTS,
    }
    for name, build_view in views.get_view_builders(spark, hospital).items():
        assert_same_rows(Store(spark, tmp_path).read(name).drop("month"), build_view())


def test_encounter_lookup_runs_only_for_lines_not_classified_by_statement(
    spark, tmp_path, monkeypatch
):
    hospital = build_hospital(
        spark,
        patient_visits=[
            {"id": visit_id, "dealing_type": dealing_type}
            for visit_id, dealing_type in ((1, 1), (2, 2), (3, 1), (3, 1))
        ],
        admissions=[{"id": 2, "dealing_type": 1}],
        patient_statement=[
            {
                "status": 3,
                "encounter_id": encounter_id,
                "patient_type_id": patient_type_id,
            }
            for encounter_id, patient_type_id in (
                (1, 2),
                (2, 2),
                (2, 1),
                (9, 2),
                (3, 2),
            )
        ],
        bill_services=[
            {"statement_id": statement_id, "encounter_id": encounter_id, "action_id": 1}
            for statement_id, encounter_id in (
                (1, 1),
                (2, 2),
                (3, 2),
                (4, 9),
                (1, 2),
                (2, 1),
                (5, 3),
            )
        ],
    )
    expected_views = views.build_all_views(spark, hospital)
    looked_up_ids = []
    original_with_revenue_type = facts.with_revenue_type

    def record_and_look_up(lines_df, source):
        looked_up_ids.extend(collect_sorted_rows(lines_df, "id"))
        return original_with_revenue_type(lines_df, source)

    monkeypatch.setattr(facts, "with_revenue_type", record_and_look_up)
    snapshot = ensure_snapshot_tables(
        Store(spark, tmp_path), hospital, [views.REVENUE, views.TO_COLLECT]
    )
    assert looked_up_ids == [(5,), (6,), (7,)]
    for name in (views.REVENUE, views.TO_COLLECT):
        assert_same_rows(snapshot.read(name).drop("month"), expected_views[name])


@pytest.mark.parametrize("in_order", [True, False])
def test_mirror_load_rebalances_only_when_ids_are_not_clustered(
    spark, tmp_path, gathered, in_order
):
    mirror = MirrorTable(BILL_LINES)
    row_index = F.col("id")
    shard = F.floor(row_index / 10) if in_order else row_index % 10
    ids_df = spark.range(100, numPartitions=10).select(
        (shard * mirror.stored.ids_per_shard + row_index).alias("id")
    )
    with Store(spark, tmp_path).publishing() as draft:
        mirror.load(draft, BILL_LINES.conform(ids_df))
    assert gathered == {mirror.stored.settled: not in_order}
    assert len(mirror.read(draft).inputFiles()) == 10 and collect_sorted_rows(
        mirror.read(draft), "id"
    ) == collect_sorted_rows(ids_df)
