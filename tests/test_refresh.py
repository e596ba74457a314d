"""Tests for snapshot contents, the files a refresh reads and rewrites, and the state after a failed refresh."""

from datetime import date
from shutil import copytree

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import build_change_row, build_hospital
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_spec,
)
from wardbook import CheckFailed, Hospital, Store
from wardbook.plans.views import (
    ADMISSIONS,
    APPOINTMENTS,
    REVENUE,
    TO_COLLECT,
    build_all_views,
    view_revenue_lines,
)
from wardbook.refresh.clock_values import CLOCK_VALUES, refresh_clock_changes
from wardbook.refresh.incremental import (
    refresh_operations_incremental,
    refresh_revenue_incremental,
    refresh_to_collect_window,
)
from wardbook.refresh.run_log import read_run_history
from wardbook.refresh.scorecard import executive_monthly_scorecard
from wardbook.refresh.snapshot import import_revenue_period, refresh_daily_snapshot
from wardbook.refresh.star import DIMENSION_KEYS, build_star_schema
from wardbook.sources.files import materialize
from wardbook.sources.store import StoreVersion

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


@pytest.fixture
def moving_bill(spark):
    """Return a source whose change feed moves February's only statement to April.

    March's statement gets a no-op update, and January's has no change record.
    """
    return build_hospital(
        spark,
        patient_statement=[
            {"status": 3, "issue_date": str(month)}
            for month in (JANUARY, FEBRUARY, MARCH)
        ],
        bill_services=[
            {"statement_id": statement_id, "action_id": 1}
            for statement_id in (1, 2, 2, 3)
        ],
        change_feed=[
            build_change_row(
                1, "patient_statement", "U", 2, status=3, issue_date=str(APRIL)
            ),
            build_change_row(
                2, "patient_statement", "U", 3, status=3, issue_date=str(MARCH)
            ),
        ],
    )


def test_full_refresh_replaces_snapshot_atomically_and_recovers_from_failure(
    spark, moving_bill, awkward_source, tmp_path, stopping
):
    store = Store(spark, tmp_path)
    refresh_daily_snapshot(spark, awkward_source, tmp_path)
    with stopping(tmp_path, version=2):
        refresh_daily_snapshot(spark, moving_bill, tmp_path)
    for name, view_df in build_all_views(spark, awkward_source).items():
        assert_same_rows(store.read(name).drop("month"), view_df)

    refresh_daily_snapshot(spark, moving_bill, tmp_path)
    for name, view_df in build_all_views(spark, moving_bill).items():
        assert_same_rows(store.read(name).drop("month"), view_df)
    runs = read_run_history(store).orderBy("recorded_at").collect()
    assert [run.status for run in runs] == ["succeeded", "failed", "succeeded"]


def test_view_with_join_fanout_is_not_published(spark, tmp_path):
    duplicate_key_source = build_hospital(
        spark, patients=[{"id": 1}, {"id": 1}], patient_visits=[{"patient_id": 1}]
    )
    with pytest.raises(CheckFailed, match="view_visits"):
        refresh_daily_snapshot(spark, duplicate_key_source, tmp_path)
    store = Store(spark, tmp_path)
    assert not store.current().tables
    assert "differs from its source" in read_run_history(store).first().error


@pytest.mark.parametrize("column", ["net_amount", "action_id"])
def test_missing_source_column_fails_refresh_and_preserves_snapshot(
    spark, awkward_source, tmp_path, column
):
    source = copytree(awkward_source, tmp_path / "source")
    store = Store(spark, tmp_path / "target")
    import_revenue_period(spark, source, store.path)
    published_tables = store.current().tables
    lines_path = source / "bill_services.parquet"
    pq.write_table(pq.read_table(lines_path).drop_columns(column), lines_path)
    with pytest.raises(CheckFailed, match=column):
        refresh_daily_snapshot(spark, source, store.path)
    assert (
        store.current().tables == published_tables
        and read_run_history(store).first().status == "failed"
    )


def test_refresh_scans_bill_lines_three_times_without_auto_broadcast(
    spark, settings, moving_bill, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows_read = spark.sparkContext.accumulator(0)
    lines_df = moving_bill.bill_services.coalesce(1)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_source = moving_bill.replacing(
        bill_services=lines_df.mapInArrow(count_rows, lines_df.schema)
    )
    refresh_daily_snapshot(spark, instrumented_source, tmp_path)
    assert rows_read.value == 3 * lines_df.count()


def test_import_prunes_partitions_and_columns(spark, moving_bill, tmp_path):
    import_revenue_period(spark, moving_bill, tmp_path)
    imported_df = import_revenue_period(
        spark, tmp_path / "no source", tmp_path, FEBRUARY, date(2024, 2, 10), ["id"]
    )
    assert collect_sorted_rows(imported_df) == [(2,), (3,)]
    assert all("month=2024-02-01" in file for file in imported_df.inputFiles())
    assert "ReadSchema: struct<id:bigint,billing_date:date>" in get_physical_plan(
        imported_df
    )


def test_incremental_refresh_rewrites_only_changed_partitions(
    spark, moving_bill, tmp_path, stopping
):
    store = Store(spark, tmp_path)
    with stopping(tmp_path, version=2):
        refresh_revenue_incremental(spark, moving_bill, tmp_path)
    unchanged_partitions = store.current().folders(REVENUE, month=[JANUARY, MARCH])

    report_df = refresh_revenue_incremental(spark, moving_bill, tmp_path)
    line_counts = collect_sorted_rows(report_df, "month", "lines_before", "lines_after")
    assert line_counts == [
        (JANUARY, 1, 1),
        (FEBRUARY, 2, 0),
        (MARCH, 1, 1),
        (APRIL, 0, 2),
    ]
    assert (
        store.current().folders(REVENUE, month=[JANUARY, FEBRUARY, MARCH])
        == unchanged_partitions
    )

    refreshed_tables = store.current().tables
    refresh_revenue_incremental(spark, moving_bill, tmp_path)
    assert store.current().tables == refreshed_tables


def test_refresh_without_new_extract_skips_payload_parsing_and_partition_reads(
    spark, moving_bill, tmp_path, monkeypatch
):
    refresh_revenue_incremental(spark, moving_bill, tmp_path)
    tables_read, original_read = [], StoreVersion.read
    monkeypatch.setattr(
        StoreVersion,
        "read",
        lambda self, name, **filters: tables_read.append(name)
        or original_read(self, name, **filters),
    )
    unreadable_feed_df = materialize(moving_bill.change_feed).withColumn(
        "payload", F.raise_error("a payload was read")
    )
    report_df = refresh_revenue_incremental(
        spark, moving_bill.replacing(change_feed=unreadable_feed_df), tmp_path
    )
    assert collect_sorted_rows(report_df, "month", "lines_before", "lines_after") == [
        (JANUARY, 1, 1),
        (MARCH, 1, 1),
        (APRIL, 2, 2),
    ]
    assert REVENUE not in tables_read


def test_extracts_are_reapplied_after_full_refresh(spark, moving_bill, tmp_path):
    refresh_revenue_incremental(spark, moving_bill, tmp_path)
    refresh_daily_snapshot(spark, moving_bill, tmp_path)
    report_df = refresh_revenue_incremental(spark, moving_bill, tmp_path)
    assert collect_sorted_rows(report_df, "lines_before", "lines_after") == [
        (0, 2),
        (1, 1),
        (1, 1),
        (2, 0),
    ]


def test_operations_refresh_rewrites_only_partitions_affected_by_feed_or_as_of_date(
    spark, tmp_path, stopping
):
    closed_admission = {"admission_date": "2024-01-02", "discharge_date": "2024-01-05"}
    admissions = [closed_admission, {"admission_date": "2024-02-20"}]
    appointments = [
        {"status": 3, "appointment_date": str(JANUARY)},
        {"status": 1, "appointment_date": "2024-03-20"},
    ]
    feed = [
        build_change_row(1, "admissions", "D", 3),
        build_change_row(2, "admissions", "U", 1, **closed_admission),
    ]
    feed.append(build_change_row(3, "appointments", "X", 1))
    hospital = build_hospital(
        spark, admissions=[*admissions, {}], appointments=appointments, change_feed=feed
    )
    store = Store(spark, tmp_path)
    with stopping(tmp_path, version=2):
        refresh_operations_incremental(spark, hospital, tmp_path, APRIL)
    first_version = store.current()

    assert collect_sorted_rows(
        refresh_operations_incremental(spark, hospital, tmp_path, APRIL)
    ) == [
        (ADMISSIONS, None, 1, 0, 0, 0, 1),
        (ADMISSIONS, JANUARY, 1, 1, 3, 3, 0),
        (ADMISSIONS, FEBRUARY, 1, 1, 19, 41, 1),
        (APPOINTMENTS, JANUARY, 1, 1, 0, 0, 0),
        (APPOINTMENTS, MARCH, 1, 1, 0, 1, 1),
    ]
    second_version = store.current()
    expected_views = build_all_views(
        spark,
        build_hospital(spark, admissions=admissions, appointments=appointments),
        APRIL,
    )
    for name in (ADMISSIONS, APPOINTMENTS):
        assert_same_rows(second_version.read(name).drop("month"), expected_views[name])
        assert second_version.folders(name, month=[JANUARY]) == first_version.folders(
            name, month=[JANUARY]
        )
    assert collect_sorted_rows(
        second_version.read("rejected_changes"), "change_id", "verdict"
    ) == [(3, "unknown_op")]

    refresh_operations_incremental(spark, hospital, tmp_path, APRIL)
    assert store.current().tables == second_version.tables


def test_successive_incremental_refreshes_match_full_rebuild(
    spark, awkward_source, tmp_path
):
    hospital = Hospital.from_folder(spark, awkward_source)
    first_week_df = hospital.change_feed.filter("extract_date < '2024-03-18'")
    refresh_revenue_incremental(
        spark, hospital.replacing(change_feed=first_week_df), tmp_path
    )
    refresh_revenue_incremental(spark, hospital, tmp_path)
    merged_source = build_hospital(
        spark,
        bill_services=run_spec("merged_bill_lines", awkward_source).to_pylist(),
        patient_statement=run_spec("merged_statements", awkward_source).to_pylist(),
    ).replacing(patient_visits=hospital.patient_visits, admissions=hospital.admissions)
    assert_same_rows(
        Store(spark, tmp_path).read(REVENUE).drop("month"),
        view_revenue_lines(spark, merged_source),
    )


def test_window_refresh_clears_selected_partitions_and_leaves_others_stale(
    spark, moving_bill, tmp_path
):
    store = Store(spark, tmp_path)
    refresh_to_collect_window(spark, moving_bill, tmp_path, months=[])
    other_partitions = store.current().folders(TO_COLLECT, month=[JANUARY, MARCH])
    report_df = refresh_to_collect_window(
        spark, moving_bill, tmp_path, months=[date(2024, 2, 15)]
    )
    assert collect_sorted_rows(report_df, "month", "stored_rows", "drift") == [
        (JANUARY, 1, 0),
        (MARCH, 1, 0),
        (APRIL, 0, -20),
    ]
    assert store.current().folders(TO_COLLECT) == other_partitions


def test_advancing_as_of_date_matches_fresh_snapshot(spark, awkward_source, tmp_path):
    def build_snapshot(folder: str, *dates: date):
        for previous_date, today in zip(dates, dates[1:]):
            refresh_clock_changes(
                spark, awkward_source, tmp_path / folder, previous_date, today
            )
        return CLOCK_VALUES.read(Store(spark, tmp_path / folder).current()).select(
            "id", "field", "value"
        )

    assert_same_rows(
        build_snapshot("moved", date(2023, 12, 31), MARCH, APRIL),
        build_snapshot("fresh", APRIL, APRIL),
    )


def test_joining_all_dimensions_preserves_fact_rows(spark, awkward_source, tmp_path):
    fact_df = joined_df = build_star_schema(spark, awkward_source, tmp_path)
    star = Store(spark, tmp_path).current()
    for name, key in DIMENSION_KEYS.items():
        joined_df = joined_df.join(star.read(name).select(key), key)
        assert name == "dim_date" or collect_sorted_rows(
            star.read(name).filter(f"{key} = -1"), "name"
        ) == [("Unknown",)]
    assert_same_rows(joined_df.select(fact_df.columns), fact_df)
    days = [day for (day,) in collect_sorted_rows(star.read("dim_date"), "day")]
    assert len(days) == (days[-1] - days[0]).days + 1 > 366


def test_star_schema_with_duplicate_dimension_key_is_not_published(
    spark, moving_bill, tmp_path
):
    patients_df = build_hospital(spark, patients=[{"id": 1}, {"id": 1}]).patients
    with pytest.raises(CheckFailed, match="patient_key"):
        build_star_schema(spark, moving_bill.replacing(patients=patients_df), tmp_path)
    assert not Store(spark, tmp_path).current().tables


def test_scorecard_overwrites_previous_version(
    spark, awkward_source, moving_bill, tmp_path
):
    executive_monthly_scorecard(spark, awkward_source, tmp_path)
    executive_monthly_scorecard(spark, moving_bill, tmp_path)
    scorecard_df = Store(spark, tmp_path).read("scorecard")
    assert collect_sorted_rows(scorecard_df, "month", "net_revenue") == [
        (JANUARY, 10),
        (FEBRUARY, 20),
        (MARCH, 10),
    ]
