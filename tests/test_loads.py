"""Tests for the load jobs: stored output, rejected input and rerun behavior."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.building import build_change_row, build_hospital
from tests.comparing import assert_same_rows, collect_sorted_rows, run_spec
from wardbook import CheckFailed, Hospital, Store, TargetExists
from wardbook.loads.beds import mark_occupied_beds
from wardbook.loads.billing import complete_bill_lines, derive_statements
from wardbook.loads.changes import (
    load_new_bill_lines,
    merge_bill_line_changes,
    merge_statement_changes,
    validate_change_feed,
)
from wardbook.loads.database import load_bookable_resources, load_hospital_database
from wardbook.loads.dimensions import load_dimension_tables
from wardbook.loads.mirror import MirrorTable
from wardbook.loads.normalized import load_normalized_database
from wardbook.plans.revenue import revenue_summary
from wardbook.sources.keyed import KeyedTable
from wardbook.sources.normalized import NORMALIZED_TABLES
from wardbook.sources.schemas import BILL_LINES, DATABASE_TABLES


def test_loaded_database_matches_source_and_is_not_overwritten(
    spark, awkward_source, empty_source, tmp_path
):
    load_hospital_database(spark, awkward_source, tmp_path / "first", "loaded_")
    with pytest.raises(TargetExists, match="loaded_his_core"):
        load_hospital_database(spark, empty_source, tmp_path / "second", "loaded_")
    stored = Hospital.from_catalog(spark, "loaded_")
    source = Hospital.from_folder(spark, awkward_source)
    for table in DATABASE_TABLES:
        assert_same_rows(stored.table(table.name), source.table(table.name))
    assert_same_rows(revenue_summary(spark, stored), revenue_summary(spark, source))


def test_load_interrupted_during_write_or_registration_can_be_retried(
    spark, small_source, tmp_path, stopping
):
    for version in (1, 2):
        with stopping(tmp_path / "stopped_tables", version):
            load_hospital_database(spark, small_source, tmp_path, "stopped_")
        assert bool(spark.catalog.listDatabases("stopped_*")) == (version == 2)
    result_df = load_hospital_database(spark, small_source, tmp_path, "stopped_")
    assert_same_rows(result_df, run_spec("table_descriptions", small_source))
    with pytest.raises(TargetExists):
        load_hospital_database(spark, small_source, tmp_path, "stopped_")


def test_normalized_load_validates_per_table_and_allows_overlapping_lookup_ids(
    spark, tmp_path
):
    def write_normalized_source(name: str, **rows_by_table: list[dict]):
        (tmp_path / name).mkdir()
        for table in NORMALIZED_TABLES:
            arrow_table = pa.Table.from_pylist(
                rows_by_table.get(table.name, []), to_arrow_schema(table.schema)
            )
            pq.write_table(arrow_table, tmp_path / name / f"{table.name}.parquet")
        return tmp_path / name

    with pytest.raises(CheckFailed, match="funds"):
        load_normalized_database(
            spark,
            write_normalized_source("twice", funds=[{"id": 1}] * 2),
            tmp_path / "target",
            "lists_",
        )
    source = write_normalized_source(
        "sound",
        countries=[{"id": 1, "title": "Northland"}],
        codes=[
            {"id": 1, "group_code": "HEAR_US", "title": "Radio", "is_active": False}
        ],
        classes=[{"id": 1, "title": "Shared"}],
        rooms=[{"id": 4, "class_id": 1}],
        beds=[{"id": 9, "room_id": 4, "status": 1}],
        patients=[
            {
                "id": 1,
                "nationality_id": 1,
                "hear_us": 1,
                "created_date": datetime(2024, 1, 1),
            }
        ],
        admissions=[
            {"id": 1, "patient_id": 1, "bed_id": 9},
            {"id": 2, "patient_id": 1, "bed_id": 1},
        ],
    )
    assert collect_sorted_rows(
        load_normalized_database(spark, source, tmp_path / "target", "lists_")
    ) == [
        ("classes", None, None, 1, None),
        ("classes", 1, "Shared", 1, None),
        ("codes", 1, "Radio", 1, None),
        ("countries", 1, "Northland", 1, None),
    ]
    assert all(
        spark.catalog.tableExists(f"lists_{table.namespace}.{table.name}")
        for table in NORMALIZED_TABLES
    )
    assert len(NORMALIZED_TABLES) == 18


def test_database_directory_missing_from_catalog_is_not_overwritten(
    spark, empty_source, tmp_path
):
    (tmp_path / "forgotten_his_billing").mkdir()
    with pytest.raises(TargetExists, match="forgotten_his_billing"):
        load_hospital_database(spark, empty_source, tmp_path, "forgotten_")


@pytest.mark.parametrize(
    "beds", [[{"id": 1}, {"id": 1}], [{"room_id": None}], [{"id": None}]]
)
def test_constraint_violation_creates_no_databases_or_files(spark, tmp_path, beds):
    with pytest.raises(CheckFailed, match="beds"):
        load_hospital_database(
            spark, build_hospital(spark, beds=beds), tmp_path, "broken_"
        )
    assert not spark.catalog.listDatabases("broken_*") and not list(tmp_path.iterdir())


def test_resources_table_in_scheduling_namespace_is_overwritten_on_rerun(
    spark, tmp_path
):
    for name in ("Earlier", "Later"):
        staff = [{"staff_type": "Doctor", "full_name": name}, {"staff_type": "doctor "}]
        load_bookable_resources(
            spark,
            build_hospital(spark, staff=staff),
            tmp_path / "with blank",
            "booking_",
        )
        assert collect_sorted_rows(spark.table("booking_appointment.resources")) == [
            (1, name)
        ]


def test_dimension_load_is_idempotent_and_keeps_section_columns(
    spark, awkward_source, tmp_path
):
    first_run_df = load_dimension_tables(spark, awkward_source, tmp_path)
    assert_same_rows(
        load_dimension_tables(spark, awkward_source, tmp_path), first_run_df
    )
    assert {"code", "foreign_title"} <= set(
        Store(spark, tmp_path).read("organization_sections").columns
    )


def test_admission_statement_ids_are_offset_past_visits_and_undated_rows_are_quarantined(
    spark, tmp_path
):
    hospital = build_hospital(
        spark,
        patient_visits=[{"id": 10_001, "visit_date": "2024-01-01"}],
        admissions=[{"id": 1}],
    )
    derive_statements(spark, hospital, tmp_path)
    store = Store(spark, tmp_path)
    assert collect_sorted_rows(store.read("patient_statement"), "id") == [(10_001,)]
    assert collect_sorted_rows(store.read("quarantine"), "id") == [(10_002,)]


def test_colliding_statement_ids_are_not_published(spark, tmp_path):
    with pytest.raises(CheckFailed, match="not unique"):
        derive_statements(
            spark,
            build_hospital(
                spark, patient_visits=[{"id": 9_999}], admissions=[{"id": -1}]
            ),
            tmp_path,
        )
    assert "patient_statement" not in Store(spark, tmp_path).current()


def test_orphan_bill_lines_are_quarantined_unchanged(spark, tmp_path):
    hospital = build_hospital(
        spark,
        patient_statement=[{}],
        bill_services=[{}, {"statement_id": 9, "staff_id": 4}],
    )
    assert collect_sorted_rows(
        complete_bill_lines(spark, hospital, tmp_path), "id", "changed"
    ) == [(1, False)]
    assert_same_rows(
        Store(spark, tmp_path).read("quarantine"),
        hospital.bill_services.where("id = 2"),
    )


@pytest.mark.parametrize("consistent, patient", [(False, 9), (True, 6)])
def test_mark_occupied_beds_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, stopping, consistent, patient
):
    admissions = """
        id,patient_id,bed_id,status
        5,9,1,1
        6,6,1,2
    """
    hospital = build_hospital(spark, beds=[{}], admissions=admissions)
    with stopping(tmp_path, version=2):
        mark_occupied_beds(spark, hospital, tmp_path, consistent)
    assert_same_rows(Store(spark, tmp_path).read("beds"), hospital.beds)
    for _ in range(2):
        beds_df = mark_occupied_beds(spark, hospital, tmp_path, consistent)
        assert collect_sorted_rows(beds_df, "status", "admission_id", "patient_id") == [
            (2, 6, patient)
        ]


def test_validation_stores_typed_changes_and_raw_rejects(spark, tmp_path):
    valid_change = build_change_row(1, "bill_services", "I", 7, net_amount="12.50")
    truncated_change = {
        **build_change_row(2, "admissions", "U", 8),
        "payload": '{"patient',
    }
    validate_change_feed(
        spark,
        build_hospital(
            spark, change_feed=[valid_change, valid_change, truncated_change]
        ),
        tmp_path,
    )
    store = Store(spark, tmp_path)
    assert collect_sorted_rows(
        store.read("bill_services"), "id", "net_amount", "copies"
    ) == [(7, 12.5, 2)]
    assert collect_sorted_rows(
        store.read("rejected_changes"), "payload", "verdict"
    ) == [('{"patient', "malformed")]
    assert store.read("admissions").isEmpty()


def test_every_insert_is_appended_or_quarantined_exactly_once(
    spark, tmp_path, stopping
):
    feed = [
        {**build_change_row(1, "bill_services", "I", 2), "payload": "{}"},
        build_change_row(2, "bill_services", "I", 2, net_amount="2.00"),
        build_change_row(3, "bill_services", "I", 2, net_amount="3.00"),
        build_change_row(4, "bill_services", "I", 1),
        build_change_row(5, "bill_services", "U", 3),
    ]
    hospital = build_hospital(
        spark, bill_services=[{"net_amount": "1.00"}], change_feed=feed * 2
    )
    with stopping(tmp_path, version=2):
        load_new_bill_lines(spark, hospital, tmp_path)
    for _ in range(2):
        assert collect_sorted_rows(
            load_new_bill_lines(spark, hospital, tmp_path), "id"
        ) == [(2,)]
    store = Store(spark, tmp_path)
    assert collect_sorted_rows(store.read("bill_services"), "id", "net_amount") == [
        (1, 1),
        (2, 2),
    ]
    rejection_reasons = collect_sorted_rows(
        store.read("rejected_changes"), "change_id", "verdict"
    )
    assert rejection_reasons == [
        (1, "missing_required"),
        (3, "duplicate_id"),
        (4, "duplicate_id"),
    ]


def test_insert_with_trailing_text_in_payload_is_quarantined(spark, tmp_path):
    # The payloads are intentionally corrupted.
    inserts = [
        build_change_row(row_id, "bill_services", "I", row_id) for row_id in (1, 2, 3)
    ]
    feed = [
        row | {"payload": row["payload"] + suffix}
        for row, suffix in zip(inserts, ["", ",null]", ",{}] junk"])
    ]
    assert collect_sorted_rows(
        load_new_bill_lines(spark, build_hospital(spark, change_feed=feed), tmp_path),
        "id",
    ) == [(1,)]
    rejected_df = Store(spark, tmp_path).read("rejected_changes")
    assert collect_sorted_rows(rejected_df, "change_id", "verdict") == [
        (2, "malformed"),
        (3, "malformed"),
    ]


def test_stale_change_does_not_overwrite_newer_row_or_restore_deleted_row(
    spark, tmp_path
):
    feed = [
        build_change_row(5, "patient_statement", "D", 1, "2024-03-11"),
        build_change_row(6, "patient_statement", "U", 2, "2024-03-11", status=3),
        build_change_row(1, "patient_statement", "U", 1, "2024-03-12"),
        build_change_row(2, "patient_statement", "U", 2, "2024-03-12", status=4),
    ]
    hospital = build_hospital(spark, patient_statement=[{}, {}], change_feed=feed)
    merged_df = merge_statement_changes(spark, hospital, tmp_path, extracts_per_run=1)
    assert collect_sorted_rows(merged_df, "id", "status", "last_change_id") == [
        (2, 3, 6)
    ]


def test_extract_merge_resumes_after_interruption_and_rerun_is_noop(
    spark, awkward_source, tmp_path, stopping
):
    store = Store(spark, tmp_path)
    with stopping(tmp_path, version=3):
        merge_statement_changes(spark, awkward_source, tmp_path, extracts_per_run=3)
    assert list(store.current().notes["merged_extracts"]) == [
        "2024-03-11",
        "2024-03-12",
        "2024-03-13",
    ]

    merged_df = merge_statement_changes(
        spark, awkward_source, tmp_path, extracts_per_run=100
    )
    assert_same_rows(merged_df, run_spec("merged_statements", awkward_source))
    verdicts = collect_sorted_rows(
        run_spec("change_verdicts", awkward_source),
        "change_id",
        "verdict",
        "source_table",
    )
    expected_rejects = [
        row for row in verdicts if row[1] != "ok" and row[2] == "patient_statement"
    ]
    assert (
        collect_sorted_rows(
            store.read("rejected_changes"), "change_id", "verdict", "source_table"
        )
        == expected_rejects
    )

    tables_before_rerun = store.current().tables
    merge_statement_changes(spark, awkward_source, tmp_path)
    assert store.current().tables == tables_before_rerun


def test_extract_with_new_rows_is_merged_again(spark, tmp_path):
    feed = [
        build_change_row(1, "patient_statement", "I", 1),
        build_change_row(2, "patient_statement", "I", 2),
    ]
    for change_count in (1, 2):
        hospital = build_hospital(spark, change_feed=feed[:change_count])
        assert (
            merge_statement_changes(spark, hospital, tmp_path).count() == change_count
        )


def test_bill_line_merge_rerun_preserves_table_and_report(
    spark, awkward_source, tmp_path, stopping
):
    with stopping(tmp_path, version=2, published=True):
        merge_bill_line_changes(spark, awkward_source, tmp_path)
    report_df = merge_bill_line_changes(spark, awkward_source, tmp_path)
    assert_same_rows(report_df, run_spec("bill_line_effects", awkward_source))
    stored_df = MirrorTable(BILL_LINES).read(Store(spark, tmp_path).current())
    assert_same_rows(
        stored_df.select(BILL_LINES.columns),
        run_spec("merged_bill_lines", awkward_source),
    )


def test_merge_that_loses_rows_is_not_published(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "upsert", lambda self, draft, df: None)
    with pytest.raises(CheckFailed, match="did not move"):
        merge_bill_line_changes(
            spark,
            build_hospital(
                spark, change_feed=[build_change_row(1, "bill_services", "I", 1)]
            ),
            tmp_path,
        )
    assert "effects" not in Store(spark, tmp_path).current()
