"""Tests for streaming jobs across stops and restarts, and with late or duplicate data."""

from datetime import date, datetime
from itertools import count
from threading import Thread
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest

from tests.building import build_arrow_table, build_change_row, write_source
from tests.comparing import assert_same_rows, collect_sorted_rows
from wardbook import CheckFailed, Store
from wardbook.sources.schemas import TABLES
from wardbook.streaming.change_feed import (
    stream_appointment_upserts,
    stream_land_change_feed,
    stream_live_bed_occupancy,
)
from wardbook.streaming.records import stream_first_visits, stream_receipt_cashiers
from wardbook.streaming.totals import stream_hourly_collections

STREAMED_TABLES = {
    "stream_land_change_feed": ["change_feed"],
    "stream_appointment_upserts": ["change_feed"],
    "stream_live_bed_occupancy": ["change_feed"],
    "stream_revenue_totals": ["bill_services"],
    "stream_hourly_collections": ["statement_transactions"],
    "stream_first_visits": ["patient_visits"],
    "stream_receipt_cashiers": ["statement_transactions", "cashier_funds"],
}


class LandingZone:
    """A streaming file source with one landing directory per table."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.source = base_dir / "source"
        self.target = base_dir / "target"
        self.deliveries = count()
        for name in TABLES:
            (self.source / f"{name}.parquet").mkdir(parents=True)

    def deliver(self, **tables) -> None:
        for name, rows in tables.items():
            temp_file = self.source / "unfinished"
            pq.write_table(build_arrow_table(name, rows), temp_file)
            temp_file.rename(
                self.source / f"{name}.parquet" / f"{next(self.deliveries)}.parquet"
            )

    def run(self, job, **tables):
        self.deliver(**tables)
        return job(self.spark, self.source, self.target)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def test_single_file_source_rejects_continuous_runs_and_modified_rows(spark, tmp_path):
    source = write_source(tmp_path / "source", patient_visits=[{"patient_id": 1}])
    target = tmp_path / "target"
    stream_first_visits(spark, source, target)
    with pytest.raises(CheckFailed, match="can't be followed"):
        stream_first_visits(spark, source, target, every="1 minute")
    with pytest.raises(CheckFailed, match="changed or removed"):
        stream_first_visits(
            spark,
            write_source(tmp_path / "source", patient_visits=[{"patient_id": 2}]),
            target,
        )


def test_batch_size_limit_defers_files_without_data_loss(spark, landing):
    for visit_id in range(5):
        landing.deliver(patient_visits=[{"id": visit_id}])
    assert collect_sorted_rows(
        stream_first_visits(spark, landing.source, landing.target, batch_bytes=1),
        "visits",
    ) == [(5,)]
    assert Store(spark, landing.target).current().notes["last_batch"] == 4


def test_receipt_join_yields_one_row_per_receipt_regardless_of_arrival_order(landing):
    def run_join(**tables):
        return collect_sorted_rows(
            landing.run(stream_receipt_cashiers, **tables),
            "id",
            "cashier_rows",
            "staff_id",
        )

    assert run_join(cashier_funds=[{"id": 5, "receipt_id": 1, "staff_id": 50}]) == []
    assert run_join(statement_transactions=[{"id": 1}, {"id": 2}]) == [
        (1, 1, 50),
        (2, 0, None),
    ]
    assert run_join(cashier_funds=[{"id": 4, "receipt_id": 1, "staff_id": 60}]) == [
        (1, 2, 60),
        (2, 0, None),
    ]


def test_backdated_visit_becomes_first_visit(landing):
    landing.run(
        stream_first_visits,
        patient_visits=[{"id": 1}, {"id": 2, "visit_date": "2024-03-01"}],
    )
    first_visits_df = landing.run(
        stream_first_visits,
        patient_visits=[{"id": 3, "visit_date": "2019-01-01", "section_id": 8}],
    )
    assert collect_sorted_rows(first_visits_df) == [
        (1, 3, 3, date(2019, 1, 1), 8, date(2024, 3, 1))
    ]


def test_late_receipt_is_counted_in_its_event_time_hour(landing):
    on_time_rows = [
        {"id": 1, "created_date": "2021-03-14 02:00"},
        {"id": 2, "created_date": "2024-03-10 03:00"},
    ]
    landing.run(stream_hourly_collections, statement_transactions=on_time_rows)
    late_rows = [{"id": 3, "created_date": "2021-03-14 02:59"}]
    hourly_df = landing.run(stream_hourly_collections, statement_transactions=late_rows)
    assert collect_sorted_rows(hourly_df, "hour_start", "receipts") == [
        (datetime(2021, 3, 14, 2), 2),
        (datetime(2024, 3, 10, 3), 1),
    ]


def test_late_duplicate_change_is_deduplicated_and_landed_unmodified(spark, landing):
    first_change = {**build_change_row(1, "admissions", "I", 1), "source_table": ""}
    later_change = {
        **build_change_row(2, "admissions", "U", 1),
        "changed_at": "2026-01-01",
    }
    for batch in ([first_change], [later_change], [first_change, later_change]):
        landing.run(stream_land_change_feed, change_feed=batch)
    landed_df = Store(spark, landing.target).read("landed_changes")
    assert_same_rows(
        landed_df.select(TABLES["change_feed"].columns),
        build_arrow_table("change_feed", [first_change, later_change]),
    )


def test_duplicate_rejected_change_is_quarantined_once(spark, landing):
    for _ in range(2):
        landing.run(
            stream_appointment_upserts,
            change_feed=[build_change_row(1, "appointments", "X", 1)],
        )
    assert collect_sorted_rows(
        Store(spark, landing.target).read("rejected_changes"), "verdict"
    ) == [("unknown_op",)]


def test_transfers_and_discharges_free_beds(landing):
    def run_occupancy(**tables):
        return collect_sorted_rows(
            landing.run(stream_live_bed_occupancy, **tables), "section_id", "occupied"
        )

    beds = [{"section_id": 1, "status": 2}, {"section_id": 2}]
    assert run_occupancy(beds=beds, admissions=[{"bed_id": 1, "status": 1}]) == [
        (1, 1),
        (2, 0),
    ]
    assert run_occupancy(
        change_feed=[build_change_row(1, "admissions", "U", 1, bed_id=2, status=1)]
    ) == [(1, 0), (2, 1)]
    assert run_occupancy(
        change_feed=[build_change_row(2, "admissions", "U", 1, bed_id=2, status=5)]
    ) == [(1, 0), (2, 0)]


def test_rejects_target_with_missing_checkpoint(spark, landing):
    with Store(spark, landing.target).publishing() as draft:
        draft.notes["last_batch"] = 5
    with pytest.raises(CheckFailed, match="checkpoint is gone"):
        landing.run(stream_first_visits, patient_visits=[{}])


def test_running_stream_processes_new_files_until_stopped(spark, landing):
    stream_thread = Thread(
        target=stream_first_visits,
        args=(spark, landing.source, landing.target, "200 milliseconds"),
    )
    stream_thread.start()
    store = Store(spark, landing.target)
    deadline = monotonic() + 120
    try:
        for batch_id in range(2):
            landing.deliver(patient_visits=[{"id": batch_id}])
            while store.current().notes.get("last_batch") != batch_id:
                assert stream_thread.is_alive() and monotonic() < deadline
                sleep(0.1)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
    assert collect_sorted_rows(landing.run(stream_first_visits), "visits") == [(2,)]
