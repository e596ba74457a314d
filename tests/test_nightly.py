"""Tests for the nightly refresh: local date boundaries, failures and reruns."""

from datetime import date, datetime, timedelta, timezone

import pytest

from tests.building import build_change_row, build_hospital
from tests.comparing import collect_sorted_rows
from wardbook import CheckFailed, Store
from wardbook.clock import to_wall_time
from wardbook.refresh.nightly import refresh_for_local_day
from wardbook.refresh.run_log import read_run_history


@pytest.mark.parametrize(
    "instant, day",
    [
        (datetime(2024, 3, 10, 4, 59), date(2024, 3, 9)),
        (datetime(2024, 3, 11, 3, 59), date(2024, 3, 10)),
        (datetime(2024, 3, 11, 4, 0), date(2024, 3, 11)),
        (
            datetime(2024, 3, 11, 12, 0, tzinfo=timezone(timedelta(hours=9))),
            date(2024, 3, 10),
        ),
    ],
)
def test_local_date_accounts_for_daylight_saving(instant, day):
    assert to_wall_time("America/New_York", instant).date() == day


def test_publishes_once_per_local_day_with_extracts_delivered_to_date(
    spark, tmp_path, stopping
):
    feed = [
        build_change_row(day, "bill_services", "I", day, f"2024-03-{day}", action_id=1)
        for day in (11, 12, 13)
    ]
    hospital = build_hospital(
        spark,
        patient_statement=[{"status": 3}],
        bill_services=[{"action_id": 1}],
        change_feed=feed,
    )
    store, alerts = Store(spark, tmp_path), []

    def refresh_and_get_revenue(source, day: int, hour: int) -> list[tuple]:
        instant = datetime(2024, 3, day, hour)
        published_df = refresh_for_local_day(
            spark, source, tmp_path, "Asia/Tokyo", instant, alerts.append
        )
        return collect_sorted_rows(
            published_df.filter("view_name = 'view_revenue_lines'"), "today", "total"
        )

    assert (
        refresh_and_get_revenue(hospital, 10, 15)
        == refresh_and_get_revenue(hospital, 11, 14)
        == [(date(2024, 3, 11), 20)]
    )
    with stopping(tmp_path, version=2):
        refresh_and_get_revenue(hospital, 11, 15)
    assert (
        store.read("view_revenue_lines").count() == 2
        and "2024-03-12 failed. OSError" in alerts[0]
    )

    feed_only_source = build_hospital(spark, change_feed=feed[1:])
    assert refresh_and_get_revenue(feed_only_source, 11, 16) == [
        (date(2024, 3, 11), 20),
        (date(2024, 3, 12), 30),
    ]
    with pytest.raises(CheckFailed, match="after 2024-03-12"):
        refresh_and_get_revenue(hospital, 1, 0)

    runs = collect_sorted_rows(read_run_history(store), "instant", "today", "status")
    assert [
        (instant.astimezone(timezone.utc).hour, today.day, status)
        for instant, today, status in runs
    ] == [
        (0, 1, "failed"),
        (15, 11, "succeeded"),
        (14, 11, "skipped"),
        (15, 12, "failed"),
        (16, 12, "succeeded"),
    ]
    assert len(alerts) == 2
