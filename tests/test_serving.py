"""Tests comparing reports served from the snapshot and the catalog with the same reports on the raw tables."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.building import build_arrow_table, write_source
from tests.comparing import assert_same_rows, collect_sorted_rows
from wardbook import Hospital
from wardbook.clock import to_wall_time
from wardbook.functions.dates import subtract_one_year
from wardbook.plans.cash import collections_by_method
from wardbook.plans.catalog import publish_catalog_views
from wardbook.plans.revenue import revenue_summary
from wardbook.plans.views import get_view_builders
from wardbook.refresh.pages import serve_finance_pages, serve_operations_pages
from wardbook.refresh.snapshot import refresh_daily_snapshot

FEBRUARY = date(2024, 2, 1), date(2024, 2, 29)


@pytest.fixture(scope="module")
def snapshot(spark, small_source, tmp_path_factory):
    target = tmp_path_factory.mktemp("snapshot")
    refresh_daily_snapshot(spark, small_source, target)
    return target


def get_scanned_months(df, view_name: str) -> set[str]:
    return {
        re.search("month=(.{7})", file)[1]
        for file in df.inputFiles()
        if f"/{view_name}/" in file
    }


def test_finance_pages_read_only_pruned_snapshot_partitions_and_match_raw_reports(
    spark, small_source, snapshot
):
    pages_df = serve_finance_pages(spark, snapshot / "no source", snapshot, *FEBRUARY)
    assert get_scanned_months(pages_df, "view_revenue_lines") == {"2023-02", "2024-02"}
    assert get_scanned_months(pages_df, "view_amount_to_collect") == {"2024-02"}

    revenue_df = (
        revenue_summary(spark, small_source)
        .filter("month = '2024-02-01'")
        .drop("month")
    )
    by_type_df = pages_df.filter("breakdown = 'revenue_type'")
    assert (
        collect_sorted_rows(
            by_type_df, "member", "row_count", "gross", "discount", "amount"
        )
        == collect_sorted_rows(revenue_df)
        != []
    )
    collections_df = collections_by_method(spark, small_source).filter(
        "month = '2024-02-01'"
    )
    by_method_df = pages_df.filter("breakdown = 'payment_method_label'")
    assert (
        collect_sorted_rows(by_method_df, "member", "amount")
        == collect_sorted_rows(collections_df, "payment_method_label", "collected")
        != []
    )


def test_empty_period_returns_zero_totals(spark, snapshot):
    assert collect_sorted_rows(
        serve_finance_pages(
            spark, "no source", snapshot, date(1990, 1, 1), date(1990, 1, 2)
        )
    ) == [
        ("collections", "total", None, 0, 0, None, None, None, 0),
        ("revenue", "total", None, 0, 0, 0, 0, None, None),
    ]


def test_operations_pages_scan_earlier_partitions_only_for_visits(spark, snapshot):
    pages_df = serve_operations_pages(
        spark, snapshot / "no source", snapshot, *FEBRUARY
    )
    assert get_scanned_months(pages_df, "view_appointments") == {"2024-02"}
    visit_months = get_scanned_months(pages_df, "view_visits")
    assert min(visit_months) < max(visit_months) == "2024-02" and not pages_df.isEmpty()


def test_subtract_one_year_clamps_leap_day_to_end_of_february():
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    assert [subtract_one_year(day) for day in days] == [
        date(2023, 2, 28),
        date(2023, 2, 28),
        date(2023, 3, 1),
    ]


def test_catalog_views_match_dataframes_in_new_session(spark, awkward_source):
    today = date(2025, 6, 1)
    publish_catalog_views(spark, awkward_source, "equal_views", today)
    for name, build_view in get_view_builders(spark, awkward_source, today).items():
        assert_same_rows(spark.newSession().table(f"equal_views.{name}"), build_view())


def test_catalog_views_reflect_source_updates_and_current_date_in_time_zone(
    spark, tmp_path
):
    def get_lengths_of_stay() -> list[int]:
        return [
            days
            for (days,) in collect_sorted_rows(
                spark.newSession().table("live_views.view_admissions"), "length_of_stay"
            )
        ]

    source = write_source(tmp_path / "source")
    publish_catalog_views(spark, source, "live_views", target=tmp_path / "catalog")
    pq.write_table(
        build_arrow_table("admissions", [{"admission_date": "2024-03-01"}]),
        f"{source}/admissions.parquet",
    )
    assert get_lengths_of_stay() == [9]

    # This time zone is at least 18 hours ahead of the session time zone.
    time_zone = "Pacific/Kiritimati"
    publish_catalog_views(spark, source, "live_views", time_zone=time_zone)
    date_before, (days,), date_after = (
        to_wall_time(time_zone).date(),
        get_lengths_of_stay(),
        to_wall_time(time_zone).date(),
    )
    assert (
        (date_before - date(2024, 3, 1)).days
        <= days
        <= (date_after - date(2024, 3, 1)).days
    )
    assert not list(tmp_path.glob("catalog/*/*"))


def test_publish_catalog_views_rejects_session_scoped_tables(spark):
    with pytest.raises(ValueError, match="load the source first"):
        publish_catalog_views(spark, Hospital.from_frames(spark))
