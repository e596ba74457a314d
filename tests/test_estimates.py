"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from tests.comparing import collect_sorted_rows, run_spec
from wardbook import Store
from wardbook.plans.estimates import (
    approx_bill_percentiles,
    approx_distinct_patients,
    estimate_patients_in_period,
)


@pytest.fixture(params=["large_source", "awkward_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_close(estimates: list[tuple], patients_by_key: dict[tuple, list]) -> None:
    assert {row[:-2]: row[-2] for row in estimates} == {
        key: len(patient_ids) for key, patient_ids in patients_by_key.items()
    }
    for *key, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(patients_by_key[tuple(key)])), rel=0.05, abs=2
        )


def test_distinct_patient_estimates_are_within_tolerance_for_every_period(
    spark, source, tmp_path
):
    patients_by_period = defaultdict(list)
    winter_patients = defaultdict(list)
    revenue_lines = run_spec("view_revenue_lines", source)
    for day, section_id, patient_id in collect_sorted_rows(
        revenue_lines, "billing_date", "section_id", "patient_id"
    ):
        for period in (
            ("month", day.replace(day=1)),
            ("year", date(day.year, 1, 1)),
            ("all", None),
        ):
            patients_by_period[(*period, section_id)].append(patient_id)
        if date(2023, 12, 1) <= day < date(2024, 3, 1):
            winter_patients[(section_id,)].append(patient_id)

    assert_close(
        collect_sorted_rows(approx_distinct_patients(spark, source, tmp_path)),
        patients_by_period,
    )
    sketches_df = Store(spark, tmp_path).read("patient_sketches")
    assert_close(
        collect_sorted_rows(
            estimate_patients_in_period(
                sketches_df, date(2023, 12, 1), date(2024, 2, 1)
            )
        ),
        winter_patients,
    )


def test_percentiles_are_actual_bill_totals_within_rank_tolerance(spark, source):
    bill_totals = defaultdict(Counter)
    revenue_lines = run_spec("view_revenue_lines", source)
    for day, patient_type, statement_id, amount in collect_sorted_rows(
        revenue_lines,
        "billing_date",
        "patient_type_label",
        "statement_id",
        "net_amount",
    ):
        bill_totals[day.replace(day=1), patient_type][statement_id] += amount

    estimates = collect_sorted_rows(approx_bill_percentiles(spark, source))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(group) for key, group in bill_totals.items()
    }
    for month, patient_type, bill_count, *percentiles in estimates:
        sorted_totals = sorted(bill_totals[month, patient_type].values())
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            ranks = range(
                bisect_left(sorted_totals, value) + 1,
                bisect_right(sorted_totals, value) + 1,
            )
            assert any(
                abs(rank - quantile * bill_count) <= 0.002 * bill_count + 1
                for rank in ranks
            )
