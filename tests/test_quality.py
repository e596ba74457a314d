"""Tests for findings tables, failing data quality checks and audits that plain SQL cannot express."""

import random
import unicodedata
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean

import pytest

from tests.building import build_hospital
from tests.comparing import assert_same_rows, collect_sorted_rows, run_spec
from wardbook import CheckFailed, Hospital, Store
from wardbook.plans.views import view_collections_one_cashier
from wardbook.quality.constraints import check_constraints
from wardbook.quality.duplicates import duplicate_patient_groups
from wardbook.quality.fanout import (
    detect_receipt_fanout,
    reconcile_collections_by_cashier,
    reconcile_collections_by_day,
)
from wardbook.quality.orphans import audit_orphan_references
from wardbook.quality.postings import audit_double_postings
from wardbook.quality.reconcile import reconcile_revenue_to_source, reconcile_row_counts
from wardbook.quality.sampling import sample_receipts_for_audit


def test_cashier_join_fanout_is_detected_and_deduplicated(spark):
    hospital = build_hospital(
        spark,
        statement_transactions=[
            {"amount": amount} for amount in ("100.00", "50.00", "25.00")
        ],
        cashier_funds=[
            {"receipt_id": receipt_id, "staff_id": cashier_id}
            for receipt_id, cashier_id in [(1, 7), (1, 8), (2, 7)]
        ],
    )
    assert collect_sorted_rows(
        reconcile_collections_by_day(spark, hospital), "source_amount", "joined_amount"
    ) == [(175, 275)]
    assert collect_sorted_rows(
        detect_receipt_fanout(spark, hospital), "receipt_id", "overstatement"
    ) == [(1, 100)]
    deduplicated_df = view_collections_one_cashier(spark, hospital)
    assert collect_sorted_rows(deduplicated_df, "amount", "staff_id") == [
        (25, None),
        (50, 7),
        (100, 7),
    ]


def test_checks_detect_view_fanout_from_duplicate_keys(spark):
    hospital = build_hospital(
        spark,
        admissions=[{"id": 1, "dealing_type": 1}] * 2,
        patient_statement=[{"status": 3}],
        bill_services=[{"action_id": 1}],
        staff=[{"id": 1}] * 3,
        cashier_funds=[{"receipt_id": 1}],
        statement_transactions=[{}],
    )
    violations_df = check_constraints(spark, hospital).filter("repeated_ids > 0")
    assert collect_sorted_rows(violations_df, "table_name", "repeated_ids") == [
        ("admissions", 1),
        ("staff", 2),
    ]
    fanout_df = reconcile_row_counts(spark, hospital).filter("difference > 0")
    assert collect_sorted_rows(fanout_df, "view_name", "difference") == [
        ("view_collections", 2),
        ("view_revenue_lines", 1),
    ]
    for job in (reconcile_revenue_to_source, view_collections_one_cashier):
        with pytest.raises(CheckFailed):
            job(spark, hospital)


def test_duplicate_id_count_is_exact_across_bigint_range(spark):
    ids = [
        *range(-130, 130),
        *random.Random(4).choices(range(-130, 130), k=40),
        2**63 - 1,
        -(2**63),
        None,
        None,
    ]
    counts_df = check_constraints(
        spark, build_hospital(spark, staff=[{"id": row_id} for row_id in ids])
    )
    assert collect_sorted_rows(counts_df.filter("row_count > 0")) == [
        ("staff", len(ids), 40, 2)
    ]


def test_unreconciled_groups_are_written_to_findings(spark, awkward_source, tmp_path):
    report_df = reconcile_collections_by_cashier(spark, awkward_source, tmp_path)
    assert_same_rows(
        Store(spark, tmp_path).read("findings"), report_df.filter("not reconciles")
    )


def test_orphan_rows_are_written_to_findings_with_ids(spark, tmp_path):
    hospital = build_hospital(
        spark,
        patients=[{}],
        appointments=[{"patient_id": patient_id} for patient_id in (1, 5, None)],
    )
    audit_orphan_references(spark, hospital, tmp_path)
    assert collect_sorted_rows(Store(spark, tmp_path).read("findings")) == [
        ("appointments.patient_id", 2, 5)
    ]


def test_double_postings_are_detected_across_midnight_within_five_minutes_inclusive(
    spark,
):
    timestamps = [
        "2024-01-01 23:57",
        "2024-01-02 00:02",
        "2024-01-02 00:02",
        "2024-01-02 00:07:00.000001",
    ]
    hospital = build_hospital(
        spark, bill_services=[{"created_date": timestamp} for timestamp in timestamps]
    )
    assert collect_sorted_rows(
        audit_double_postings(spark, hospital), "id", "previous_id"
    ) == [(2, 1), (3, 2)]


def split_name_words(name: str | None) -> list[str]:
    return [
        word
        for word in unicodedata.normalize("NFC", name or "").lower().split(" ")
        if word
    ]


def find_groups_brute_force(patients: list[tuple]) -> list[tuple]:
    name_words = {row_id: split_name_words(name) for row_id, name, _ in patients}
    birth_dates = {
        row_id: birth_date
        for row_id, _, birth_date in patients
        if birth_date and name_words[row_id]
    }
    groups = {row_id: {row_id} for row_id in birth_dates}
    for a in birth_dates:
        for b in birth_dates:
            full_name_match = (
                name_words[a] == name_words[b]
                and birth_dates[a].year == birth_dates[b].year
            )
            birth_date_match = (
                birth_dates[a] == birth_dates[b]
                and name_words[a][0] == name_words[b][0]
                and name_words[a][-1] == name_words[b][-1]
            )
            if (full_name_match or birth_date_match) and groups[a] is not groups[b]:
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (row_id, min(group), len(group))
        for row_id, group in groups.items()
        if len(group) > 1
    )


@pytest.mark.parametrize("tables", ["medium_source", "awkward_source", "empty_source"])
def test_duplicate_groups_match_pairwise_comparison(spark, request, tables):
    hospital = Hospital.from_folder(spark, request.getfixturevalue(tables))
    expected = find_groups_brute_force(
        collect_sorted_rows(hospital.patients, "id", "full_name", "birth_date")
    )
    assert collect_sorted_rows(duplicate_patient_groups(spark, hospital)) == expected


def test_duplicate_groups_include_transitive_matches(spark):
    # Synthetic names: each middle name links one birth date to the next. Skipping day 200 splits the chain in two.
    patients = [
        {
            "full_name": f"Ash {day} Oak",
            "birth_date": date(2000, 1, 1) + timedelta(days=day + offset),
        }
        for day in range(365)
        for offset in (0, 1)
        if day != 200
    ]
    random.Random(1).shuffle(patients)
    groups_df = duplicate_patient_groups(
        spark, build_hospital(spark, patients=patients)
    )
    assert collect_sorted_rows(
        groups_df.groupBy("master_id", "group_size").count(), "group_size", "count"
    ) == [(328, 328), (400, 400)]


def test_stratified_sample_draws_uniformly_from_every_stratum(spark, large_source):
    strata = defaultdict(list)
    for receipt_id, fund_id, day in collect_sorted_rows(
        run_spec("receipts", large_source), "id", "fund_id", "date_key"
    ):
        strata[fund_id, day.replace(day=1)].append(receipt_id)
    sample = collect_sorted_rows(
        sample_receipts_for_audit(spark, large_source),
        "id",
        "fund_id",
        "month",
        "stratum_size",
    )

    assert len({receipt_id for receipt_id, *_ in sample}) == len(sample)
    assert Counter(row[1:] for row in sample) == {
        (*key, len(ids)): min(len(ids), 25) for key, ids in strata.items()
    }
    positions = [
        (strata[fund_id, month].index(receipt_id) + 0.5) / size
        for receipt_id, fund_id, month, size in sample
    ]
    assert abs(mean(positions) - 0.5) <= 1.5 / len(sample) ** 0.5


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_source):
    hospital = Hospital.from_folder(spark, awkward_source)
    repartitioned_source = hospital.replacing(
        statement_transactions=hospital.statement_transactions.repartition(7)
    )
    sample = collect_sorted_rows(
        sample_receipts_for_audit(spark, hospital, size=2, seed=1)
    )
    assert (
        collect_sorted_rows(
            sample_receipts_for_audit(spark, repartitioned_source, size=2, seed=1)
        )
        == sample
    )
    assert (
        collect_sorted_rows(sample_receipts_for_audit(spark, hospital, size=2, seed=2))
        != sample
    )
