"""Boundary tests for reports, checked against hand-computed rows. The current date is 2024-03-10."""

from datetime import date

from tests.building import build_change_row, build_hospital
from tests.comparing import collect_sorted_rows
from wardbook.plans.accounts import (
    patient_account_ledger,
    receivables_aging,
    statement_settlement,
)
from wardbook.plans.comparison import revenue_year_to_date
from wardbook.plans.inpatients import (
    daily_inpatient_census,
    discharge_stage_durations,
    readmission_rates,
)
from wardbook.plans.revenue import revenue_slicer_totals
from wardbook.plans.unissued import unissued_revenue_aging
from wardbook.quality.audits import audit_encounter_statements
from wardbook.quality.restatements import explain_revenue_restatements

# Tomorrow, followed by 30, 31, 60, 61, 90 and 91 days ago.
BUCKET_BOUNDARY_DATES = [
    "2024-03-11",
    "2024-02-09",
    "2024-02-08",
    "2024-01-10",
    "2024-01-09",
    "2023-12-11",
    "2023-12-10",
]


def build_bill_line(statement_id: int, amount: int, **overrides) -> dict:
    return {
        "statement_id": statement_id,
        "net_amount": str(amount),
        "action_id": 1,
        **overrides,
    }


def receipt(
    statement_id: int, amount: int, created_date: str, code: int = 1, **overrides
) -> dict:
    return {
        "patient_statement_id": statement_id,
        "amount": str(amount),
        "created_date": created_date,
        "payment_code": code,
        **overrides,
    }


def build_power_of_two_lines(count: int, **overrides) -> list[dict]:
    """Build one bill line per statement with amounts 1, 2, 4, ..., so any sum identifies the lines it includes."""
    return [build_bill_line(index + 1, 2**index, **overrides) for index in range(count)]


def test_receivables_aging_uses_whole_days_and_applies_payments_oldest_first(spark):
    payment_statements = [
        {"id": 100 + patient_id, "patient_id": patient_id, "status": 4}
        for patient_id in (2, 3, 4)
    ]
    hospital = build_hospital(
        spark,
        patient_statement=[
            *({"created_date": day} for day in BUCKET_BOUNDARY_DATES),
            *payment_statements,
        ],
        bill_services=[
            row
            for patient_id in (1, 2, 3, 4)
            for row in build_power_of_two_lines(7, patient_id=patient_id)
        ],
        statement_transactions=[
            receipt(102, 75, "2024-01-01"),
            receipt(102, 5, "2025-01-01", code=2),
            receipt(103, 50, "2024-01-01", code=2),
            receipt(104, 127, "2024-01-01", code=4),
        ],
    )
    assert collect_sorted_rows(receivables_aging(spark, hospital)) == [
        (1, 127, 3, 12, 48, 64),
        (2, 57, 3, 12, 42, 0),
        (3, 127, 3, 12, 48, 64),
    ]


def test_settlement_date_uses_end_of_day_balance_and_is_kept_after_refund(spark):
    hospital = build_hospital(
        spark,
        patient_statement=[{}, {}, {}, {"status": 4}, {}, {}, {}],
        bill_services=[
            *(build_bill_line(statement_id, 100) for statement_id in (1, 2, 3, 4, 5)),
            build_bill_line(6, 0),
            build_bill_line(7, 9, payer_id=3),
        ],
        statement_transactions=[
            receipt(1, 100, "2024-02-01"),
            receipt(1, 30, "2024-02-02", code=2),
            receipt(2, 100, "2024-02-01 09:00"),
            receipt(2, 100, "2024-02-01 23:59", code=2),
            receipt(3, 99, "2024-02-01", code=4),
            receipt(3, 1, "2024-02-29"),
            receipt(4, 10, "2024-02-01"),
            receipt(5, 100, "2024-02-01", status=2),
            receipt(99, 10, "2024-02-01"),
        ],
    )
    assert collect_sorted_rows(statement_settlement(spark, hospital)) == [
        (1, 100, 70, "partly_paid", date(2024, 2, 1)),
        (2, 100, 0, "unpaid", None),
        (3, 100, 100, "settled", date(2024, 2, 29)),
        (4, 0, 10, "overpaid", None),
        (5, 100, 0, "unpaid", None),
        (6, 0, 0, "settled", None),
    ]


def test_ledger_charges_bill_line_patient_and_credits_statement_patient(spark):
    hospital = build_hospital(
        spark,
        patient_statement=[
            {
                "patient_id": 1,
                "created_date": "2024-01-01",
                "issue_date": "2024-01-05 23:59",
            }
        ],
        bill_services=[
            build_bill_line(1, 100, patient_id=1),
            build_bill_line(1, 7, patient_id=2),
            build_bill_line(1, -3, patient_id=1),
        ],
        statement_transactions=[
            receipt(1, 20, "2024-01-02", code=4),
            receipt(1, 90, "2024-01-05"),
            receipt(1, 10, "2024-01-06 00:00", code=2),
            receipt(99, 500, "2024-01-06"),
        ],
    )
    assert collect_sorted_rows(patient_account_ledger(spark, hospital)) == [
        (1, date(2024, 1, 2), 0, 20, -20),
        (1, date(2024, 1, 5), 100, 90, -10),
        (1, date(2024, 1, 6), 0, -10, 0),
        (2, date(2024, 1, 5), 7, 0, 7),
    ]


def test_readmission_starts_after_discharge_and_within_30_calendar_days(spark):
    admissions = """
        patient_id,section_id,status,admission_date,discharge_date
        1,1,5,2024-01-29,2024-01-30 08:00
        1,,,2024-02-29 23:59,
        1,,1,2024-02-10,
        2,2,5,2024-01-29,2024-01-30 23:59
        2,,1,2024-03-01 00:00,
        3,3,5,2024-01-29,2024-01-30 08:00
        3,,1,2024-01-30 08:00,
        3,,6,2024-02-01,
        4,4,5,2024-02-01,2024-02-08 23:00
        4,,1,2024-02-08 23:01,
        5,5,5,2024-02-01,2024-02-09 00:00
        6,6,5,2024-01-30 09:00,2024-01-30 08:00
    """
    assert collect_sorted_rows(
        readmission_rates(spark, build_hospital(spark, admissions=admissions))
    ) == [
        (date(2024, 1, 1), 1, 1, 1, 1.0),
        (date(2024, 1, 1), 2, 1, 0, 0.0),
        (date(2024, 1, 1), 3, 1, 0, 0.0),
        (date(2024, 2, 1), 4, 1, 1, 1.0),
    ]


def test_census_counts_inpatients_at_midnight_for_every_day(spark):
    admissions = """
        section_id,status,admission_date,discharge_date
        1,,2024-03-07 23:59,
        1,5,2024-03-07,2024-03-10 00:00
        1,5,2024-03-09 08:00,2024-03-09 20:00
        1,5,2024-03-09,2024-03-01
        1,6,2024-03-01,
        1,1,2024-03-11,
        ,5,2024-03-10,2024-03-12
    """
    census = collect_sorted_rows(
        daily_inpatient_census(spark, build_hospital(spark, admissions=admissions))
    )
    assert [(section_id, day.day, *counts) for section_id, day, *counts in census] == [
        (None, 7, 0, 0, 0),
        (None, 8, 0, 0, 0),
        (None, 9, 0, 0, 0),
        (None, 10, 1, 0, 1),
        (1, 7, 2, 0, 2),
        (1, 8, 0, 0, 2),
        (1, 9, 2, 2, 2),
        (1, 10, 0, 1, 1),
    ]


def test_stage_duration_runs_from_first_change_to_next_status(spark):
    def build_status_update(
        change_id: int, admission_id: int, status: int | None, time: str
    ) -> dict:
        return build_change_row(
            change_id, "admissions", "U", admission_id, status=status
        ) | {"changed_at": f"2024-03-11 {time}"}

    feed = [
        build_status_update(4, 1, 3, "09:30"),
        build_status_update(1, 1, 2, "08:00"),
        build_status_update(2, 1, 2, "09:00"),
        build_status_update(3, 1, None, "09:10"),
    ]
    feed += [
        build_status_update(5, 1, 5, "09:45"),
        build_status_update(5, 1, 5, "09:45"),
    ]
    for admission_id, end_time in ((2, "08:30"), (3, "10:00"), (4, "16:00")):
        feed += [
            build_status_update(10 * admission_id, admission_id, 2, "08:00"),
            build_status_update(10 * admission_id + 1, admission_id, 3, end_time),
        ]
    durations_df = discharge_stage_durations(
        spark, build_hospital(spark, change_feed=feed)
    )
    assert collect_sorted_rows(durations_df) == [
        (2, 3, 4, 3.0, 1.75),
        (3, 5, 1, 0.25, 0.25),
    ]


def test_ytd_on_leap_day_is_compared_with_prior_year_february_28(spark):
    issue_dates = [
        "2022-12-31",
        "2023-01-01",
        "2023-02-28",
        "2023-03-01",
        "2024-02-27",
        "2024-02-29",
        "2024-03-01",
    ]
    issued_statements = [{"status": 3, "issue_date": day} for day in issue_dates]
    report_df = revenue_year_to_date(
        spark,
        build_hospital(
            spark,
            patient_statement=issued_statements,
            bill_services=build_power_of_two_lines(7),
        ),
    )
    assert collect_sorted_rows(
        report_df, "net", "ytd_net", "prior_ytd_net", "variance"
    ) == [
        (1, 1, 0, 1),
        (2, 2, 0, 2),
        (4, 6, 0, 6),
        (8, 14, 0, 14),
        (16, 16, 2, 14),
        (32, 48, 6, 42),
        (64, 112, 14, 98),
    ]


def test_slicer_totals_distinguish_nulls_from_subtotals_and_count_distinct_statements(
    spark,
):
    hospital = build_hospital(
        spark,
        patient_statement=[
            {"status": 3, "issue_date": "2023-12-31"},
            {"status": 3, "patient_type_id": 3},
        ],
        bill_services=[
            build_bill_line(1, 10, payer_id=7, discount_amt="1"),
            build_bill_line(1, 20),
            build_bill_line(2, 40),
        ],
    )
    totals = collect_sorted_rows(revenue_slicer_totals(spark, hospital))
    assert {row[0] for row in totals} == set(range(16))
    assert [row for row in totals if row[0] in (7, 13, 14, 15)] == [
        (7, 2023, None, None, None, 2, 31, 1, 30, 1),
        (7, 2024, None, None, None, 1, 40, 0, 40, 1),
        (13, None, None, None, None, 2, 60, 0, 60, 2),
        (13, None, None, 7, None, 1, 11, 1, 10, 1),
        (14, None, None, None, "IPD", 2, 31, 1, 30, 1),
        (14, None, None, None, "OPD", 1, 40, 0, 40, 1),
        (15, None, None, None, None, 3, 71, 1, 70, 2),
    ]


def test_encounter_audit_reports_first_matching_finding(spark):
    statements = """
        patient_type_id,encounter_id,patient_id,status
        2,1,1,3
        2,1,9,4
        2,2,9,3
        2,2,1,1
        2,3,9,1
        2,4,9,4
        2,4,1,4
        1,2,1,4
        3,1,1,3
    """
    hospital = build_hospital(
        spark,
        patient_visits=[{"status": 2}] * 4,
        admissions=[{}, {"status": 6}],
        patient_statement=statements,
    )
    assert collect_sorted_rows(audit_encounter_statements(spark, hospital)) == [
        (1, 1, 0, 0, "unbilled"),
        (2, 2, 2, 2, "billed_twice"),
        (2, 3, 1, 1, "wrong_patient"),
        (2, 4, 2, 0, "wrong_status"),
        (3, 1, 1, 1, "no_encounter"),
    ]


def test_unissued_charges_age_from_statement_created_date(spark):
    other_statements = [
        {"status": 3},
        {"status": 4},
        {"patient_type_id": 1, "created_date": "2024-03-10"},
    ]
    hospital = build_hospital(
        spark,
        patient_visits=[{"status": 2}],
        patient_statement=[
            *(
                {"patient_type_id": 2, "created_date": day}
                for day in BUCKET_BOUNDARY_DATES
            ),
            *other_statements,
        ],
        bill_services=build_power_of_two_lines(10),
    )
    assert collect_sorted_rows(unissued_revenue_aging(spark, hospital)) == [
        ("IPD", "unknown", "0 - 30", 1, 512),
        ("OPD", "ended", "0 - 30", 2, 3),
        ("OPD", "ended", "31 - 60", 2, 12),
        ("OPD", "ended", "61 - 90", 2, 48),
        ("OPD", "ended", "over 90", 1, 64),
    ]


def test_restatements_track_added_removed_and_moved_lines_and_ignore_stale_changes(
    spark,
):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    feed = [
        build_change_row(
            5, "bill_services", "U", 1, "2024-03-11", **build_bill_line(1, 130)
        ),
        build_change_row(1, "bill_services", "D", 1, "2024-03-12"),
        build_change_row(
            6,
            "bill_services",
            "U",
            2,
            "2024-03-12",
            **build_bill_line(1, 20, staff_id=4),
        ),
        build_change_row(
            7,
            "patient_statement",
            "U",
            1,
            "2024-03-13",
            status=3,
            issue_date="2024-02-29",
        ),
        build_change_row(8, "bill_services", "D", 2, "2024-03-13"),
        build_change_row(9, "patient_statement", "U", 3, "2024-03-14", status=3),
    ]
    hospital = build_hospital(
        spark,
        patient_statement=[{"status": 3}, {"status": 3}, {"status": 1}],
        bill_services=[
            build_bill_line(1, 100),
            build_bill_line(1, 20),
            build_bill_line(2, 1000),
            build_bill_line(3, 5),
        ],
        change_feed=feed * 2,
    )
    assert collect_sorted_rows(explain_revenue_restatements(spark, hospital)) == [
        (date(2024, 3, 11), january, 0, 0, 0, 0, 1, 30, 1150),
        (date(2024, 3, 13), january, 0, 0, 2, 150, 0, 0, 1000),
        (date(2024, 3, 13), february, 1, 130, 0, 0, 0, 0, 130),
        (date(2024, 3, 14), january, 1, 5, 0, 0, 0, 0, 1005),
    ]
