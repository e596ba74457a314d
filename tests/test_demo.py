"""Tests that synthetic hospital data is consistent, has the intended distributions and is reproducible."""

import pytest

from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    run_spec,
)
from wardbook import Hospital, TargetExists
from wardbook.demo.build import generate_demo_hospital
from wardbook.sources.schemas import TABLES


@pytest.fixture(scope="module")
def demo(spark, tmp_path_factory):
    demo_dir = tmp_path_factory.mktemp("demo")
    generate_demo_hospital(spark, demo_dir, scale=10)
    return demo_dir


def test_tables_have_expected_row_counts(demo):
    (row_counts,) = run_spec("table_counts", demo).to_pylist()
    assert row_counts == {
        "codes": 58,
        "staff": 45,
        "patients": 25_000,
        "patient_visits": 30_000,
        "beds": 600,
        "admissions": 6_000,
        "patient_statement": 36_000,
        "bill_services": 120_000,
        "statement_transactions": 30_000,
        "cashier_funds": 30_000,
        "appointments": 20_000,
    }


def test_audits_find_no_violations(demo):
    assert set(
        collect_sorted_rows(
            run_spec("constraint_violations", demo), "repeated_ids", "incomplete_rows"
        )
    ) == {(0, 0)}
    assert set(
        collect_sorted_rows(run_spec("orphan_counts", demo), "null_rows", "orphan_rows")
    ) == {(0, 0)}
    assert set(
        collect_sorted_rows(run_spec("completed_bill_lines", demo), "changed")
    ) == {(False,)}
    assert set(
        collect_sorted_rows(run_spec("cashier_differences", demo), "reconciles")
    ) == {(True,)}
    assert set(
        collect_sorted_rows(run_spec("booking_disagreements", demo), "gender_conflict")
    ) == {(0,)}
    assert run_spec("encounter_findings", demo).num_rows == 0
    beds = (
        connect_duckdb(demo)
        .sql("SELECT * EXCLUDE (room_code, class_id) FROM beds")
        .to_arrow_table()
    )
    assert collect_sorted_rows(beds) == collect_sorted_rows(
        run_spec("marked_beds", demo)
    )


@pytest.mark.parametrize(
    "rows, condition, share",
    [
        ("patients", "gender_id = 2", 0.52),
        ("patients", "hear_us IS NULL", 0.30),
        ("patients", "nationality_id = 201", 0.70),
        ("patients", "birth_date > DATE '2006-03-10'", 0.20),
        ("patients", "birth_date <= DATE '1959-03-10'", 0.10),
        ("patient_visits", "doctor_id <= 8", 0.68),
        ("patient_visits", "dealing_type = 1", 0.55),
        ("patient_visits", "status = 2", 0.95),
        ("patient_visits", "hour(visit_date) BETWEEN 8 AND 17", 1),
        (
            "patient_visits v JOIN staff s ON s.id = doctor_id",
            "v.section_id = s.section_id",
            1,
        ),
        ("admissions", "status = 5", 0.80),
        ("admissions", "status = 6 AND discharge_date = admission_date", 0.05),
        ("admissions", "(status < 5) = (discharge_date IS NULL)", 1),
        ("admissions a JOIN beds b ON b.id = bed_id", "a.section_id = b.section_id", 1),
        ("bill_services", "payer_id IS NOT NULL", 0.8 * (0.55 * 0.55 + 0.45 * 0.45)),
        ("bill_services", "discount_amt = net_amount * 0.1", 0.12),
        ("statement_transactions", "payment_code = 2", 0.05),
        ("statement_transactions", "payment_type = 1", 0.55),
        ("appointments", "(status < 3) = (appointment_date >= DATE '2024-03-10')", 1),
        ("appointments WHERE status > 2", "status = 5", 0.12),
    ],
)
def test_proportions(demo, rows, condition, share):
    [(actual_share,)] = (
        connect_duckdb(demo)
        .sql(f"SELECT count(*) FILTER ({condition}) / count(*) FROM {rows}")
        .fetchall()
    )
    assert actual_share == (1 if share == 1 else pytest.approx(share, abs=0.015))


def test_same_seed_generates_same_rows_regardless_of_partition_count(
    spark, settings, tmp_path
):
    def generate_hospital(name: str, seed: int, num_partitions: int) -> Hospital:
        settings(
            {
                "spark.sql.leafNodeDefaultParallelism": str(num_partitions),
                "spark.sql.shuffle.partitions": str(num_partitions),
            }
        )
        generate_demo_hospital(spark, tmp_path / name, scale=0.1, seed=seed)
        return Hospital.from_folder(spark, tmp_path / name)

    baseline = generate_hospital("first", 7, 1)
    same_seed = generate_hospital("second", 7, 5)
    other_seed = generate_hospital("other", 8, 1)
    for name in TABLES:
        assert_same_rows(baseline.table(name), same_seed.table(name))
    assert collect_sorted_rows(baseline.bill_services) != collect_sorted_rows(
        other_seed.bill_services
    )


def test_existing_tables_are_not_overwritten(spark, demo):
    with pytest.raises(TargetExists):
        generate_demo_hospital(spark, demo)
