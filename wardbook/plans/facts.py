"""Fact DataFrames shared by views, reports and audits, so that each is defined once.

Reports should use the narrowest one that meets their needs. Parquet has no key constraints, so Spark cannot
eliminate a view's lookup joins even when a report uses none of their columns.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import rules
from wardbook.functions.codes import DealingType, PatientType, StatementStatus
from wardbook.functions.columns import ColumnOrName
from wardbook.functions.dates import to_day, timestamp_ntz_literal
from wardbook.functions.money import subtotal
from wardbook.operators.ranges import IdSet
from wardbook.operators.relational import union_all
from wardbook.operators.skew import lookup
from wardbook.session import run_concurrently
from wardbook.sources.hospital import Hospital

_ENCOUNTER_KEY = ("encounter_id", "patient_type_id")


def statements(hospital: Hospital, *extra_columns: ColumnOrName) -> DataFrame:
    """Select the statement columns joined to bill lines and receipts, aliased to avoid name collisions."""
    return hospital.patient_statement.select(
        F.col("id").alias("statement_id"),
        F.col("status").alias("statement_status"),
        F.col("patient_id").alias("statement_patient_id"),
        "patient_type_id",
        rules.billing_date().alias("billing_date"),
        *extra_columns,
    )


def get_issued_statements(hospital: Hospital) -> DataFrame:
    """Return issued statements, whose lines count as revenue."""
    return statements(hospital).filter(
        F.col("statement_status") == StatementStatus.ISSUED
    )


def live_statements(hospital: Hospital, *extra_columns: ColumnOrName) -> DataFrame:
    """Return collectible statements: all non-canceled statements, including open ones."""
    return statements(hospital, *extra_columns).filter(
        F.col("statement_status") != StatementStatus.CANCELED
    )


def classify_statements(hospital: Hospital) -> DataFrame:
    """Return non-canceled statements with ``classed_encounter_id`` and ``statement_insured``.

    ``statement_insured`` is true if the statement's encounter is insured. Both columns are null if the join key
    matches multiple insured encounters.
    """
    insured_counts_df = (
        _get_insured_encounters(hospital)
        .groupBy(*_ENCOUNTER_KEY)
        .agg(F.count("*").alias("matches"))
    )
    statements_df = live_statements(hospital, "encounter_id")
    joined_df = lookup(
        statements_df, insured_counts_df, _ENCOUNTER_KEY, spread_by="statement_id"
    )
    match_count = F.zeroifnull("matches")
    classification_columns = {
        "classed_encounter_id": F.when(match_count <= 1, F.col("encounter_id")),
        "statement_insured": F.when(match_count == 1, True),
    }
    return joined_df.withColumns(classification_columns).drop("encounter_id", "matches")


def get_billable_lines(hospital: Hospital) -> DataFrame:
    """Return billable lines, regardless of statement status."""
    return hospital.bill_services.filter(rules.is_billable())


def get_revenue_lines(hospital: Hospital) -> DataFrame:
    """Return billable lines on issued statements, with their ``billing_date``."""
    return join_statements(
        get_billable_lines(hospital), get_issued_statements(hospital), hospital
    )


def join_statements(
    lines: DataFrame,
    statements_df: DataFrame,
    hospital: Hospital,
    spread_by: ColumnOrName = "id",
) -> DataFrame:
    """Inner join ``lines`` to ``statements_df`` on ``statement_id``, handling skewed keys."""
    hot_keys = hospital.hot_keys("bill_services", "statement_id")
    return lookup(lines, statements_df, ["statement_id"], "inner", hot_keys, spread_by)


def sum_per_statement(lines: DataFrame, *group_columns: ColumnOrName) -> DataFrame:
    """Sum bill lines by statement and ``group_columns``, adding a ``line_count``.

    Use this to pre-aggregate before a join when a statement's lines mostly share the same values in those columns,
    as they do for patient, doctor, encounter and payer. This greatly reduces the amount of data shuffled.
    """
    amount_sums = (
        subtotal(name).alias(name) for name in ("net_amount", "discount_amt")
    )
    return lines.groupBy("statement_id", *group_columns).agg(
        F.count("*").alias("line_count"), *amount_sums
    )


def sum_and_join_statements(
    lines: DataFrame,
    statements_df: DataFrame,
    hospital: Hospital,
    *group_columns: ColumnOrName
) -> DataFrame:
    """Pre-aggregate lines with ``sum_per_statement``, then join them to ``statements_df``.

    A statement whose lines differ in ``group_columns`` can still be a hot key, so that case uses ``join_statements``.
    """
    sums_df = sum_per_statement(lines, *group_columns)
    return (
        join_statements(sums_df, statements_df, hospital, F.hash(*sums_df.columns))
        if group_columns
        else sums_df.join(statements_df, "statement_id")
    )


def sum_revenue_per_statement(
    hospital: Hospital, *group_columns: ColumnOrName
) -> DataFrame:
    """Like ``get_revenue_lines``, but pre-aggregate by statement and ``group_columns`` before the join."""
    return sum_and_join_statements(
        get_billable_lines(hospital),
        get_issued_statements(hospital),
        hospital,
        *group_columns,
    )


def sum_typed_revenue_per_statement(hospital: Hospital) -> DataFrame:
    """Sum revenue by statement, encounter and payer, and add ``revenue_type``."""
    return with_revenue_type(
        sum_revenue_per_statement(hospital, "encounter_id", "payer_id"),
        hospital,
        "statement_id",
    )


def with_revenue_type(
    lines: DataFrame, hospital: Hospital, spread_by: str = "id"
) -> DataFrame:
    """Classify revenue lines as Credit, Copayment or Cash. Lines with no matching encounter are kept."""
    insured_df = _get_insured_encounters(hospital).withColumn("insured", F.lit(True))
    hot_keys = hospital.hot_keys("bill_services", "encounter_id")
    joined_df = lookup(lines, insured_df, _ENCOUNTER_KEY, "left", hot_keys, spread_by)
    return joined_df.withColumn("revenue_type", rules.revenue_type("insured")).drop(
        "insured"
    )


def with_revenue_type_by_statement(lines: DataFrame, hospital: Hospital) -> DataFrame:
    """Like ``with_revenue_type``, but for lines already joined to the output of ``classify_statements``.

    Only lines whose encounter differs from their statement's are shuffled for the encounter lookup.
    ``lines`` is read twice, so cache it first.
    """
    is_same_encounter = F.col("encounter_id").eqNullSafe(F.col("classed_encounter_id"))
    classified_df = lines.filter(is_same_encounter).withColumn(
        "revenue_type", rules.revenue_type("statement_insured")
    )
    return classified_df.unionByName(
        with_revenue_type(lines.filter(~is_same_encounter), hospital)
    )


def get_patient_paid_lines(hospital: Hospital) -> DataFrame:
    """Return billable lines that patients pay themselves. These are owed only if their statement is not canceled."""
    return get_billable_lines(hospital).filter(rules.is_patient_paid())


def get_owed_lines(hospital: Hospital) -> DataFrame:
    """Return patient-paid lines on non-canceled statements, with their ``billing_date``."""
    return join_statements(
        get_patient_paid_lines(hospital), live_statements(hospital), hospital
    )


def receipts(hospital: Hospital) -> DataFrame:
    """Return valid payments, refunds and down payments, with their creation date as ``date_key``."""
    return (
        hospital.statement_transactions.filter(rules.is_receipt())
        .withColumnRenamed("patient_statement_id", "statement_id")
        .withColumn("date_key", to_day("created_date"))
    )


def with_statement_patient(receipts_df: DataFrame, hospital: Hospital) -> DataFrame:
    """Add the statement's ``patient_id`` and ``patient_type_id`` regardless of its status, or nulls if unmatched."""
    statement_patients_df = hospital.patient_statement.select(
        F.col("id").alias("statement_id"), "patient_id", "patient_type_id"
    )
    hot_keys = hospital.hot_keys("statement_transactions", "patient_statement_id")
    return lookup(
        receipts_df, statement_patients_df, ["statement_id"], "left", hot_keys
    )


def get_encounters(hospital: Hospital) -> DataFrame:
    """Union visits and admissions. Their IDs overlap, so ``patient_type_id`` is part of the key."""

    def to_encounters(
        rows: DataFrame, patient_type: int, doctor_column: str, start_column: str
    ) -> DataFrame:
        renamed_df = rows.withColumnsRenamed(
            {"id": "encounter_id", doctor_column: "staff_id", start_column: "started"}
        )
        return renamed_df.withColumn("patient_type_id", F.lit(patient_type))

    return union_all(
        [
            to_encounters(
                hospital.patient_visits,
                PatientType.OUTPATIENT,
                "doctor_id",
                "visit_date",
            ),
            to_encounters(
                hospital.admissions,
                PatientType.INPATIENT,
                "admission_doctor",
                "admission_date",
            ),
        ]
    )


def stays(hospital: Hospital) -> DataFrame:
    """Return admissions that have an admission date and are not canceled."""
    return hospital.admissions.filter(
        F.col("admission_date").isNotNull() & ~rules.is_canceled_admission()
    )


def get_stay_periods(hospital: Hospital, now: datetime) -> DataFrame:
    """Return stays with ``begins`` and ``ends`` columns. Stays with no discharge date end at ``now``."""
    period_columns = {
        "begins": F.col("admission_date"),
        "ends": F.coalesce("discharge_date", timestamp_ntz_literal(now)),
    }
    return stays(hospital).withColumns(period_columns)


def get_beds_with_occupancy(hospital: Hospital) -> DataFrame:
    """Return all beds, with ``in_use`` true if at least one in-house admission references the bed."""
    occupied_ids_df = (
        hospital.admissions.filter(rules.is_in_house())
        .select(F.col("bed_id").alias("id"))
        .distinct()
    )
    joined_df = hospital.beds.join(
        occupied_ids_df.withColumn("in_use", F.lit(True)), "id", "left"
    )
    return joined_df.withColumn("in_use", F.col("in_use").isNotNull())


def filter_affected_lines(
    rows: DataFrame, lines: IdSet, statement_ids: IdSet
) -> DataFrame:
    """Return rows that match the changed ``lines`` or ``statement_ids``. Rows matching both are returned once."""
    candidates_df = rows.filter(statement_ids.may_hold("statement_id"))
    statement_lines_df = lookup(
        candidates_df,
        statement_ids.named("statement_id"),
        ["statement_id"],
        "left_semi",
    )
    return lines.matching(rows).unionByName(
        statement_lines_df.join(lines.named("id"), "id", "left_anti")
    )


def prune_hospital_to_lines(lines: DataFrame, hospital: Hospital) -> Hospital:
    """Restrict the hospital to ``lines`` and the rows they reference, so small batches avoid full scans of large tables."""
    statement_ids, encounter_ids = run_concurrently(
        lines.sparkSession,
        lambda: IdSet(lines.select("statement_id")),
        lambda: IdSet(lines.select("encounter_id")),
    )
    return hospital.replacing(
        bill_services=lines,
        patient_statement=statement_ids.matching(hospital.patient_statement),
        patient_visits=encounter_ids.matching(hospital.patient_visits),
        admissions=encounter_ids.matching(hospital.admissions),
    )


def _get_insured_encounters(hospital: Hospital) -> DataFrame:
    return (
        get_encounters(hospital)
        .filter(F.col("dealing_type") == DealingType.INSURED)
        .select(*_ENCOUNTER_KEY)
    )
