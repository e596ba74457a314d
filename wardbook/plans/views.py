"""View layer that applies row-level business rules, so reports only need to aggregate."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.clock import TODAY
from wardbook.functions.codes import CodeGroup
from wardbook.operators.checks import require_reconciled
from wardbook.operators.relational import join_top_one
from wardbook.plans import facts, view_columns
from wardbook.plans.lookups import (
    get_code_list,
    with_cashier,
    with_patient,
    with_staff_name,
    with_title,
)
from wardbook.sources.files import materialize
from wardbook.sources.hospital import Hospital, Source, open_hospital

REVENUE = "view_revenue_lines"
VISITS = "view_visits"
ADMISSIONS = "view_admissions"
APPOINTMENTS = "view_appointments"
PATIENTS = "view_patients"
COLLECTIONS = "view_collections"
TO_COLLECT = "view_amount_to_collect"
ONE_CASHIER = "view_collections_one_cashier"


def view_revenue_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return billable lines on issued statements, dated by the statement and classified by payer."""
    hospital = open_hospital(spark, source)
    return facts.with_revenue_type(facts.get_revenue_lines(hospital), hospital).select(
        view_columns.revenue_line_columns()
    )


def view_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return all outpatient visits with the visit date and the patient's gender."""
    hospital = open_hospital(spark, source)
    return with_patient(
        hospital.patient_visits, "patient_visits", hospital, "gender_id"
    ).select(view_columns.visits())


def view_admissions(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return all admissions, including canceled ones, with length of stay and a status label."""
    return open_hospital(spark, source).admissions.select(
        view_columns.admissions(today)
    )


def view_appointments(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return all appointments with their outcome. Those still pending after their date count as no-shows."""
    return open_hospital(spark, source).appointments.select(
        view_columns.appointments(today)
    )


def view_patients(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return all patient registrations with age, gender, nationality and acquisition source.

    Inactive acquisition sources are excluded from the label lookup, but inactive countries are not.
    """
    hospital = open_hospital(spark, source)
    patients_df = with_title(
        hospital.patients,
        get_code_list(hospital, CodeGroup.COUNTRY),
        "nationality_id",
        "country",
    )
    patients_df = with_title(
        patients_df,
        get_code_list(hospital, CodeGroup.SOURCE).filter("is_active"),
        "hear_us",
        "source",
    )
    return patients_df.select(view_columns.patients(today))


def view_collections(spark: SparkSession, source: Source) -> DataFrame:
    """Return valid payments, refunds and down payments with their patient, fund and cashier.

    Refund amounts stay positive. All lookups join on a primary key, so they cannot duplicate receipts.
    """
    hospital = open_hospital(spark, source)
    receipts_df = facts.with_statement_patient(
        with_cashier(facts.receipts(hospital), hospital), hospital
    )
    receipts_df = with_title(
        receipts_df, get_code_list(hospital, CodeGroup.FUND), "fund_id", "fund_name"
    )
    return with_staff_name(receipts_df, hospital, "staff_id", "cashier_name").select(
        view_columns.collections()
    )


def view_amount_to_collect(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bill lines payable by the patient on non-canceled statements.

    Payments are not subtracted. The view has no primary key: identical rows are separate charges.
    """
    return facts.get_owed_lines(open_hospital(spark, source)).select(
        view_columns.amount_to_collect_columns()
    )


def view_collections_one_cashier(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per receipt with its first cashier row, reconciled against the source receipts.

    A receipt may have several cashier rows, so a plain join would fan out and count its amount once per match.
    """
    hospital = open_hospital(spark, source)
    view_df = materialize(_build_one_cashier_view(hospital))
    require_reconciled(facts.receipts(hospital), view_df, ONE_CASHIER, "amount")
    return view_df


def get_receipts_with_first_cashier(hospital: Hospital) -> DataFrame:
    """Left join each receipt to the lowest-id cashier row that references it."""
    cashier_funds_df = hospital.cashier_funds.select(
        F.col("receipt_id").alias("id"),
        F.col("id").alias("cashier_fund_id"),
        F.col("fund_id").alias("cashier_row_fund_id"),
        "staff_id",
    )
    return join_top_one(
        facts.receipts(hospital), cashier_funds_df, ["id"], "cashier_fund_id"
    )


def get_view_builders(
    spark: SparkSession, source: Source, today: date = TODAY
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each view, including the one-cashier view. The source is not read until one is called."""
    hospital = open_hospital(spark, source)
    return {
        REVENUE: partial(view_revenue_lines, spark, hospital),
        VISITS: partial(view_visits, spark, hospital),
        ADMISSIONS: partial(view_admissions, spark, hospital, today),
        APPOINTMENTS: partial(view_appointments, spark, hospital, today),
        PATIENTS: partial(view_patients, spark, hospital, today),
        COLLECTIONS: partial(view_collections, spark, hospital),
        TO_COLLECT: partial(view_amount_to_collect, spark, hospital),
        ONE_CASHIER: partial(_build_one_cashier_view, hospital),
    }


def build_all_views(
    spark: SparkSession, source: Source, today: date = TODAY
) -> dict[str, DataFrame]:
    """Build the seven reporting views, keyed by view name."""
    return {
        name: builder()
        for name, builder in get_view_builders(spark, source, today).items()
        if name != ONE_CASHIER
    }


def _build_one_cashier_view(hospital: Hospital) -> DataFrame:
    receipts_df = with_staff_name(
        get_receipts_with_first_cashier(hospital), hospital, "staff_id", "cashier_name"
    )
    return receipts_df.select(view_columns.collections_one_cashier_columns())
