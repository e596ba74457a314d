"""Reconcile the views against their source tables, and the two source systems against each other."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.clock import TODAY
from wardbook.functions import rules
from wardbook.functions.codes import StatementStatus
from wardbook.functions.columns import sum_counts, decode, first_match
from wardbook.functions.dates import to_day, month_start
from wardbook.functions.money import total
from wardbook.operators.checks import require_equal
from wardbook.operators.relational import union_all
from wardbook.operators.skew import lookup
from wardbook.plans import facts
from wardbook.plans.lookups import with_patient
from wardbook.plans.views import COLLECTIONS, build_all_views, view_revenue_lines
from wardbook.quality.eligibility import VIEW_SOURCES, compute_expected_totals
from wardbook.quality.fanout import get_receipts_with_fanout
from wardbook.session import run_concurrently
from wardbook.sources.files import materialize
from wardbook.sources.hospital import Source, open_hospital


def reconcile_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each view's row count with its eligible source rows. A nonzero ``difference`` indicates a faulty join.

    For comparison, the ``collections_plain_join`` row shows the fan-out from joining receipts to all their cashier rows.
    """
    hospital = open_hospital(spark, source)
    plain_join_name = "collections_plain_join"

    def count_rows(df: DataFrame, view_name: str, count_expr: Column) -> DataFrame:
        return df.select(F.lit(view_name).alias("view_name"), count_expr)

    views = build_all_views(spark, hospital)
    source_counts_df = union_all(
        [
            *(
                count_rows(
                    hospital.table(VIEW_SOURCES[name].table),
                    name,
                    F.count("*").alias("source_rows"),
                )
                for name in views
            ),
            compute_expected_totals(hospital).select(
                "view_name", F.col("row_count").alias("eligible_rows")
            ),
        ]
    )
    names_sharing_source = decode(
        "view_name",
        {COLLECTIONS: F.lit([COLLECTIONS, plain_join_name])},
        F.array("view_name"),
    )
    count_dfs = [
        source_counts_df.filter(F.col("view_name").isin(*views)).withColumn(
            "view_name", F.explode(names_sharing_source)
        ),
        *(
            count_rows(view_df, name, F.count("*").alias("view_rows"))
            for name, view_df in views.items()
        ),
        count_rows(
            get_receipts_with_fanout(hospital),
            plain_join_name,
            sum_counts("copies").alias("view_rows"),
        ),
    ]
    return (
        union_all(count_dfs)
        .groupBy("view_name")
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("source_rows", "eligible_rows", "view_rows")
            )
        )
        .withColumn("difference", F.col("view_rows") - F.col("eligible_rows"))
    )


def reconcile_revenue_to_source(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize all bill lines by posting month and outcome: revenue, or the first matching exclusion reason.

    Fails unless the revenue rows match the revenue view on line count, net amount and discount.
    """
    hospital = open_hospital(spark, source)
    statement_status = F.col("statement_status")
    outcome = first_match(
        [
            (statement_status.isNull(), "no_statement"),
            (~rules.is_valid_posting(), "line_not_active"),
            (F.col("net_amount") < 0, "negative_amount"),
            (F.col("action_id").isNull(), "no_action"),
            (statement_status == StatementStatus.CANCELED, "statement_canceled"),
            (statement_status != StatementStatus.ISSUED, "statement_not_issued"),
        ],
        "revenue",
    )
    agg_exprs = [
        F.count("*").alias("line_count"),
        total("net_amount").alias("net"),
        total("discount_amt").alias("discount"),
    ]
    outcomes_df = (
        lookup(hospital.bill_services, facts.statements(hospital), ["statement_id"])
        .groupBy(month_start("created_date").alias("month"), outcome.alias("outcome"))
        .agg(*agg_exprs)
    )
    view_totals_df = view_revenue_lines(spark, hospital).agg(*agg_exprs)
    report_df, view_totals_row = run_concurrently(
        spark, lambda: materialize(outcomes_df), view_totals_df.first
    )
    source_totals_df = report_df.filter(F.col("outcome") == "revenue").agg(
        *map(total, view_totals_df.columns)
    )
    require_equal(
        tuple(source_totals_df.first()),
        tuple(view_totals_row),
        "Revenue lines, net and discount differ from the view's",
    )
    return report_df


def reconcile_revenue_with_to_collect(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each month's net revenue to its amount to collect.

    The amount to collect is net revenue, minus insurer-paid lines and lines with ``payer_id <= 0``, plus
    patient-paid lines on statements not yet issued.
    """
    hospital = open_hospital(spark, source)
    is_issued = F.col("statement_status") == StatementStatus.ISSUED
    measure_conditions = {
        "net_revenue": is_issued,
        "insurer_part": is_issued & rules.is_insurer_paid(),
        "odd_payer_part": is_issued & ~rules.is_insurer_paid(),
        "not_yet_issued": ~is_issued & rules.is_patient_paid(),
        "to_collect": rules.is_patient_paid(),
    }
    return (
        facts.sum_and_join_statements(
            facts.get_billable_lines(hospital),
            facts.live_statements(hospital),
            hospital,
            "payer_id",
        )
        .groupBy(month_start("billing_date").alias("month"))
        .agg(
            *(
                total("net_amount", condition).alias(name)
                for name, condition in measure_conditions.items()
            )
        )
    )


def reconcile_appointments_with_visits(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Count bookings whose outcome, patient or gender conflicts with the clinical records, per month and doctor.

    A booking matches a visit on patient, doctor and date. Bookings and visits are unioned and grouped on those
    keys rather than joined, which avoids many-to-many fan-out when there are several of each on one day.
    """
    hospital = open_hospital(spark, source)
    patient_cols = (
        F.col("gender_id").alias("registered_gender"),
        F.lit(True).alias("registered"),
    )
    bookings_df = with_patient(
        hospital.appointments, "appointments", hospital, *patient_cols
    ).select(
        "patient_id",
        "resource_id",
        to_day("appointment_date").alias("day"),
        F.col("id").alias("booking_id"),
        rules.is_attended_booking().alias("kept"),
        rules.is_no_show(today).alias("missed"),
        F.col("registered").isNull().alias("unknown_patient"),
        (F.col("gender_id") != F.col("registered_gender")).alias("gender_conflict"),
    )
    visits_df = hospital.patient_visits.select(
        "patient_id",
        F.col("doctor_id").alias("resource_id"),
        to_day("visit_date").alias("day"),
        F.col("id").alias("visit_id"),
    )
    has_visit = F.col("visits") > 0
    return (
        union_all([bookings_df, visits_df])
        .groupBy("patient_id", "resource_id", "day")
        .agg(
            F.count("booking_id").alias("bookings"),
            F.count("visit_id").alias("visits"),
            *(
                F.count_if(flag).alias(flag)
                for flag in ("kept", "missed", "unknown_patient", "gender_conflict")
            ),
        )
        .filter(F.col("bookings") > 0)
        .groupBy(month_start("day").alias("month"), "resource_id")
        .agg(
            F.sum("bookings").alias("bookings"),
            sum_counts(F.when(~has_visit, F.col("kept"))).alias(
                "completed_without_visit"
            ),
            sum_counts(F.when(has_visit, F.col("missed"))).alias("no_show_with_visit"),
            F.sum("unknown_patient").alias("unknown_patient"),
            F.sum("gender_conflict").alias("gender_conflict"),
        )
    )
