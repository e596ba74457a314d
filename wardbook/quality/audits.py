"""Audits for source data errors and edge cases that affect reported metrics."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.clock import NOW, TODAY
from wardbook.functions import rules
from wardbook.functions.codes import StatementStatus
from wardbook.functions.columns import first_match, ratio
from wardbook.functions.dates import (
    calendar_days_between,
    calendar_months_between,
    to_day,
    month_start,
)
from wardbook.functions.money import total
from wardbook.operators.intervals import summarize_overlaps
from wardbook.operators.relational import union_all
from wardbook.plans import facts
from wardbook.plans.views import (
    view_admissions,
    view_amount_to_collect,
    view_revenue_lines,
)
from wardbook.sources.hospital import Source, open_hospital


def audit_edge_cases(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return the source row count, view row count and view total for each business rule edge case.

    ``view_total`` is the length of stay for admissions and the net amount for bill lines.
    """
    hospital = open_hospital(spark, source)
    is_not_canceled = ~rules.is_canceled_admission()
    nights = calendar_days_between("admission_date", "discharge_date")
    stay_cases = {
        "canceled_admission": ~is_not_canceled,
        "same_day_discharge": is_not_canceled & (nights == 0),
        "discharge_before_admission": is_not_canceled & (nights < 0),
        "future_open_stay": is_not_canceled
        & F.col("discharge_date").isNull()
        & (to_day("admission_date") > today),
    }
    revenue_cases = {
        "null_payer_revenue": rules.is_patient_paid(),
        "odd_payer_revenue": ~rules.is_insurer_paid(),
    }
    to_collect_case = "null_payer_to_collect"
    case_metric_dfs = [
        _aggregate_by_case(hospital.admissions, stay_cases),
        _aggregate_by_case(
            hospital.bill_services,
            {**revenue_cases, to_collect_case: rules.is_patient_paid()},
        ),
        _aggregate_by_case(
            view_admissions(spark, hospital, today), stay_cases, "length_of_stay"
        ),
        _aggregate_by_case(
            view_revenue_lines(spark, hospital), revenue_cases, "net_amount"
        ),
        _aggregate_by_case(
            view_amount_to_collect(spark, hospital),
            {to_collect_case: F.lit(True)},
            "total_to_collect",
        ),
    ]
    agg_exprs = (
        F.max(name).alias(name) for name in ("source_rows", "view_rows", "view_total")
    )
    return union_all(case_metric_dfs).groupBy("edge_case").agg(*agg_exprs)


def audit_encounter_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Find encounters without exactly one matching statement, and statements without an encounter.

    Patient and status are checked on the non-canceled statement, or on the latest one if all are canceled.
    """
    hospital = open_hospital(spark, source)
    join_keys = ["encounter_id", "patient_type_id"]
    is_not_canceled = F.col("status") != StatementStatus.CANCELED

    def get_current_value(col_name: str) -> Column:
        return F.coalesce(
            F.max(F.when(is_not_canceled, F.col(col_name))), F.max_by(col_name, "id")
        )

    billed_df = hospital.patient_statement.groupBy(*join_keys).agg(
        F.count("*").alias("statements"),
        F.count_if(is_not_canceled).alias("live_statements"),
        get_current_value("patient_id").alias("billed_patient"),
        get_current_value("status").alias("billed_status"),
    )
    expected_df = facts.get_encounters(hospital).withColumn(
        "due_status", rules.expected_statement_status()
    )
    finding = first_match(
        [
            (F.col("due_status").isNull(), "no_encounter"),
            (F.col("statements").isNull(), "unbilled"),
            (F.col("live_statements") > 1, "billed_twice"),
            (F.col("billed_patient") != F.col("patient_id"), "wrong_patient"),
            (F.col("billed_status") != F.col("due_status"), "wrong_status"),
        ]
    )
    return (
        expected_df.join(billed_df, join_keys, "full")
        .select(
            "patient_type_id",
            "encounter_id",
            "statements",
            "live_statements",
            finding.alias("finding"),
        )
        .filter(F.col("finding").isNotNull())
        .fillna(0, ["statements", "live_statements"])
    )


def audit_bed_overlaps(
    spark: SparkSession, source: Source, now: datetime = NOW
) -> DataFrame:
    """Find stays that overlap on the same bed, with the count and lowest id of the stays each one overlaps."""
    periods_df = facts.get_stay_periods(open_hospital(spark, source), now)
    bed_periods_df = periods_df.filter(
        F.col("bed_id").isNotNull() & (F.col("begins") < F.col("ends"))
    )
    overlaps_df = summarize_overlaps(bed_periods_df, "bed_id")
    return overlaps_df.withColumnsRenamed(
        {"id": "admission_id", "overlaps": "overlapping_stays"}
    )


def audit_late_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each billing month's revenue by posting lag in months, with the cumulative share posted.

    Late-arriving charges restate months already reported, so this shows the lookback window a refresh needs.
    """
    months_late = F.greatest(
        calendar_months_between("billing_date", "posted_in"), F.lit(0)
    )
    month_window = Window.partitionBy("month")
    return (
        facts.sum_revenue_per_statement(
            open_hospital(spark, source), month_start("created_date").alias("posted_in")
        )
        .groupBy(
            month_start("billing_date").alias("month"), months_late.alias("months_late")
        )
        .agg(F.sum("line_count").alias("line_count"), total("net_amount").alias("net"))
        .withColumn(
            "known_share",
            ratio(
                F.sum("net").over(month_window.orderBy("months_late")),
                F.sum("net").over(month_window),
            ),
        )
    )


def _aggregate_by_case(
    df: DataFrame, cases: dict[str, Column], view_column: str | None = None
) -> DataFrame:
    """Aggregate ``df`` in a single pass to one row per case, including cases with no matching rows.

    If ``view_column`` is omitted, ``df`` is treated as a source table and its rows are only counted.
    """

    def build_metrics(condition: Column) -> list[Column]:
        if view_column is None:
            return [F.count_if(condition).alias("source_rows")]
        return [
            F.count_if(condition).alias("view_rows"),
            total(view_column, condition).alias("view_total"),
        ]

    case_structs = [
        F.struct(F.lit(name).alias("edge_case"), *build_metrics(condition))
        for name, condition in cases.items()
    ]
    return df.agg(F.array(case_structs).alias("tallies")).select(F.inline("tallies"))
