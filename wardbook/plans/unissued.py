"""Aging report for charges not yet recognized as revenue because their statement has not been issued."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.clock import TODAY
from wardbook.functions import rules
from wardbook.functions.codes import StatementStatus
from wardbook.functions.columns import decode, first_match
from wardbook.functions.dates import calendar_days_between
from wardbook.functions.money import total
from wardbook.operators.skew import lookup
from wardbook.plans import facts
from wardbook.sources.hospital import Source, open_hospital

# Maps an encounter's expected statement status to its state label.
_ENCOUNTER_STATES = {
    StatementStatus.OPEN: "ongoing",
    StatementStatus.ISSUED: "ended",
    StatementStatus.CANCELED: "canceled",
}
# Aging bucket labels, keyed by inclusive upper bound in days.
_AGING_BUCKETS = {30: "0 - 30", 60: "31 - 60", 90: "61 - 90"}


def unissued_revenue_aging(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Sum charges on statements that are neither issued nor canceled, bucketed by days since statement creation.

    Rows with encounter state ``ended`` are the billing backlog: their statements could be issued today.
    """
    hospital = open_hospital(spark, source)
    join_keys = ["encounter_id", "patient_type_id"]
    encounter_state = decode(
        rules.expected_statement_status(), _ENCOUNTER_STATES
    ).alias("encounter_state")
    unissued_df = hospital.patient_statement.filter(
        ~F.col("status").isin(StatementStatus.ISSUED, StatementStatus.CANCELED)
    )
    days_open = calendar_days_between("created_date", F.lit(today))
    aging_bucket = first_match(
        ((days_open <= max_days, label) for max_days, label in _AGING_BUCKETS.items()),
        "over 90",
    ).alias("days_open")
    return (
        lookup(
            unissued_df,
            facts.get_encounters(hospital).select(*join_keys, encounter_state),
            join_keys,
        )
        .fillna("unknown", ["encounter_state"])
        .withColumnRenamed("id", "statement_id")
        .join(
            facts.sum_per_statement(facts.get_billable_lines(hospital)), "statement_id"
        )
        .groupBy(
            rules.revenue_patient_type().alias("patient_type_label"),
            "encounter_state",
            aging_bucket,
        )
        .agg(F.count("*").alias("statements"), total("net_amount").alias("net"))
    )
