"""Detect join fan-out from receipts with multiple cashier rows and measure its effect on reported collections.

The fan-out join is never executed. Cashier rows are counted per receipt, and amounts are multiplied by those counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.columns import ratio
from wardbook.functions.money import cast_to_total, total
from wardbook.operators.checks import compare_totals
from wardbook.plans import facts
from wardbook.plans.lookups import with_cashier
from wardbook.plans.views import get_receipts_with_first_cashier
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.store import Target, open_store


def detect_receipt_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Return the receipts that a plain join would duplicate, with the overstated amount for each."""
    hospital = open_hospital(spark, source)
    multi_match_df = (
        hospital.cashier_funds.groupBy("receipt_id")
        .agg(
            F.count("*").alias("matches"),
            F.count_distinct("staff_id").alias("cashiers"),
        )
        .filter(F.col("matches") > 1)
    )
    return (
        facts.receipts(hospital)
        .select(F.col("id").alias("receipt_id"), "date_key", "amount")
        .join(multi_match_df, "receipt_id")
        .withColumn(
            "overstatement", cast_to_total(F.col("amount") * (F.col("matches") - 1))
        )
    )


def reconcile_collections_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Compare daily receipt counts and amounts in the source with those a plain join would report.

    A mix of reconciled and inflated days points to a grain mismatch rather than a calculation error.
    """
    overstatement = cast_to_total(F.col("joined_amount") - F.col("source_amount"))
    return (
        get_receipts_with_fanout(open_hospital(spark, source))
        .groupBy("date_key")
        .agg(
            F.count("*").alias("source_rows"),
            F.sum("copies").alias("joined_rows"),
            total("amount").alias("source_amount"),
            total(F.col("amount") * F.col("copies")).alias("joined_amount"),
        )
        .withColumns(
            {
                "overstatement": overstatement,
                "inflation": ratio(overstatement, "source_amount"),
                "reconciles": F.col("joined_rows") == F.col("source_rows"),
            }
        )
    )


def reconcile_collections_by_cashier(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Reconcile the one-cashier view with raw transactions per day and cashier, for finance sign-off.

    The source attributes a receipt to the cashier row it references; the view uses the first cashier row that
    references the receipt. Mismatched groups are written to ``findings`` and the rest to ``reconciled``.
    """
    hospital = open_hospital(spark, source)
    store = open_store(spark, target, "cashier_reconciliation")
    source_df = with_cashier(facts.receipts(hospital), hospital)
    report_df = compare_totals(
        source_df,
        get_receipts_with_first_cashier(hospital),
        ["date_key", "staff_id"],
        "amount",
    )
    with store.publishing() as staging:
        destination = F.when(F.col("reconciles"), "reconciled").otherwise("findings")
        staging.route(
            report_df,
            destination,
            {"reconciled": report_df.columns, "findings": report_df.columns},
        )
    return store.read("findings").unionByName(store.read("reconciled"))


def get_receipts_with_fanout(hospital: Hospital) -> DataFrame:
    """Return receipts with ``copies``, the number of rows each would produce in a left join to its cashier rows."""
    match_counts_df = hospital.cashier_funds.groupBy(
        F.col("receipt_id").alias("id")
    ).agg(F.count("*").alias("copies"))
    return (
        facts.receipts(hospital)
        .join(match_counts_df, "id", "left")
        .withColumn("copies", F.coalesce("copies", F.lit(1)))
    )
