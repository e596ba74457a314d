"""Reports for the collections page: payments and refunds by day, cashier, fund and payment method."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions import rules
from wardbook.functions.codes import CodeGroup, PaymentMethod
from wardbook.functions.columns import decode, ratio
from wardbook.functions.dates import month_start
from wardbook.functions.measures import collection_measures
from wardbook.plans import facts
from wardbook.plans.lookups import (
    get_code_list,
    with_cashier,
    with_staff_name,
    with_title,
)
from wardbook.sources.hospital import Source, open_hospital


def collections_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments, down payments, refunds and net cash collected per day and patient type."""
    hospital = open_hospital(spark, source)
    receipts = facts.with_statement_patient(facts.receipts(hospital), hospital)
    patient_type = rules.receipt_patient_type().alias("patient_type_label")
    return receipts.groupBy("date_key", patient_type).agg(*collection_measures())


def collections_by_cashier(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments and refunds per month and cashier name. Cashiers with the same name are merged, as on the page."""
    hospital = open_hospital(spark, source)
    receipts = with_staff_name(
        with_cashier(facts.receipts(hospital), hospital),
        hospital,
        "staff_id",
        "cashier_name",
    )
    return receipts.groupBy(month_start("date_key").alias("month"), "cashier_name").agg(
        *collection_measures()
    )


def collections_by_fund(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments and refunds per fund, with each fund's share of total cash collected."""
    hospital = open_hospital(spark, source)
    fund_totals = (
        facts.receipts(hospital).groupBy("fund_id").agg(*collection_measures())
    )
    return with_title(
        fund_totals, get_code_list(hospital, CodeGroup.FUND), "fund_id", "fund_name"
    ).select(
        "fund_id",
        "fund_name",
        *fund_totals.columns[1:],
        ratio("collected", F.sum("collected").over(Window.partitionBy())).alias(
            "collected_share"
        ),
    )


def collections_by_method(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly collections by cash, cheque, card and bank transfer. Unknown methods share a null label."""
    method_label = decode("payment_type", PaymentMethod.LABELS).alias(
        "payment_method_label"
    )
    return (
        facts.receipts(open_hospital(spark, source))
        .groupBy(month_start("date_key").alias("month"), method_label)
        .agg(*collection_measures())
        .withColumn(
            "collected_share",
            ratio("collected", F.sum("collected").over(Window.partitionBy("month"))),
        )
    )
