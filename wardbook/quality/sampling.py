"""Sampling for manual audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.dates import month_start
from wardbook.operators.relational import top_n_per_group
from wardbook.plans import facts
from wardbook.sources.hospital import Source, open_hospital


def sample_receipts_for_audit(
    spark: SparkSession, source: Source, size: int = 25, seed: int = 42
) -> DataFrame:
    """Return a random sample of receipts, stratified by fund and month, for finance to check against its records.

    The receipts with the lowest seeded hash are selected, so the sample is deterministic for a given seed regardless
    of input order or partitioning.
    """
    stratum_columns = ["fund_id", "month"]
    receipts = facts.receipts(open_hospital(spark, source)).select(
        "id", "fund_id", month_start("date_key").alias("month"), "amount"
    )
    sampled = top_n_per_group(
        receipts.withColumn("ticket", F.xxhash64(F.lit(seed), "id")),
        stratum_columns,
        ["ticket", "id"],
        size,
    )
    stratum_sizes = receipts.groupBy(*stratum_columns).agg(
        F.count("*").alias("stratum_size")
    )
    return sampled.join(stratum_sizes, stratum_columns).select(
        *receipts.columns, "stratum_size"
    )
