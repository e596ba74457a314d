"""Detect duplicate charge and payment postings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import rules
from wardbook.functions.dates import to_day
from wardbook.operators.sequences import order_by_time, with_previous_row
from wardbook.operators.skew import lookup
from wardbook.sources.hospital import Source, open_hospital


def audit_double_postings(
    spark: SparkSession, source: Source, within_minutes: int = 5
) -> DataFrame:
    """Return valid bill lines and payments that duplicate a posting within ``within_minutes``, with their amounts."""
    hospital = open_hospital(spark, source)
    max_gap = F.lit(timedelta(minutes=within_minutes))

    def find_duplicates(table: str, amount_col: str, *key_cols: str) -> DataFrame:
        match_cols = [*key_cols, amount_col]
        postings_df = (
            hospital.table(table)
            .filter(rules.is_valid_posting())
            .select("id", "created_date", *match_cols)
        )
        candidates_df = _find_duplicate_candidates(postings_df, match_cols, max_gap)
        return (
            with_previous_row(
                candidates_df,
                match_cols,
                order_by_time("created_date", "id"),
                ["id", "created_date"],
            )
            .filter(F.col("created_date") <= F.col("previous.created_date") + max_gap)
            .select(F.lit(table), "id", "previous.id", amount_col)
            .toDF("source_table", "id", "previous_id", "amount")
        )

    duplicate_lines_df = find_duplicates(
        "bill_services", "net_amount", "statement_id", "action_id", "payer_id"
    )
    duplicate_payments_df = find_duplicates(
        "statement_transactions",
        "amount",
        "patient_statement_id",
        "payment_code",
        "payment_type",
    )
    return duplicate_lines_df.unionByName(duplicate_payments_df)


def _find_duplicate_candidates(
    postings_df: DataFrame, match_cols: Sequence[str], max_gap: Column
) -> DataFrame:
    """Pre-filter postings so that few need sorting, while keeping every duplicate and the posting before it.

    Two postings within ``max_gap`` of each other are either on the same day or both within ``max_gap`` of midnight.
    """
    posted_at = F.col("created_date")
    hashed_df = postings_df.withColumn(
        "fingerprint", F.xxhash64(*match_cols, to_day(posted_at))
    )
    duplicate_hashes_df = (
        hashed_df.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    is_near_midnight = to_day(posted_at - max_gap) != to_day(posted_at + max_gap)
    joined_df = lookup(hashed_df, duplicate_hashes_df, ["fingerprint"])
    return joined_df.filter(F.col("count").isNotNull() | is_near_midnight).select(
        postings_df.columns
    )
