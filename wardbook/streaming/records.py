"""Streaming upserts that maintain one row per patient and one row per receipt.

Each incoming row is a partial aggregate for its key, and merging is commutative and associative. Results
therefore do not depend on arrival order, and no state needs to be evicted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.dates import to_day
from wardbook.operators.relational import union_all
from wardbook.plans import facts
from wardbook.plans.outpatients import visit_sort_key
from wardbook.sources.hospital import Hospital, Source
from wardbook.sources.keyed import KeyedTable
from wardbook.sources.schemas import CASHIER_FUNDS, TRANSACTIONS, VISITS
from wardbook.sources.store import Store, Target, create_empty_df, open_store
from wardbook.streaming.runner import MAX_BATCH_BYTES, process_batches, read_stream


def _merge_visit_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("patient_id").agg(
        F.sum("visits").alias("visits"),
        F.min("first").alias("first"),
        F.max("last_date").alias("last_date"),
    )


def _merge_receipt_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("id").agg(
        F.max("date_key").alias("date_key"),
        F.max("amount").alias("amount"),
        F.sum("cashier_rows").alias("cashier_rows"),
        F.min("cashier_fund_id").alias("cashier_fund_id"),
        F.min_by("staff_id", "cashier_fund_id").alias("staff_id"),
    )


PATIENT_VISIT_SPANS = KeyedTable(
    "patient_visit_spans", ["patient_id"], _merge_visit_summaries
)
RECEIPT_CASHIERS = KeyedTable("receipt_cashiers", ["id"], _merge_receipt_summaries)


def stream_first_visits(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    every: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain each patient's visit count, first visit and last visit date.

    A backdated visit replaces the stored first visit if it is earlier.
    """
    store = open_store(spark, target, PATIENT_VISIT_SPANS.name)
    summaries = read_stream(source, VISITS, store, every, batch_bytes).select(
        "patient_id",
        F.lit(1).alias("visits"),
        visit_sort_key("section_id").alias("first"),
        to_day("visit_date").alias("last_date"),
    )
    return _maintain_keyed_table(PATIENT_VISIT_SPANS, summaries, store, every).select(
        "patient_id",
        "visits",
        F.col("first.id").alias("first_visit_id"),
        F.col("first.day").alias("first_date"),
        F.col("first.section_id").alias("first_section_id"),
        "last_date",
    )


def stream_receipt_cashiers(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    every: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Match receipts to their cashier rows regardless of arrival order, keeping one row per receipt.

    Cashier rows that arrive early are stored under their receipt ID and excluded from the result until the
    receipt arrives.
    """
    store = open_store(spark, target, RECEIPT_CASHIERS.name)
    tables = (TRANSACTIONS, CASHIER_FUNDS)
    streams = Hospital.from_frames(
        spark,
        **{
            table.name: read_stream(source, table, store, every, batch_bytes)
            for table in tables
        }
    )
    receipts_df = facts.receipts(streams).select(
        "id", "date_key", "amount", F.lit(0).alias("cashier_rows")
    )
    cashier_funds_df = streams.cashier_funds.filter(
        F.col("receipt_id").isNotNull()
    ).select(
        F.col("receipt_id").alias("id"),
        F.lit(1).alias("cashier_rows"),
        F.col("id").alias("cashier_fund_id"),
        "staff_id",
    )
    merged_df = _maintain_keyed_table(
        RECEIPT_CASHIERS, union_all([receipts_df, cashier_funds_df]), store, every
    )
    return merged_df.filter(F.col("date_key").isNotNull()).drop("cashier_fund_id")


def _maintain_keyed_table(
    table: KeyedTable, summaries: DataFrame, store: Store, every: str | None
) -> DataFrame:
    table.start_with(
        store, table.combine(create_empty_df(store.spark, summaries.schema))
    )
    process_batches(summaries, store, table.upsert, every)
    return table.read(store.current())
