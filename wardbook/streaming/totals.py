"""Running totals of revenue and cash collections.

Each micro-batch is aggregated as a regular batch query, so that Spark can adapt its join strategy to the batch
size, and is then merged into the stored totals. These grow with the time range covered, not with input volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import rules
from wardbook.functions.measures import collection_measures, revenue_measures
from wardbook.plans import facts
from wardbook.session import cached
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.schemas import BILL_LINES, TRANSACTIONS
from wardbook.sources.store import DraftVersion, Target, create_empty_df, open_store
from wardbook.streaming.runner import MAX_BATCH_BYTES, process_batches, read_stream

DAILY_REVENUE = "daily_revenue"
HOURLY_COLLECTIONS = "hourly_collections"

_DAILY_REVENUE_KEYS = ["billing_date", "revenue_type"]
_HOURLY_COLLECTIONS_KEYS = ["hour_start", "fund_id"]
_BILL_LINE_COLUMNS = [
    "statement_id",
    "encounter_id",
    "action_id",
    "payer_id",
    "net_amount",
    "discount_amt",
    "status",
]


def stream_revenue_totals(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    every: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain revenue totals per billing date and revenue type as bill lines are posted.

    Each line is evaluated once, against its statement as of processing time, so statements issued later require a
    refresh. Reads of statements and encounters are pruned to the ID ranges that the batch's lines reference.
    """
    hospital = open_hospital(spark, source)
    store = open_store(spark, target, DAILY_REVENUE)

    def apply_batch(draft: DraftVersion, batch: DataFrame) -> None:
        with cached(batch) as lines_df:
            _merge_totals(
                draft,
                DAILY_REVENUE,
                _DAILY_REVENUE_KEYS,
                _aggregate_daily_revenue(
                    facts.prune_hospital_to_lines(lines_df, hospital)
                ),
            )

    store.start_with(
        DAILY_REVENUE, _aggregate_daily_revenue(Hospital.from_frames(spark))
    )
    billable_df = read_stream(source, BILL_LINES, store, every, batch_bytes).filter(
        rules.is_billable()
    )
    process_batches(billable_df.select(_BILL_LINE_COLUMNS), store, apply_batch, every)
    return store.read(DAILY_REVENUE)


def stream_hourly_collections(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    every: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain hourly collections per fund. Receipts are windowed by event time, however late they arrive."""
    store = open_store(spark, target, HOURLY_COLLECTIONS)

    def apply_batch(draft: DraftVersion, batch: DataFrame) -> None:
        _merge_totals(
            draft,
            HOURLY_COLLECTIONS,
            _HOURLY_COLLECTIONS_KEYS,
            _aggregate_hourly_collections(batch),
        )

    store.start_with(
        HOURLY_COLLECTIONS,
        _aggregate_hourly_collections(create_empty_df(spark, TRANSACTIONS.schema)),
    )
    transactions_df = read_stream(source, TRANSACTIONS, store, every, batch_bytes)
    process_batches(
        transactions_df.filter(rules.is_receipt()), store, apply_batch, every
    )
    return store.read(HOURLY_COLLECTIONS)


def _aggregate_daily_revenue(hospital: Hospital) -> DataFrame:
    return (
        facts.sum_typed_revenue_per_statement(hospital)
        .groupBy(_DAILY_REVENUE_KEYS)
        .agg(*revenue_measures("line_count"))
    )


def _aggregate_hourly_collections(receipts_df: DataFrame) -> DataFrame:
    windowed_df = receipts_df.withColumn(
        "hour_start", F.window("created_date", "1 hour").start
    )
    return windowed_df.groupBy(_HOURLY_COLLECTIONS_KEYS).agg(*collection_measures())


def _merge_totals(
    draft: DraftVersion,
    table_name: str,
    key_columns: Sequence[str],
    totals_df: DataFrame,
) -> None:
    """Merge ``totals_df`` into the stored totals, summing each measure by key."""
    stored_df = draft.read(table_name)
    measure_fields = (
        field for field in stored_df.schema if field.name not in key_columns
    )
    sum_exprs = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in measure_fields
    )
    draft.replace(
        table_name,
        stored_df.unionByName(totals_df).groupBy(*key_columns).agg(*sum_exprs),
    )
