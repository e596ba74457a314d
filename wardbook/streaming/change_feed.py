"""Streaming jobs that consume the change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import rules
from wardbook.functions.dates import calendar_days_between, to_day
from wardbook.functions.measures import occupancy_measures
from wardbook.loads.mirror import MirrorTable
from wardbook.plans import facts
from wardbook.sources.feed import get_table_changes
from wardbook.sources.hospital import Source, open_hospital
from wardbook.sources.schemas import ADMISSIONS, APPOINTMENTS, CHANGE_FEED
from wardbook.sources.store import DraftVersion, Target, create_empty_df, open_store
from wardbook.streaming.runner import MAX_BATCH_BYTES, process_batches, read_stream

LANDED_CHANGES = "landed_changes"
OCCUPANCY = "occupancy"

_LANDING_PARTITION_COLUMNS = ("table_folder", "change_date")
_CHANGES_PER_TASK = 10_000


def stream_land_change_feed(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    every: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Land each change exactly once, partitioned by source table and change date, and return summary counts.

    A duplicate matches its original in every column, so both have the same change date. Deduplication therefore
    scans only the partitions for the batch's dates, however long ago the original arrived.
    """
    store = open_store(spark, target, LANDED_CHANGES)
    store.start_with(
        LANDED_CHANGES,
        _add_partition_columns(create_empty_df(spark, CHANGE_FEED.schema)),
        _LANDING_PARTITION_COLUMNS,
    )
    process_batches(
        _add_partition_columns(
            read_stream(source, CHANGE_FEED, store, every, batch_bytes)
        ),
        store,
        _write_landing_batch,
        every,
    )
    return (
        store.read(LANDED_CHANGES)
        .groupBy("source_table", "change_date")
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("row_id").alias("rows_touched"),
            F.count_if(calendar_days_between("change_date", "extract_date") > 1).alias(
                "late_changes"
            ),
            F.max("change_id").alias("last_change_id"),
        )
    )


def stream_appointment_upserts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    every: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Merge the change feed into a mirror of the appointments table, and return the mirror's rows."""
    store = open_store(spark, target, "appointments")
    mirror = MirrorTable(APPOINTMENTS)
    feed_df = read_stream(source, CHANGE_FEED, store, every, batch_bytes)
    mirror.start_with(store, open_hospital(spark, source).appointments)
    process_batches(
        get_table_changes(feed_df, APPOINTMENTS), store, mirror.merge, every
    )
    return mirror.read(store.current()).select(APPOINTMENTS.columns)


def stream_live_bed_occupancy(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    every: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain bed occupancy per ward and class as patients are admitted, transferred and discharged.

    Occupancy is derived from admissions only; the status in the bed register is ignored. Each change contains the
    full row, so the initial snapshot needs only the in-house admissions rather than the full history.
    """
    hospital = open_hospital(spark, source)
    store = open_store(spark, target, OCCUPANCY)
    mirror = MirrorTable(ADMISSIONS)

    def refresh_occupancy(draft: DraftVersion) -> None:
        beds_df = facts.get_beds_with_occupancy(
            hospital.replacing(admissions=mirror.read(draft))
        )
        draft.replace(
            OCCUPANCY,
            beds_df.groupBy("section_id", "class_id").agg(
                *occupancy_measures(F.col("in_use"))
            ),
        )

    def apply_batch(draft: DraftVersion, batch: DataFrame) -> None:
        mirror.merge(draft, batch)
        refresh_occupancy(draft)

    feed_df = read_stream(source, CHANGE_FEED, store, every, batch_bytes)
    mirror.start_with(store, hospital.admissions.filter(rules.is_in_house()))
    with store.publishing() as initial_draft:
        refresh_occupancy(initial_draft)
    process_batches(get_table_changes(feed_df, ADMISSIONS), store, apply_batch, every)
    return store.read(OCCUPANCY)


def _add_partition_columns(feed_df: DataFrame) -> DataFrame:
    """Add the landing partition columns.

    Not every string is safe as a folder name, so ``source_table`` itself remains a regular data column.
    """
    source_table = F.col("source_table")
    table_folder = F.when(
        source_table.rlike(r"\A[a-z][a-z0-9_]{0,99}\z"), source_table
    ).otherwise("other")
    return feed_df.withColumns(
        {"table_folder": table_folder, "change_date": to_day("changed_at")}
    )


def _write_landing_batch(draft: DraftVersion, batch: DataFrame) -> None:
    """Deduplicate a micro-batch and append the changes that have not landed yet.

    Late-arriving changes can spread a small batch over many partitions, so it is repartitioned to distribute the
    writes across all tasks. Large batches are rebalanced on write instead.
    """
    counts_by_date = dict(batch.groupBy("change_date").count().collect())
    new_df = batch.distinct().join(
        draft.read(LANDED_CHANGES, change_date=counts_by_date), "change_id", "left_anti"
    )
    is_small_batch = all(
        change_count <= _CHANGES_PER_TASK for change_count in counts_by_date.values()
    )
    if is_small_batch:
        new_df = new_df.repartition(
            draft.spark.sparkContext.defaultParallelism, *_LANDING_PARTITION_COLUMNS
        )
    draft.append(
        LANDED_CHANGES, new_df, _LANDING_PARTITION_COLUMNS, gather=not is_small_batch
    )
