"""Read source tables as streams and apply each micro-batch to a store exactly once.

These jobs set no watermark because hospital records can arrive weeks late and must still be counted. State for
each patient, receipt or change is kept in the stored tables rather than in executor memory.
"""

from collections.abc import Callable
from math import ceil
from os import fspath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.errors import CheckFailed
from wardbook.operators.checks import require_no_violations
from wardbook.sources import files
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.schemas import CHANGE_FEED, Table
from wardbook.sources.store import DraftVersion, Store

LAST_BATCH_KEY = "last_batch"
MAX_BATCH_BYTES = 16 * 2**30

# Split even a small backlog into this many micro-batches, so that an interruption loses only part of the progress.
_BACKLOG_BATCHES = 3


def read_stream(
    source: Source,
    table: Table,
    store: Store,
    trigger_interval: str | None,
    batch_bytes: int,
) -> DataFrame:
    """Read a source table as a stream with its declared schema. Files beyond ``batch_bytes`` go to a later batch.

    A folder of Parquet files is streamed in place, so new files are picked up. Other sources, such as a single file
    or a database table, can't be streamed directly: each run copies their new rows into the store and streams from
    that copy. Setting ``trigger_interval`` for such a source raises ``CheckFailed``.
    """
    spark = store.spark
    source_df = open_hospital(store.spark, source).read(table)
    reader = spark.readStream.schema(table.schema)
    path = (
        None
        if isinstance(source, Hospital)
        else files.child(fspath(source), f"{table.name}.parquet")
    )
    if path is None or not files.is_folder(spark, path):
        if trigger_interval:
            raise CheckFailed(
                f"{table.name} is not a folder of Parquet files and can't be followed; leave out 'every'"
            )
        path = _sync_table_copy(source_df, table, store)
        reader = reader.option("recursiveFileLookup", True)
    if trigger_interval is None:
        batch_bytes = min(
            batch_bytes,
            ceil(sum(files.get_folder_sizes(spark, path).values()) / _BACKLOG_BATCHES),
        )
    return reader.option("maxBytesPerTrigger", max(batch_bytes, 1)).parquet(path)


def process_batches(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[DraftVersion, DataFrame], None],
    trigger_interval: str | None = None,
) -> None:
    """Call ``apply_batch`` on each micro-batch until the available input is consumed.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until it is stopped.

    The batch ID is committed atomically with the batch's writes, which makes retries idempotent. When Spark replays
    a batch after a restart, it is skipped if it was already committed and applied otherwise.
    """
    checkpoint_path = files.child(store.path, "checkpoint")
    if LAST_BATCH_KEY in store.current().notes and not files.exists(
        store.spark, checkpoint_path
    ):
        raise CheckFailed(
            f"{checkpoint_path} is gone, so it is unknown which files were applied; start a new target"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with store.publishing() as draft:
            if batch_id > draft.notes.get(LAST_BATCH_KEY, -1):
                apply_batch(draft, batch)
                draft.notes[LAST_BATCH_KEY] = batch_id

    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    query = writer.foreachBatch(commit_batch).trigger(**trigger_options).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _sync_table_copy(source_df: DataFrame, table: Table, store: Store) -> str:
    """Append any missing source rows to the store's copy of a table, and return the copy's path.

    Missing rows are found by comparing the source with the copied files, so an interrupted copy resumes without
    duplicates. Streamed rows can't be retracted, so the source must be append-only; only the change feed may drop
    its old extracts.
    """
    spark = store.spark
    copy_path = files.child(store.path, f"replay_{table.name}")
    new_df = source_df
    if files.exists(spark, copy_path):
        copied_df = spark.read.schema(table.schema).parquet(
            copy_path, recursiveFileLookup=True
        )
        if table is not CHANGE_FEED:
            violations_df = copied_df.exceptAll(source_df).select("id")
            require_no_violations(
                violations_df,
                f"Rows of {table.name} were changed or removed after being streamed; start a new target",
            )
        if (new_df := source_df.exceptAll(copied_df)).isEmpty():
            return copy_path
    # Bucket rows by a hash of the ID, or by extract week for the change feed. No job depends on arrival order.
    bucket_key = (
        F.floor(F.unix_date("extract_date") / 7)
        if table is CHANGE_FEED
        else F.hash("id")
    )
    bucketed_df = new_df.withColumn(
        "delivery", F.pmod(bucket_key, F.lit(_BACKLOG_BATCHES))
    )
    bucketed_df.write.parquet(
        files.child(copy_path, files.generate_unique_name("copy")),
        partitionBy="delivery",
    )
    return copy_path
