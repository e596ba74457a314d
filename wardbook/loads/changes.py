"""Batch jobs that validate, append and merge change feed (CDC) records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.codes import ChangeOp
from wardbook.functions.columns import sum_counts, decode, first_match
from wardbook.loads.mirror import (
    REJECTED_CHANGES,
    REJECTED_COLUMNS,
    MirrorTable,
    quarantine,
    get_latest_changes,
)
from wardbook.operators.checks import require_equal
from wardbook.operators.relational import first_per_key, last_per_key, union_all
from wardbook.session import cached, run_concurrently
from wardbook.sources.feed import validate_changes, is_valid_change, get_table_changes
from wardbook.sources.files import staging
from wardbook.sources.hospital import Source, open_hospital
from wardbook.sources.schemas import BILL_LINES, FEED_TABLES, STATEMENTS
from wardbook.sources.store import Target, open_store

EFFECTS = "effects"
MERGED_EXTRACTS = "merged_extracts"


def validate_change_feed(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Validate and deduplicate the change feed, returning each change's ``verdict`` and delivery count (``copies``).

    Valid changes are stored with typed columns under their source table's name. Invalid ones are quarantined.
    """
    validated_df = validate_changes(
        open_hospital(spark, source).change_feed, FEED_TABLES
    )
    changes = validated_df.withColumn(
        "payload", F.when(~is_valid_change(), F.col("payload"))
    )
    deduped_df = changes.groupBy(changes.columns).agg(F.count("*").alias("copies"))
    report_columns = ["change_id", "source_table", "op", "row_id", "copies", "verdict"]
    tables = {
        table.name: [*report_columns, "changed_at", "extract_date", *table.columns]
        for table in FEED_TABLES
    }
    tables[REJECTED_CHANGES] = [*REJECTED_COLUMNS, "copies"]
    with open_store(spark, target, "validated_feed").publishing() as draft:
        draft.route(
            deduped_df,
            F.when(is_valid_change(), F.col("source_table")).otherwise(
                REJECTED_CHANGES
            ),
            tables,
        )
    return union_all(draft.read(name).select(report_columns) for name in tables)


def load_new_bill_lines(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Append the feed's inserts to a stored copy of the bill lines, and return all lines appended so far.

    An insert is quarantined if its payload is invalid, or as ``duplicate_id`` if a stored line or an earlier
    insert has the same id. Appended lines keep their ``change_id``, which makes reruns idempotent.
    """
    hospital = open_hospital(spark, source)
    store = open_store(spark, target, "bill_lines")
    initial_df = hospital.bill_services.withColumn(
        "change_id", F.lit(None).cast("bigint")
    )
    feed_inserts = get_table_changes(
        hospital.change_feed.filter(F.col("op") == ChangeOp.INSERT), BILL_LINES
    )
    is_from_feed = F.col("change_id").isNotNull()

    with staging(spark) as stage:
        _, inserts = run_concurrently(
            spark,
            lambda: store.start_with(BILL_LINES.name, initial_df),
            lambda: stage(feed_inserts.distinct()),
        )
        with store.publishing() as draft:
            stored_df = draft.read(BILL_LINES.name)
            candidates = first_per_key(
                inserts.filter(is_valid_change()).select(stored_df.columns),
                ["id"],
                "change_id",
            )
            # Semi-join the stored ids first so that the small candidate set can be the broadcast side.
            existing_ids = stored_df.select("id").join(
                candidates.select("id"), "id", "left_semi"
            )
            draft.append(
                BILL_LINES.name, candidates.join(existing_ids, "id", "left_anti")
            )

            rejected_df = inserts.join(
                draft.read(BILL_LINES.name).filter(is_from_feed),
                "change_id",
                "left_anti",
            )
            reason = F.when(is_valid_change(), "duplicate_id").otherwise(
                F.col("verdict")
            )
            quarantine(draft, rejected_df.withColumn("verdict", reason))
    return store.read(BILL_LINES.name).filter(is_from_feed).select(BILL_LINES.columns)


def merge_statement_changes(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    extracts_per_run: int = 14,
) -> DataFrame:
    """Merge the daily extracts into a stored statement table in batches, oldest first.

    Each batch publishes the table together with a checkpoint of the merged extracts, so a restart resumes from
    there. An extract that has grown since it was merged is reprocessed, which is safe as the merge is idempotent.
    """
    hospital = open_hospital(spark, source)
    store = open_store(spark, target, "statements")
    mirror = MirrorTable(STATEMENTS)
    feed = hospital.change_feed.filter(F.col("source_table") == STATEMENTS.name)
    counts_df = feed.groupBy("extract_date").count()
    _, extracts = run_concurrently(
        spark,
        lambda: mirror.start_with(store, hospital.patient_statement),
        counts_df.collect,
    )

    merged_counts = store.current().notes.get(MERGED_EXTRACTS, {})
    pending = sorted(
        (day, count)
        for day, count in extracts
        if merged_counts.get(day.isoformat()) != count
    )
    changes = get_table_changes(feed, STATEMENTS)
    for start in range(0, len(pending), extracts_per_run):
        batch = dict(pending[start : start + extracts_per_run])
        with store.publishing() as draft:
            mirror.merge(draft, changes.filter(F.col("extract_date").isin(list(batch))))
            draft.notes.setdefault(MERGED_EXTRACTS, {}).update(
                {day.isoformat(): count for day, count in batch.items()}
            )
    return mirror.read(store.current())


def merge_bill_line_changes(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge the feed into a stored copy of the bill lines, and report the net effect on each referenced line.

    The merge is published only if the row count delta equals new inserts minus deletes. Changes merged by an
    earlier run keep their recorded effect, so a rerun returns the same report.
    """
    hospital = open_hospital(spark, source)
    store = open_store(spark, target, "bill_lines")
    mirror = MirrorTable(BILL_LINES)
    mirror.start_with(store, hospital.bill_services)
    base_version = store.current()

    with store.publishing() as draft, cached(
        get_table_changes(hospital.change_feed, BILL_LINES)
    ) as changes:
        latest_changes = get_latest_changes(changes, BILL_LINES)
        if EFFECTS in base_version:
            processed_ids = base_version.read(EFFECTS).select(
                F.col("change_id").alias("last_change_id")
            )
            latest_changes = latest_changes.join(
                processed_ids, "last_change_id", "left_anti"
            )
        with cached(
            _compute_change_effects(mirror.stored.read(base_version), latest_changes)
        ) as effects:
            run_concurrently(
                spark,
                lambda: mirror.merge(draft, changes),
                lambda: draft.append(EFFECTS, effects),
            )
            delta_df = effects.agg(
                sum_counts(decode("effect", {"inserted": 1, "deleted": -1}))
            )
            count_before, count_after, (expected_delta,) = run_concurrently(
                spark,
                mirror.read(base_version).count,
                mirror.read(draft).count,
                delta_df.first,
            )
        require_equal(
            count_after - count_before,
            expected_delta,
            "The bill line count did not move by inserts less deletes",
        )
    return last_per_key(store.read(EFFECTS), ["id"], "change_id")


def _compute_change_effects(
    stored_df: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Classify each latest change against the stored line. A change no newer than the stored line is a no-op."""
    line = F.when(~F.col("deleted"), F.struct(*BILL_LINES.columns))
    matched_df = stored_df.join(latest_changes.select("id"), "id", "left_semi").select(
        "id", "last_change_id", line.alias("before")
    )
    before, after = F.col("before"), F.col("after")
    effect = first_match(
        [
            (before.eqNullSafe(after), "none"),
            (before.isNull(), "inserted"),
            (after.isNull(), "deleted"),
        ],
        "updated",
    )
    return (
        latest_changes.select(
            "id", F.col("last_change_id").alias("change_id"), line.alias("after")
        )
        .join(matched_df, "id", "left")
        .withColumn(
            "after",
            F.when(F.col("last_change_id") >= F.col("change_id"), before).otherwise(
                after
            ),
        )
        .select(
            "id",
            "change_id",
            effect.alias("effect"),
            before["net_amount"].alias("net_before"),
            after["net_amount"].alias("net_after"),
        )
    )
