"""Incremental processing of daily extracts: track which are merged and apply their changes to the source tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import any_of
from wardbook.loads.mirror import MirrorTable, apply_changes, quarantine
from wardbook.session import run_concurrently
from wardbook.sources.feed import validate_changes, is_valid_change
from wardbook.sources.hospital import Hospital
from wardbook.sources.schemas import Table
from wardbook.sources.store import DraftVersion, StoreVersion

# Change count per extract, keyed by table name and then by ISO extract date.
Extracts = dict[str, dict[str, int]]

_MERGED_EXTRACTS_KEY = "extracts_by_table"
_COPIED_TABLES_KEY = "copied_tables"


def find_pending_extracts(
    version: StoreVersion,
    feed: DataFrame,
    tables: Sequence[Table],
    until: date = date.max,
) -> Extracts:
    """Return the extracts through ``until`` that are new or have grown since being merged, without reading payloads."""
    changes = feed.filter(F.col("source_table").isin([table.name for table in tables]))
    counts_df = (
        changes.filter(F.col("extract_date") <= until)
        .groupBy("source_table", "extract_date")
        .count()
    )
    merged_counts = version.notes.get(_MERGED_EXTRACTS_KEY, {})
    pending = {}
    for name, day, count in counts_df.collect():
        if merged_counts.get(name, {}).get(day.isoformat()) != count:
            pending.setdefault(name, {})[day.isoformat()] = count
    return pending


def read_extract_changes(
    extracts: Extracts, feed: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Read and validate the changes in the given extracts. Only rejected changes keep their raw payload."""
    extract_filters = (
        (F.col("source_table") == name)
        & F.col("extract_date").isin([date.fromisoformat(day) for day in days])
        for name, days in extracts.items()
    )
    validated_df = validate_changes(feed.filter(any_of(extract_filters)), tables)
    return validated_df.withColumn(
        "payload", F.when(~is_valid_change(), F.col("payload"))
    )


def get_changed_ids(changes: DataFrame, table: Table) -> DataFrame:
    """Return the ids of the rows in ``table`` that have a valid change."""
    return changes.filter(
        (F.col("source_table") == table.name) & is_valid_change()
    ).select("id")


def merge_extracts(
    draft: DraftVersion, extracts: Extracts, changes: DataFrame, tables: Sequence[Table]
) -> None:
    """Upsert valid changes from ``read_extract_changes``, quarantine the rest, and mark the extracts as merged."""
    upserts = (
        partial(
            MirrorTable(table).upsert,
            draft,
            changes.filter(F.col("source_table") == table.name),
        )
        for table in tables
        if table.name in extracts
    )
    run_concurrently(
        draft.spark,
        partial(quarantine, draft, changes.filter(~is_valid_change())),
        *upserts
    )
    for name, counts in extracts.items():
        draft.notes.setdefault(_MERGED_EXTRACTS_KEY, {}).setdefault(name, {}).update(
            counts
        )


def copy_tables(
    draft: DraftVersion, hospital: Hospital, tables: Sequence[Table]
) -> None:
    """Store a one-time full snapshot of each table as the merge target. Its source is no longer needed afterwards."""
    new_tables = [
        table
        for table in tables
        if table.name not in draft.notes.get(_COPIED_TABLES_KEY, [])
    ]
    reset_merged_changes(draft, new_tables)
    run_concurrently(
        draft.spark,
        *(
            partial(MirrorTable(table).load, draft, hospital.read(table))
            for table in new_tables
        )
    )
    draft.notes[_COPIED_TABLES_KEY] = [
        *draft.notes.get(_COPIED_TABLES_KEY, []),
        *(table.name for table in new_tables),
    ]


def reset_merged_changes(draft: DraftVersion, tables: Sequence[Table]) -> None:
    """Discard the tables' snapshots, merged changes and checkpoints, reverting them to their source state."""
    for table in tables:
        keyed_table = MirrorTable(table).stored
        for name in (keyed_table.settled, keyed_table.waiting):
            draft.tables.pop(name, None)
        draft.notes.get(_MERGED_EXTRACTS_KEY, {}).pop(table.name, None)
        if table.name in draft.notes.get(_COPIED_TABLES_KEY, []):
            draft.notes[_COPIED_TABLES_KEY].remove(table.name)


def apply_merged_changes(
    version: StoreVersion, hospital: Hospital, tables: Sequence[Table]
) -> Hospital:
    """Return ``hospital`` with the merged extracts applied. Tables without a snapshot store only their changed rows."""

    def read_current_state(mirror: MirrorTable) -> DataFrame:
        if mirror.table.name in version.notes.get(_COPIED_TABLES_KEY, []):
            return mirror.read(version)
        return apply_changes(hospital.read(mirror.table), mirror.stored.read(version))

    mirrors = (
        mirror
        for mirror in map(MirrorTable, tables)
        if mirror.stored.settled in version
    )
    return hospital.replacing(
        **{mirror.table.name: read_current_state(mirror) for mirror in mirrors}
    )
