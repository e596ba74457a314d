"""Apply change feed (CDC) records to a table.

For each row, the valid change with the highest ``change_id`` wins. This rule is order-independent and
idempotent, so changes may arrive late, be duplicated, or be batched in any way.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.codes import ChangeOp
from wardbook.operators.ranges import IdSet
from wardbook.operators.relational import last_per_key
from wardbook.session import cached, run_concurrently
from wardbook.sources.feed import is_valid_change
from wardbook.sources.keyed import KeyedTable
from wardbook.sources.schemas import CHANGE_FEED, Table
from wardbook.sources.store import DraftVersion, Store, StoreVersion

REJECTED_CHANGES = "rejected_changes"
REJECTED_COLUMNS = [*CHANGE_FEED.columns, "verdict"]

_MIN_CHANGE_ID = -(2**63)


class MirrorTable:
    """A stored replica of a source table, kept in sync with the change feed.

    Each row tracks its ``last_change_id``. Deleted rows are kept as tombstones, so that a late-arriving older
    change cannot restore them.
    """

    def __init__(self, table: Table):
        self.table = table
        self.stored = KeyedTable(table.name, ["id"], _get_latest_records)

    def start_with(self, store: Store, rows: DataFrame) -> None:
        """Publish ``rows`` as the initial snapshot, unless the table already exists in the store."""
        self.stored.start_with(store, _with_default_cdc_columns(rows))

    def load(self, draft: DraftVersion, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` as the initial snapshot. Input already sorted by id is not shuffled."""
        self.stored.load(
            draft,
            _with_default_cdc_columns(rows),
            gather=self.stored.would_scatter(rows),
        )

    def upsert(self, draft: DraftVersion, changes: DataFrame) -> None:
        """Upsert this table's validated ``changes``, skipping the invalid ones."""
        self.stored.upsert(draft, _changes_to_rows(changes, self.table))

    def merge(self, draft: DraftVersion, changes: DataFrame) -> None:
        """Upsert the valid changes and quarantine the invalid ones."""
        with cached(changes):
            run_concurrently(
                draft.spark,
                lambda: self.upsert(draft, changes),
                lambda: quarantine(draft, changes.filter(~is_valid_change())),
            )

    def read(self, version: StoreVersion) -> DataFrame:
        """Return the non-deleted rows with their ``last_change_id``, which is null for rows that never changed."""
        return self.stored.read(version).filter(~F.col("deleted")).drop("deleted")


def get_latest_changes(changes: DataFrame, table: Table) -> DataFrame:
    """Return the latest valid change per id, with the table's columns, ``last_change_id`` and a ``deleted`` flag."""
    return _get_latest_records(_changes_to_rows(changes, table))


def apply_changes(rows: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the output of ``get_latest_changes`` to ``rows`` and return the result without writing it."""
    unchanged_df = rows.join(latest_changes.select("id"), "id", "left_anti")
    return unchanged_df.unionByName(
        latest_changes.filter(~F.col("deleted")).select(rows.columns)
    )


def quarantine(draft: DraftVersion, rejected: DataFrame) -> None:
    """Store rejected changes with their raw payload and verdict, deduplicating repeated deliveries."""
    new_df = rejected.select(REJECTED_COLUMNS).distinct()
    if REJECTED_CHANGES in draft:
        existing_df = draft.read(REJECTED_CHANGES).filter(
            IdSet(rejected.select("change_id")).may_hold("change_id")
        )
        new_df = new_df.join(existing_df, "change_id", "left_anti")
    draft.append(REJECTED_CHANGES, new_df)


def _with_default_cdc_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"last_change_id": F.lit(None).cast("bigint"), "deleted": F.lit(False)}
    )


def _changes_to_rows(changes: DataFrame, table: Table) -> DataFrame:
    is_deleted = (F.col("op") == ChangeOp.DELETE).alias("deleted")
    return changes.filter(is_valid_change()).select(
        *table.columns, F.col("change_id").alias("last_change_id"), is_deleted
    )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return last_per_key(
        rows, ["id"], F.coalesce("last_change_id", F.lit(_MIN_CHANGE_ID))
    )
