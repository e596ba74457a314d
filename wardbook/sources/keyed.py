"""Merge-on-read upserts into a large stored table, at a cost proportional to the size of the changes."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.sources.store import DraftVersion, Store, StoreVersion

_MAX_SHARDS = 4096
_MAX_SHARD_SPREAD = 8


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per ``key``. ``combine`` merges rows into one per key, regardless of their order.

    The table is range-partitioned into shards on the first key column, an id, because changes are concentrated in
    recent ids. An upsert compacts a shard once its pending changes reach the fraction ``rewrite_at`` of its size.
    Until then, sparse changes to old shards stay in a pending changes table, and ``read`` merges them in.
    """

    name: str
    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    rewrite_at: float = 0.05
    ids_per_shard: int = 2**22

    @property
    def settled(self) -> str:
        """The name of the base table, which may not include the latest changes."""
        return f"{self.name}_settled"

    @property
    def waiting(self) -> str:
        """The name of the pending changes table."""
        return f"{self.name}_waiting"

    def load(self, draft: DraftVersion, rows: DataFrame, gather: bool = True) -> None:
        """Overwrite the table with rows that are unique by key. See ``DraftVersion.replace`` for ``gather``."""
        draft.replace(self.settled, self._sharded(rows), ["shard"], gather)
        if self.waiting in draft:
            draft.clear(self.waiting)

    def would_scatter(self, rows: DataFrame) -> bool:
        """Return whether writing ``rows`` without a shuffle would create many files per task and per shard. Reads only ids."""
        task_shards_df = (
            self._sharded(rows)
            .select(F.spark_partition_id().alias("task"), "shard")
            .distinct()
        )
        num_files, num_tasks, num_shards = task_shards_df.agg(
            F.count("*"), F.count_distinct("task"), F.count_distinct("shard")
        ).first()
        return num_files > _MAX_SHARD_SPREAD * max(num_tasks, num_shards)

    def start_with(self, store: Store, rows: DataFrame) -> None:
        """Initialize and publish the table from ``rows``, unless an earlier run has already published it."""
        store.start_with(self.settled, self._sharded(rows), ["shard"])

    def upsert(self, draft: DraftVersion, rows: DataFrame) -> None:
        """Merge ``rows`` into the table by key, compacting any shards that reach the threshold."""
        if self.settled not in draft or not draft.folders(self.settled):
            self.load(draft, self.combine(rows))
            return
        draft.append(self.waiting, self._sharded(self.combine(rows)), ["shard"])
        shards_to_compact = self._due_shards(draft)
        if shards_to_compact:
            union_df = draft.read(self.settled, shard=shards_to_compact).unionByName(
                draft.read(self.waiting, shard=shards_to_compact)
            )
            draft.replace_partitions(
                self.settled,
                self._sharded(self.combine(union_df.drop("shard"))),
                shard=shards_to_compact,
            )
            draft.clear(self.waiting, shard=shards_to_compact)

    def read(self, version: StoreVersion) -> DataFrame:
        """Read the table with pending changes merged in. Shards without pending changes skip the join."""
        base_df = version.read(self.settled)
        stale_shards = list(_get_shard_sizes(version, self.waiting))
        if not stale_shards:
            return base_df.drop("shard")
        changes_df = version.read(self.waiting).drop("shard")
        key_columns = list(self.key)
        stale_df = version.read(self.settled, shard=stale_shards).drop("shard")
        merged_df = self.combine(
            stale_df.join(
                changes_df.select(key_columns), key_columns, "left_semi"
            ).unionByName(changes_df)
        )
        unchanged_df = stale_df.join(
            changes_df.select(key_columns), key_columns, "left_anti"
        )
        up_to_date_df = base_df.filter(~F.col("shard").isin(stale_shards)).drop("shard")
        return up_to_date_df.unionByName(unchanged_df).unionByName(merged_df)

    def _sharded(self, rows: DataFrame) -> DataFrame:
        range_index = F.floor(F.col(self.key[0]) / self.ids_per_shard)
        return rows.withColumn(
            "shard", F.pmod(range_index, F.lit(_MAX_SHARDS)).cast("int")
        )

    def _due_shards(self, version: StoreVersion) -> list[int]:
        base_sizes = _get_shard_sizes(version, self.settled)
        pending_sizes = _get_shard_sizes(version, self.waiting)
        return [
            shard
            for shard, size in pending_sizes.items()
            if size >= self.rewrite_at * base_sizes[shard]
        ]


def _get_shard_sizes(version: StoreVersion, table_name: str) -> Counter[int]:
    sizes = Counter()
    if table_name in version:
        for folder, size in version.folders(table_name).items():
            sizes[int(folder.rpartition("shard=")[2])] += size
    return sizes
