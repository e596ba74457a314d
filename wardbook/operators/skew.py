"""Salted many-to-one joins that spread hot keys across tasks.

Adaptive query execution (AQE) also splits skewed joins, but it detects skew by compressed size. It misses rows that
are similar enough to compress to almost nothing, and above 2,000 partitions it sees only average sizes by default.
The few dominant keys are therefore detected by row count, and only milder skew is left to AQE.
"""

from collections.abc import Callable, Sequence
from math import ceil
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wardbook.functions.columns import ColumnOrName

SAMPLE_FRACTION = 0.01

_MIN_SAMPLE_COUNT = 10
_SALT_BUCKETS_PER_PARTITION = 4
_SMALL_TABLE_BYTES = 2**20

# Returns a mapping from the hash of each hot key in a column to the number of salt buckets it needs.
HotKeyProvider = Callable[[], dict[int, int]]


class HotKeyProfile:
    """Hot keys for several columns of a table, computed lazily in a single pass on first access."""

    def __init__(self, read_table: Callable[[], DataFrame], columns: Sequence[str]):
        self._read, self._columns = read_table, columns
        self._counted, self._lock = None, Lock()

    def hot_keys(self, column: str) -> dict[int, int]:
        """Return the salt bucket count per hot key hash for ``column``, as a ``HotKeyProvider`` does."""
        with self._lock:
            if self._counted is None:
                df = self._read()
                self._counted = _compute_salt_counts(
                    df, [_hash_join_key(df, [name]) for name in self._columns]
                )
        return self._counted[self._columns.index(column)]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    how: str = "left",
    hot_keys: HotKeyProvider | None = None,
    spread_by: ColumnOrName = "id",
    shift: Column | None = None,
) -> DataFrame:
    """Skew-resistant equivalent of ``df.join(lookup_df, key_cols, how)`` for inner, left, semi and anti joins.

    If ``lookup_df`` is too large to broadcast, the join keys are sampled and counted eagerly. Rows of a key that would
    fill more than one partition are salted by ``spread_by``, and the matching ``lookup_df`` row is replicated to each
    salt bucket. Sampling affects only the partitioning, never the result.

    ``hot_keys`` skips the sampling by supplying the hot keys of the first key column, profiled on its source table.
    ``shift`` offsets each row's salt, so consecutive values are assigned round-robin where hashes might collide.
    """
    if will_be_broadcast(lookup_df):
        return df.join(lookup_df, list(key_cols), how)
    key_hash = _hash_join_key(df, key_cols[:1] if hot_keys else key_cols)
    salt_counts = hot_keys() if hot_keys else _compute_salt_counts(df, [key_hash])[0]
    if not salt_counts:
        return df.join(lookup_df, list(key_cols), how)

    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    num_salts = F.when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
    ).otherwise(1)
    salt = F.pmod(F.hash(spread_by), num_salts)
    salted = df.withColumn(
        "_slice", salt if shift is None else F.pmod(salt + shift, num_salts)
    )
    replicated = lookup_df.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*key_cols, "_slice"], how).drop("_slice")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a small lookup table even if auto-broadcast is disabled, since all of its few keys are hot.

    Larger tables get no hint and are left to the planner.
    """
    return F.broadcast(df) if _estimate_size_bytes(df) <= _SMALL_TABLE_BYTES else df


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def uses_shuffle_join(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` contains a sort-merge or shuffled hash join."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which has no public Python API. Unknown sizes are reported as huge."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _hash_join_key(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Hash the join key, widening integers to bigint.

    Equal numbers of different types hash differently, and both sides must agree on which keys are hot.
    """
    key_types = {name: df.schema[name].dataType for name in key_cols}
    common_types = {
        name: "bigint" if isinstance(dtype, IntegralType) else dtype
        for name, dtype in key_types.items()
    }
    return F.xxhash64(
        *(F.col(name).try_cast(dtype) for name, dtype in common_types.items())
    )


def _compute_salt_counts(
    df: DataFrame, key_hashes: Sequence[Column]
) -> list[dict[int, int]]:
    num_partitions = df.sparkSession._jconf.numShufflePartitions()
    sample = df.select(F.array(*key_hashes).alias("keys")).sample(
        SAMPLE_FRACTION, seed=0
    )
    sampled_keys = sample.select(F.posexplode("keys").alias("place", "key"))
    key_counts = sampled_keys.groupingSets(
        [["place", "key"], ["place"]], "place", "key"
    ).count()
    # At most num_partitions keys per column can each fill a partition. The largest count is the sample size.
    top_counts = key_counts.orderBy(F.desc("count")).take(
        len(key_hashes) * (num_partitions + 1)
    )
    salt_counts = [{} for _ in key_hashes]
    for col_index, key_hash, count in top_counts:
        rows_per_partition = top_counts[0]["count"] / num_partitions
        if key_hash is not None and count >= max(rows_per_partition, _MIN_SAMPLE_COUNT):
            salt_counts[col_index][key_hash] = ceil(
                _SALT_BUCKETS_PER_PARTITION * count / rows_per_partition
            )
    return salt_counts
