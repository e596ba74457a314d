"""Union, join, deduplication and top-N helpers that Spark does not provide.

None of them uses a broadcast hint. Spark broadcasts a join side it finds small enough, and otherwise shuffles it.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName

_TOP_N_SALT_BUCKETS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Inner join with null-safe equality, so null keys match as they do in ``groupBy``."""
    right_aliases = {name: f"_right_{name}" for name in key_cols}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_conditions).drop(
        *right_aliases.values()
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. It must be non-null and may tie only for exact duplicates.

    Uses an aggregation rather than a window, so hot keys are reduced before the shuffle.
    """
    return _choose_per_key(df, key_cols, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Like ``first_per_key``, but keep the row with the highest ``order_by``."""
    return _choose_per_key(df, key_cols, order_by, F.max_by)


def join_top_one(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Left join without fan-out, keeping only the match with the lowest ``order_by``."""
    return left.join(first_per_key(right, key_cols, order_by), list(key_cols), "left")


def update_from(
    df: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Update matching rows with the column values from ``updates``, which must have one row per key."""
    update_cols = [name for name in updates.columns if name not in key_cols]
    joined = df.join(
        updates.select(*key_cols, F.struct(*update_cols).alias("_new")),
        list(key_cols),
        "left",
    )
    new_row = F.col("_new")
    assignments = {
        name: F.when(new_row.isNotNull(), new_row[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return joined.withColumns(assignments).select(df.columns)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their 1-based rank in ``place``. ``order_by`` must have no ties.

    Spark applies the per-group limit before the shuffle, but only for small ``n``. For larger ``n``, each group
    is salted and the limit is first applied per salt bucket.
    """

    def keep_top_n(candidates: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", rank).filter(F.col("place") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_n(
            df, *group_by, F.pmod(F.hash(*df.columns), F.lit(_TOP_N_SALT_BUCKETS))
        )
    return keep_top_n(df, *group_by)


def _choose_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: ColumnOrName,
    agg_func: Callable[..., Column],
) -> DataFrame:
    agg_exprs = [
        agg_func(name, order_by).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs).select(df.columns)
