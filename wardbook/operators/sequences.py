"""Skew-resistant lag and running totals for arbitrarily large groups.

A regular window sorts a whole group in one task, and a single patient or bed may account for a third of a table.
Here the sort order is given as nested *levels* from coarse to fine, such as day, then timestamp, then id. Each
window orders one level and is partitioned by all coarser levels, with the finer levels represented by one summary
row per bucket. The results are identical to those of the regular window.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.dates import to_day

OrderLevels = Sequence[Sequence[Column]]

_BLOCK_BITS = 14


def order_by_number(number_col: str) -> OrderLevels:
    """Build order levels for a unique integer column."""
    return [[F.shiftright(number_col, _BLOCK_BITS)], [F.col(number_col)]]


def order_by_time(time_col: str, *tiebreakers: str) -> OrderLevels:
    """Build order levels for a timestamp and tiebreakers, all non-null. The last must be an integer breaking all ties.

    Rows with the same timestamp are split into blocks by that integer, so even heavy duplication does not cause skew.
    """
    *middle_cols, number_col = tiebreakers
    block_level, number_level = order_by_number(number_col)
    return [
        [to_day(time_col)],
        [F.col(time_col), *map(F.col, middle_cols), *block_level],
        number_level,
    ]


def with_previous_row(
    df: DataFrame,
    group_by: Sequence[str],
    order_levels: OrderLevels,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``value_cols`` from the preceding row in the group, or null for the first row."""
    result, levels = _with_level_columns(df, order_levels)
    current_values = F.struct(*value_cols)
    result = result.withColumns(
        {"_last": current_values, "previous": F.when(F.lit(False), current_values)}
    )
    for depth in reversed(range(len(levels))):
        # A row with no predecessor yet is the first in its bucket and carries that bucket's last values. Rows that
        # already have one pass through unchanged in single-row window partitions.
        result = result.withColumn(
            "_alone", F.when(F.col("previous").isNotNull(), F.col(levels[-1][-1]))
        )
        level_window = Window.partitionBy(
            *group_by, *chain(*levels[:depth]), "_alone"
        ).orderBy(*levels[depth])
        unbounded_window = level_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        result = result.withColumns(
            {
                "previous": F.coalesce("previous", F.lag("_last").over(level_window)),
                "_last": F.last("_last").over(unbounded_window),
            }
        )
    return result.select(*df.columns, "previous")


def with_preceding_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_levels: OrderLevels,
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_before``, each amount's sum over the group's preceding rows. Group columns must not be null."""
    output_cols = {amount: f"{amount}_before" for amount in amount_cols}

    def add_prefix_sums(level_df: DataFrame, levels: list[list[str]]) -> DataFrame:
        *coarser_levels, finest_level = levels
        parent_keys = [*group_by, *chain(*coarser_levels)]
        preceding_window = (
            Window.partitionBy(*parent_keys)
            .orderBy(*finest_level)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        local_sums = level_df.withColumns(
            {
                output_cols[a]: F.coalesce(F.sum(a).over(preceding_window), F.lit(0))
                for a in amount_cols
            }
        )
        if not coarser_levels:
            return local_sums
        parent_sums = add_prefix_sums(
            level_df.groupBy(*parent_keys).agg(
                *(F.sum(a).alias(a) for a in amount_cols)
            ),
            coarser_levels,
        )
        offsets = parent_sums.select(
            *parent_keys, F.struct(*output_cols.values()).alias("_offset")
        )
        adjusted_sums = {
            name: F.col(name) + F.col("_offset")[name] for name in output_cols.values()
        }
        return (
            local_sums.join(offsets, parent_keys)
            .withColumns(adjusted_sums)
            .drop("_offset")
        )

    return add_prefix_sums(*_with_level_columns(df, order_levels)).select(
        *df.columns, *output_cols.values()
    )


def _with_level_columns(
    df: DataFrame, order_levels: OrderLevels
) -> tuple[DataFrame, list[list[str]]]:
    level_cols = [
        [f"_level_{depth}_{i}" for i in range(len(level))]
        for depth, level in enumerate(order_levels)
    ]
    return (
        df.withColumns(dict(zip(chain(*level_cols), chain(*order_levels)))),
        level_cols,
    )
