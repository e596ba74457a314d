"""Overlap detection for time intervals without a pairwise self-join.

A group of n intervals can have O(n^2) overlapping pairs. A sweep line is enough to count them, and finding
each interval's lowest overlapping id takes O(log n) rows per overlapping interval.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.sequences import order_by_time, with_preceding_totals
from wardbook.operators.skew import lookup
from wardbook.sources.files import materialize


def summarize_overlaps(intervals: DataFrame, group_col: str) -> DataFrame:
    """Return ``id``, the group, ``overlaps`` and ``lowest_other_id`` for each interval with an overlap in its group.

    Requires a unique ``id``, a non-null group and ``begins`` < ``ends``. Adjacent intervals do not overlap.
    """
    overlapping = materialize(
        _sweep_intervals(intervals, group_col).filter(F.col("overlaps") > 0)
    )
    blocks = _split_into_dyadic_blocks(overlapping, group_col)
    join_keys = [group_col, "block", "level", "covers"]
    min_ids = blocks.groupBy(*join_keys).agg(F.min("id").alias("other_id"))
    return (
        lookup(
            blocks, min_ids.withColumn("covers", ~F.col("covers")), join_keys, "inner"
        )
        .groupBy("id", group_col, "overlaps")
        .agg(F.min("other_id").alias("lowest_other_id"))
    )


def _sweep_intervals(intervals: DataFrame, group_col: str) -> DataFrame:
    """Rank each group's intervals by start time (``position``) and count those that start before each one ends
    (``reach``). ``overlaps`` is that count minus the interval itself and those that had ended by its start.
    """

    def make_event(time_col: str, opens: int) -> Column:
        return F.struct(
            F.col(time_col).alias("time"),
            F.lit(opens).alias("opens"),
            F.lit(1 - opens).alias("closes"),
        )

    def count_at_event(flag_col: str, count_col: str) -> Column:
        return F.max(F.when(F.col(flag_col) == 1, F.col(count_col)))

    events = intervals.select(
        "id",
        group_col,
        F.inline(F.array(make_event("begins", 1), make_event("ends", 0))),
    )
    running_counts = with_preceding_totals(
        events, [group_col], order_by_time("time", "opens", "id"), ["opens", "closes"]
    )
    reach = count_at_event("closes", "opens_before")
    return running_counts.groupBy("id", group_col).agg(
        count_at_event("opens", "opens_before").alias("position"),
        reach.alias("reach"),
        (reach - count_at_event("opens", "closes_before") - 1).alias("overlaps"),
    )


def _split_into_dyadic_blocks(ranked_intervals: DataFrame, group_col: str) -> DataFrame:
    """Explode intervals into dyadic blocks so that overlaps can be found with an equi-join.

    Two intervals overlap if and only if one's position is strictly between the other's position and reach. That
    range is decomposed into aligned blocks of 2^level positions, at most two per level. Each interval gets a row
    for each of those blocks (``covers`` is true) and for each block containing its own position (``covers`` is
    false), so overlapping intervals share a block with opposite ``covers`` values.
    """

    def make_block_entry(block: Column, covers: bool) -> Column:
        return F.struct(block.alias("block"), F.lit(covers).alias("covers"))

    position_block, reach_block = (
        F.call_function("shiftright", F.col(name), F.col("level"))
        for name in ("position", "reach")
    )
    has_inner_blocks = position_block + 1 < reach_block
    block_entries = F.array(
        make_block_entry(position_block, covers=False),
        make_block_entry(
            F.when(has_inner_blocks & (position_block % 2 == 0), position_block + 1),
            covers=True,
        ),
        make_block_entry(
            F.when(has_inner_blocks & (reach_block % 2 == 1), reach_block - 1),
            covers=True,
        ),
    )
    return (
        ranked_intervals.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.length(F.bin("reach")) - 1))
        )
        .select("id", group_col, "overlaps", "level", F.inline(block_entries))
        .filter(F.col("block").isNotNull())
    )
