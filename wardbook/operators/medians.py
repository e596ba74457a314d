"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName, column
from wardbook.operators.relational import join_null_safe

# Log-scale histogram buckets, each with a relative width of about 0.1%.
_BUCKETS_PER_LOG_UNIT = 1000


def exact_median(
    frequencies: DataFrame,
    group_by: Sequence[str],
    value_col: ColumnOrName,
    count_col: str,
) -> DataFrame:
    """Return the ``median`` of the non-null ``value_col`` per group, weighted by the frequency in ``count_col``.

    For an even number of values, the median is the mean of the middle two. Spark's built-in ``median`` holds all of
    a group's values in one task's memory. This uses a histogram to find the narrow buckets containing the middle
    ranks, and sorts only the values in those buckets.
    """
    numeric_value = column(value_col).cast("double")
    bucket = F.floor(
        F.signum(numeric_value) * F.log1p(F.abs(numeric_value)) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = frequencies.select(
        *group_by,
        column(value_col).alias("value"),
        F.col(count_col).alias("n"),
        bucket.alias("band")
    )

    group_window = Window.partitionBy(*group_by)
    group_size = F.sum("n").over(group_window)
    median_buckets = (
        bucketed.groupBy(*group_by, "band")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "below": F.sum("n").over(group_window.orderBy("band")) - F.col("n"),
                "low_rank": F.shiftright(group_size + 1, 1),
                "high_rank": F.shiftright(group_size, 1) + 1,
            }
        )
        .filter(
            (F.col("below") < F.col("high_rank"))
            & (F.col("below") + F.col("n") >= F.col("low_rank"))
        )
        .drop("n")
    )

    last_rank = F.col("below") + F.sum("n").over(
        Window.partitionBy(*group_by, "band").orderBy("value")
    )
    ranked = join_null_safe(bucketed, median_buckets, [*group_by, "band"]).withColumn(
        "last_rank", last_rank
    )
    low, high = (
        F.min(F.when(F.col("last_rank") >= F.col(rank), F.col("value")))
        for rank in ("low_rank", "high_rank")
    )
    return ranked.groupBy(*group_by).agg(
        ((low + high).cast("double") / 2).alias("median")
    )
