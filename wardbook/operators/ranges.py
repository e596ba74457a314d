"""Filtering a large table by id, using range predicates to avoid a full scan."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import any_of

# Ids are grouped into log-scale buckets, which caps the bucket count on the order of ten thousand.
_BUCKETS_PER_DOUBLING = 128
_MAX_RANGES = 16


class IdSet:
    """A set of ids from a single-column DataFrame, with a few ranges that cover them all.

    Unlike a join, range predicates can be pushed down to the scan: Parquet skips row groups outside the ranges, and a
    database uses its index. Recent changes cluster around recent ids, so the ranges prune most of a table.
    """

    def __init__(self, ids: DataFrame):
        self._ids = ids.toDF("id").dropna()
        bucket = F.floor(
            F.signum("id")
            * F.log2(F.abs(F.col("id").cast("double")) + 1)
            * _BUCKETS_PER_DOUBLING
        )
        bounds = sorted(
            row[1:]
            for row in self._ids.groupBy(bucket).agg(F.min("id"), F.max("id")).collect()
        )
        indices_by_gap = sorted(
            range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
        )
        split_points = sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(bounds)})
        self.ranges = [
            (bounds[start][0], bounds[end - 1][1])
            for start, end in pairwise(split_points)
        ]

    def may_hold(self, column: str) -> Column:
        """Return a range predicate that matches every id, with possible false positives between nearby ids."""
        return any_of(F.col(column).between(low, high) for low, high in self.ranges)

    def matching(self, df: DataFrame, column: str = "id") -> DataFrame:
        """Return the rows whose ``column`` is in the id set. The column must not be heavily skewed."""
        return (
            df.filter(self.may_hold(column))
            .join(self.named(column), column, "left_semi")
            .select(df.columns)
        )

    def named(self, column: str) -> DataFrame:
        """Return the distinct ids in a single column with the given name."""
        return self._ids.distinct().toDF(column)
