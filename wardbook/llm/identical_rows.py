"""Helpers for avoiding data skew caused by large numbers of identical rows.

IDs may be null or duplicated, so a third of a corpus can be identical in every column, and no hash of the values can
spread those rows across partitions. The input partition ID still distinguishes them. A retried task reads the same
rows under the same partition ID, so their placement stays deterministic after an executor is lost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.sequences import order_by_number, with_preceding_totals
from wardbook.operators.skew import lookup


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``lookup`` salted by partition ID, which spreads a hot key's rows even if they all share one ``id``."""
    return lookup(df, lookup_df, key, how, shift=F.spark_partition_id())


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` ID. The IDs are only stable once the result is materialized."""
    return df.withColumn("row", F.monotonically_increasing_id())


def with_duplicate_index(materialized_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``repeat``, each row's zero-based index within its ``key``. Requires non-null keys and a ``row`` column."""
    indexed_df = with_preceding_totals(
        materialized_df.withColumn("rows", F.lit(1)),
        key,
        order_by_number("row"),
        ["rows"],
    )
    return indexed_df.drop("rows").withColumnRenamed("rows_before", "repeat")
