"""Reconciliation of totals, and data quality checks that fail the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.errors import CheckFailed
from wardbook.functions.money import cast_to_total, total
from wardbook.operators.relational import union_all

_MAX_EXAMPLES = 3


def compare_totals(
    source: DataFrame,
    view: DataFrame,
    group_by: Sequence[str] = (),
    amount: str | None = None,
) -> DataFrame:
    """Return both sides' row counts and exact totals per group, their ``difference`` and a ``reconciles`` flag.

    A group missing from one side counts as 0 there, and null is a valid group value. The sides are
    unioned and aggregated together rather than joined, which avoids fan-out.
    """
    amount_col = (F.col(amount) if amount else F.lit(0)).alias("_amount")
    combined = union_all(
        df.select(*group_by, amount_col, F.lit(is_view).alias("_is_view"))
        for df, is_view in ((source, False), (view, True))
    )
    is_view = F.col("_is_view")
    totals = combined.groupBy(*group_by).agg(
        F.count_if(~is_view).alias("source_rows"),
        F.count_if(is_view).alias("view_rows"),
        total("_amount", ~is_view).alias("source_amount"),
        total("_amount", is_view).alias("view_amount"),
    )
    difference = cast_to_total(F.col("view_amount") - F.col("source_amount"))
    reconciles = (F.col("source_rows") == F.col("view_rows")) & (difference == 0)
    return totals.withColumns({"difference": difference, "reconciles": reconciles})


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``count``."""
    return df.groupBy(*key_cols).count().filter(F.col("count") > 1)


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``CheckFailed`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(_MAX_EXAMPLES)
    if examples:
        raise CheckFailed(f"{message}: {[example.asDict() for example in examples]}")


def require_reconciled(
    source: DataFrame, view: DataFrame, name: str, amount: str | None = None
) -> None:
    """Raise ``CheckFailed`` unless both sides have the same row count and total."""
    mismatches = compare_totals(source, view, amount=amount).filter(
        ~F.col("reconciles")
    )
    require_no_violations(mismatches, f"{name} does not reconcile with its source")


def require_equal(actual: object, expected: object, message: str) -> None:
    """Raise ``CheckFailed`` with both values if ``actual`` differs from ``expected``."""
    if actual != expected:
        raise CheckFailed(f"{message}: found {actual}, expected {expected}")
