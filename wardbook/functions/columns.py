"""General-purpose helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. An empty iterable evaluates to false."""
    return reduce(or_, conditions, F.lit(False))


def first_match(branches: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. Null conditions don't match."""
    case_expr = None
    for condition, value in branches:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def decode(
    code: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a code in a literal mapping, returning ``default`` for null and unmapped codes."""
    code = column(code)
    return first_match(
        ((code == key, value) for key, value in mapping.items()), default
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def sum_counts(counts: ColumnOrName) -> Column:
    """Sum an integer column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(counts), F.lit(0))
