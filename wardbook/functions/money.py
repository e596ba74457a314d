"""Exact monetary arithmetic. Amounts are always decimals; only ratios and forecasts use doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wardbook.functions.columns import ColumnOrName, column

MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)


def cast_to_total(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, the type of all reported totals. Nulls are preserved."""
    return column(amount).cast(MONEY_TOTAL)


def total_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return cast_to_total(F.coalesce(amount, F.lit(0)))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum an amount over the rows matching ``where``, returning 0 if there are none."""
    return total_or_zero(
        F.sum(amount if where is None else F.when(where, column(amount)))
    )


def subtotal(amount: str) -> Column:
    """Sum the stored amounts within one statement, for use in downstream joins and aggregations.

    A decimal sum widens beyond 64 bits and falls back to BigDecimal, which is slow to add, shuffle and sort. This
    sums integer cents and limits precision to 18 digits, enough for a million lines at the maximum line amount.
    """
    cents = F.sum((F.col(amount) * 100).cast("bigint"))
    return (cents * Decimal("0.01")).cast(DecimalType(18, 2))


def round_to_cents(amount: Column) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero (HALF_UP)."""
    return F.round(amount, 2).cast(MONEY)
