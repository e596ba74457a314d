"""Aggregate expressions for report measures, usable with any grouping of a view.

view_revenue_lines(spark, source).groupBy("payer_id", "revenue_type").agg(*revenue_measures())
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.codes import (
    BookingStatus,
    DealingType,
    PaymentCode,
    RevenueType,
)
from wardbook.functions.columns import sum_counts, ratio
from wardbook.functions.money import cast_to_total, total
from wardbook.functions.rules import is_canceled_admission


def revenue_measures(line_count_col: str | None = None) -> list[Column]:
    """Return aggregates for the line count and the gross, discount and net amounts of revenue lines.

    For pre-aggregated input, ``line_count_col`` names the column holding the number of lines per row.
    """
    net = total("net_amount")
    discount = total("discount_amt")
    return [
        (sum_counts(line_count_col) if line_count_col else F.count("*")).alias(
            "line_count"
        ),
        cast_to_total(net + discount).alias("gross"),
        discount.alias("discount"),
        net.alias("net"),
    ]


def revenue_split_measures() -> list[Column]:
    """Return aggregates for net revenue, its cash, credit and copayment subtotals, and the share of each."""
    net = total("net_amount")
    net_by_type = {
        revenue_type.lower(): total("net_amount", F.col("revenue_type") == revenue_type)
        for revenue_type in (
            RevenueType.CASH,
            RevenueType.CREDIT,
            RevenueType.COPAYMENT,
        )
    }
    return [
        net.alias("net"),
        *(
            amount.alias(f"{revenue_type}_net")
            for revenue_type, amount in net_by_type.items()
        ),
        *(
            ratio(amount, net).alias(f"{revenue_type}_share")
            for revenue_type, amount in net_by_type.items()
        ),
    ]


def collection_measures() -> list[Column]:
    """Return aggregates for the receipt count, stored totals per receipt type, and collections net of refunds."""
    payments, down_payments, refunds = (
        total("amount", F.col("payment_code") == code)
        for code in (PaymentCode.PAYMENT, PaymentCode.DOWN_PAYMENT, PaymentCode.REFUND)
    )
    return [
        F.count("*").alias("receipts"),
        payments.alias("payments"),
        down_payments.alias("down_payments"),
        refunds.alias("refunds"),
        cast_to_total(payments + down_payments - refunds).alias("collected"),
    ]


def visit_measures() -> list[Column]:
    """Return counts of visits, insured visits and distinct patients."""
    return [
        F.count("*").alias("visits"),
        F.count_if(F.col("dealing_type") == DealingType.INSURED).alias(
            "insured_visits"
        ),
        F.count_distinct("patient_id").alias("patients"),
    ]


def admission_measures() -> list[Column]:
    """Return admission counts and length-of-stay aggregates.

    Canceled admissions are counted separately and excluded from length of stay, so they don't lower the average.
    """
    is_canceled = is_canceled_admission()
    stay_days = F.when(~is_canceled, F.col("length_of_stay"))
    return [
        F.count_if(~is_canceled).alias("admissions"),
        F.count_if(is_canceled).alias("canceled"),
        sum_counts(stay_days).alias("stay_days"),
        F.avg(stay_days).alias("average_stay"),
    ]


def occupancy_measures(is_occupied: Column) -> list[Column]:
    """Return aggregates for total beds, beds matching ``is_occupied``, and the occupancy rate."""
    beds = F.count("*")
    occupied = F.count_if(is_occupied)
    return [
        beds.alias("beds"),
        occupied.alias("occupied"),
        ratio(occupied, beds).alias("occupancy"),
    ]


def appointment_measures() -> list[Column]:
    """Return booking counts and rates by outcome. Pending bookings are excluded from the rate denominators."""

    def count_with_status(*statuses: int) -> Column:
        return F.count_if(
            F.col("appointment_status").isin(
                [BookingStatus.LABELS[code] for code in statuses]
            )
        )

    completed = count_with_status(BookingStatus.COMPLETED)
    cancelled = count_with_status(BookingStatus.CANCELLED)
    no_shows = count_with_status(BookingStatus.NO_SHOW)
    resolved = completed + cancelled + no_shows
    return [
        F.count("*").alias("bookings"),
        completed.alias("completed"),
        cancelled.alias("cancelled"),
        no_shows.alias("no_shows"),
        count_with_status(*BookingStatus.PENDING).alias("pending"),
        ratio(completed, resolved).alias("completion_rate"),
        ratio(cancelled, resolved).alias("cancellation_rate"),
        ratio(no_shows, resolved).alias("no_show_rate"),
    ]
