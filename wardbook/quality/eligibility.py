"""Expected row counts and control totals for each view, computed independently from the source tables.

The source is only filtered and aggregated, which cannot duplicate rows. That makes these totals a reliable baseline
for the views, whose joins can fan out.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.clock import TODAY
from wardbook.functions import rules
from wardbook.functions.codes import BookingStatus, StatementStatus
from wardbook.functions.columns import sum_counts
from wardbook.functions.money import subtotal, total
from wardbook.operators.relational import union_all
from wardbook.plans import facts, views
from wardbook.sources.hospital import Hospital


@dataclass(frozen=True)
class ViewSource:
    """A view's source ``table``, date column (``day``) and control total definition.

    The control total sums the ``amount`` column for monetary views, and the ``figure`` expression otherwise.
    """

    table: str
    amount: str | None = None
    day: str = "date_key"
    figure: Callable[[], Column] = lambda: F.lit(0)

    def summand(self) -> Column:
        """Return the per-row expression that is summed into the control total."""
        return F.col(self.amount) if self.amount else self.figure()


def _no_show_indicator() -> Column:
    return (
        F.col("appointment_status") == BookingStatus.LABELS[BookingStatus.NO_SHOW]
    ).cast("int")


VIEW_SOURCES = {
    views.REVENUE: ViewSource("bill_services", "net_amount", "billing_date"),
    views.VISITS: ViewSource("patient_visits"),
    views.ADMISSIONS: ViewSource("admissions", figure=lambda: F.col("length_of_stay")),
    views.APPOINTMENTS: ViewSource("appointments", figure=_no_show_indicator),
    views.PATIENTS: ViewSource("patients", figure=lambda: F.col("age")),
    views.COLLECTIONS: ViewSource("statement_transactions", "amount"),
    views.TO_COLLECT: ViewSource("bill_services", "total_to_collect"),
    views.ONE_CASHIER: ViewSource("statement_transactions", "amount"),
}


def compute_expected_totals(hospital: Hospital, today: date = TODAY) -> DataFrame:
    """Compute the expected ``row_count`` and control ``total`` per ``view_name``, scanning each table once."""

    def compute_totals(df: DataFrame, measure: Column, *view_names: str) -> DataFrame:
        totals_df = df.select(
            F.count("*").alias("row_count"), total(measure).alias("total")
        )
        return totals_df.select(
            F.explode(F.lit(list(view_names))).alias("view_name"), "*"
        )

    return union_all(
        [
            compute_totals(hospital.patient_visits, F.lit(0), views.VISITS),
            compute_totals(
                hospital.admissions, rules.length_of_stay(today), views.ADMISSIONS
            ),
            compute_totals(
                hospital.appointments,
                rules.is_no_show(today).cast("int"),
                views.APPOINTMENTS,
            ),
            compute_totals(hospital.patients, rules.age(today), views.PATIENTS),
            compute_totals(
                facts.receipts(hospital),
                F.col("amount"),
                views.COLLECTIONS,
                views.ONE_CASHIER,
            ),
            _compute_line_totals(hospital),
        ]
    )


def _compute_line_totals(hospital: Hospital) -> DataFrame:
    """Compute the expected totals for the revenue and amount-to-collect views.

    Lines and statements are unioned and grouped rather than joined, so a duplicate statement cannot double-count lines.
    """
    patient_amount = F.when(rules.is_patient_paid(), F.col("net_amount")).alias(
        "own_part"
    )
    lines_df = facts.get_billable_lines(hospital).select(
        "statement_id", "net_amount", patient_amount
    )
    is_issued = (F.col("statement_status") == StatementStatus.ISSUED).alias("issued")
    statement_totals_df = (
        union_all(
            [
                lines_df,
                facts.live_statements(hospital).select("statement_id", is_issued),
            ]
        )
        .groupBy("statement_id")
        .agg(
            F.bool_or("issued").alias("issued"),
            *(
                F.count(name).alias(f"{name}_lines")
                for name in ("net_amount", "own_part")
            ),
            *(subtotal(name).alias(name) for name in ("net_amount", "own_part")),
        )
    )

    def build_totals_struct(
        view_name: str, amount_col: str, condition: Column
    ) -> Column:
        row_count = sum_counts(F.when(condition, F.col(f"{amount_col}_lines"))).alias(
            "row_count"
        )
        return F.struct(
            F.lit(view_name).alias("view_name"),
            row_count,
            total(amount_col, condition).alias("total"),
        )

    revenue_totals = build_totals_struct(views.REVENUE, "net_amount", F.col("issued"))
    to_collect_totals = build_totals_struct(
        views.TO_COLLECT, "own_part", F.col("issued").isNotNull()
    )
    return statement_totals_df.select(
        F.inline(F.array(revenue_totals, to_collect_totals))
    )
