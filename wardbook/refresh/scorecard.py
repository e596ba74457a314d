"""Standard monthly KPIs for hospital leadership."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.clock import TODAY
from wardbook.functions import rules
from wardbook.functions.columns import sum_counts
from wardbook.functions.dates import month_start
from wardbook.functions.money import total
from wardbook.operators.relational import union_all
from wardbook.plans import facts
from wardbook.sources.hospital import Source, open_hospital
from wardbook.sources.store import Target, open_store

SCORECARD = "scorecard"

_AMOUNT_COLUMNS = ("net_revenue", "collected")
_COUNT_COLUMNS = ("visits", "admissions", "bookings", "no_shows", "new_patients")


def executive_monthly_scorecard(
    spark: SparkSession, source: Source, target: Target = None, today: date = TODAY
) -> DataFrame:
    """Overwrite the scorecard with monthly revenue, collections, visits, admissions, bookings and new patients.

    Each source is aggregated by its own date column before the union. Null dates are grouped under a null month.
    """
    hospital = open_hospital(spark, source)
    row_count = F.count("*")

    def aggregate_by_month(
        df: DataFrame, date_column: str, **measures: Column
    ) -> DataFrame:
        grouped = df.groupBy(month_start(date_column).alias("month"))
        return grouped.agg(*(measure.alias(name) for name, measure in measures.items()))

    monthly_dfs = [
        aggregate_by_month(
            facts.sum_revenue_per_statement(hospital),
            "billing_date",
            net_revenue=F.sum("net_amount"),
        ),
        aggregate_by_month(
            facts.receipts(hospital), "date_key", collected=F.sum(rules.signed_amount())
        ),
        aggregate_by_month(hospital.patient_visits, "visit_date", visits=row_count),
        aggregate_by_month(
            hospital.admissions.filter(~rules.is_canceled_admission()),
            "admission_date",
            admissions=row_count,
        ),
        aggregate_by_month(
            hospital.appointments,
            "appointment_date",
            bookings=row_count,
            no_shows=F.count_if(rules.is_no_show(today)),
        ),
        aggregate_by_month(hospital.patients, "created_date", new_patients=row_count),
    ]
    amounts = (total(name).alias(name) for name in _AMOUNT_COLUMNS)
    counts = (sum_counts(name).alias(name) for name in _COUNT_COLUMNS)
    with open_store(spark, target, SCORECARD).publishing() as draft:
        draft.replace(
            SCORECARD, union_all(monthly_dfs).groupBy("month").agg(*amounts, *counts)
        )
    return draft.read(SCORECARD)
