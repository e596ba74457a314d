"""Patient account reports: charges, payments and balances.

Charges and receipts are unioned and aggregated rather than joined at row level, which avoids fan-out. Running
balances are computed over daily totals, so even the shared walk-in account has at most one row per day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.clock import TODAY
from wardbook.functions import rules
from wardbook.functions.codes import StatementStatus
from wardbook.functions.columns import first_match, ratio
from wardbook.functions.dates import calendar_days_between, month_start
from wardbook.functions.money import cast_to_total, total_or_zero, total
from wardbook.operators.relational import union_all
from wardbook.plans import facts
from wardbook.sources.hospital import Hospital, Source, open_hospital


def collections_balance_by_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's amount to collect, cash collected and balance.

    Receipts with no matching statement are grouped under a null patient, so the totals reconcile with the source.
    """
    return (
        _build_patient_ledger_entries(open_hospital(spark, source))
        .groupBy("patient_id")
        .agg(*_balance_measures())
    )


def collections_balance_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly amount to collect and cash collected, with the collection rate and running balance."""
    hospital = open_hospital(spark, source)
    entries = _build_ledger_entries(hospital, facts.receipts(hospital))
    return (
        entries.groupBy(month_start("date_key").alias("month"))
        .agg(*_balance_measures())
        .withColumns(
            {
                "running_balance": cast_to_total(
                    F.sum("balance").over(Window.orderBy("month"))
                ),
                "collection_rate": ratio("collected", "to_collect"),
            }
        )
    )


def patient_account_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's daily charges, cash received and running balance."""
    running_window = Window.partitionBy("patient_id").orderBy("date_key")
    return (
        _build_patient_ledger_entries(open_hospital(spark, source))
        .filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id", "date_key")
        .agg(total("charge").alias("charged"), total("cash").alias("collected"))
        .withColumn(
            "balance",
            cast_to_total(
                F.sum(F.col("charged") - F.col("collected")).over(running_window)
            ),
        )
    )


def receivables_aging(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return each patient's outstanding balance by aging bucket, applying payments to the oldest charges first.

    With FIFO allocation, the balance older than a given age is the sum of those charges minus all payments, floored
    at zero. Four sums per patient are therefore enough, with no need to sort each patient's lines.
    """
    credit = F.greatest(total("cash"), F.lit(0))

    def sum_unpaid(condition: Column | None = None) -> Column:
        return cast_to_total(F.greatest(total("charge", condition) - credit, F.lit(0)))

    outstanding = sum_unpaid()
    over_30, over_60, over_90 = (
        sum_unpaid(F.col("days") > days) for days in (30, 60, 90)
    )
    return (
        _build_patient_ledger_entries(open_hospital(spark, source))
        .withColumn("days", calendar_days_between("date_key", F.lit(today)))
        .groupBy("patient_id")
        .agg(
            outstanding.alias("outstanding"),
            cast_to_total(outstanding - over_30).alias("days_0_30"),
            cast_to_total(over_30 - over_60).alias("days_31_60"),
            cast_to_total(over_60 - over_90).alias("days_61_90"),
            over_90.alias("days_over_90"),
        )
        .filter(F.col("outstanding") > 0)
    )


def statement_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Classify the patient's portion of each statement as unpaid, partly paid, settled or overpaid.

    ``covered_date`` is the first day on which end-of-day cumulative receipts covered the amount owed, even if refunds
    followed. Nothing is owed on a canceled statement, so it is included only if it has receipts.
    """
    hospital = open_hospital(spark, source)
    charges = facts.sum_per_statement(facts.get_patient_paid_lines(hospital))
    daily_cash = (
        facts.receipts(hospital)
        .groupBy("statement_id", "date_key")
        .agg(total(rules.signed_amount()).alias("cash"))
        .withColumn(
            "cash_so_far",
            F.sum("cash").over(Window.partitionBy("statement_id").orderBy("date_key")),
        )
    )
    owed = F.col("owed")
    collected = F.col("collected")
    is_covered = (owed > 0) & (F.col("cash_so_far") >= owed)
    state = first_match(
        [
            (collected == owed, "settled"),
            (collected > owed, "overpaid"),
            (collected <= 0, "unpaid"),
        ],
        "partly_paid",
    )
    return (
        facts.statements(hospital)
        .join(charges, "statement_id", "left")
        .join(daily_cash, "statement_id", "left")
        .withColumn(
            "charged",
            F.when(
                F.col("statement_status") != StatementStatus.CANCELED,
                F.col("net_amount"),
            ),
        )
        .filter(F.col("charged").isNotNull() | F.col("cash").isNotNull())
        .withColumn("owed", total_or_zero("charged"))
        .groupBy("statement_id", "owed")
        .agg(
            total("cash").alias("collected"),
            F.min(F.when(is_covered, F.col("date_key"))).alias("covered_date"),
        )
        .select(
            "statement_id", "owed", "collected", state.alias("state"), "covered_date"
        )
    )


def _build_ledger_entries(
    hospital: Hospital, receipts: DataFrame, *group_by: str
) -> DataFrame:
    """Return ledger entries, each either a ``charge`` on its billing date or signed ``cash`` on its receipt date."""
    statement_totals = facts.sum_and_join_statements(
        facts.get_patient_paid_lines(hospital),
        facts.live_statements(hospital),
        hospital,
        *group_by
    )
    charges = statement_totals.select(
        *group_by,
        F.col("billing_date").alias("date_key"),
        F.col("net_amount").alias("charge")
    )
    return union_all(
        [
            charges,
            receipts.select(*group_by, "date_key", rules.signed_amount().alias("cash")),
        ]
    )


def _build_patient_ledger_entries(hospital: Hospital) -> DataFrame:
    """Return ledger entries with ``patient_id``, taken from the line for charges and the statement for receipts."""
    return _build_ledger_entries(
        hospital,
        facts.with_statement_patient(facts.receipts(hospital), hospital),
        "patient_id",
    )


def _balance_measures() -> list[Column]:
    to_collect = total("charge")
    collected = total("cash")
    balance = cast_to_total(to_collect - collected)
    return [
        to_collect.alias("to_collect"),
        collected.alias("collected"),
        balance.alias("balance"),
        F.signum(balance).cast("int").alias("balance_sign"),
    ]
