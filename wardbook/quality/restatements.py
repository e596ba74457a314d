"""Explain changes in each month's reported revenue between daily extracts.

To avoid rebuilding revenue for every day, each changed row is expanded into SCD Type 2 versions valid over the
half-open interval [``since``, ``until``). Only the bill lines affected by a change are tracked across versions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions import rules
from wardbook.functions.codes import ChangeOp, StatementStatus
from wardbook.functions.dates import month_start
from wardbook.functions.money import cast_to_total, total_or_zero, total
from wardbook.operators.ranges import IdSet
from wardbook.operators.relational import last_per_key
from wardbook.operators.skew import lookup
from wardbook.plans import facts
from wardbook.sources.feed import validate_changes, is_valid_change
from wardbook.sources.files import materialize, staging
from wardbook.sources.hospital import Source, open_hospital
from wardbook.sources.schemas import BILL_LINES, STATEMENTS

# Sentinel bounds for open-ended intervals, in days since the Unix epoch. Every extract date falls between them.
_BEGINNING, _END = -(2**31), 2**31 - 1


def explain_revenue_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize added, removed and repriced revenue lines, and the resulting net, per extract and billing month.

    Removed lines are valued at their previous amounts. ``closing_net`` is the month's total net revenue as of the
    extract date. Late-arriving changes superseded by a newer change to the same row are ignored. No row is returned
    for a day on which the month did not change.
    """
    hospital = open_hospital(spark, source)
    with staging(spark) as stage:
        changes = stage(_get_effective_changes(hospital.change_feed))
        line_changes, statement_changes = (
            changes.filter(F.col("source_table") == table.name)
            for table in (BILL_LINES, STATEMENTS)
        )
        changed_ids = (
            IdSet(table_changes.select("id"))
            for table_changes in (line_changes, statement_changes)
        )
        line_versions = _versions(
            facts.filter_affected_lines(hospital.bill_services, *changed_ids),
            line_changes,
        ).filter(rules.is_billable())
        line_versions = stage(
            line_versions.select("id", "statement_id", "net_amount", "since", "until")
        )
        statement_versions = _versions(
            IdSet(line_versions.select("statement_id")).matching(
                hospital.patient_statement
            ),
            statement_changes,
        )
        deltas = materialize(
            _compute_revenue_deltas(
                _join_revenue_intervals(line_versions, statement_versions)
            )
        )

    revenue_by_month = facts.sum_revenue_per_statement(hospital).groupBy(
        month_start("billing_date").alias("month")
    )
    net_change = F.sum(F.col("net_in") - F.col("net_out") + F.col("net_repriced"))
    closing_net = total_or_zero("opening") + net_change.over(
        Window.partitionBy("month").orderBy("extract_date")
    )
    with_opening = deltas.join(
        revenue_by_month.agg(F.sum("net_amount").alias("opening")), "month", "left"
    )
    return with_opening.select(
        *deltas.columns, cast_to_total(closing_net).alias("closing_net")
    )


def _get_effective_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change per row and day, dropping those superseded by a change from an earlier extract.

    Deduplicating first limits each window partition to one row per day.
    """
    tables = [BILL_LINES, STATEMENTS]
    changes = validate_changes(
        feed.filter(F.col("source_table").isin(BILL_LINES.name, STATEMENTS.name)),
        tables,
    )
    changes = (
        changes.filter(is_valid_change())
        .withColumn("since", F.unix_date("extract_date"))
        .drop("payload")
    )
    history_window = Window.partitionBy("source_table", "id").orderBy("since")
    return (
        last_per_key(changes, ["source_table", "id", "since"], "change_id")
        .withColumn("newest", F.max("change_id").over(history_window))
        .filter(F.col("change_id") == F.col("newest"))
        .withColumn("until", F.lead("since", default=_END).over(history_window))
    )


def _versions(source_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the version history: each source row until its first change, then one version per non-delete change."""
    first_changes = changes.groupBy("id").agg(F.min("since").alias("until"))
    initial_versions = (
        source_df.join(first_changes, "id", "left")
        .fillna({"until": _END})
        .withColumn("since", F.lit(_BEGINNING))
    )
    return initial_versions.unionByName(
        changes.filter(F.col("op") != ChangeOp.DELETE).select(initial_versions.columns)
    )


def _join_revenue_intervals(
    line_versions: DataFrame, statement_versions: DataFrame
) -> DataFrame:
    """Return the intervals in which a line version overlaps an issued version of its statement.

    A statement has at most one version per extract, which bounds the size of the collected arrays.
    """
    interval = F.struct(
        month_start(rules.billing_date()).alias("month"), "since", "until"
    )
    issued = statement_versions.filter(F.col("status") == StatementStatus.ISSUED)
    issued = issued.groupBy(F.col("id").alias("statement_id")).agg(
        F.collect_list(interval).alias("spells")
    )
    return (
        lookup(line_versions, issued, ["statement_id"], "inner")
        .withColumn("bill", F.explode("spells"))
        .withColumns(
            {
                "since": F.greatest("since", "bill.since"),
                "until": F.least("until", "bill.until"),
            }
        )
        .filter(F.col("since") < F.col("until"))
        .select("id", "bill.month", "net_amount", "since", "until")
    )


def _compute_revenue_deltas(intervals: DataFrame) -> DataFrame:
    def make_boundary(day_column: str, is_start: bool) -> Column:
        return F.struct(
            F.col(day_column).alias("day"), F.lit(is_start).alias("is_start")
        )

    old, new = F.col("old"), F.col("new")
    change_types = {
        "in": (old.isNull(), new),
        "out": (new.isNull(), old),
        "repriced": (old != new, new - old),
    }
    aggregations = []
    for change_type, (condition, amount) in change_types.items():
        aggregations += [
            F.count_if(condition).alias(f"lines_{change_type}"),
            total(amount, condition).alias(f"net_{change_type}"),
        ]
    return (
        intervals.select(
            "id",
            "month",
            "net_amount",
            F.inline(
                F.array(make_boundary("since", True), make_boundary("until", False))
            ),
        )
        .filter(~F.col("day").isin(_BEGINNING, _END))
        .groupBy("id", "month", "day")
        .agg(
            F.max(F.when(~F.col("is_start"), F.col("net_amount"))).alias("old"),
            F.max(F.when(F.col("is_start"), F.col("net_amount"))).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .groupBy(F.date_from_unix_date("day").alias("extract_date"), "month")
        .agg(*aggregations)
    )
