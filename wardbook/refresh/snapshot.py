"""The stored reporting snapshot: all views partitioned by month, with their control totals."""

from collections.abc import Collection, Sequence
from datetime import date
from decimal import Decimal
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.clock import TODAY
from wardbook.functions import rules
from wardbook.functions.codes import StatementStatus
from wardbook.functions.dates import month_start
from wardbook.functions.money import total
from wardbook.loads.extracts import reset_merged_changes
from wardbook.operators.checks import require_equal
from wardbook.operators.skew import uses_shuffle_join
from wardbook.plans import facts, view_columns
from wardbook.plans.views import ONE_CASHIER, REVENUE, TO_COLLECT, get_view_builders
from wardbook.quality.eligibility import VIEW_SOURCES, compute_expected_totals
from wardbook.refresh.run_log import recorded_run
from wardbook.session import cached, run_concurrently
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.schemas import BEDS, FEED_TABLES
from wardbook.sources.store import DraftVersion, Store, Target, StoreVersion, open_store

VIEW_DAYS = "view_days"
MONTH_PARTITION_COLUMNS = ("month",)

# Version metadata key for the row count and control total (as a string) of each view and month.
_MONTHLY_TOTALS = "monthly_totals"
_TOTALS_SCHEMA = pa.schema(
    {
        "view_name": pa.string(),
        "month": pa.date32(),
        "row_count": pa.int64(),
        "total": pa.decimal128(22, 2),
    }
)

# Bounds on write task size: each task sorts its rows by month in memory and writes one file per month.
_MIN_ROWS_PER_TASK = 250_000
_MAX_ROWS_PER_TASK = 2_000_000


def refresh_daily_snapshot(
    spark: SparkSession, source: Source, target: Target = None, today: date = TODAY
) -> DataFrame:
    """Rebuild all views partitioned by month, reconcile them with the source, and replace the snapshot atomically.

    Readers see the previous snapshot until the commit, and it is kept if the run fails. A successful run discards feed
    changes merged by other refreshes. Returns the stored row count and amount per month for the seven views.
    """
    store = open_store(spark, target, "snapshot")
    with recorded_run(store, today), store.publishing() as draft:
        reset_merged_changes(draft, FEED_TABLES)
        rebuild_snapshot(draft, open_hospital(spark, source), today)
    is_monetary = F.col("view_name").isin(
        [name for name, view_source in VIEW_SOURCES.items() if view_source.amount]
    )
    totals = monthly_totals(draft).filter(F.col("view_name") != ONE_CASHIER)
    return totals.select(
        "view_name",
        "month",
        "row_count",
        F.when(is_monetary, F.col("total")).alias("amount"),
    )


def import_revenue_period(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    first_day: date = date(2023, 10, 1),
    last_day: date = date(2023, 12, 31),
    columns: Sequence[str] = (
        "id",
        "billing_date",
        "section_id",
        "payer_id",
        "net_amount",
    ),
) -> DataFrame:
    """Read selected columns of a period's revenue lines from the snapshot, creating it first if it does not exist."""
    snapshot = ensure_snapshot_tables(
        open_store(spark, target, "snapshot"), source, [REVENUE]
    )
    return read_period(snapshot, REVENUE, first_day, last_day).select(*columns)


def rebuild_snapshot(draft: DraftVersion, hospital: Hospital, today: date) -> None:
    """Write all views and the beds table, and raise ``CheckFailed`` if the stored totals differ from the source."""
    expected_totals, _ = run_concurrently(
        draft.spark,
        lambda: compute_expected_totals(hospital, today).collect(),
        lambda: _write_tables(draft, hospital, [*VIEW_SOURCES, BEDS.name], today),
    )
    for name, *source_totals in expected_totals:
        month_totals = draft.notes[_MONTHLY_TOTALS][name].values()
        stored_totals = [
            sum(row_count for row_count, _ in month_totals),
            sum(Decimal(amount) for _, amount in month_totals),
        ]
        require_equal(
            stored_totals,
            source_totals,
            f"In rows and total, the stored {name} differs from its source",
        )


def ensure_snapshot_tables(
    store: Store, source: Source, table_names: Sequence[str], today: date = TODAY
) -> StoreVersion:
    """Return the published snapshot, reading the source only to create any of ``table_names`` that are missing."""
    with store.publishing() as draft:
        if missing_tables := [name for name in table_names if name not in draft]:
            _write_tables(
                draft, open_hospital(store.spark, source), missing_tables, today
            )
    return draft


def read_period(
    snapshot: StoreVersion, view_name: str, first_day: date | None, last_day: date
) -> DataFrame:
    """Read a stored view's rows from ``first_day`` (if given) to ``last_day``, inclusive.

    Partitions outside the period are pruned before file listing.
    """
    date_column = F.col(VIEW_SOURCES[view_name].day)
    first_month = first_day.replace(day=1).isoformat() if first_day else ""
    stored_months = {
        folder.rpartition("month=")[2] for folder in snapshot.folders(view_name)
    }
    df = snapshot.read(
        view_name,
        month=[
            month
            for month in stored_months
            if first_month <= month <= last_day.isoformat()
        ],
    )
    return df.filter(
        date_column.between(first_day, last_day)
        if first_day
        else date_column <= last_day
    )


def monthly_totals(snapshot: StoreVersion) -> DataFrame:
    """Return the ``row_count`` and control ``total`` recorded at write time for each ``view_name`` and ``month``."""
    rows = [
        dict(
            zip(
                _TOTALS_SCHEMA.names,
                (
                    name,
                    date.fromisoformat(month) if month else None,
                    row_count,
                    Decimal(amount),
                ),
            )
        )
        for name, totals_by_month in snapshot.notes[_MONTHLY_TOTALS].items()
        for month, (row_count, amount) in totals_by_month.items()
    ]
    return snapshot.spark.createDataFrame(pa.Table.from_pylist(rows, _TOTALS_SCHEMA))


def with_month(df: DataFrame, view_name: str) -> DataFrame:
    """Add the view's ``month`` partition column."""
    return df.withColumn("month", month_start(VIEW_SOURCES[view_name].day))


def is_in_months(months: Collection[date | None]) -> Column:
    """Return a null-safe predicate for whether a row's month is in ``months``, where ``None`` matches a null month."""
    return F.when(F.col("month").isNull(), None in months).otherwise(
        F.col("month").isin(list(filter(None, months)))
    )


def overwrite_month_partitions(
    draft: DraftVersion,
    view_name: str,
    df: DataFrame,
    months: Collection[date | None],
    gather: bool = True,
) -> None:
    """Overwrite the given month partitions of a view with ``df``, and recompute only their control totals."""
    draft.replace_partitions(view_name, df, gather, month=months)
    totals = draft.notes[_MONTHLY_TOTALS][view_name]
    for month in months:
        totals.pop(str(month or ""), None)
    totals |= _compute_monthly_totals(draft.read(view_name, month=months), view_name)


def _write_tables(
    draft: DraftVersion, hospital: Hospital, table_names: Sequence[str], today: date
) -> None:
    builders = get_view_builders(draft.spark, hospital, today)
    totals, as_of_dates = (
        draft.notes.setdefault(key, {}) for key in (_MONTHLY_TOTALS, VIEW_DAYS)
    )

    def write_view(name: str, df: DataFrame, gather: bool) -> None:
        draft.replace(name, with_month(df, name), MONTH_PARTITION_COLUMNS, gather)
        totals[name], as_of_dates[name] = (
            _compute_monthly_totals(draft.read(name), name),
            today.isoformat(),
        )

    def build_and_write(name: str) -> None:
        """Build and write a view. Skip repartitioning by month if a shuffle join already spread the rows evenly."""
        df = builders[name]()
        write_view(name, df, gather=not uses_shuffle_join(df))

    def write_billing_views() -> None:
        """Write the revenue and to-collect views from one cached join.

        Issued statements are a subset of live statements, so both views are filters of the same join.
        """
        is_issued = F.col("statement_status") == StatementStatus.ISSUED
        is_patient_paid = rules.is_patient_paid()
        lines = facts.get_billable_lines(hospital).drop(
            "action_id", "status", "created_date"
        )
        joined_df = facts.join_statements(
            lines,
            facts.classify_statements(hospital).drop("statement_patient_id"),
            hospital,
        )
        gather = not uses_shuffle_join(joined_df)
        with cached(joined_df.filter(is_issued | is_patient_paid)) as cached_df:
            shared_df = cached_df if gather else _coalesce_for_write(cached_df)
            with_revenue_type = facts.with_revenue_type_by_statement(
                shared_df.filter(is_issued), hospital
            )
            revenue = with_revenue_type.select(view_columns.revenue_line_columns())
            to_collect = shared_df.filter(is_patient_paid).select(
                view_columns.amount_to_collect_columns()
            )
            run_concurrently(
                draft.spark,
                partial(write_view, REVENUE, revenue, gather),
                partial(write_view, TO_COLLECT, to_collect, gather),
            )

    writers = {
        name: partial(build_and_write, name) for name in table_names if name in builders
    }
    if REVENUE in writers and writers.pop(TO_COLLECT, None):
        writers[REVENUE] = write_billing_views
    if BEDS.name in table_names:
        writers[BEDS.name] = lambda: draft.replace(BEDS.name, hospital.beds)
    run_concurrently(draft.spark, *writers.values())


def _coalesce_for_write(cached_df: DataFrame) -> DataFrame:
    """Coalesce the small partitions of a cached DataFrame, since adaptive query execution does not."""
    row_count = cached_df.count()
    parallelism = cached_df.sparkSession.sparkContext.defaultParallelism
    return cached_df.coalesce(
        max(
            ceil(row_count / _MAX_ROWS_PER_TASK),
            min(row_count // _MIN_ROWS_PER_TASK, parallelism),
            1,
        )
    )


def _compute_monthly_totals(stored_df: DataFrame, view_name: str) -> dict[str, list]:
    month_totals = (
        stored_df.groupBy("month")
        .agg(F.count("*"), total(VIEW_SOURCES[view_name].summand()))
        .collect()
    )
    return {
        str(month or ""): [row_count, str(amount)]
        for month, row_count, amount in month_totals
    }
