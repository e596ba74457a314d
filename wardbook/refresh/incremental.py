"""Incremental snapshot refreshes that overwrite selected month partitions and leave the others untouched."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.clock import TODAY
from wardbook.functions import rules
from wardbook.functions.columns import sum_counts, decode, first_match
from wardbook.functions.dates import month_start, list_months_in_range
from wardbook.functions.money import total
from wardbook.loads.extracts import (
    apply_merged_changes,
    get_changed_ids,
    read_extract_changes,
    merge_extracts,
    find_pending_extracts,
)
from wardbook.loads.mirror import apply_changes, get_latest_changes
from wardbook.operators.checks import compare_totals
from wardbook.operators.ranges import IdSet
from wardbook.operators.relational import union_all
from wardbook.operators.skew import will_be_broadcast
from wardbook.plans import facts, views
from wardbook.plans.views import REVENUE, TO_COLLECT
from wardbook.refresh.snapshot import (
    MONTH_PARTITION_COLUMNS,
    VIEW_DAYS,
    is_in_months,
    monthly_totals,
    overwrite_month_partitions,
    ensure_snapshot_tables,
    with_month,
)
from wardbook.session import run_concurrently
from wardbook.sources.feed import get_table_changes
from wardbook.sources.files import materialize, staging
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.schemas import ADMISSIONS, APPOINTMENTS, BILL_LINES, STATEMENTS
from wardbook.sources.store import DraftVersion, Target, StoreVersion, open_store

RECENT_MONTHS = tuple(list_months_in_range(date(2024, 1, 1), date(2024, 4, 30)))

_BILLING_TABLES = (STATEMENTS, BILL_LINES)
# Maps each view that changes over time to its source table and date-dependent rule.
_OPERATIONAL_VIEWS = {
    views.ADMISSIONS: (ADMISSIONS, rules.length_of_stay),
    views.APPOINTMENTS: (APPOINTMENTS, rules.is_no_show),
}


def refresh_revenue_incremental(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Apply pending statement and line changes to the revenue snapshot, and return monthly totals before and after.

    Only changed lines and the lines of changed statements are recomputed, and only month partitions whose rows differ
    are overwritten. If a line moves between months, both are overwritten. With no pending extracts, no payloads are
    parsed and no partitions are read. The result matches a full rebuild, provided the source has not otherwise changed
    since the snapshot. The snapshot is created first if it does not exist.
    """
    hospital = open_hospital(spark, source)
    store = open_store(spark, target, "snapshot")
    previous_snapshot = ensure_snapshot_tables(store, hospital, [REVENUE])
    with store.publishing() as draft, staging(spark) as stage:
        if extracts := find_pending_extracts(
            draft, hospital.change_feed, _BILLING_TABLES
        ):
            changes = stage(
                read_extract_changes(extracts, hospital.change_feed, _BILLING_TABLES)
            )
            line_ids, statement_ids, _ = run_concurrently(
                spark,
                lambda: IdSet(get_changed_ids(changes, BILL_LINES)),
                lambda: IdSet(get_changed_ids(changes, STATEMENTS)),
                lambda: merge_extracts(draft, extracts, changes, _BILLING_TABLES),
            )
            stale_df, updated_df = run_concurrently(
                spark,
                lambda: stage(
                    _read_stored_revenue(
                        previous_snapshot,
                        apply_merged_changes(
                            previous_snapshot, hospital, _BILLING_TABLES
                        ),
                        line_ids,
                        statement_ids,
                    )
                ),
                lambda: _compute_current_revenue(
                    apply_merged_changes(draft, hospital, _BILLING_TABLES),
                    line_ids,
                    statement_ids,
                    stage,
                ),
            )
            _replace_stale_rows(draft, REVENUE, stale_df, updated_df)
    report = _compare_monthly_totals(previous_snapshot, draft, [REVENUE])
    report = report.select(
        "month", "rows_before", "total_before", "rows_after", "total_after"
    )
    return report.toDF(
        "month", "lines_before", "net_before", "lines_after", "net_after"
    )


def refresh_operations_incremental(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    today: date = date(2024, 4, 15),
    first_snapshot_day: date = TODAY,
) -> DataFrame:
    """Apply pending extracts to the snapshot's admissions and appointments, and update them as of ``today``.

    Rows can change without a feed record, as open stays get longer and bookings become no-shows. ``changed_rows``
    counts the IDs added, removed or updated in each month, and only months with changes are overwritten. The totals are
    days of stay and no-shows. If the two views are missing, they are first created as of ``first_snapshot_day``.
    """
    hospital = open_hospital(spark, source)
    store = open_store(spark, target, "snapshot")
    previous_snapshot = ensure_snapshot_tables(
        store, hospital, list(_OPERATIONAL_VIEWS), first_snapshot_day
    )
    tables = [table for table, _ in _OPERATIONAL_VIEWS.values()]
    changed_counts_by_view = {}
    with store.publishing() as draft, staging(spark) as stage:
        extracts = find_pending_extracts(draft, hospital.change_feed, tables)
        changes = read_extract_changes(extracts, hospital.change_feed, tables)
        if extracts:
            merge_extracts(draft, extracts, changes := stage(changes), tables)
        updated_hospital = apply_merged_changes(draft, hospital, tables)
        for name, (table, rule) in _OPERATIONAL_VIEWS.items():
            stored_date = date.fromisoformat(draft.notes[VIEW_DAYS][name])
            if table.name in extracts or stored_date != today:
                date_affected_ids = (
                    updated_hospital.read(table)
                    .filter(~rule(stored_date).eqNullSafe(rule(today)))
                    .select("id")
                )
                affected_ids = IdSet(
                    stage(date_affected_ids.union(get_changed_ids(changes, table)))
                )
                updated_df = with_month(
                    affected_ids.matching(
                        views.get_view_builders(spark, updated_hospital, today)[name]()
                    ),
                    name,
                )
                counts_by_month = _replace_stale_rows(
                    draft,
                    name,
                    affected_ids.matching(previous_snapshot.read(name)),
                    stage(updated_df),
                )
                changed_counts_by_view[name] = first_match(
                    (is_in_months([month]), count)
                    for month, count in counts_by_month.items()
                )
                draft.notes[VIEW_DAYS][name] = today.isoformat()
    return _compare_monthly_totals(
        previous_snapshot, draft, list(_OPERATIONAL_VIEWS)
    ).select(
        *("view_name", "month", "rows_before", "rows_after"),
        *(F.col(name).cast("bigint") for name in ("total_before", "total_after")),
        F.zeroifnull(decode("view_name", changed_counts_by_view).cast("bigint")).alias(
            "changed_rows"
        ),
    )


def refresh_to_collect_window(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    months: Sequence[date] = RECENT_MONTHS,
) -> DataFrame:
    """Recompute the given months of the to-collect snapshot after applying the feed's statement changes.

    Other months are left unchanged even if stale. ``drift`` is each month's difference from the updated source, and
    shows whether the refresh window is wide enough.
    """
    hospital = open_hospital(spark, source)
    store = open_store(spark, target, "snapshot")
    _, changes = run_concurrently(
        spark,
        lambda: ensure_snapshot_tables(store, hospital, [TO_COLLECT]),
        lambda: materialize(
            get_latest_changes(
                get_table_changes(hospital.change_feed, STATEMENTS), STATEMENTS
            )
        ),
    )
    updated_hospital = hospital.replacing(
        patient_statement=apply_changes(hospital.patient_statement, changes)
    )
    updated_df = with_month(
        views.view_amount_to_collect(spark, updated_hospital), TO_COLLECT
    )
    refresh_months = [day.replace(day=1) for day in months]
    with store.publishing() as draft:
        overwrite_month_partitions(
            draft,
            TO_COLLECT,
            updated_df.filter(is_in_months(refresh_months)),
            refresh_months,
        )

    return compare_totals(
        updated_df, store.read(TO_COLLECT), MONTH_PARTITION_COLUMNS, "total_to_collect"
    ).select(
        "month",
        F.col("view_rows").alias("stored_rows"),
        F.col("view_amount").alias("stored_amount"),
        "source_amount",
        F.col("difference").alias("drift"),
    )


def _read_stored_revenue(
    snapshot: StoreVersion,
    previous_hospital: Hospital,
    line_ids: IdSet,
    statement_ids: IdSet,
) -> DataFrame:
    """Read the affected lines from the snapshot, pruning partitions by their statements' previous billing months."""
    affected_statement_ids = IdSet(
        line_ids.matching(previous_hospital.bill_services)
        .select("statement_id")
        .union(statement_ids.named("statement_id"))
    )
    months = affected_statement_ids.matching(
        facts.get_issued_statements(previous_hospital), "statement_id"
    ).select(month_start("billing_date"))
    stored_df = snapshot.read(
        REVENUE, month=[month for (month,) in months.distinct().collect()]
    )
    return facts.filter_affected_lines(stored_df, line_ids, statement_ids)


def _compute_current_revenue(
    updated_hospital: Hospital, line_ids: IdSet, statement_ids: IdSet, stage: Callable
) -> DataFrame:
    affected_lines = stage(
        facts.filter_affected_lines(
            updated_hospital.bill_services, line_ids, statement_ids
        )
    )
    view = views.view_revenue_lines(
        affected_lines.sparkSession,
        facts.prune_hospital_to_lines(affected_lines, updated_hospital),
    )
    return stage(with_month(view, REVENUE))


def _replace_stale_rows(
    draft: DraftVersion, view_name: str, stale_df: DataFrame, updated_df: DataFrame
) -> dict[date | None, int]:
    """Replace the rows of ``stale_df`` with ``updated_df``, and return the number of changed IDs per month.

    IDs are unique on each side, so a row that appears only once in their union has changed. If the stale IDs can be
    broadcast, the retained rows are rewritten without a shuffle, since they are already partitioned by month.
    """
    diff_df = (
        stale_df.unionByName(updated_df)
        .groupBy(updated_df.columns)
        .count()
        .filter(F.col("count") == 1)
    )
    counts_by_month = dict(
        diff_df.groupBy("month").agg(F.count_distinct("id")).collect()
    )
    if counts_by_month:
        stale_ids = stale_df.select("id")
        replacement_df = updated_df.filter(is_in_months(counts_by_month)).hint(
            "rebalance", *MONTH_PARTITION_COLUMNS
        )
        retained_df = draft.read(view_name, month=counts_by_month).join(
            stale_ids, "id", "left_anti"
        )
        overwrite_month_partitions(
            draft,
            view_name,
            replacement_df.unionByName(retained_df),
            counts_by_month,
            gather=not will_be_broadcast(stale_ids),
        )
    return counts_by_month


def _compare_monthly_totals(
    previous_snapshot: StoreVersion,
    current_snapshot: StoreVersion,
    view_names: Sequence[str],
) -> DataFrame:
    """Compare the monthly row counts and totals of two snapshot versions, using their stored control totals."""
    versions = {"before": previous_snapshot, "after": current_snapshot}
    combined_df = union_all(
        monthly_totals(version).withColumnsRenamed(
            {"row_count": f"rows_{suffix}", "total": f"total_{suffix}"}
        )
        for suffix, version in versions.items()
    )
    row_counts = (
        sum_counts(f"rows_{suffix}").alias(f"rows_{suffix}") for suffix in versions
    )
    totals = (total(f"total_{suffix}").alias(f"total_{suffix}") for suffix in versions)
    return (
        combined_df.filter(F.col("view_name").isin(*view_names))
        .groupBy("view_name", "month")
        .agg(*row_counts, *totals)
    )
