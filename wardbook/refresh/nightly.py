"""The nightly job: merge the extracts delivered so far, and publish the snapshot once per local day."""

from collections.abc import Sequence
from datetime import date, datetime
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.clock import in_utc, to_wall_time
from wardbook.errors import CheckFailed
from wardbook.functions.columns import sum_counts
from wardbook.functions.money import total
from wardbook.loads.extracts import (
    apply_merged_changes,
    read_extract_changes,
    copy_tables,
    merge_extracts,
    find_pending_extracts,
)
from wardbook.operators.relational import union_all
from wardbook.plans.views import ONE_CASHIER, VISITS
from wardbook.quality.eligibility import VIEW_SOURCES
from wardbook.refresh.run_log import NotifyCallback, recorded_run
from wardbook.refresh.snapshot import monthly_totals, rebuild_snapshot
from wardbook.sources.files import staging
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.schemas import FEED_TABLES
from wardbook.sources.store import DraftVersion, Store, Target, open_store

PUBLICATIONS = "publications"


def refresh_for_local_day(
    spark: SparkSession,
    source: Source,
    target: str | PathLike,
    time_zone: str,
    instant: datetime | None = None,
    notify: NotifyCallback | None = None,
) -> DataFrame:
    """Publish the snapshot for the local date in the hospital's ``time_zone`` at ``instant``, which defaults to now.

    The refresh is idempotent: an already published date is skipped, so a scheduler can safely call it repeatedly. The
    four feed tables are copied to the target once, and each run merges the extracts up to its date. Tables, views and
    the publication record are committed atomically. On failure, ``notify`` is called, the previous version is kept and
    the run can be retried. Backfilling a missed date raises ``CheckFailed`` once a later date has been published.

    Returns the row count and total per published date and view. Depending on the view, the total is the monetary
    amount, days of stay, no-show count, sum of ages or distinct visitor count.
    """
    store = Store(spark, target)
    instant = in_utc(instant)
    today = to_wall_time(time_zone, instant).date()
    with recorded_run(
        store, today, instant, notify
    ) as run, store.publishing() as draft:
        published_dates = draft.notes.get(PUBLICATIONS, [])
        if today.isoformat() in published_dates:
            run.outcome = "skipped"
        elif published_dates and today.isoformat() < published_dates[-1]:
            raise CheckFailed(f"{today} can't be published after {published_dates[-1]}")
        else:
            rebuild_snapshot(
                draft,
                _merge_extracts_until(draft, open_hospital(spark, source), today),
                today,
            )
            draft.append(PUBLICATIONS, _compute_publication_metrics(draft, today))
            draft.notes[PUBLICATIONS] = [*published_dates, today.isoformat()]
    return draft.read(PUBLICATIONS)


def run_scheduled_refresh(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    time_zone: str = "America/New_York",
    instants: Sequence[datetime] = (
        datetime(2024, 3, 11, 3, 30),
        datetime(2024, 4, 1, 4, 30),
        datetime(2024, 4, 2, 3, 30),
    ),
) -> DataFrame:
    """Catch up on scheduled runs by calling ``refresh_for_local_day`` for the UTC ``instants``, oldest first."""
    hospital = open_hospital(spark, source)
    store = open_store(spark, target, "snapshot")
    for instant in sorted(map(in_utc, instants)):
        refresh_for_local_day(spark, hospital, store.path, time_zone, instant)
    return store.read(PUBLICATIONS)


def _merge_extracts_until(
    draft: DraftVersion, hospital: Hospital, today: date
) -> Hospital:
    copy_tables(draft, hospital, FEED_TABLES)
    if extracts := find_pending_extracts(
        draft, hospital.change_feed, FEED_TABLES, today
    ):
        with staging(draft.spark) as stage:
            merge_extracts(
                draft,
                extracts,
                stage(
                    read_extract_changes(extracts, hospital.change_feed, FEED_TABLES)
                ),
                FEED_TABLES,
            )
    return apply_merged_changes(draft, hospital, FEED_TABLES)


def _compute_publication_metrics(draft: DraftVersion, today: date) -> DataFrame:
    view_names = draft.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(VIEW_SOURCES))).alias("view_name")
    )
    visitor_count = draft.read(VISITS).agg(
        F.lit(VISITS).alias("view_name"), F.count_distinct("patient_id").alias("total")
    )
    return (
        union_all([monthly_totals(draft), visitor_count, view_names])
        .filter(F.col("view_name") != ONE_CASHIER)
        .groupBy(F.lit(today).alias("today"), "view_name")
        .agg(sum_counts("row_count").alias("row_count"), total("total").alias("total"))
    )
