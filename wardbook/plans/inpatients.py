"""Reports for the admissions page: stays, bed occupancy and patient flow through the wards.

Histories are aggregated by day before windowing, so each patient or ward partition has at most one row per day.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.clock import NOW, TODAY
from wardbook.functions.codes import AdmissionStatus, BedStatus, ChangeOp, CodeGroup
from wardbook.functions.columns import sum_counts, ratio
from wardbook.functions.dates import (
    calendar_days_between,
    to_day,
    elapsed_seconds,
    month_start,
)
from wardbook.functions.measures import admission_measures, occupancy_measures
from wardbook.operators.medians import exact_median
from wardbook.operators.relational import join_null_safe, union_all
from wardbook.operators.sequences import order_by_number, with_previous_row
from wardbook.plans import facts
from wardbook.plans.lookups import get_code_list, with_bed_class, with_title
from wardbook.plans.views import view_admissions
from wardbook.sources.feed import is_valid_change, get_table_changes
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.schemas import ADMISSIONS

_MAX_TRANSFER_GAP = timedelta(hours=24)
_SECONDS_PER_HOUR = 3600


def admissions_by_ward_class(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return admission counts and average length of stay per month and ward class."""
    hospital = open_hospital(spark, source)
    class_totals_df = (
        with_bed_class(view_admissions(spark, hospital, today), hospital)
        .groupBy(month_start("date_key").alias("month"), "class_id")
        .agg(*admission_measures())
    )
    return _with_class_name(class_totals_df, hospital).select(
        "month", "class_id", "class_name", *class_totals_df.columns[2:]
    )


def bed_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Count occupied beds per ward class.

    Counts beds rather than admissions, because several admissions may reference the same bed. A bed marked occupied
    in the beds table with no in-house admission counts as occupied and is also reported as ``stale``.
    """
    hospital = open_hospital(spark, source)
    is_marked_occupied = F.col("status") == BedStatus.OCCUPIED
    in_use = F.col("in_use")
    class_totals_df = (
        facts.get_beds_with_occupancy(hospital)
        .groupBy("class_id")
        .agg(
            *occupancy_measures(is_marked_occupied | in_use),
            F.count_if(is_marked_occupied & ~in_use).alias("stale"),
        )
    )
    labeled_df = _with_class_name(class_totals_df, hospital)
    return labeled_df.select(
        "class_id", "class_name", "beds", "occupied", "stale", "occupancy"
    )


def daily_inpatient_census(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return arrivals, departures and in-house patients per ward for every day from the first arrival to ``today``.

    Each stay produces at most two events, regardless of its length. The census is the running sum of arrivals
    minus departures.
    """
    arrival_date = to_day("admission_date")
    departure_date = F.when(
        F.col("discharge_date").isNotNull(),
        F.greatest(arrival_date, to_day("discharge_date")),
    )
    stays_df = facts.stays(open_hospital(spark, source)).filter(arrival_date <= today)
    events_df = stays_df.unpivot(
        "section_id",
        [arrival_date.alias("in"), departure_date.alias("out")],
        "way",
        "date_key",
    )
    date_spine_df = (
        stays_df.groupBy("section_id")
        .agg(F.min(arrival_date).alias("opened"))
        .withColumn("opened", F.min("opened").over(Window.partitionBy()))
        .select(
            "section_id",
            F.explode(F.sequence("opened", F.lit(today))).alias("date_key"),
        )
    )
    running_window = Window.partitionBy("section_id").orderBy("date_key")
    return (
        union_all([events_df.filter(F.col("date_key") <= today), date_spine_df])
        .groupBy("section_id", "date_key")
        .agg(
            F.count_if(F.col("way") == "in").alias("arrivals"),
            F.count_if(F.col("way") == "out").alias("departures"),
        )
        .withColumn(
            "census",
            F.sum(F.col("arrivals") - F.col("departures")).over(running_window),
        )
    )


def readmission_rates(
    spark: SparkSession, source: Source, today: date = TODAY, within_days: int = 30
) -> DataFrame:
    """Return the share of discharges followed by another admission within ``within_days`` days, per month and ward.

    Discharges whose follow-up period is incomplete are excluded. A discharge counts as readmitted if and only if the
    patient's latest admission in that period is after the discharge, which avoids a self-join on admissions.
    """
    stays_df = facts.stays(open_hospital(spark, source))
    discharges_df = stays_df.withColumn("day", to_day("discharge_date")).filter(
        (F.col("status") == AdmissionStatus.FINAL_DISCHARGE)
        & (F.col("discharge_date") >= F.col("admission_date"))
        & (F.col("day") < today - timedelta(days=within_days))
    )
    arrivals_df = stays_df.select(
        "patient_id", to_day("admission_date").alias("day"), "admission_date"
    )
    follow_up_window = (
        Window.partitionBy("patient_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(0, within_days)
    )
    latest_admissions_df = (
        union_all([arrivals_df, discharges_df.select("patient_id", "day")])
        .groupBy("patient_id", "day")
        .agg(F.max("admission_date").alias("latest_admission"))
        .withColumn(
            "latest_admission", F.max("latest_admission").over(follow_up_window)
        )
    )
    readmitted_count = sum_counts(
        F.when(F.col("latest_admission") > F.col("discharge_date"), F.col("count"))
    )
    return (
        discharges_df.groupBy("patient_id", "day", "discharge_date", "section_id")
        .count()
        .join(latest_admissions_df, ["patient_id", "day"])
        .groupBy(month_start("day").alias("month"), "section_id")
        .agg(F.sum("count").alias("discharges"), readmitted_count.alias("readmitted"))
        .withColumn("readmission_rate", ratio("readmitted", "discharges"))
    )


def inpatient_episodes(
    spark: SparkSession, source: Source, now: datetime = NOW
) -> DataFrame:
    """Merge each patient's stays into continuous episodes, so that transfers don't understate length of stay.

    A stay continues an episode if it begins within 24 hours of the latest end of any earlier stay. Stays that begin
    on the same day always belong to the same episode, so they can be pre-aggregated into a single row.
    """
    daily_stays_df = (
        facts.get_stay_periods(open_hospital(spark, source), now)
        .groupBy("patient_id", to_day("begins").alias("day"))
        .agg(
            F.min(F.struct("begins", "id")).alias("first"),
            F.max(F.greatest("begins", "ends")).alias("ends"),
            F.count("*").alias("stays"),
        )
    )
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    latest_prior_end = F.max("ends").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    episode_start = F.min("first.begins")
    episode_end = F.max("ends")
    return (
        daily_stays_df.withColumn(
            "after_gap",
            F.col("first.begins") > latest_prior_end + F.lit(_MAX_TRANSFER_GAP),
        )
        .withColumn("episode", F.count_if("after_gap").over(patient_window))
        .groupBy("patient_id", "episode")
        .agg(
            F.min_by("first.id", "day").alias("episode_id"),
            F.sum("stays").alias("stays"),
            episode_start.alias("started"),
            episode_end.alias("ended"),
            F.greatest(
                calendar_days_between(episode_start, episode_end), F.lit(1)
            ).alias("episode_days"),
        )
        .select("episode_id", "patient_id", "stays", "started", "ended", "episode_days")
    )


def discharge_stage_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean and exact median time admissions spend in each status before the next, from the change feed.

    Changes are ordered by ``change_id``, not by delivery order. A change that keeps the same status does not start
    a new stage.
    """
    changes_df = (
        get_table_changes(open_hospital(spark, source).change_feed, ADMISSIONS)
        .filter(
            is_valid_change()
            & (F.col("op") != ChangeOp.DELETE)
            & F.col("status").isNotNull()
        )
        .select("change_id", "row_id", "changed_at", "status")
        .distinct()
    )
    change_order = order_by_number("change_id")
    stages_df = (
        with_previous_row(changes_df, ["row_id"], change_order, ["status"])
        .filter(~F.col("status").eqNullSafe(F.col("previous.status")))
        .drop("previous")
    )
    transition_keys = ["from_status", "to_status"]
    durations_df = (
        with_previous_row(stages_df, ["row_id"], change_order, ["status", "changed_at"])
        .filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.status").alias("from_status"),
            F.col("status").alias("to_status"),
            elapsed_seconds("previous.changed_at", "changed_at").alias("seconds"),
        )
        .count()
    )
    totals_df = durations_df.groupBy(*transition_keys).agg(
        F.sum("count").alias("transitions"),
        F.sum(F.col("seconds") * F.col("count")).alias("seconds"),
    )
    return join_null_safe(
        totals_df,
        exact_median(durations_df, transition_keys, "seconds", "count"),
        transition_keys,
    ).select(
        *transition_keys,
        "transitions",
        (ratio("seconds", "transitions") / _SECONDS_PER_HOUR).alias("mean_hours"),
        (F.col("median") / _SECONDS_PER_HOUR).alias("median_hours"),
    )


def _with_class_name(df: DataFrame, hospital: Hospital) -> DataFrame:
    return with_title(
        df, get_code_list(hospital, CodeGroup.WARD_CLASS), "class_id", "class_name"
    )
