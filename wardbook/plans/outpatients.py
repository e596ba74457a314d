"""Reports for the outpatient page: visit volume and patient retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import decode, ratio
from wardbook.functions.dates import calendar_months_between, to_day, month_start
from wardbook.functions.measures import visit_measures
from wardbook.operators.relational import union_all
from wardbook.sources.hospital import Source, open_hospital

_DRILL_DOWN_COLUMNS = ["month", "section_id", "doctor_id"]


def visit_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count visits and distinct patients per month, with drill-down to department and doctor.

    Distinct patient counts are not additive, so each ``level`` gets its own exact count.
    """
    level = decode(
        F.grouping("section_id") + F.grouping("doctor_id"),
        {0: "doctor", 1: "department", 2: "month"},
    )
    volumes_df = (
        open_hospital(spark, source)
        .patient_visits.withColumn("month", month_start("visit_date"))
        .groupingSets(
            [_DRILL_DOWN_COLUMNS[:1], _DRILL_DOWN_COLUMNS[:2], _DRILL_DOWN_COLUMNS],
            *_DRILL_DOWN_COLUMNS
        )
        .agg(level.alias("level"), *visit_measures())
    )
    return volumes_df.select("level", *volumes_df.drop("level").columns)


def new_vs_returning_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Count new and returning visits per month, department and doctor. Only a patient's first-ever visit is new."""
    visits_df = open_hospital(spark, source).patient_visits.withColumn(
        "month", month_start("visit_date")
    )
    first_visits_df = (
        visits_df.groupBy("patient_id")
        .agg(F.min(visit_sort_key(*_DRILL_DOWN_COLUMNS)).alias("first"))
        .select("first.*")
    )
    combined_df = union_all(
        [
            visits_df.select(*_DRILL_DOWN_COLUMNS, "id"),
            first_visits_df.select(*_DRILL_DOWN_COLUMNS, F.col("id").alias("first_id")),
        ]
    )
    total_count = F.count("id")
    new_count = F.count("first_id")
    return combined_df.groupBy(*_DRILL_DOWN_COLUMNS).agg(
        new_count.alias("new_visits"),
        (total_count - new_count).alias("returning_visits"),
        ratio(new_count, total_count).alias("new_share"),
    )


def patient_retention_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention for each cohort of outpatients, grouped by the month of their first visit."""
    active_months_df = (
        open_hospital(spark, source)
        .patient_visits.filter(F.col("visit_date").isNotNull())
        .select("patient_id", month_start("visit_date").alias("month"))
        .distinct()
    )
    # The whole cohort is active in its first month, so the maximum monthly count equals the cohort size.
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort_month"))
    return (
        active_months_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("patient_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_patients"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", ratio("active_patients", "cohort_size"))
    )


def visit_sort_key(*extra_columns: str) -> Column:
    """Return a struct that orders visits by date (nulls last), then ID, so its minimum is a patient's first visit."""
    visit_day = to_day("visit_date")
    return F.struct(
        visit_day.isNull().alias("undated"),
        visit_day.alias("day"),
        "id",
        *extra_columns
    )
