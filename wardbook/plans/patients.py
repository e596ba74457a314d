"""Reports for the patients page: demographics and acquisition sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.clock import TODAY
from wardbook.functions.columns import sum_counts, ratio
from wardbook.functions.money import total_or_zero, total
from wardbook.operators.medians import exact_median
from wardbook.operators.relational import join_null_safe
from wardbook.plans import facts
from wardbook.plans.views import view_patients
from wardbook.sources.hospital import Source, open_hospital


def patient_demographics(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Compute patient counts and shares by age group, gender, nationality and acquisition source in a single scan."""
    return (
        view_patients(spark, source, today)
        .withColumnsRenamed(
            {"nationality_label": "nationality", "source_label": "source"}
        )
        .unpivot(
            [], ["age_group", "gender", "nationality", "source"], "dimension", "label"
        )
        .groupBy("dimension", "label")
        .agg(F.count("*").alias("patients"))
        .withColumn(
            "share",
            ratio("patients", F.sum("patients").over(Window.partitionBy("dimension"))),
        )
    )


def revenue_by_acquisition_source(spark: SparkSession, source: Source) -> DataFrame:
    """Return total net revenue and median net revenue per patient, by acquisition source and registration year.

    Patients who were never billed count as 0, so the median reflects the typical value of a registration.
    """
    hospital = open_hospital(spark, source)
    statement_revenue_df = facts.sum_revenue_per_statement(hospital, "patient_id")
    patient_revenue_df = statement_revenue_df.groupBy(
        F.col("patient_id").alias("id")
    ).agg(total("net_amount").alias("earned"))
    cohort_keys = ["source_label", "registration_year"]
    frequencies_df = (
        view_patients(spark, hospital)
        .join(patient_revenue_df, "id", "left")
        .groupBy(
            "source_label", F.year("date_key").alias("registration_year"), "earned"
        )
        .count()
    )
    totals_df = frequencies_df.groupBy(*cohort_keys).agg(
        F.sum("count").alias("patients"),
        sum_counts(F.when(F.col("earned").isNotNull(), F.col("count"))).alias(
            "billed_patients"
        ),
        total(F.col("earned") * F.col("count")).alias("net"),
    )
    medians_df = exact_median(
        frequencies_df, cohort_keys, total_or_zero("earned"), "count"
    )
    return join_null_safe(
        totals_df, medians_df.withColumnRenamed("median", "median_net"), cohort_keys
    )
