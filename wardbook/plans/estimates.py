"""Approximate metrics from bounded-size sketches, where exact results would need a full scan for every query."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import rules
from wardbook.functions.dates import month_start, year_start
from wardbook.functions.money import cast_to_total
from wardbook.plans import facts
from wardbook.sources.hospital import Source, open_hospital
from wardbook.sources.store import Target, open_store

PATIENT_SKETCHES = "patient_sketches"

# 2^14 registers give a standard error of 0.8% and use at most 16 kB.
_HLL_LG_CONFIG_K = 14
# The relative error of a percentile's rank is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_patients(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Estimate distinct billed patients per department by month, by year and overall, to within about 2%.

    One HyperLogLog sketch is stored per department and month. Longer periods are computed by merging these sketches.
    """
    store = open_store(spark, target, PATIENT_SKETCHES)
    sketches_df = (
        facts.get_revenue_lines(open_hospital(spark, source))
        .groupBy("section_id", month_start("billing_date").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("patient_id", _HLL_LG_CONFIG_K).alias("patients"),
        )
    )
    with store.publishing() as draft:
        draft.replace(PATIENT_SKETCHES, sketches_df)
    return (
        store.read(PATIENT_SKETCHES)
        .withColumns({"year": year_start("month"), "all": F.lit(None).cast("date")})
        .unpivot(
            ["section_id", "line_count", "patients"],
            ["month", "year", "all"],
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "section_id")
        .agg(*_sketch_merge_aggregates())
    )


def estimate_patients_in_period(
    sketches_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Merge stored sketches into line counts and patient estimates per department for an inclusive month range."""
    period_df = sketches_df.filter(F.col("month").between(first_month, last_month))
    return period_df.groupBy("section_id").agg(*_sketch_merge_aggregates())


def approx_bill_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile bill amount per month, for inpatients and outpatients."""
    patient_type = rules.revenue_patient_type().alias("patient_type_label")
    percentiles = F.percentile_approx(
        cast_to_total("net_amount"), list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        facts.sum_revenue_per_statement(open_hospital(spark, source))
        .groupBy(month_start("billing_date").alias("month"), patient_type)
        .agg(
            F.count("*").alias("bills"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )


def _sketch_merge_aggregates() -> list[Column]:
    patients_estimate = F.hll_sketch_estimate(F.hll_union_agg("patients"))
    return [
        F.sum("line_count").alias("line_count"),
        patients_estimate.alias("patients_estimate"),
    ]
