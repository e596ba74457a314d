"""Build the revenue star schema that dashboards import."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import rules
from wardbook.functions.codes import UNKNOWN_KEY, CodeGroup
from wardbook.functions.dates import to_date_key, from_date_key, month_start
from wardbook.operators.checks import require_no_violations
from wardbook.operators.relational import union_all
from wardbook.operators.skew import lookup
from wardbook.plans import facts
from wardbook.plans.lookups import get_code_list
from wardbook.session import run_concurrently
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.store import Target, StoreVersion, open_store

FACT_TABLE = "fact_revenue"
# Key column of each dimension. The fact table uses the same name for its foreign key.
DIMENSION_KEYS = {
    "dim_date": "date_id",
    "dim_patient": "patient_key",
    "dim_doctor": "doctor_key",
    "dim_department": "section_key",
    "dim_payer": "payer_key",
}
# Bill line column used as the join key for each dimension except the date dimension.
_LINE_COLUMNS = {
    "dim_patient": "patient_id",
    "dim_doctor": "staff_id",
    "dim_department": "section_id",
    "dim_payer": "payer_id",
}


def build_star_schema(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write the revenue fact table and its five dimensions, and return the fact table.

    Null or unmatched ids map to the dimension's unknown member, so report filters don't drop
    rows. Nothing is published unless every foreign key in the fact table matches exactly one dimension row.
    """
    hospital = open_hospital(spark, source)
    dimensions = _build_dimension_members(hospital)
    with open_store(spark, target, "star_schema").publishing() as draft:

        def write_fact_and_date_dimension() -> None:
            draft.replace(FACT_TABLE, _build_fact_table(hospital, dimensions))
            draft.replace("dim_date", _build_date_dimension(draft.read(FACT_TABLE)))

        def write_dimension(name: str) -> None:
            unknown_key = F.lit(UNKNOWN_KEY).alias(DIMENSION_KEYS[name])
            unknown_df = spark.range(1, numPartitions=1).select(
                unknown_key, F.lit("Unknown").alias("name")
            )
            draft.replace(name, union_all([dimensions[name], unknown_df]))

        run_concurrently(
            spark,
            write_fact_and_date_dimension,
            *(partial(write_dimension, name) for name in dimensions)
        )
        require_no_violations(
            find_unmatched_keys(draft), "Fact keys without exactly one dimension row"
        )
    return draft.read(FACT_TABLE)


def find_unmatched_keys(version: StoreVersion) -> DataFrame:
    """Return the fact table's foreign key values that don't match exactly one dimension row."""
    fact_keys_df = (
        version.read(FACT_TABLE)
        .unpivot([], list(DIMENSION_KEYS.values()), "key", "value")
        .withColumn("used", F.lit(True))
    )
    dimension_key_dfs = (
        version.read(name).select(
            F.lit(key).alias("key"),
            F.col(key).alias("value"),
            F.lit(False).alias("used"),
        )
        for name, key in DIMENSION_KEYS.items()
    )
    return (
        union_all([fact_keys_df, *dimension_key_dfs])
        .groupBy("value", "key")
        .agg(
            F.bool_or("used").alias("used"),
            F.count_if(~F.col("used")).alias("dimension_rows"),
        )
        .filter(F.col("used") & (F.col("dimension_rows") != 1))
    )


def _build_dimension_members(hospital: Hospital) -> dict[str, DataFrame]:
    full_name = F.col("full_name").alias("name")
    title = F.col("title").alias("name")
    sections_df = get_code_list(hospital, CodeGroup.SECTION)
    dimensions = {
        "dim_patient": hospital.patients.select(
            "id", full_name, rules.gender_label().alias("gender"), "birth_date"
        ),
        "dim_doctor": hospital.staff.select("id", full_name, "staff_type"),
        "dim_department": sections_df.select(
            "id", title, "code", "foreign_title", "is_active"
        ),
        "dim_payer": get_code_list(hospital, CodeGroup.PAYER).select(
            "id", title, "is_active"
        ),
    }
    return {
        name: df.filter(F.col("id") != UNKNOWN_KEY).withColumnRenamed(
            "id", DIMENSION_KEYS[name]
        )
        for name, df in dimensions.items()
    }


def _build_fact_table(
    hospital: Hospital, dimensions: dict[str, DataFrame]
) -> DataFrame:
    lines_df = facts.get_revenue_lines(hospital).withColumn(
        "date_id", to_date_key("billing_date")
    )
    for name, join_key in _LINE_COLUMNS.items():
        key = DIMENSION_KEYS[name]
        keys_df = dimensions[name].select(key, F.col(key).alias(join_key))
        joined_df = lookup(
            lines_df,
            keys_df,
            [join_key],
            "left",
            hospital.hot_keys("bill_services", join_key),
        )
        lines_df = joined_df.withColumn(key, F.coalesce(key, F.lit(UNKNOWN_KEY)))
    return lines_df.select("id", *DIMENSION_KEYS.values(), "net_amount", "discount_amt")


def _build_date_dimension(fact_df: DataFrame) -> DataFrame:
    """Return one row per day in the fact table's date range, since period comparisons need contiguous dates."""
    start_date = from_date_key(F.min("date_id"))
    end_date = from_date_key(F.max("date_id"))
    return (
        fact_df.agg(F.sequence(start_date, end_date).alias("days"))
        .select(F.explode("days").alias("day"))
        .select(
            to_date_key("day").alias("date_id"),
            "day",
            month_start("day").alias("month"),
            F.quarter("day").alias("quarter"),
            F.year("day").alias("year"),
            F.dayname("day").alias("weekday"),
        )
    )
