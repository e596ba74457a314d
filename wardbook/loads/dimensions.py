"""Build and load the dimension tables that reports join to."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.codes import CodeGroup
from wardbook.functions.text import format_padded_code
from wardbook.operators.relational import union_all
from wardbook.plans.lookups import get_code_list
from wardbook.session import run_concurrently
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.normalized import LOOKUP_TABLES
from wardbook.sources.store import Target, open_store


def load_dimension_tables(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store six lookup lists and the rooms of the bed register as dimension tables, and return their rows.

    Inactive entries are kept because historical records still reference them. A rerun replaces all seven atomically.
    """
    tables = build_dimension_tables(open_hospital(spark, source))
    with open_store(spark, target, "dimensions").publishing() as draft:
        run_concurrently(
            spark, *(partial(draft.replace, name, df) for name, df in tables.items())
        )
    stored_df = union_all(
        draft.read(name).withColumn("dimension", F.lit(name)) for name in tables
    )
    return stored_df.select("dimension", "id", "title", "is_active", "class_id")


def build_dimension_tables(hospital: Hospital) -> dict[str, DataFrame]:
    """Build the dimension tables, keyed by name. Conflicting values among a room's beds resolve to the maximum."""
    tables = {}
    for name, group in LOOKUP_TABLES.items():
        extra_columns = ["code", "foreign_title"] if group == CodeGroup.SECTION else []
        tables[name] = get_code_list(hospital, group).select(
            "id", "title", *extra_columns, "is_active"
        )
    tables["rooms"] = (
        hospital.beds.groupBy("room_id")
        .agg(
            F.coalesce(F.max("room_code"), format_padded_code("R", "room_id")).alias(
                "title"
            ),
            F.lit(True).alias("is_active"),
            F.max("class_id").alias("class_id"),
        )
        .withColumnRenamed("room_id", "id")
    )
    return tables
