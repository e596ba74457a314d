"""Referential integrity checks.

The source does not enforce foreign keys, and joins silently drop orphan rows or fill their columns with nulls.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.relational import union_all
from wardbook.operators.skew import lookup
from wardbook.session import run_concurrently
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.store import Target, open_store

# Table name -> {foreign key column: referenced table}.
FOREIGN_KEYS = {
    "patient_visits": {"patient_id": "patients", "doctor_id": "staff"},
    "admissions": {"patient_id": "patients", "bed_id": "beds"},
    "appointments": {"patient_id": "patients"},
    "patient_statement": {"patient_id": "patients"},
    "bill_services": {
        "patient_id": "patients",
        "statement_id": "patient_statement",
        "staff_id": "staff",
    },
    "statement_transactions": {
        "patient_statement_id": "patient_statement",
        "cashier_id": "cashier_funds",
    },
    "cashier_funds": {"receipt_id": "statement_transactions"},
}


def audit_orphan_references(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Count null and orphan references per foreign key, and write each orphan row to ``findings``."""
    hospital = open_hospital(spark, source)
    store = open_store(spark, target, "orphans")
    orphan_checks = (
        partial(_find_orphans, hospital, table, column)
        for table in FOREIGN_KEYS
        for column in FOREIGN_KEYS[table]
    )
    with store.publishing() as staging:
        staging.replace("findings", union_all(run_concurrently(spark, *orphan_checks)))
    orphan_counts_df = (
        store.read("findings")
        .groupBy("reference")
        .agg(
            F.count("*").alias("orphan_rows"),
            F.count_distinct("value").alias("orphan_values"),
            F.min("value").alias("lowest_orphan"),
        )
    )
    reference_counts_df = union_all(
        _count_references(hospital, table) for table in FOREIGN_KEYS
    )
    return reference_counts_df.join(orphan_counts_df, "reference", "left").fillna(
        0, ["orphan_rows", "orphan_values"]
    )


def _find_orphans(hospital: Hospital, table: str, column: str) -> DataFrame:
    parent_keys_df = hospital.table(FOREIGN_KEYS[table][column]).select(
        F.col("id").alias("value")
    )
    foreign_keys_df = (
        hospital.table(table)
        .select("id", F.col(column).alias("value"))
        .filter(F.col("value").isNotNull())
    )
    orphans_df = lookup(foreign_keys_df, parent_keys_df, ["value"], "left_anti")
    return orphans_df.select(
        F.lit(f"{table}.{column}").alias("reference"), "id", "value"
    )


def _count_references(hospital: Hospital, table: str) -> DataFrame:
    count_structs = [
        F.struct(
            F.lit(f"{table}.{column}").alias("reference"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_rows"),
        )
        for column in FOREIGN_KEYS[table]
    ]
    return (
        hospital.table(table)
        .agg(F.array(count_structs).alias("sizes"))
        .select(F.inline("sizes"))
    )
