"""Lookup joins that enrich rows by ID. Unmatched rows are kept with nulls, since the source enforces no foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName
from wardbook.operators.skew import broadcast_if_small, lookup
from wardbook.sources.hospital import Hospital


def get_code_list(hospital: Hospital, group: str) -> DataFrame:
    """Return all codes, active or inactive, whose ``group_code`` exactly matches ``group``."""
    return hospital.codes.filter(F.col("group_code") == group)


def with_title(
    df: DataFrame, lookup_df: DataFrame, join_key: str, output_column: str
) -> DataFrame:
    """Add the title of the ``lookup_df`` row referenced by ``join_key`` as ``output_column``."""
    titles_df = lookup_df.select(
        F.col("id").alias(join_key), F.col("title").alias(output_column)
    )
    return df.join(broadcast_if_small(titles_df), join_key, "left")


def with_staff_name(
    df: DataFrame, hospital: Hospital, join_key: str, output_column: str
) -> DataFrame:
    """Add the full name of the staff member referenced by ``join_key`` as ``output_column``."""
    return with_title(
        df,
        hospital.staff.withColumnRenamed("full_name", "title"),
        join_key,
        output_column,
    )


def with_cashier(transactions_df: DataFrame, hospital: Hospital) -> DataFrame:
    """Add the cashier's ``staff_id``. A transaction's ``cashier_id`` references ``cashier_funds``, not ``staff``."""
    cashiers_df = hospital.cashier_funds.select(
        F.col("id").alias("cashier_id"), "staff_id"
    )
    hot_keys = hospital.hot_keys("statement_transactions", "cashier_id")
    return lookup(transactions_df, cashiers_df, ["cashier_id"], "left", hot_keys)


def with_patient(
    df: DataFrame, table_name: str, hospital: Hospital, *patient_columns: ColumnOrName
) -> DataFrame:
    """Add ``patient_columns`` from the patients table to ``df``, whose rows come from source table ``table_name``."""
    patients_df = hospital.patients.select(
        F.col("id").alias("patient_id"), *patient_columns
    )
    return lookup(
        df,
        patients_df,
        ["patient_id"],
        "left",
        hospital.hot_keys(table_name, "patient_id"),
    )


def with_bed_class(admissions_df: DataFrame, hospital: Hospital) -> DataFrame:
    """Add the ``class_id`` of the admission's bed."""
    bed_classes_df = hospital.beds.select(F.col("id").alias("bed_id"), "class_id")
    return lookup(
        admissions_df,
        bed_classes_df,
        ["bed_id"],
        "left",
        hospital.hot_keys("admissions", "bed_id"),
    )
