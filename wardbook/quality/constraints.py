"""Checks for primary key and not-null constraints, which Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.columns import any_of, sum_counts
from wardbook.operators.checks import require_no_violations
from wardbook.operators.relational import union_all
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.schemas import DATABASE_TABLES, Table


def table_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with each table's row count, as a quick load completeness check."""
    hospital = open_hospital(spark, source)
    count_cols = [
        hospital.table(table.name).select(F.count("*")).scalar().alias(table.name)
        for table in DATABASE_TABLES
    ]
    return spark.range(1).select(count_cols)


def check_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per table, duplicate ids (beyond the first occurrence) and rows with a null in a required column."""
    hospital = open_hospital(spark, source)
    return union_all(
        _count_violations(hospital.table(table.name), table)
        for table in DATABASE_TABLES
    )


def require_constraints(hospital: Hospital, tables: Sequence[Table]) -> None:
    """Raise ``CheckFailed`` if any of the tables has a duplicate id or a null in a required column."""
    counts_df = union_all(
        _count_violations(hospital.read(table), table) for table in tables
    )
    require_no_violations(
        counts_df.filter(F.col("repeated_ids") + F.col("incomplete_rows") > 0),
        "Tables break their constraints",
    )


def _count_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count total rows, duplicate ids and rows with a null in a required column.

    Ids are packed into 64-bit bitmaps, which gives an exact distinct count while shuffling far less than raw ids.
    """
    id_bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("id").bitwiseAND(63).cast("int")
    )
    bucket_counts_df = df.groupBy(F.shiftright("id", 6)).agg(
        F.count("*").alias("rows"),
        (F.count("id") - F.bit_count(F.bit_or(id_bitmask))).alias("repeated"),
        F.count_if(any_of(F.col(name).isNull() for name in table.required)).alias(
            "incomplete"
        ),
    )
    return bucket_counts_df.select(
        F.lit(table.name).alias("table_name"),
        sum_counts("rows").alias("row_count"),
        sum_counts("repeated").alias("repeated_ids"),
        sum_counts("incomplete").alias("incomplete_rows"),
    )
