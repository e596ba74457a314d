"""Audit for unrecognized code values, which the views silently map to a fallback label or filter out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import codes
from wardbook.operators.relational import union_all
from wardbook.sources.hospital import Source, open_hospital

# Table name -> {code column: code set of accepted values}.
CODE_COLUMNS = {
    "patients": {"gender_id": codes.Gender},
    "patient_visits": {"dealing_type": codes.DealingType, "status": codes.VisitStatus},
    "admissions": {"dealing_type": codes.DealingType, "status": codes.AdmissionStatus},
    "beds": {"status": codes.BedStatus},
    "patient_statement": {
        "patient_type_id": codes.PatientType,
        "status": codes.StatementStatus,
    },
    "statement_transactions": {
        "payment_code": codes.PaymentCode,
        "payment_type": codes.PaymentMethod,
    },
    "appointments": {"gender_id": codes.Gender, "status": codes.BookingStatus},
}


def audit_unknown_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each code value that is not in its code set, with its row count and lowest row id as an example.

    Confirm each code's meaning with the hospital before relying on downstream reports. Nulls are excluded.
    """
    hospital = open_hospital(spark, source)

    def unpivot_unknown_codes(table: str) -> DataFrame:
        unknown_code_cols = [
            F.when(
                ~F.col(name).isin(codes.get_code_values(code_set)), F.col(name)
            ).alias(name)
            for name, code_set in CODE_COLUMNS[table].items()
        ]
        return (
            hospital.table(table)
            .unpivot("id", unknown_code_cols, "column_name", "code")
            .withColumn("table_name", F.lit(table))
        )

    return (
        union_all(map(unpivot_unknown_codes, CODE_COLUMNS))
        .filter(F.col("code").isNotNull())
        .groupBy("table_name", "column_name", "code")
        .agg(F.count("*").alias("row_count"), F.min("id").alias("lowest_id"))
    )
