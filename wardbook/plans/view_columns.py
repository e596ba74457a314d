"""Output columns of each view, selected from its joined input. Shared by the DataFrame and catalog views."""

from pyspark.sql import functions as F

from wardbook.functions import rules
from wardbook.functions.codes import (
    NOT_SPECIFIED,
    UNKNOWN_KEY,
    AdmissionStatus,
    PaymentCode,
    PaymentMethod,
)
from wardbook.functions.columns import ColumnOrName, decode
from wardbook.functions.dates import Day, to_day

Columns = list[ColumnOrName]


def revenue_line_columns() -> Columns:
    """Return the revenue view columns. Expects bill lines joined to their statement and ``revenue_type``."""
    return [
        *("id", "statement_id", "encounter_id", "net_amount", "discount_amt"),
        rules.gross_amount().alias("gross_amount"),
        *(
            "payer_id",
            "patient_id",
            "staff_id",
            "section_id",
            "patient_type_id",
            "billing_date",
            "revenue_type",
        ),
        rules.revenue_patient_type().alias("patient_type_label"),
    ]


def visits() -> Columns:
    """Return the visits view columns. Expects visits joined to the patient's ``gender_id``."""
    return [
        *("id", "patient_id", "section_id", "doctor_id", "dealing_type", "status"),
        to_day("visit_date").alias("date_key"),
        rules.gender_label().alias("gender"),
    ]


def admissions(today: Day) -> Columns:
    """Return the admissions view columns."""
    return [
        *(
            "id",
            "patient_id",
            "section_id",
            "bed_id",
            "dealing_type",
            "status",
            "admission_date",
            "discharge_date",
        ),
        to_day("admission_date").alias("date_key"),
        rules.length_of_stay(today).alias("length_of_stay"),
        decode("status", AdmissionStatus.LABELS, "None").alias("admission_status"),
    ]


def appointments(today: Day) -> Columns:
    """Return the appointments view columns."""
    return [
        "id",
        F.coalesce("patient_id", F.lit(UNKNOWN_KEY)).alias("patient_id"),
        *("resource_id", "gender_id", "status"),
        to_day("appointment_date").alias("date_key"),
        rules.appointment_status(today).alias("appointment_status"),
        rules.gender_label().alias("gender"),
    ]


def patients(today: Day) -> Columns:
    """Return the patients view columns. Expects patients joined to their ``country`` and ``source`` titles."""
    return [
        *("id", "gender_id", "nationality_id", "hear_us"),
        to_day("created_date").alias("date_key"),
        rules.age(today).alias("age"),
        rules.age_group(today).alias("age_group"),
        rules.gender_label().alias("gender"),
        F.coalesce("country", F.lit(NOT_SPECIFIED)).alias("nationality_label"),
        F.coalesce("source", F.lit(NOT_SPECIFIED)).alias("source_label"),
    ]


def collections() -> Columns:
    """Return the collections view columns.

    Expects receipts joined to their statement's patient, ``fund_name`` and ``cashier_name``.
    """
    return [
        *(
            "id",
            "statement_id",
            "amount",
            "payment_code",
            "payment_type",
            "fund_id",
            "date_key",
        ),
        *("patient_id", "patient_type_id", "fund_name", "cashier_name"),
        decode("payment_code", PaymentCode.LABELS).alias("payment_code_label"),
        decode("payment_type", PaymentMethod.LABELS).alias("payment_method_label"),
        rules.receipt_patient_type().alias("patient_type_label"),
    ]


def collections_one_cashier_columns() -> Columns:
    """Return the one-cashier view columns. Expects receipts joined to their first cashier row."""
    cashier_cols = [
        "cashier_fund_id",
        "cashier_row_fund_id",
        "staff_id",
        "cashier_name",
    ]
    return ["id", "date_key", "amount", "payment_code", *cashier_cols]


def amount_to_collect_columns() -> Columns:
    """Return the amount-to-collect view columns. Expects bill lines joined to their statement."""
    return [
        "patient_id",
        F.col("billing_date").alias("date_key"),
        F.col("net_amount").alias("total_to_collect"),
    ]
