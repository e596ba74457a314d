"""Declared schemas of the source tables. Schemas are never inferred from files."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardbook.errors import CheckFailed
from wardbook.functions.codes import BedStatus, PostingStatus
from wardbook.functions.money import MONEY

KEY_TYPE = LongType()
CODE_TYPE = IntegerType()
TEXT_TYPE = StringType()
FLAG_TYPE = BooleanType()
DATE_TYPE = DateType()
TIMESTAMP_TYPE = TimestampNTZType()

CORE_NAMESPACE = "his_core"
ADMISSION_NAMESPACE = "his_admission"
BILLING_NAMESPACE = "his_billing"
SCHEDULING_NAMESPACE = "appointment"


@dataclass(frozen=True)
class Table:
    """A source table definition: its namespace, its fields, and default values for columns missing from the input."""

    name: str
    namespace: str | None
    fields: list[StructField]
    defaults: Mapping[str, Any] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The read schema. Every field is nullable, so that data quality checks can detect invalid nulls."""
        return StructType(
            [StructField(column.name, column.dataType) for column in self.fields]
        )

    @property
    def columns(self) -> list[str]:
        """All column names, in order."""
        return [column.name for column in self.fields]

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [column.name for column in self.fields if not column.nullable]

    def left_to_default(self, source_columns: Iterable[str]) -> set[str]:
        """Return the columns missing from ``source_columns``. Raises ``CheckFailed`` if any has no default."""
        missing_columns = set(self.columns) - {name.lower() for name in source_columns}
        if missing_without_default := missing_columns - set(self.defaults):
            raise CheckFailed(
                f"The source of {self.name} lacks the columns {', '.join(sorted(missing_without_default))}"
            )
        return missing_columns

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match this table's schema.

        Column matching is case-insensitive. A missing column takes its default, or null; existing nulls are preserved.
        """
        source_columns = {name.lower(): name for name in df.columns}

        def get_column_or_default(name: str) -> Column:
            return (
                F.col(source_columns[name])
                if name in source_columns
                else F.lit(self.defaults.get(name))
            )

        return df.select(
            [
                get_column_or_default(column.name)
                .cast(column.dataType)
                .alias(column.name)
                for column in self.fields
            ]
        )


def _required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


CODES = Table(
    "codes",
    CORE_NAMESPACE,
    [
        _required_field("id", KEY_TYPE),
        _optional_field("group_code", TEXT_TYPE),
        _optional_field("code", TEXT_TYPE),
        _optional_field("title", TEXT_TYPE),
        _optional_field("foreign_title", TEXT_TYPE),
        _required_field("is_active", FLAG_TYPE),
    ],
    defaults={"is_active": True},
)
STAFF = Table(
    "staff",
    CORE_NAMESPACE,
    [
        _required_field("id", KEY_TYPE),
        _optional_field("full_name", TEXT_TYPE),
        _optional_field("section_id", KEY_TYPE),
        _optional_field("staff_type", TEXT_TYPE),
    ],
)
PATIENTS = Table(
    "patients",
    CORE_NAMESPACE,
    [
        _required_field("id", KEY_TYPE),
        _optional_field("full_name", TEXT_TYPE),
        _optional_field("gender_id", CODE_TYPE),
        _optional_field("birth_date", DATE_TYPE),
        _optional_field("nationality_id", KEY_TYPE),
        _optional_field("hear_us", KEY_TYPE),
        _required_field("created_date", TIMESTAMP_TYPE),
    ],
)
VISITS = Table(
    "patient_visits",
    CORE_NAMESPACE,
    [
        _required_field("id", KEY_TYPE),
        _required_field("patient_id", KEY_TYPE),
        _optional_field("section_id", KEY_TYPE),
        _optional_field("doctor_id", KEY_TYPE),
        _optional_field("dealing_type", CODE_TYPE),
        _optional_field("status", CODE_TYPE),
        _optional_field("visit_date", TIMESTAMP_TYPE),
    ],
)
BEDS = Table(
    "beds",
    ADMISSION_NAMESPACE,
    [
        _required_field("id", KEY_TYPE),
        _optional_field("section_id", KEY_TYPE),
        _required_field("room_id", KEY_TYPE),
        _optional_field("code", TEXT_TYPE),
        _required_field("status", CODE_TYPE),
        _optional_field("patient_id", KEY_TYPE),
        _optional_field("admission_id", KEY_TYPE),
        _optional_field("room_code", TEXT_TYPE),
        _optional_field("class_id", KEY_TYPE),
    ],
    defaults={"status": BedStatus.VACANT},
)
ADMISSIONS = Table(
    "admissions",
    ADMISSION_NAMESPACE,
    [
        _required_field("id", KEY_TYPE),
        _required_field("patient_id", KEY_TYPE),
        _optional_field("section_id", KEY_TYPE),
        _optional_field("bed_id", KEY_TYPE),
        _optional_field("admission_doctor", KEY_TYPE),
        _optional_field("dealing_type", CODE_TYPE),
        _optional_field("status", CODE_TYPE),
        _optional_field("admission_date", TIMESTAMP_TYPE),
        _optional_field("discharge_date", TIMESTAMP_TYPE),
    ],
)
STATEMENTS = Table(
    "patient_statement",
    BILLING_NAMESPACE,
    [
        _required_field("id", KEY_TYPE),
        _required_field("patient_id", KEY_TYPE),
        _required_field("patient_type_id", CODE_TYPE),
        _required_field("encounter_id", KEY_TYPE),
        _required_field("status", CODE_TYPE),
        _optional_field("issue_date", TIMESTAMP_TYPE),
        _optional_field("discharge_date", TIMESTAMP_TYPE),
        _required_field("created_date", TIMESTAMP_TYPE),
    ],
)
BILL_LINES = Table(
    "bill_services",
    BILLING_NAMESPACE,
    [
        _required_field("id", KEY_TYPE),
        _required_field("statement_id", KEY_TYPE),
        _required_field("encounter_id", KEY_TYPE),
        _required_field("patient_id", KEY_TYPE),
        _optional_field("staff_id", KEY_TYPE),
        _optional_field("section_id", KEY_TYPE),
        _optional_field("action_id", KEY_TYPE),
        _optional_field("payer_id", KEY_TYPE),
        _required_field("net_amount", MONEY),
        _required_field("discount_amt", MONEY),
        _required_field("status", CODE_TYPE),
        _required_field("created_date", TIMESTAMP_TYPE),
    ],
    defaults={"discount_amt": Decimal("0.00"), "status": PostingStatus.VALID},
)
TRANSACTIONS = Table(
    "statement_transactions",
    BILLING_NAMESPACE,
    [
        _required_field("id", KEY_TYPE),
        _required_field("patient_statement_id", KEY_TYPE),
        _required_field("amount", MONEY),
        _required_field("payment_code", CODE_TYPE),
        _required_field("payment_type", CODE_TYPE),
        _required_field("fund_id", KEY_TYPE),
        _required_field("cashier_id", KEY_TYPE),
        _required_field("status", CODE_TYPE),
        _required_field("created_date", TIMESTAMP_TYPE),
    ],
    defaults={"status": PostingStatus.VALID},
)
CASHIER_FUNDS = Table(
    "cashier_funds",
    BILLING_NAMESPACE,
    [
        _required_field("id", KEY_TYPE),
        _required_field("fund_id", KEY_TYPE),
        _required_field("staff_id", KEY_TYPE),
        _optional_field("receipt_id", KEY_TYPE),
    ],
)
APPOINTMENTS = Table(
    "appointments",
    SCHEDULING_NAMESPACE,
    [
        _required_field("id", KEY_TYPE),
        _optional_field("patient_id", KEY_TYPE),
        _required_field("resource_id", KEY_TYPE),
        _optional_field("gender_id", CODE_TYPE),
        _required_field("status", CODE_TYPE),
        _required_field("appointment_date", TIMESTAMP_TYPE),
    ],
)
CHANGE_FEED = Table(
    "change_feed",
    None,
    [
        _required_field("change_id", KEY_TYPE),
        _required_field("source_table", TEXT_TYPE),
        _required_field("op", TEXT_TYPE),
        _required_field("row_id", KEY_TYPE),
        _required_field("changed_at", TIMESTAMP_TYPE),
        _required_field("extract_date", DATE_TYPE),
        _optional_field("payload", TEXT_TYPE),
    ],
)
COUNTER_SALES = Table(
    "counter_sales",
    None,
    [
        _required_field("id", KEY_TYPE),
        _optional_field("staff_id", KEY_TYPE),
        _required_field("amount", MONEY),
        _required_field("payment_code", CODE_TYPE),
        _required_field("status", CODE_TYPE),
        _required_field("created_date", TIMESTAMP_TYPE),
    ],
)

# Tables of the hospital and scheduling databases. The primary key of each is ``id``.
DATABASE_TABLES = (
    CODES,
    STAFF,
    PATIENTS,
    VISITS,
    BEDS,
    ADMISSIONS,
    STATEMENTS,
    BILL_LINES,
    TRANSACTIONS,
    CASHIER_FUNDS,
    APPOINTMENTS,
)
# Tables captured by the change feed.
FEED_TABLES = (STATEMENTS, BILL_LINES, ADMISSIONS, APPOINTMENTS)
TABLES = {table.name: table for table in (*DATABASE_TABLES, CHANGE_FEED, COUNTER_SALES)}
