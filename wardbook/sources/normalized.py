"""Adapter for hospital systems with a normalized schema, where rooms and each lookup list have their own table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from wardbook.functions.codes import CodeGroup
from wardbook.operators.relational import union_all
from wardbook.sources import schemas
from wardbook.sources.hospital import Hospital
from wardbook.sources.schemas import CODES, KEY_TYPE, TEXT_TYPE, Table

# Maps each lookup table name to its code group.
LOOKUP_TABLES = {
    "organization_sections": CodeGroup.SECTION,
    "countries": CodeGroup.COUNTRY,
    "sources": CodeGroup.SOURCE,
    "payer": CodeGroup.PAYER,
    "funds": CodeGroup.FUND,
    "classes": CodeGroup.WARD_CLASS,
}
# Maps source column names to their standard names, per table.
_COLUMN_RENAMES = {
    "staff": {"section": "section_id"},
    "patients": {"hearus": "hear_us"},
    "appointments": {"date": "appointment_date"},
}


def _derive_table(table: Table, *excluded_columns: str, **column_renames: str) -> Table:
    fields = [
        StructField(
            column_renames.get(field.name, field.name), field.dataType, field.nullable
        )
        for field in table.fields
        if field.name not in excluded_columns
    ]
    return replace(table, fields=fields)


_LOOKUP_TEMPLATE = _derive_table(
    CODES, "group_code", "code", "foreign_title", "is_active"
)
_ROOM_FIELDS = [
    StructField("id", KEY_TYPE, False),
    StructField("class_id", KEY_TYPE, False),
    StructField("code", TEXT_TYPE),
]

# The 18 tables of the normalized schema. Its ``codes`` table holds the acquisition sources.
NORMALIZED_TABLES = (
    replace(_derive_table(CODES, "group_code"), name="organization_sections"),
    replace(_LOOKUP_TEMPLATE, name="countries"),
    _derive_table(CODES, "code", "foreign_title"),
    _derive_table(schemas.STAFF, section_id="section"),
    schemas.PATIENTS,
    schemas.VISITS,
    replace(_LOOKUP_TEMPLATE, name="classes", namespace=schemas.ADMISSION_NAMESPACE),
    Table("rooms", schemas.ADMISSION_NAMESPACE, _ROOM_FIELDS),
    _derive_table(schemas.BEDS, "room_code", "class_id"),
    schemas.ADMISSIONS,
    replace(_LOOKUP_TEMPLATE, name="payer", namespace=schemas.BILLING_NAMESPACE),
    replace(_LOOKUP_TEMPLATE, name="funds", namespace=schemas.BILLING_NAMESPACE),
    _derive_table(schemas.CASHIER_FUNDS, "receipt_id"),
    schemas.STATEMENTS,
    schemas.BILL_LINES,
    schemas.TRANSACTIONS,
    replace(_LOOKUP_TEMPLATE, name="resources", namespace=schemas.SCHEDULING_NAMESPACE),
    _derive_table(schemas.APPOINTMENTS, appointment_date="date"),
)


def read_normalized(spark: SparkSession, source: Hospital) -> Hospital:
    """Read ``NORMALIZED_TABLES`` from a folder, catalog or database and convert them to the schema that jobs expect."""
    tables = {
        table.name: source.read(table)
        for table in NORMALIZED_TABLES
        if table.name != "resources"
    }
    return from_normalized(spark, **tables)


def from_normalized(spark: SparkSession, **dataframes: DataFrame) -> Hospital:
    """Like ``Hospital.from_frames``, but also accepts the ``LOOKUP_TABLES`` and ``rooms`` (id, class_id, code).

    Ids may overlap between lookup tables, since every lookup specifies its code group. Only ``check_constraints`` and
    ``load_hospital_database`` expect ids to be unique across code groups; ``load_normalized_database`` doesn't.
    """
    tables = {
        name: df.withColumnsRenamed(_COLUMN_RENAMES.get(name, {}))
        for name, df in dataframes.items()
    }
    lookup_dfs = []
    if "codes" in tables:
        overridden_groups = [
            group for name, group in LOOKUP_TABLES.items() if name in tables
        ]
        lookup_dfs.append(
            CODES.conform(tables["codes"]).filter(
                ~F.col("group_code").isin(overridden_groups).eqNullSafe(True)
            )
        )
    for name, group in LOOKUP_TABLES.items():
        if name in tables:
            lookup_dfs.append(tables.pop(name).withColumn("group_code", F.lit(group)))
    if lookup_dfs:
        tables["codes"] = union_all(CODES.conform(df) for df in lookup_dfs)
    if "rooms" in tables:
        rooms_df = tables.pop("rooms").select(
            F.col("id").alias("room_id"), F.col("code").alias("room_code"), "class_id"
        )
        tables["beds"] = tables["beds"].join(rooms_df, "room_id", "left")
    return Hospital.from_frames(spark, **tables)
