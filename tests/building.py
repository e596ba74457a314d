"""Builders for small hospital test datasets. All people, bills and change records in the tests are synthetic."""

import csv
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from textwrap import dedent

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardbook import Hospital
from wardbook.functions.money import MONEY
from wardbook.sources.schemas import (
    CODE_TYPE,
    DATE_TYPE,
    FLAG_TYPE,
    KEY_TYPE,
    TABLES,
    TEXT_TYPE,
    TIMESTAMP_TYPE,
)

Rows = list[dict] | str

_PARSERS = {
    KEY_TYPE: int,
    CODE_TYPE: int,
    TEXT_TYPE: str,
    MONEY: Decimal,
    FLAG_TYPE: json.loads,
    DATE_TYPE: date.fromisoformat,
    TIMESTAMP_TYPE: datetime.fromisoformat,
}
_DEFAULT_VALUES = {
    KEY_TYPE: 1,
    CODE_TYPE: 1,
    MONEY: "10.00",
    DATE_TYPE: "2024-03-11",
    TIMESTAMP_TYPE: "2024-01-15 10:00",
}


def parse_rows(csv_text: str) -> list[dict]:
    """Parse CSV text with a header into rows. Empty fields become null."""
    rows = csv.DictReader(dedent(csv_text).strip().splitlines())
    return [{name: value or None for name, value in row.items()} for row in rows]


def build_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build a source table. Ids default to the 1-based row number, and omitted required columns get a valid default."""
    table = TABLES[table_name]

    def resolve_value(row: dict, field):
        default = (
            None
            if field.nullable
            else table.defaults.get(field.name, _DEFAULT_VALUES.get(field.dataType))
        )
        raw_value = row.get(field.name, default)
        return (
            _PARSERS[field.dataType](raw_value)
            if isinstance(raw_value, str)
            else raw_value
        )

    input_rows = parse_rows(rows) if isinstance(rows, str) else rows
    rows_with_ids = (
        {"id": row_number, **row} for row_number, row in enumerate(input_rows, 1)
    )
    records = [
        {field.name: resolve_value(row, field) for field in table.fields}
        for row in rows_with_ids
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def build_hospital(spark: SparkSession, **tables: Rows) -> Hospital:
    """Build an in-memory ``Hospital``. Omitted tables are empty."""

    def build_df(name: str) -> DataFrame:
        return spark.createDataFrame(
            build_arrow_table(name, tables[name]), TABLES[name].schema
        )

    return Hospital.from_frames(spark, **{name: build_df(name) for name in tables})


def write_source(source_dir: Path, **tables: Rows) -> str:
    """Write one Parquet file per table to ``source_dir`` and return its path. Omitted tables are empty."""
    source_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def build_change_row(
    change_id: int,
    table: str,
    op: str,
    row_id: int,
    extract_date: str = "2024-03-11",
    **values,
) -> dict:
    """Build a change feed row whose payload is a valid ``table`` row with the given values, or null for a delete."""
    (row,) = build_arrow_table(table, [values]).drop_columns("id").to_pylist()
    payload = None if op == "D" else json.dumps(row, default=str)
    return {
        "change_id": change_id,
        "source_table": table,
        "op": op,
        "row_id": row_id,
        "extract_date": extract_date,
        "payload": payload,
    }
