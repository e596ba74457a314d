"""Helpers for comparing Spark results with each other and with DuckDB results."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from wardbook.sources.schemas import TABLES
from wardbook.specs import load_spec_sql


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``source_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(source_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_spec(name: str, source_dir: str | Path) -> pa.Table:
    with connect_duckdb(source_dir) as connection:
        return connection.sql(load_spec_sql(name)).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, including duplicates. Only doubles are compared with a tolerance."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, rel=1e-9) if isinstance(x, float) else x
                for x in expected_row
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs. Decimal precision is omitted because DuckDB widens sums more than Spark does."""
    return [
        (
            field.name,
            (
                f"decimal, scale {field.type.scale}"
                if pa.types.is_decimal(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive query execution (AQE) plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
