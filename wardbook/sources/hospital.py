"""Access a hospital's source tables from files, the catalog, DataFrames or JDBC."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators.skew import HotKeyProvider, HotKeyProfile
from wardbook.sources.files import child, qualify_path
from wardbook.sources.formats import read_files
from wardbook.sources.schemas import TABLES, Table

# Join keys of the large tables, which are profiled for skew.
_JOIN_KEYS = {
    "bill_services": (
        "statement_id",
        "encounter_id",
        "patient_id",
        "staff_id",
        "section_id",
        "payer_id",
    ),
    "statement_transactions": ("patient_statement_id", "cashier_id"),
    "patient_visits": ("patient_id",),
    "admissions": ("patient_id", "bed_id"),
    "appointments": ("patient_id",),
}


def _table_property(name: str) -> property:
    return property(
        lambda hospital: hospital.table(name), doc=f"The rows of ``{name}``."
    )


class Hospital:
    """Exposes the source tables as lazy DataFrames with their declared schemas.

    Every job takes a ``source``, which is either a ``Hospital`` or a folder of Parquet tables. Reading a table from
    files, the catalog or a database raises ``CheckFailed`` if a column without a default is missing.
    """

    codes = _table_property("codes")
    staff = _table_property("staff")
    patients = _table_property("patients")
    patient_visits = _table_property("patient_visits")
    beds = _table_property("beds")
    admissions = _table_property("admissions")
    patient_statement = _table_property("patient_statement")
    bill_services = _table_property("bill_services")
    statement_transactions = _table_property("statement_transactions")
    cashier_funds = _table_property("cashier_funds")
    appointments = _table_property("appointments")
    change_feed = _table_property("change_feed")
    counter_sales = _table_property("counter_sales")

    def __init__(
        self,
        read: Callable[[Table], DataFrame],
        sql_name: Callable[[Table], str] | None = None,
    ):
        """``sql_name``, if given, maps a table to a SQL identifier that is valid in any session."""
        self.read, self.sql_name = read, sql_name
        self._profiles = {
            name: HotKeyProfile(partial(read, TABLES[name]), keys)
            for name, keys in _JOIN_KEYS.items()
        }

    def table(self, name: str) -> DataFrame:
        """Return the source table called ``name``."""
        return self.read(TABLES[name])

    def hot_keys(self, name: str, column: str) -> HotKeyProvider:
        """Return a hot key provider for ``lookup``. Each table is sampled at most once across all joins."""
        return partial(self._profiles[name].hot_keys, column)

    def replacing(self, **dataframes: DataFrame) -> Hospital:
        """Return a copy with the named tables overridden, for example by a batch of new bill lines."""
        overrides = {name: TABLES[name].conform(df) for name, df in dataframes.items()}
        hospital = Hospital(
            lambda table: (
                overrides[table.name] if table.name in overrides else self.read(table)
            )
        )
        hospital._profiles |= {
            name: profile
            for name, profile in self._profiles.items()
            if name not in dataframes
        }
        return hospital

    @staticmethod
    def from_folder(
        spark: SparkSession, folder: str | PathLike, file_format: str = "parquet"
    ) -> Hospital:
        """Read tables from ``<folder>/<table>.<file_format>``, each a single file or a folder of files."""

        def get_table_path(table: Table) -> str:
            return child(fspath(folder), f"{table.name}.{file_format}")

        def get_sql_name(table: Table) -> str:
            return f"{file_format}.`{qualify_path(spark, get_table_path(table)).replace('`', '``')}`"

        sql_name = get_sql_name if file_format in ("parquet", "orc") else None
        return Hospital(
            lambda table: read_files(spark, get_table_path(table), table, file_format),
            sql_name,
        )

    @staticmethod
    def from_catalog(spark: SparkSession, prefix: str = "") -> Hospital:
        """Read tables from the session catalog, in the namespaces that ``load_hospital_database`` creates."""

        def get_sql_name(table: Table) -> str:
            return prefix + _get_qualified_name(table)

        return Hospital(
            lambda table: _conform_to_schema(spark.table(get_sql_name(table)), table),
            get_sql_name,
        )

    @staticmethod
    def from_frames(spark: SparkSession, **dataframes: DataFrame) -> Hospital:
        """Create a ``Hospital`` from DataFrames keyed by table name. Omitted tables are empty."""
        return Hospital(lambda table: table.conform(spark.range(0).limit(0))).replacing(
            **dataframes
        )

    @staticmethod
    def from_jdbc(
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        names: Mapping[str, str] | None = None,
        connections: int = 16,
    ) -> Hospital:
        """Read tables from a live database over parallel JDBC connections, partitioned by ``id`` range.

        Spark pushes filters and column selections down to the database, so each job fetches only what it needs.
        ``names`` maps a table to its name in the database, or to a view that renames its columns; the default is
        ``<namespace>.<table>``.
        """
        jdbc_properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **(properties or {}),
        }

        def read_table(table: Table) -> DataFrame:
            name = (names or {}).get(table.name) or _get_qualified_name(table)
            bounds_query = (
                f"(SELECT MIN(id) AS low_id, MAX(id) AS high_id FROM {name}) id_range"
            )
            min_id, max_id = spark.read.jdbc(
                url, bounds_query, properties=jdbc_properties
            ).first()
            df = spark.read.jdbc(
                url,
                name,
                "id",
                min_id or 0,
                max_id or 0,
                connections,
                properties=jdbc_properties,
            )
            return _conform_to_schema(df, table)

        return Hospital(read_table)


Source = Hospital | str | PathLike


def open_hospital(spark: SparkSession, source: Source) -> Hospital:
    """Resolve a job's ``source`` argument to a ``Hospital``."""
    return (
        source if isinstance(source, Hospital) else Hospital.from_folder(spark, source)
    )


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    table.left_to_default(df.columns)
    return table.conform(df)


def _get_qualified_name(table: Table) -> str:
    if table.namespace is None:
        raise LookupError(
            f"{table.name} is delivered as files; supply it with Hospital.replacing()"
        )
    return f"{table.namespace}.{table.name}"
