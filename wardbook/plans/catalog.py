"""Persistent catalog views that any Spark session can query without this package.

A catalog stores views as SQL text. Filters and columns are therefore generated from the same expressions that the
DataFrame views use, and only the joins are duplicated in SQL.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.clock import TODAY
from wardbook.functions import rules
from wardbook.functions.codes import (
    CodeGroup,
    DealingType,
    PatientType,
    StatementStatus,
)
from wardbook.functions.columns import ColumnOrName
from wardbook.functions.dates import Day, to_day
from wardbook.functions.money import cast_to_total, total
from wardbook.operators.relational import union_all
from wardbook.plans import view_columns, views
from wardbook.quality.eligibility import VIEW_SOURCES
from wardbook.sources import files
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.namespaces import create_namespace
from wardbook.sources.schemas import TABLES
from wardbook.sources.store import Target, create_empty_df

_JOINED_COLUMNS_SCHEMA = (
    "billing_date date, insured boolean, country string, source string"
)


def publish_catalog_views(
    spark: SparkSession,
    source: Source,
    namespace: str | None = None,
    today: date = TODAY,
    time_zone: str | None = None,
    target: Target = None,
) -> DataFrame:
    """Create or replace all eight views in a catalog namespace and return a summary queried from a new session.

    The views are not materialized, so they reflect the source at query time. They use ``today`` as a fixed date or,
    if ``time_zone`` is set, the current date in that zone. A new namespace is located under ``target``. If
    ``namespace`` is omitted, a unique name is generated for a trial run. The views persist as long as the catalog does.
    """
    namespace = namespace or files.generate_unique_name("trial_views")
    definitions = build_view_definitions(
        spark,
        open_hospital(spark, source),
        _current_date_in_zone(time_zone) if time_zone else today,
    )
    create_namespace(
        spark, namespace, str(target or files.new_work_folder(spark, "views"))
    )
    for name, sql in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW `{namespace.replace('`', '``')}`.{name} AS {sql}"
        )

    reader_session = spark.newSession()
    return union_all(
        _summarize_view(reader_session.table(f"{namespace}.{name}"), name)
        for name in definitions
    )


def build_view_definitions(
    spark: SparkSession, hospital: Hospital, today: Day
) -> dict[str, str]:
    """Return the Spark SQL for each view, keyed by name. The source must be Parquet or ORC files or catalog tables."""
    builder = _SubqueryBuilder(spark, hospital)
    select, table = builder.select, builder.table

    def build_title_join(
        group: str, join_key: str, title_alias: str, only_active: bool = False
    ) -> str:
        code_filter = (F.col("group_code") == group) & (
            F.col("is_active") | F.lit(not only_active)
        )
        return f"LEFT JOIN {table('codes', where=code_filter, **{join_key: 'id', title_alias: 'title'})} USING ({join_key})"

    def build_billable_lines_sql(line_filter: Column, statement_filter: Column) -> str:
        statements_sql = table(
            "patient_statement",
            "patient_type_id",
            where=statement_filter,
            statement_id="id",
            **date_columns,
        )
        return f"{table('bill_services', '*', where=rules.is_billable() & line_filter)} JOIN {statements_sql} USING (statement_id)"

    def build_insured_sql(name: str, patient_type: int) -> str:
        is_insured = F.col("dealing_type") == DealingType.INSURED
        return table(
            name,
            where=is_insured,
            encounter_id="id",
            patient_type_id=F.lit(patient_type),
            insured=F.lit(True),
        )

    status = F.col("status")
    date_columns = {"billing_date": rules.billing_date()}
    receipts_sql = table(
        "statement_transactions",
        "*",
        where=rules.is_receipt(),
        statement_id="patient_statement_id",
        date_key=to_day("created_date"),
    )
    cashier_name_join = f"LEFT JOIN {table('staff', staff_id='id', cashier_name='full_name')} USING (staff_id)"
    revenue_sql = f"""{build_billable_lines_sql(F.lit(True), status == StatementStatus.ISSUED)}
        LEFT JOIN (
            {build_insured_sql("patient_visits", PatientType.OUTPATIENT)} UNION ALL {build_insured_sql("admissions", PatientType.INPATIENT)}
        ) USING (encounter_id, patient_type_id)"""
    visits_sql = f"{table('patient_visits')} LEFT JOIN {table('patients', 'gender_id', patient_id='id')} USING (patient_id)"
    patients_sql = f"""{table("patients")}
        {build_title_join(CodeGroup.COUNTRY, "nationality_id", "country")}
        {build_title_join(CodeGroup.SOURCE, "hear_us", "source", only_active=True)}"""
    collections_sql = f"""{receipts_sql}
        LEFT JOIN {table("cashier_funds", "staff_id", cashier_id="id")} USING (cashier_id)
        LEFT JOIN {table("patient_statement", "patient_id", "patient_type_id", statement_id="id")} USING (statement_id)
        {build_title_join(CodeGroup.FUND, "fund_id", "fund_name")}
        {cashier_name_join}"""
    one_cashier_sql = f"""{receipts_sql}
        LEFT JOIN (
            SELECT receipt_id AS id, min(id) AS cashier_fund_id, min_by(fund_id, id) AS cashier_row_fund_id,
                   min_by(staff_id, id) AS staff_id
            FROM {table("cashier_funds")} GROUP BY receipt_id
        ) USING (id)
        {cashier_name_join}"""
    view_specs = {
        views.REVENUE: (
            select(revenue_sql, "*", revenue_type=rules.revenue_type("insured")),
            view_columns.revenue_line_columns(),
        ),
        views.VISITS: (visits_sql, view_columns.visits()),
        views.ADMISSIONS: (table("admissions"), view_columns.admissions(today)),
        views.APPOINTMENTS: (table("appointments"), view_columns.appointments(today)),
        views.PATIENTS: (patients_sql, view_columns.patients(today)),
        views.COLLECTIONS: (collections_sql, view_columns.collections()),
        views.TO_COLLECT: (
            build_billable_lines_sql(
                rules.is_patient_paid(), status != StatementStatus.CANCELED
            ),
            view_columns.amount_to_collect_columns(),
        ),
        views.ONE_CASHIER: (
            one_cashier_sql,
            view_columns.collections_one_cashier_columns(),
        ),
    }
    return {
        name: select(relation, *columns)
        for name, (relation, columns) in view_specs.items()
    }


class _SubqueryBuilder:
    """Builds SQL subqueries from DataFrame-style column and filter expressions."""

    def __init__(self, spark: SparkSession, hospital: Hospital):
        if hospital.sql_name is None:
            raise ValueError(
                "Lasting views need Parquet or ORC files or catalog tables; load the source first"
            )
        self._spark = spark
        self._sql_name = hospital.sql_name
        self._typed = {}
        # A column has the same type in every table, so one empty DataFrame with all columns can resolve any expression.
        fields = {
            field.name: field for table in TABLES.values() for field in table.schema
        }
        self._blank = create_empty_df(
            spark,
            StructType([*fields.values(), *StructType.fromDDL(_JOINED_COLUMNS_SCHEMA)]),
        )

    def select(
        self,
        relation: str,
        *columns: ColumnOrName,
        where: Column | None = None,
        **aliases: ColumnOrName,
    ) -> str:
        select_list = [
            *map(self._printed, columns),
            *(f"{self._printed(expr)} AS {name}" for name, expr in aliases.items()),
        ]
        where_clause = "" if where is None else f" WHERE {self._printed(where)}"
        return f"(SELECT {', '.join(select_list)} FROM {relation}{where_clause})"

    def table(
        self, name: str, *columns: ColumnOrName, **select_kwargs: ColumnOrName
    ) -> str:
        """Build a ``select`` on a source table with its declared types and defaults, or the full table given only ``name``."""
        if name not in self._typed:
            table_spec = TABLES[name]
            relation = self._sql_name(TABLES[name])
            defaulted_columns = table_spec.left_to_default(
                self._spark.sql(f"TABLE {relation}").columns
            )
            exprs = {
                key: (
                    F.lit(table_spec.defaults[key])
                    if key in defaulted_columns
                    else F.col(key)
                )
                for key in table_spec.columns
            }
            typed_columns = {
                field.name: exprs[field.name].cast(field.dataType)
                for field in table_spec.fields
            }
            self._typed[name] = self.select(relation, **typed_columns)
        return (
            self.select(self._typed[name], *columns, **select_kwargs)
            if columns or select_kwargs
            else self._typed[name]
        )

    def _printed(self, expr: ColumnOrName) -> str:
        """Render an expression as Spark SQL. Uses the JVM's analyzed plan because PySpark has no public API for this."""
        if isinstance(expr, str):
            return expr
        struct_df = self._blank.select(F.struct(expr))
        resolved_expr = (
            struct_df._jdf.queryExecution()
            .analyzed()
            .projectList()
            .head()
            .child()
            .valExprs()
            .head()
        )
        (name,) = struct_df.schema[0].dataType.names
        return (
            resolved_expr.sql()
            if name == "col1"
            else f"{resolved_expr.sql()} AS {name}"
        )


def _current_date_in_zone(time_zone: str) -> Column:
    """Return the date in ``time_zone`` at query time, regardless of the session time zone."""
    utc_now = F.expr(
        "timestampadd(SECOND, unix_seconds(current_timestamp()), TIMESTAMP_NTZ '1970-01-01')"
    )
    return to_day(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_now))


def _summarize_view(view_df: DataFrame, name: str) -> DataFrame:
    view_source = VIEW_SOURCES[name]
    return view_df.select(
        F.lit(name).alias("view_name"),
        F.count("*").alias("row_count"),
        F.min(view_source.day).alias("first_date"),
        F.max(view_source.day).alias("last_date"),
        F.count_if(F.col(view_source.day).isNull()).alias("undated_rows"),
        (
            total(view_source.amount)
            if view_source.amount
            else cast_to_total(F.lit(None))
        ).alias("amount"),
    )
