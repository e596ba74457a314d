"""Create the hospital and scheduling databases in the session's catalog."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.errors import TargetExists
from wardbook.functions.codes import StaffType
from wardbook.operators.relational import union_all
from wardbook.quality.constraints import require_constraints
from wardbook.session import run_concurrently
from wardbook.sources import files
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.namespaces import create_namespace, register_table
from wardbook.sources.schemas import DATABASE_TABLES, SCHEDULING_NAMESPACE, Table
from wardbook.sources.store import Store, Target

_COMPLETION_MARKER = "complete"


def load_hospital_database(
    spark: SparkSession, source: Source, target: Target = None, prefix: str = ""
) -> DataFrame:
    """Load the eleven source tables unchanged into four new namespaces, and return summary statistics per table.

    Nothing is created if a table violates a constraint, or if a namespace exists in the catalog or in ``target``. A
    failed or interrupted load can be rerun. ``prefix`` is prepended to each namespace name, so that several hospitals
    can share a catalog.
    """
    database = create_database(
        spark, open_hospital(spark, source), DATABASE_TABLES, target, prefix
    )
    return union_all(
        _summarize_table(database.read(table), table) for table in DATABASE_TABLES
    )


def create_database(
    spark: SparkSession,
    hospital: Hospital,
    tables: Sequence[Table],
    target: Target,
    prefix: str,
) -> Hospital:
    """Validate and store ``tables`` in new namespaces, and return a catalog-backed ``Hospital``.

    All files are written before any table is registered, and the load is marked complete only after registration.
    Each namespace's comment records the load that owns it, so a rerun reuses only those of its own unfinished load.
    """
    folder, prefix = _resolve_target_and_prefix(spark, target, prefix)
    store = Store(spark, files.child(folder, f"{prefix}tables"))
    owner_comment = f"Loaded into {files.qualify_path(spark, store.path)}"
    is_complete = store.current().notes.get(_COMPLETION_MARKER)

    def has_conflict(name: str) -> bool:
        if spark.catalog.databaseExists(name):
            return (
                is_complete is not False
                or spark.catalog.getDatabase(name).description != owner_comment
            )
        return is_complete or (
            is_complete is None and files.exists(spark, files.child(folder, name))
        )

    namespaces = sorted({prefix + table.namespace for table in tables})
    if conflicts := [name for name in namespaces if has_conflict(name)]:
        raise TargetExists(
            f"Refusing to load over existing namespaces: {', '.join(conflicts)}"
        )
    require_constraints(hospital, tables)

    with store.publishing() as draft:
        run_concurrently(
            spark,
            *(
                partial(draft.replace, table.name, hospital.read(table))
                for table in tables
            ),
        )
        draft.notes[_COMPLETION_MARKER] = False
    with store.publishing() as draft:
        for name in namespaces:
            create_namespace(spark, name, folder, owner_comment)
        for table in tables:
            register_table(draft, table.name, f"{prefix}{table.namespace}.{table.name}")
        draft.notes[_COMPLETION_MARKER] = True
    return Hospital.from_catalog(spark, prefix)


def load_bookable_resources(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    prefix: str = "",
    size: int = 20,
) -> DataFrame:
    """Load the ``size`` doctors with the lowest ids into the ``resources`` table of the scheduling namespace.

    A rerun writes new files and points the table at them.
    """
    folder, prefix = _resolve_target_and_prefix(spark, target, prefix)
    with Store(spark, folder).publishing() as draft:
        draft.replace(
            "resources", get_bookable_doctors(open_hospital(spark, source), size)
        )
    table_name = f"{prefix}{SCHEDULING_NAMESPACE}.resources"
    create_namespace(spark, prefix + SCHEDULING_NAMESPACE, folder)
    register_table(draft, "resources", table_name)
    return spark.table(table_name)


def get_bookable_doctors(hospital: Hospital, size: int = 20) -> DataFrame:
    """Return the ``id`` and ``title`` of the ``size`` doctors with the lowest ids."""
    doctors = hospital.staff.filter(F.col("staff_type") == StaffType.DOCTOR)
    return (
        doctors.select("id", F.col("full_name").alias("title"))
        .orderBy("id")
        .limit(size)
    )


def _resolve_target_and_prefix(
    spark: SparkSession, target: Target, prefix: str
) -> tuple[str, str]:
    """Return the output folder and namespace prefix.

    Without a target, the load is a trial run: it uses a work folder, and the prefix defaults to a unique one to
    avoid colliding with the real namespaces.
    """
    if target:
        return str(target), prefix
    return (
        files.new_work_folder(spark, "database"),
        prefix or f"{files.generate_unique_name('trial')}_",
    )


def _summarize_table(df: DataFrame, table: Table) -> DataFrame:
    return df.select(
        F.lit(table.namespace).alias("namespace"),
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        sum(F.count("*") - F.count(name) for name in table.columns).alias(
            "null_values"
        ),
    )
