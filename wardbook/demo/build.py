"""Write a synthetic hospital dataset to a source folder that every job can read."""

from datetime import date
from functools import partial
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from wardbook.clock import TODAY
from wardbook.demo import lookups
from wardbook.demo.profile import HospitalProfile
from wardbook.demo.tables import DemoTables
from wardbook.errors import TargetExists
from wardbook.loads.beds import with_occupants
from wardbook.loads.billing import build_encounter_statements
from wardbook.quality.constraints import table_counts
from wardbook.session import run_concurrently
from wardbook.sources import files
from wardbook.sources.hospital import Hospital
from wardbook.sources.schemas import CHANGE_FEED, COUNTER_SALES, TABLES
from wardbook.sources.store import create_empty_df


def generate_demo_hospital(
    spark: SparkSession,
    target: str | PathLike,
    scale: float = 1.0,
    seed: int = 42,
    today: date = TODAY,
) -> DataFrame:
    """Write a synthetic hospital with ``scale`` times 12,000 bill lines and return the row count of each table."""
    return table_counts(
        spark,
        write_hospital(spark, target, HospitalProfile().scaled(scale), seed, today),
    )


def write_hospital(
    spark: SparkSession,
    target: str | PathLike,
    profile: HospitalProfile,
    seed: int,
    today: date,
) -> Hospital:
    """Write all source tables to ``target``, which must not already contain any.

    The change feed and counter sales tables are written empty. Bed occupancy, statements and amounts owed by
    patients are derived by the same code that is used for real data.
    """
    target_dir = fspath(target)
    if files.matching(spark, files.child(target_dir, "*.parquet")):
        raise TargetExists(f"{target_dir} already holds tables")
    demo_tables = DemoTables(spark, profile, seed, today)
    hospital = Hospital.from_folder(spark, target_dir)

    def write_table(name: str, df: DataFrame) -> None:
        TABLES[name].conform(df).write.parquet(
            files.child(target_dir, f"{name}.parquet")
        )

    def write_tables(**dfs: DataFrame) -> None:
        run_concurrently(
            spark, *(partial(write_table, name, df) for name, df in dfs.items())
        )

    write_tables(
        codes=lookups.codes(spark),
        staff=demo_tables.staff(),
        patients=demo_tables.patients(),
        patient_visits=demo_tables.visits(),
        admissions=demo_tables.admissions(),
        cashier_funds=demo_tables.cashier_rows(),
        change_feed=create_empty_df(spark, CHANGE_FEED.schema),
        counter_sales=create_empty_df(spark, COUNTER_SALES.schema),
    )
    write_tables(
        beds=with_occupants(
            TABLES["beds"].conform(demo_tables.beds()), hospital.admissions
        ),
        patient_statement=build_encounter_statements(hospital),
        appointments=demo_tables.appointments(hospital),
    )
    write_tables(bill_services=demo_tables.bill_lines(hospital))
    write_tables(statement_transactions=demo_tables.transactions(hospital))
    return hospital
