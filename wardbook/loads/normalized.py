"""Load a hospital source with a normalized schema, which has one table per lookup list."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.money import cast_to_total
from wardbook.loads.database import create_database
from wardbook.operators.relational import union_all
from wardbook.operators.skew import broadcast_if_small
from wardbook.plans import facts
from wardbook.plans.lookups import with_bed_class
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.normalized import NORMALIZED_TABLES, read_normalized

# Maps each foreign key column to the lookup table it references.
_LOOKUP_TABLES = {
    "section_id": "organization_sections",
    "payer_id": "payer",
    "fund_id": "funds",
    "nationality_id": "countries",
    "hear_us": "codes",
    "class_id": "classes",
}
_LOOKUP_KEY = ["lookup", "lookup_id"]


def load_normalized_database(
    spark: SparkSession, source: Source, target: str | PathLike, prefix: str = ""
) -> DataFrame:
    """Load the eighteen tables of a normalized source, and report how the views' foreign keys resolve.

    Ids need to be unique only within each table. Otherwise validation, conflict checks and reruns work as in
    ``load_hospital_database``. Returns one row per ``lookup`` table and id referenced by a view, with the entry's
    title (null if unmatched) and the count and total amount of the referencing rows.
    """
    database = create_database(
        spark, open_hospital(spark, source), NORMALIZED_TABLES, target, prefix
    )
    titles = union_all(
        database.read(table)
        .select(F.lit(table.name), "id", "title")
        .toDF(*_LOOKUP_KEY, "title")
        for table in NORMALIZED_TABLES
        if table.name in _LOOKUP_TABLES.values()
    )
    joined_df = _count_lookup_references(read_normalized(spark, database)).join(
        broadcast_if_small(titles), _LOOKUP_KEY, "left"
    )
    return joined_df.select(*_LOOKUP_KEY, "title", "row_count", "amount")


def _count_lookup_references(hospital: Hospital) -> DataFrame:
    def unpivot_foreign_keys(
        df: DataFrame, keys: list[str], amount_col: str | None = None
    ) -> DataFrame:
        amount_columns = [F.col(amount_col).alias("amount")] if amount_col else []
        return df.unpivot(
            amount_columns,
            [F.col(key).alias(_LOOKUP_TABLES[key]) for key in keys],
            *_LOOKUP_KEY
        )

    references = [
        unpivot_foreign_keys(
            facts.get_revenue_lines(hospital), ["section_id", "payer_id"], "net_amount"
        ),
        unpivot_foreign_keys(facts.receipts(hospital), ["fund_id"], "amount"),
        unpivot_foreign_keys(hospital.patients, ["nationality_id", "hear_us"]),
        unpivot_foreign_keys(
            with_bed_class(hospital.admissions, hospital), ["class_id"]
        ),
    ]
    aggregates = F.count("*").alias("row_count"), cast_to_total(F.sum("amount")).alias(
        "amount"
    )
    return union_all(references).groupBy(*_LOOKUP_KEY).agg(*aggregates)
