"""Detect duplicate patient registrations using record linkage.

Two records match if they share the full name and birth year, or the first and last name tokens and birth date.
Both rules imply the same first token, last token and birth year, which form the *blocking key*. Within a block,
records with the same birth date already match and form one node, and a name that occurs with several dates adds
edges between those nodes. Each block's graph therefore has at most 366 nodes regardless of its record count, and
its connected components can be computed in a single aggregation.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.text import normalize_name
from wardbook.operators.skew import lookup
from wardbook.sources.files import materialize
from wardbook.sources.hospital import Source, open_hospital

_BLOCKING_KEY = ["outer_words", "birth_year"]
_NODE_KEY = ["outer_words", "birth_date"]


def duplicate_patient_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return likely duplicate patient records, each with its group's lowest id and size.

    Matching ignores case, spacing and Unicode normalization form. Records without a name or a birth date
    are excluded.
    """
    normalized_df = (
        open_hospital(spark, source)
        .patients.filter(F.col("birth_date").isNotNull() & (F.trim("full_name") != ""))
        .select("id", "birth_date", normalize_name("full_name").alias("name"))
    )
    first_last_name = F.concat_ws(
        " ", F.substring_index("name", " ", 1), F.substring_index("name", " ", -1)
    )
    records_df = materialize(normalized_df).withColumns(
        {"outer_words": first_last_name, "birth_year": F.year("birth_date")}
    )

    group_window = Window.partitionBy("outer_words", "root_date")
    groups_df = (
        records_df.groupBy(*_NODE_KEY)
        .agg(F.min("id").alias("lowest_id"), F.count("*").alias("records"))
        .join(_resolve_root_birth_dates(records_df), _NODE_KEY, "left")
        .withColumn("root_date", F.coalesce("root_date", "birth_date"))
        .withColumns(
            {
                "master_id": F.min("lowest_id").over(group_window),
                "group_size": F.sum("records").over(group_window),
            }
        )
        .filter(F.col("group_size") > 1)
    )
    return lookup(records_df, groups_df, _NODE_KEY, "inner").select(
        F.col("id").alias("patient_id"), "master_id", "group_size"
    )


def _resolve_root_birth_dates(records_df: DataFrame) -> DataFrame:
    """Map each birth date that is linked to others to ``root_date``, the earliest date in its connected component."""
    return (
        records_df.groupBy("name", *_BLOCKING_KEY)
        .agg(F.collect_set("birth_date").alias("dates"))
        .filter(F.size("dates") > 1)
        .select(
            *_BLOCKING_KEY,
            F.array_min("dates").alias("hub"),
            F.explode("dates").alias("spoke")
        )
        .groupBy(*_BLOCKING_KEY)
        .agg(F.collect_set(F.array("hub", "spoke")).alias("bridges"))
        .select(
            "outer_words",
            F.explode(_find_connected_components("bridges")).alias("dates"),
        )
        .select(
            "outer_words",
            F.array_min("dates").alias("root_date"),
            F.explode("dates").alias("birth_date"),
        )
    )


def _find_connected_components(edges_col: str) -> Column:
    """Reduce an array of edges (date pairs) to connected components by merging the components each edge touches."""

    def merge_components(components: Column, edge: Column) -> Column:
        overlapping = F.filter(
            components, lambda component: F.arrays_overlap(component, edge)
        )
        disjoint = F.filter(
            components, lambda component: ~F.arrays_overlap(component, edge)
        )
        return F.concat(disjoint, F.array(F.array_union(F.flatten(overlapping), edge)))

    return F.aggregate(
        edges_col, F.array().cast("array<array<date>>"), merge_components
    )
