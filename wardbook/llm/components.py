"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.frames import Stage
from wardbook.operators.skew import lookup


def find_component_roots(pairs_df: DataFrame, stage: Stage) -> DataFrame:
    """Return each connected ``node`` with the minimum node ID of its component as ``parent``. Roots are omitted.

    ``pairs_df`` is an edge list with two columns of node IDs. The algorithm iterates until every component is a star,
    and the iteration count is logarithmic in component size. A node's neighbours are never collected into one task.
    """
    endpoints = F.greatest(*pairs_df.columns).alias("node"), F.least(
        *pairs_df.columns
    ).alias("parent")
    edges_df = stage(pairs_df.select(*endpoints).filter("node <> parent").distinct())
    while not _has_converged(edges_df):
        edges_df = stage(_small_star(stage(_large_star(edges_df))))
    return edges_df


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup(
        edges_df,
        _min_parents(edges_df).withColumnRenamed("node", "parent"),
        ["parent"],
        spread_by="node",
    )
    return joined_df.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = lookup(edges_df, _min_parents(edges_df), ["node"], spread_by="parent")
    return joined_df.select(
        child_node.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Check whether every component is a star, meaning that each child node has exactly one edge."""
    endpoints_df = edges_df.select("node", F.lit(True).alias("is_child")).union(
        edges_df.select("parent", F.lit(False))
    )
    is_unconverged = F.bool_or("is_child") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
