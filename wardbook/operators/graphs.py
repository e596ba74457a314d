"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.relational import union_all
from wardbook.sources.files import materialize, staging

_CHECKPOINT_INTERVAL = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each ``node`` with its ``weight_in``, ``weight_out`` and PageRank ``score``. Scores sum to 1.

    ``edges`` must have ``source``, ``target`` and a positive ``weight``. A dangling node (no outgoing edges)
    distributes its score uniformly over all nodes.

    A score is the sum of the mass distributed uniformly in each iteration and then propagated along the edges. One
    unit of mass per node is therefore propagated through all steps, each a join and a sum with no global aggregation
    in between, and the steps are weighted at the end. Checkpoints in shared storage truncate lineage every few steps.
    """
    with staging(nodes.sparkSession) as stage:
        staged_edges = stage(edges)
        weight_dfs = [
            nodes.select(
                "node", F.lit(0).alias("weight_in"), F.lit(0).alias("weight_out")
            ),
            staged_edges.select(
                F.col("target").alias("node"), F.col("weight").alias("weight_in")
            ),
            staged_edges.select(
                F.col("source").alias("node"), F.col("weight").alias("weight_out")
            ),
        ]
        weight_sums = (F.sum(name).alias(name) for name in ("weight_in", "weight_out"))
        node_weights = stage(union_all(weight_dfs).groupBy("node").agg(*weight_sums))
        out_edges = staged_edges.withColumnRenamed("source", "node").join(
            node_weights, "node"
        )
        normalised_edges = out_edges.select(
            "node", "target", (F.col("weight") / F.col("weight_out")).alias("share")
        )
        # Add a self-loop with a null share to each node to carry its earlier step columns forward.
        transitions = stage(
            union_all(
                [
                    normalised_edges,
                    node_weights.select("node", F.col("node").alias("target")),
                ]
            )
        )

        step_cols = [f"step_{step}" for step in range(iterations + 1)]
        node_mass = node_weights.select("node", F.lit(1.0).alias(step_cols[0]))
        for step in range(1, len(step_cols)):
            previous_steps = (
                F.max(F.when(F.col("share").isNull(), F.col(name))).alias(name)
                for name in step_cols[:step]
            )
            incoming_mass = F.zeroifnull(
                F.sum(F.col(step_cols[step - 1]) * F.col("share"))
            ).alias(step_cols[step])
            node_mass = (
                transitions.join(node_mass, "node")
                .groupBy(F.col("target").alias("node"))
                .agg(*previous_steps, incoming_mass)
            )
            if step % _CHECKPOINT_INTERVAL == 0:
                node_mass = stage(node_mass)

        step_weights = _compute_step_weights(
            node_mass.agg(*map(F.sum, step_cols)).first(), damping
        )
        score = sum(
            F.col(name) * weight for name, weight in zip(step_cols, step_weights)
        )
        return materialize(
            node_weights.join(node_mass.select("node", score.alias("score")), "node")
        )


def _compute_step_weights(
    step_totals: list[float | None], damping: float
) -> list[float]:
    """Return each step's weight in the final scores. Each iteration adds enough uniform mass for scores to sum to 1."""
    weights = []
    for _ in step_totals:
        damped_weights = [damping * weight for weight in weights]
        propagated_mass = sum(
            weight * (total or 0)
            for weight, total in zip(damped_weights, step_totals[1:])
        )
        weights = [(1 - propagated_mass) / (step_totals[0] or 1), *damped_weights]
    return weights
