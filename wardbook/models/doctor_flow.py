"""Graph analysis of patient transitions between doctors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.dates import calendar_days_between
from wardbook.operators.graphs import page_rank
from wardbook.operators.sequences import order_by_time, with_previous_row
from wardbook.sources.hospital import Source, open_hospital

_DAMPING_FACTOR = 0.85


def doctor_flow_rank(
    spark: SparkSession, source: Source, within_days: int = 60, iterations: int = 20
) -> DataFrame:
    """Rank doctors by weighted PageRank on the graph of patient transitions between them.

    A transition is two consecutive visits by a patient to different doctors, at most ``within_days`` days apart.
    """
    visits = (
        open_hospital(spark, source)
        .patient_visits.select("id", "patient_id", "doctor_id", "visit_date")
        .dropna()
    )
    previous_doctor = F.col("previous.doctor_id")
    edges = (
        with_previous_row(
            visits,
            ["patient_id"],
            order_by_time("visit_date", "id"),
            ["doctor_id", "visit_date"],
        )
        .filter(
            (previous_doctor != F.col("doctor_id"))
            & (
                calendar_days_between("previous.visit_date", "visit_date")
                <= within_days
            )
        )
        .groupBy(previous_doctor.alias("source"), F.col("doctor_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    nodes = visits.select(F.col("doctor_id").alias("node")).distinct()
    ranks = page_rank(nodes, edges, iterations, _DAMPING_FACTOR)
    return ranks.withColumnsRenamed(
        {"node": "doctor_id", "weight_in": "moves_in", "weight_out": "moves_out"}
    )
