"""Patient segmentation by hospital usage."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import decode
from wardbook.functions.money import total
from wardbook.models.fitting import MAX_ITERATIONS, record_iterations
from wardbook.operators.relational import union_all
from wardbook.plans import facts
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.store import DraftVersion, Target, open_store

USAGE = "usage"
SCALING = "scaling"
SEGMENTS = "segments"

_MEASURES = ("visits", "admissions", "net")


def segment_patients(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    segments: int = 5,
    seed: int = 42,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster patients by visits, admissions and net revenue into segments numbered by ascending mean revenue.

    Runs k-means to convergence on the log-transformed, standardised features. Patients with identical features are
    collapsed into one weighted point. The ``scaling`` parameters and the means of the ``segments`` are stored.
    """
    with open_store(spark, target, SEGMENTS).publishing() as draft:
        draft.replace(USAGE, _aggregate_usage(open_hospital(spark, source)))
        usage = draft.read(USAGE)
        log_values = usage.unpivot(
            [], [F.log1p(name).alias(name) for name in _MEASURES], "measure", "value"
        )
        moments = (
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("deviation"),
        )
        draft.replace(SCALING, log_values.groupBy("measure").agg(*moments))

        scaling = {
            measure: (mean, stddev)
            for measure, mean, stddev in draft.read(SCALING).collect()
        }
        feature_exprs = {
            f"{name}_scaled": _log_standardise(name, *scaling.get(name, (0.0, 0.0)))
            for name in _MEASURES
        }
        points = usage.withColumns(feature_exprs)
        # The default solver fails when there are fewer distinct points than segments.
        estimator = KMeans(
            k=segments, seed=seed, maxIter=max_iterations, tol=1e-3, solver="row"
        )
        centres = (
            _fit_cluster_centres(draft, points, list(feature_exprs), estimator)
            if scaling
            else [[0.0] * len(feature_exprs)]
        )
        clustered = points.withColumn(
            "cluster", _find_nearest_cluster(list(feature_exprs), centres)
        )

        cluster_means = clustered.groupBy("cluster").agg(
            F.count("*").alias("patients"),
            *(
                F.avg(name).alias(f"mean_{name}")
                for name in (*_MEASURES, *feature_exprs)
            ),
        )
        draft.replace(
            SEGMENTS,
            cluster_means.withColumn(
                "segment", F.row_number().over(Window.orderBy("mean_net", "cluster"))
            ),
        )
    segment_by_cluster = dict(
        draft.read(SEGMENTS).select("cluster", "segment").collect()
    )
    return clustered.select(
        "patient_id",
        *_MEASURES,
        decode("cluster", segment_by_cluster).cast("int").alias("segment"),
    )


def _aggregate_usage(hospital: Hospital) -> DataFrame:
    """Aggregate usage per patient over a union of all sources, so hot keys are reduced before the shuffle."""
    flag = F.lit(True)
    activity_dfs = [
        hospital.patients.select(
            F.col("id").alias("patient_id"), flag.alias("registration")
        ),
        hospital.patient_visits.select("patient_id", flag.alias("visit")),
        hospital.admissions.select("patient_id", flag.alias("admission")),
        facts.sum_revenue_per_statement(hospital, "patient_id").select(
            "patient_id", "net_amount"
        ),
    ]
    return (
        union_all(activity_dfs)
        .groupBy("patient_id")
        .agg(
            F.count("visit").alias("visits"),
            F.count("admission").alias("admissions"),
            total("net_amount").alias("net"),
            F.bool_or("registration").alias("registered"),
        )
        .filter("registered")
        .drop("registered")
    )


def _log_standardise(col_name: str, mean: float, stddev: float) -> Column:
    return (F.log1p(col_name) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)


def _fit_cluster_centres(
    draft: DraftVersion,
    points: DataFrame,
    feature_cols: Sequence[str],
    estimator: KMeans,
) -> list[list[float]]:
    weighted_points = (
        points.groupBy(*feature_cols)
        .count()
        .select(array_to_vector(F.array(*feature_cols)).alias("features"), "count")
    )
    model = estimator.fit(weighted_points, {estimator.weightCol: "count"})
    record_iterations(draft, model.summary.numIter, estimator.getMaxIter())
    return [centre.tolist() for centre in model.clusterCenters()]


def _find_nearest_cluster(
    feature_cols: Sequence[str], centres: list[list[float]]
) -> Column:
    squared_distances = [
        sum(
            (F.col(name) - coord) * (F.col(name) - coord)
            for name, coord in zip(feature_cols, centre)
        )
        for centre in centres
    ]
    candidates = [
        F.struct(distance, F.lit(cluster).alias("cluster"))
        for cluster, distance in enumerate(squared_distances)
    ]
    return F.array_min(F.array(candidates))["cluster"]
