"""Predict the length of stay of newly admitted patients."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.codes import AdmissionStatus
from wardbook.functions.dates import calendar_days_between, to_day
from wardbook.models.fitting import (
    MAX_ITERATIONS,
    PREDICTIONS,
    QUALITY,
    age_feature,
    fit_and_store,
    load_model,
)
from wardbook.operators.relational import union_all
from wardbook.plans import facts
from wardbook.plans.lookups import with_bed_class, with_patient
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.store import Target, StoreVersion, open_store

_NUMERIC_FEATURES = ("age", "time_of_day")
_CATEGORICAL_FEATURES = ("section_id", "class_id", "admission_doctor", "dealing_type")


def predict_length_of_stay(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: date = date(2023, 10, 1),
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train on stays that ended before ``cutoff``, and predict the length of those that began on or after it.

    Fits a ridge regression of log days on ward, bed class, doctor, dealing type, age and time of day. The log
    transform targets the typical stay and limits the influence of very long ones. The model, the predictions and
    their ``quality`` metrics are stored, unless the fit fails to converge within ``max_iterations``.
    """
    hospital = open_hospital(spark, source)
    is_completed = (F.col("status") == AdmissionStatus.FINAL_DISCHARGE) & F.col(
        "discharge_date"
    ).isNotNull()
    actual_days = F.when(
        is_completed,
        F.greatest(calendar_days_between("admission_date", "discharge_date"), F.lit(1)),
    )
    stays = facts.stays(hospital).withColumn("actual_days", actual_days)
    training_stays = stays.filter(
        is_completed
        & (to_day("admission_date") < cutoff)
        & (to_day("discharge_date") < cutoff)
    )

    with open_store(spark, target, "length_of_stay").publishing() as draft:
        examples = _build_features(training_stays, hospital).withColumn(
            "label", F.ln("actual_days")
        )
        # Featureless dummy stays of one and two days keep the fit defined for empty data or constant labels.
        dummy_examples = spark.range(1, 3, numPartitions=1).select(
            F.ln("id").alias("label")
        )
        estimator = LinearRegression(maxIter=max_iterations, tol=1e-5)
        fit_and_store(
            draft,
            estimator,
            union_all([examples, dummy_examples]),
            _NUMERIC_FEATURES,
            _CATEGORICAL_FEATURES,
            prior=20.0,
        )

        scored_df = score_admissions(
            stays.filter(to_day("admission_date") >= cutoff), hospital, draft
        )
        draft.replace(
            PREDICTIONS, scored_df.select("id", "actual_days", "predicted_days")
        )
        draft.replace(
            QUALITY, evaluate_predictions(draft.read(PREDICTIONS), training_stays)
        )
    return draft.read(PREDICTIONS)


def score_admissions(
    admissions: DataFrame, hospital: Hospital, model_version: StoreVersion
) -> DataFrame:
    """Add ``predicted_days`` (minimum 1) to ``admissions``, using the model stored in ``model_version``."""
    scored_df = load_model(model_version).transform(
        _build_features(admissions, hospital)
    )
    predicted_days = F.round(F.greatest(F.exp("prediction"), F.lit(1.0)), 4)
    return scored_df.select(*admissions.columns, predicted_days.alias("predicted_days"))


def evaluate_predictions(
    predictions: DataFrame, training_stays: DataFrame
) -> DataFrame:
    """Return one row with the mean absolute error of the model and a training-median baseline on completed stays."""
    # The exact median is cheap here: Spark keeps one counter per distinct value, and whole days have low cardinality.
    median = training_stays.select(F.median("actual_days")).scalar()
    return predictions.withColumn("training_median", median).agg(
        F.count("actual_days").alias("stays"),
        F.avg(F.abs(F.col("predicted_days") - F.col("actual_days"))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("training_median") - F.col("actual_days"))).alias(
            "median_error"
        ),
    )


def _build_features(admissions: DataFrame, hospital: Hospital) -> DataFrame:
    enriched_df = with_bed_class(
        with_patient(admissions, "admissions", hospital, "birth_date"), hospital
    )
    return enriched_df.withColumns(
        {
            "age": age_feature("admission_date"),
            "time_of_day": F.hour("admission_date") / 12 - 1,
        }
    )
