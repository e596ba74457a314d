"""No-show prediction for appointment bookings."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.clock import TODAY
from wardbook.functions import rules
from wardbook.functions.columns import sum_counts, first_match, ratio
from wardbook.functions.dates import to_day
from wardbook.models.fitting import (
    MAX_ITERATIONS,
    PREDICTIONS,
    QUALITY,
    age_feature,
    fit_and_store,
    load_model,
)
from wardbook.operators.relational import union_all
from wardbook.operators.sequences import with_preceding_totals
from wardbook.operators.skew import lookup
from wardbook.plans.lookups import with_patient
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.store import Target, StoreVersion, open_store

TRACK_RECORDS = "track_records"

_NUMERIC_FEATURES = ("age", "missed_share", "kept_share")
_CATEGORICAL_FEATURES = ("hour", "weekday", "resource_id")
# Smoothing strength: at this many bookings, a patient's own history has the same weight as the overall rate.
_SMOOTHING_PRIOR_BOOKINGS = 5


def predict_no_show(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: date = date(2023, 10, 1),
    today: date = TODAY,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train on bookings before ``cutoff`` and predict the no-show probability of those on or after it.

    Fits a logistic regression on hour, weekday, doctor, age and the patient's attendance history. The model, the
    predictions and their ``quality`` metrics are stored, unless the fit fails to converge within ``max_iterations``.
    """
    hospital = open_hospital(spark, source)
    is_missed = first_match(
        [(rules.is_no_show(today), True), (rules.is_attended_booking(), False)]
    )
    bookings = hospital.appointments.withColumn("missed", is_missed)
    history = bookings.filter(
        (to_day("appointment_date") < cutoff) & F.col("missed").isNotNull()
    )

    with open_store(spark, target, "no_show").publishing() as draft:
        by_patient = history.filter(F.col("patient_id").isNotNull()).groupBy(
            "patient_id"
        )
        draft.replace(
            TRACK_RECORDS,
            by_patient.agg(
                F.count("*").alias("booked"), F.count_if("missed").alias("misses")
            ),
        )
        # Exclude each booking's own outcome from the patient's history to prevent target leakage.
        label = F.col("missed").cast("int")
        labelled = history.withColumn("label", label)
        train_df = _build_features(
            labelled, hospital, draft, F.col("booked") - 1, F.col("misses") - label
        )
        # Add one placeholder row per class so the fit is defined even if the history is missing a class.
        placeholders = spark.range(2, numPartitions=1).toDF("label")
        estimator = LogisticRegression(maxIter=max_iterations, tol=1e-5)
        fit_and_store(
            draft,
            estimator,
            union_all([train_df, placeholders]),
            _NUMERIC_FEATURES,
            _CATEGORICAL_FEATURES,
            prior=2.0,
        )

        scored = score_bookings(
            bookings.filter(to_day("appointment_date") >= cutoff), hospital, draft
        )
        draft.replace(PREDICTIONS, scored.select("id", "missed", "probability"))
        draft.replace(QUALITY, evaluate_predictions(draft.read(PREDICTIONS)))
    return draft.read(PREDICTIONS)


def score_bookings(
    bookings: DataFrame, hospital: Hospital, model_version: StoreVersion
) -> DataFrame:
    """Add the no-show ``probability`` to each booking, using the model stored in ``model_version``."""
    scored = load_model(model_version).transform(
        _build_features(
            bookings, hospital, model_version, F.col("booked"), F.col("misses")
        )
    )
    return scored.select(
        *bookings.columns,
        F.round(vector_to_array("probability")[1], 6).alias("probability")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics for bookings with a known outcome: no-show rate, mean probability and ``auc``.

    ``auc`` is the exact probability that a no-show scores higher than an attended booking, with ties counting half.
    """
    outcome_counts = F.count_if("missed").alias("missed"), F.count_if(
        ~F.col("missed")
    ).alias("kept")
    counts_by_score = predictions.groupBy("probability").agg(*outcome_counts)
    order_levels = [[F.round("probability", 3)], [F.col("probability")]]
    cumulative_counts = with_preceding_totals(
        counts_by_score, [], order_levels, ["kept"]
    ).withColumns(
        {
            "outscored": F.col("kept_before") + F.col("kept") / 2,
            "expected": F.col("probability") * (F.col("missed") + F.col("kept")),
        }
    )
    booking_count = sum_counts(F.col("missed") + F.col("kept"))
    return cumulative_counts.agg(
        booking_count.alias("bookings"),
        ratio(F.sum("missed"), booking_count).alias("missed_share"),
        ratio(F.sum("expected"), booking_count).alias("mean_probability"),
        ratio(
            ratio(F.sum(F.col("missed") * F.col("outscored")), F.sum("missed")),
            F.sum("kept"),
        ).alias("auc"),
    )


def _build_features(
    bookings: DataFrame,
    hospital: Hospital,
    model_version: StoreVersion,
    booking_count: Column,
    no_show_count: Column,
) -> DataFrame:
    enriched = with_patient(bookings, "appointments", hospital, "birth_date")
    hot_keys = hospital.hot_keys("appointments", "patient_id")
    enriched = lookup(
        enriched, model_version.read(TRACK_RECORDS), ["patient_id"], "left", hot_keys
    )
    return enriched.withColumns(
        {
            "age": age_feature("appointment_date"),
            "missed_share": no_show_count / (booking_count + _SMOOTHING_PRIOR_BOOKINGS),
            "kept_share": (booking_count - no_show_count)
            / (booking_count + _SMOOTHING_PRIOR_BOOKINGS),
            "hour": F.hour("appointment_date"),
            "weekday": F.weekday("appointment_date"),
        }
    )
