"""Shared feature engineering, training and persistence helpers for the supervised models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.errors import CheckFailed
from wardbook.functions.dates import calendar_years_between
from wardbook.session import cached
from wardbook.sources import files
from wardbook.sources.store import DraftVersion, StoreVersion

PREDICTIONS = "predictions"
QUALITY = "quality"
ITERATIONS = "iterations"
MAX_ITERATIONS = 1000

_NUM_HASH_FEATURES = 2**15
_TYPICAL_AGE = 40
_AGE_UNIT = 20
_OLDEST_BELIEVABLE_AGE = 110


def age_feature(as_of_col: str) -> Column:
    """Return the centred and scaled age at ``as_of_col``. Missing or implausible ages are imputed as typical."""
    age = calendar_years_between("birth_date", as_of_col)
    return F.when(
        age.between(0, _OLDEST_BELIEVABLE_AGE), (age - _TYPICAL_AGE) / _AGE_UNIT
    ).otherwise(0.0)


def fit_and_store(
    draft: DraftVersion,
    estimator: Estimator,
    examples: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    prior: float,
) -> None:
    """Fit a linear ``estimator`` to the examples' ``label`` and save it as the draft's model.

    Categorical features are hashed, so the model size is fixed and unseen values need no special handling.
    ``prior`` is the total L2 penalty, divided by the row count: it shrinks the coefficients of rare categories
    and weakens as the training set grows.
    """
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=[*numeric_cols, *categorical_cols],
        categoricalCols=list(categorical_cols),
        outputCol="features",
    )
    with cached(
        examples.select("label", *numeric_cols, *categorical_cols)
    ) as training_df:
        params = {
            estimator.regParam: prior / training_df.count(),
            estimator.standardization: False,
        }
        model = Pipeline(stages=[hasher, estimator.copy(params)]).fit(training_df)
    record_iterations(
        draft, model.stages[-1].summary.totalIterations, estimator.getMaxIter()
    )
    draft.notes["model"] = files.child("model", files.generate_unique_name("fit"))
    model.save(files.child(draft.path, draft.notes["model"]))


def record_iterations(
    draft: DraftVersion, iterations: int, max_iterations: int
) -> None:
    """Record a fit's iteration count. Raise ``CheckFailed`` if it hit ``max_iterations`` instead of converging."""
    if iterations >= max_iterations:
        raise CheckFailed(
            f"The fit has not converged after {iterations} iterations; raise max_iterations"
        )
    draft.notes[ITERATIONS] = iterations


def load_model(version: StoreVersion) -> PipelineModel:
    """Load the model saved in a store version."""
    return PipelineModel.load(files.child(version.path, version.notes["model"]))
