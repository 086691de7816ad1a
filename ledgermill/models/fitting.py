"""Train and evaluate linear models and save their metrics. Inputs have a `features` array."""

from __future__ import annotations

import json
import logging
from typing import Any

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    lit,
)

from ledgermill.files import SharedPath

_REGULARISATION = 0.01
_SCORE_BINS = 10_000

log = logging.getLogger(__name__)


def feature_array(*features: Column) -> Column:
    """Build the `features` array column, replacing nulls with 0."""
    imputed = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    return array(*imputed).alias("features", metadata={"width": len(features)})


def with_vectors(df: DataFrame) -> DataFrame:
    """Convert `features` to the vector type that Spark ML estimators require."""
    return df.withColumn("features", array_to_vector("features"))


def _prepare_training_data(df: DataFrame, label: Column) -> DataFrame:
    """Add two low-weight prior rows so the fit is well defined on small or empty input."""
    zero_features = array_repeat(lit(0.0), df.schema["features"].metadata["width"])
    prior = df.sparkSession.range(0, 2, 1, 1).select(zero_features, "id", lit(1e-3))
    observed = df.select("features", label.cast("double"), lit(1.0))
    return with_vectors(observed.union(prior).toDF("features", "label", "weight"))


def fit_classifier(df: DataFrame, label: Column) -> LogisticRegressionModel:
    """Fit a logistic regression to predict a boolean label from the features."""
    estimator = LogisticRegression(
        weightCol="weight", regParam=_REGULARISATION, tol=1e-4
    )
    return estimator.fit(_prepare_training_data(df, label))


def fit_regression(df: DataFrame, label: Column) -> LinearRegressionModel:
    """Fit a ridge regression on a numeric label in one pass, using the normal equations."""
    estimator = LinearRegression(
        weightCol="weight", regParam=_REGULARISATION, solver="normal"
    )
    return estimator.fit(_prepare_training_data(df, label))


def linear_prediction(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the model's linear predictor over `features` as a native Spark expression."""
    terms = [
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return sum(terms, lit(model.intercept))


def probability(model: LogisticRegressionModel) -> Column:
    """Return the predicted probability of the positive class."""
    return 1 / (1 + exp(-linear_prediction(model)))


def compute_ranking_metrics(
    df: DataFrame, score_col: str, label_col: str
) -> dict[str, Any]:
    """Compute class counts and ROC AUC, with scores binned to four decimal places."""
    bins = (
        df.groupBy(floor(col(score_col) * _SCORE_BINS))
        .agg(count_if(label_col), count_if(~col(label_col)))
        .collect()
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(bins):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}


def report_metrics(folder: SharedPath, metrics: dict[str, Any]) -> None:
    """Log how a model did on held-out rows, and keep that beside it as `quality.json`."""
    log.info("held-out quality of %s: %s", folder, metrics)
    (folder / "quality.json").create(json.dumps(metrics))
