"""Linear models fitted with MLlib and applied as native column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from linkloom.functions.numeric import sum_where
from linkloom.sources.published import PublishedTable


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    def margin(self) -> Column:
        terms = (
            col(feature) * coefficient
            for feature, coefficient in self.coefficients.items()
        )
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.margin()))

    def save(self, spark: SparkSession, path: str, **metrics: float | None) -> None:
        """Publish the coefficients as a table, with the intercept and metrics in its manifest notes."""
        table = pa.table(
            {
                "feature": list(self.coefficients),
                "coefficient": list(self.coefficients.values()),
            }
        )
        df = spark.createDataFrame(table).coalesce(1)
        PublishedTable(spark, path).publish(df, intercept=self.intercept, **metrics)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        table = PublishedTable(spark, path)
        return cls(table.manifest().notes["intercept"], dict(table.read().collect()))


@dataclass(frozen=True)
class FitResult:
    """A fitted model, its predictions and its held-out metrics (None if a metric is undefined)."""

    model: LinearModel
    predictions: DataFrame
    metrics: dict[str, float | None]

    def save_model(self, path: str) -> None:
        self.model.save(self.predictions.sparkSession, path, **self.metrics)


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    reg_param: float,
    weight: str | None = None,
) -> LinearModel:
    """Fit L2-regularized logistic regression, or the smoothed base rate if a class is missing."""
    examples = _to_training_data(df, features, target, weight)
    negatives, positives = examples.agg(
        *(sum_where(examples.label == y, "weight") for y in (0, 1))
    ).first()
    if not positives or not negatives:
        return LinearModel(
            math.log((positives + 1) / (negatives + 1)), dict.fromkeys(features, 0.0)
        )
    estimator = LogisticRegression(
        family="binomial", regParam=reg_param, weightCol="weight"
    )
    return _fit_linear_model(estimator, examples, features)


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, reg_param: float
) -> LinearModel:
    """Fit ridge regression in one pass, or a constant given fewer than two distinct targets."""
    examples = _to_training_data(df, features, target)
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return LinearModel(min_label or 0.0, dict.fromkeys(features, 0.0))
    return _fit_linear_model(
        LinearRegression(solver="normal", regParam=reg_param), examples, features
    )


def _to_training_data(
    df: DataFrame, features: Sequence[str], target: str, weight: str | None = None
) -> DataFrame:
    return df.select(
        array_to_vector(array(*features).cast("array<double>")).alias("features"),
        col(target).cast("double").alias("label"),
        (col(weight) if weight else lit(1)).alias("weight"),
    )


def _fit_linear_model(
    estimator: Estimator, examples: DataFrame, features: Sequence[str]
) -> LinearModel:
    fitted = estimator.fit(examples)
    coefficients = fitted.coefficients.toArray().tolist()
    return LinearModel(fitted.intercept, dict(zip(features, coefficients)))
