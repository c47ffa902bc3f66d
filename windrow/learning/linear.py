"""Linear models: fitted by MLlib, stored as a readable table and scored as plain SQL."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from windrow.functions.expressions import double, explode_cases
from windrow.runtime import materialize_with_metrics

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """An intercept plus a weighted sum of feature columns."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        train_df: DataFrame,
        features: Collection[str],
        constant: str,
    ) -> LinearModel:
        """Fit the estimator to the `label` column.

        With fewer than two distinct labels, return an intercept-only model whose intercept is the
        value of the SQL aggregate `constant`.
        """
        train_df, label_stats = materialize_with_metrics(
            train_df.selectExpr(*features, "double(label) AS label"),
            vary="min(label) < max(label)",
            constant=constant,
        )
        if not label_stats["vary"]:
            return cls(label_stats["constant"], {})
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = estimator.fit(assembler.transform(train_df))
        return cls(
            model.intercept,
            dict(zip(features, map(float, model.coefficients.toArray()))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by `save`."""
        weights = dict(
            spark.read.schema("feature string, weight double").parquet(path).collect()
        )
        return cls(weights.pop(_INTERCEPT), weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per feature, plus the intercept, to a new Parquet directory."""
        weights = {_INTERCEPT: self.intercept, **self.weights}
        rows = {
            feature: {"weight": double(weight)} for feature, weight in weights.items()
        }
        spark.range(1, numPartitions=1).select(
            explode_cases("feature", rows)
        ).write.parquet(path)

    @property
    def score(self) -> str:
        """The SQL expression for the linear predictor."""
        terms = (
            f"{double(weight)} * {feature}" for feature, weight in self.weights.items()
        )
        return f"({' + '.join([double(self.intercept), *terms])})"
