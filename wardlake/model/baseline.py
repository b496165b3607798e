"""An interpretable logistic regression baseline for benchmarking the boosted trees."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.model.features import FEATURES, LABEL
from wardlake.model.scoring import margin_to_probability
from wardlake.operators.projection import alias_columns
from wardlake.sources.literal import create_literal_df
from wardlake.sources.store import Store

# L2 regularisation strength: loss = mean log loss + PENALTY * sum of squared weights.
PENALTY = 0.005

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-14
_SAVED_MODEL_SCHEMA = """
    features array<string>, intercept double, weights array<double>, means array<double>,
    deviations array<double>"""


@dataclass(frozen=True)
class BaselineModel:
    """Logistic regression on standardised features, so weight magnitudes are comparable."""

    intercept: float
    weights: list[float]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, feature_matrix: DataFrame) -> BaselineModel:
        """Fit on a labelled feature matrix. Given only one class, the model always predicts it."""
        features = array_to_vector(F.array(*FEATURES))
        training_data = feature_matrix.select(
            *alias_columns(features=features, label=F.col(LABEL).cast("double"))
        )
        (positive_rate,) = training_data.agg(F.avg("label")).first()
        zeros = [0.0] * len(FEATURES)
        if positive_rate is None:
            return cls(0.0, zeros, zeros, zeros)

        summary = training_data.agg(
            Summarizer.metrics("mean", "std").summary(F.col("features"))
        )
        means, stddevs = (vector.toArray().tolist() for vector in summary.first()[0])
        if positive_rate in (0, 1):
            return cls(math.inf if positive_rate else -math.inf, zeros, means, stddevs)

        # Spark ML halves the L2 penalty. It regularises the weights of standardised features, but
        # returns coefficients on the original scale.
        estimator = LogisticRegression(
            regParam=2 * PENALTY, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        )
        model = estimator.fit(training_data)
        coefficients = model.coefficients.toArray()
        intercept = model.intercept + float(coefficients @ means)
        return cls(intercept, (coefficients * stddevs).tolist(), means, stddevs)

    def score(self) -> Column:
        """Return the predicted readmission probability for each row of a feature matrix."""
        feature_params = zip(FEATURES, self.weights, self.means, self.deviations)
        terms = (
            (F.col(name) - mean) * (weight / stddev)
            for name, weight, mean, stddev in feature_params
            if stddev
        )
        return margin_to_probability(sum(terms, F.lit(self.intercept)))

    def save(self, store: Store) -> None:
        """Overwrite the one-row table `models.logistic_baseline`."""
        model_df = create_literal_df(
            store.spark, [{"features": FEATURES, **asdict(self)}], _SAVED_MODEL_SCHEMA
        )
        store.table("models", "logistic_baseline").overwrite(model_df)

    @classmethod
    def load(cls, store: Store) -> BaselineModel:
        row = (
            store.table("models", "logistic_baseline")
            .read(_SAVED_MODEL_SCHEMA)
            .drop("features")
            .first()
        )
        return cls(**row.asDict())
