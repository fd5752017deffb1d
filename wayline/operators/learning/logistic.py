"""Single-model logistic regression, fitted with MLlib and scored as a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from wayline.operators.errors import NotConvergedError
from wayline.operators.learning.features import assemble_features

# Without an explicit ``max_iterations``, reaching this limit raises NotConvergedError.
ITERATION_LIMIT = 1000


class ElasticNetPenalty(NamedTuple):
    """Elastic net penalty: ``strength * (l1_share * sum|w| + (1 - l1_share) * sum(w^2) / 2)``."""

    strength: float = 0.0
    l1_share: float = 0.0


@dataclass(frozen=True)
class LogisticModel:
    """Logistic model with log-odds ``(sum(weight * column) + intercept) / scale``.

    ``weights`` are keyed by column name. ``scale`` lets a scorecard keep integer points, so that
    rounding error cannot flip a prediction exactly at the threshold. A model is ``degenerate`` if
    a class was missing from its training data, leaving nothing to learn.
    """

    weights: Mapping[str, float]
    intercept: float = 0.0
    scale: float = 1.0
    degenerate: bool = False

    def score(self) -> Column:
        """Return the weighted sum of the feature columns."""
        return sum((col(name) * float(w) for name, w in self.weights.items()), lit(0.0))

    def log_odds(self) -> Column:
        """Return the log-odds of label 1."""
        return (self.score() + float(self.intercept)) / float(self.scale)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds``, the ``probability`` of label 1, and ``prediction`` (1.0 if probability > 0.5)."""
        return (
            df.withColumn("log_odds", self.log_odds())
            .withColumn("probability", 1 / (1 + exp(-col("log_odds"))))
            .withColumn("prediction", (col("probability") > 0.5).cast("double"))
        )


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
    max_iterations: int | None = None,
) -> LogisticModel:
    """Fit a model by minimising mean logistic loss plus ``penalty``; the intercept is not penalised.

    ``features`` should be standardised. Single-class data gives an infinite intercept, predicting
    that class with probability 1; empty data gives probability 0.5. If ``max_iterations`` is set,
    fitting stops at that limit. Otherwise it converges or raises :class:`NotConvergedError`.
    """
    if df.isEmpty():
        return LogisticModel(dict.fromkeys(features, 0.0), degenerate=True)
    estimator = LogisticRegression(
        family="binomial",
        labelCol=label,
        regParam=penalty.strength,
        elasticNetParam=penalty.l1_share,
        maxIter=ITERATION_LIMIT if max_iterations is None else max_iterations,
    )
    model = estimator.fit(assemble_features(df.select(*features, label), features))
    if max_iterations is None and model.summary.totalIterations >= ITERATION_LIMIT:
        raise NotConvergedError(
            f"the weights still move after {ITERATION_LIMIT} iterations"
        )
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    return LogisticModel(
        weights, model.intercept, degenerate=math.isinf(model.intercept)
    )
