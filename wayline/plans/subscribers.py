"""Train, save, apply and evaluate models that predict which players subscribe."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wayline.functions.rows import explode_rows, has_multiple_values
from wayline.operators.frames import literal_table
from wayline.operators.learning.evaluation import evaluate_binary, roc_curve
from wayline.operators.learning.features import (
    CategoryIndex,
    FeatureScaler,
    fold,
    standardize_by_group,
)
from wayline.operators.learning.logistic import (
    LogisticModel,
    ElasticNetPenalty,
    fit_logistic,
)
from wayline.operators.learning.logistic_groups import fit_logistic_groups
from wayline.operators.learning.tuning import cross_validate
from wayline.plans.players import (
    FEATURES,
    LABEL,
    SEED,
    FeatureEncoder,
    prepare_valid_players,
    encode_gender_and_label,
)
from wayline.sources.schemas import to_ddl
from wayline.storage.files import join_path
from wayline.storage.output import write_tables
from wayline.storage.scratch import materialize, materialize_for_fan_out
from wayline.storage.versions import VersionStore

DEFAULT_PENALTY = ElasticNetPenalty(strength=0.3, l1_share=0.8)
DEFAULT_ITERATIONS = 5
PENALTY_CANDIDATES = tuple(
    ElasticNetPenalty(strength, l1_share)
    for strength in (0.01, 0.1, 0.3)
    for l1_share in (0.0, 0.8)
)

# Manual scorecard: 1 point per friend and 4 per active day; over 300 points predicts a subscriber.
SCORECARD = LogisticModel({"friend_count": 1, "lifetime": 4}, intercept=-300, scale=100)

INTERCEPT = "intercept"
_COUNTRY_INDEX_SCHEMA = {"country": "string", "country_index": "bigint"}
_MODEL_PARAMS_SCHEMA = {
    "scaling": "map<string, array<double>>",
    "weights": "map<string, double>",
    "intercept": "double",
    "degenerate": "boolean",
}


@dataclass(frozen=True)
class SubscriberModel:
    """A logistic regression model and the feature encoder fitted on its training data."""

    encoder: FeatureEncoder
    logistic: LogisticModel

    @classmethod
    def fit(
        cls,
        players: DataFrame,
        penalty: ElasticNetPenalty = DEFAULT_PENALTY,
        max_iterations: int = DEFAULT_ITERATIONS,
    ) -> SubscriberModel:
        """Fit the country index, feature scaler and logistic regression on the valid ``players``."""
        valid_players = prepare_valid_players(players)
        encoder = FeatureEncoder.fit(valid_players)
        features = encoder.transform(valid_players)
        return cls(
            encoder, fit_logistic(features, FEATURES, LABEL, penalty, max_iterations)
        )

    def predict(self, players: DataFrame) -> DataFrame:
        """Return the valid ``players`` with encoded features, label, ``probability`` and ``prediction``."""
        features = self.encoder.transform(
            prepare_valid_players(players), keep_unseen=True
        )
        return self.logistic.predict(features)

    def terms(self) -> DataFrame:
        """Return each ``term`` and its ``weight``, or no rows if the training data lacked a class."""
        weights = {**self.logistic.weights, INTERCEPT: self.logistic.intercept}
        rows = [] if self.logistic.degenerate else weights.items()
        return literal_table(self._spark, {"term": "string", "weight": "double"}, rows)

    def save(self, path: str) -> None:
        """Atomically save the model as the next version under ``path``."""
        logistic = self.logistic
        row = (
            self.encoder.scaling.columns,
            logistic.weights,
            logistic.intercept,
            logistic.degenerate,
        )
        params = literal_table(self._spark, _MODEL_PARAMS_SCHEMA, [row])
        with VersionStore(self._spark, path).draft() as version_dir:
            write_tables(
                version_dir, countries=self.encoder.countries.table, figures=params
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SubscriberModel:
        """Load the latest model version under ``path``."""
        version_dir = VersionStore(spark, path).latest()
        if version_dir is None:
            raise FileNotFoundError(f"no subscriber model has been saved in {path}")
        params = (
            spark.read.schema(to_ddl(_MODEL_PARAMS_SCHEMA))
            .parquet(join_path(version_dir, "figures"))
            .first()
        )
        country_index = spark.read.schema(to_ddl(_COUNTRY_INDEX_SCHEMA)).parquet(
            join_path(version_dir, "countries")
        )
        weights = {name: params.weights[name] for name in FEATURES}
        return cls(
            FeatureEncoder(
                CategoryIndex("country", country_index), FeatureScaler(params.scaling)
            ),
            LogisticModel(weights, params.intercept, degenerate=params.degenerate),
        )

    @property
    def _spark(self) -> SparkSession:
        return self.encoder.countries.table.sparkSession


def apply_model(players: DataFrame, model: LogisticModel) -> DataFrame:
    """Add the label and predictions from unscaled features, dropping players with a null model input."""
    return model.predict(
        encode_gender_and_label(players).dropna(subset=list(model.weights))
    )


def subscriber_predict(
    players: DataFrame, model: LogisticModel = SCORECARD
) -> DataFrame:
    """Return each player's true label with the ``probability`` and ``prediction`` from ``model``."""
    return apply_model(players, model).select(
        "player_id", LABEL, "probability", "prediction"
    )


def subscriber_evaluation(
    players: DataFrame, model: LogisticModel = SCORECARD
) -> DataFrame:
    """Return the confusion matrix counts, accuracy and exact ROC AUC metrics of ``model``."""
    return evaluate_binary(apply_model(players, model), LABEL).drop("log_loss")


def subscriber_roc_curve(
    players: DataFrame, model: LogisticModel = SCORECARD
) -> DataFrame:
    """Return the full ROC and precision curve over the scores of ``model``, for threshold selection."""
    return roc_curve(
        apply_model(players, model).withColumn("score", model.score()), LABEL, "score"
    )


def tune_subscriber_model(
    players: DataFrame,
    candidates: Sequence[ElasticNetPenalty] = PENALTY_CANDIDATES,
    num_folds: int = 3,
    seed: int = SEED,
) -> tuple[DataFrame, SubscriberModel]:
    """Cross-validate ``candidates``; return their metrics and the best model, refitted on all folds."""
    valid_players = prepare_valid_players(players)
    encoder = FeatureEncoder.fit(valid_players)
    training_data = encoder.transform(valid_players).select(
        *FEATURES, LABEL, fold("player_id", num_folds, seed).alias("fold")
    )
    training_data = materialize_for_fan_out(
        training_data, uses_per_row=len(candidates) * (num_folds - 1)
    ).frame
    cv_results = materialize(
        cross_validate(training_data, FEATURES, LABEL, num_folds, candidates)
    ).frame
    best_params = cv_results.filter("best").select(
        "best", "penalty", "l1_share", "start"
    )
    refitted = fit_logistic_groups(
        training_data.withColumn("best", lit(True)),
        best_params,
        ["best"],
        FEATURES,
        LABEL,
    )
    intercept, *weights = refitted.first().weights
    has_both_labels = training_data.select(has_multiple_values(LABEL)).first()[0]
    logistic = LogisticModel(
        dict(zip(FEATURES, weights)), intercept, degenerate=not has_both_labels
    )
    return cv_results.drop("start"), SubscriberModel(encoder, logistic)


def subscriber_models_by_country(
    players: DataFrame, penalty: ElasticNetPenalty = DEFAULT_PENALTY
) -> DataFrame:
    """Fit a model for each country that has both classes, standardising features per country.

    Returns ``country``, ``term``, the country's player count (``players``) and ``weight``.
    """
    feature_cols = [name for name in FEATURES if name != "country_index"]
    valid_players = prepare_valid_players(players).select(
        "country", *feature_cols, LABEL
    )
    training_data = materialize(
        standardize_by_group(valid_players, feature_cols, ["country"])
    ).frame
    countries = (
        training_data.groupBy("country")
        .agg(
            count("*").alias("players"),
            has_multiple_values(LABEL).alias("has_both_labels"),
        )
        .filter("has_both_labels")
        .withColumns(
            {"penalty": lit(penalty.strength), "l1_share": lit(penalty.l1_share)}
        )
    )
    terms = (
        {
            "term": lit(term),
            "players": col("players"),
            "weight": col("weights")[position],
        }
        for position, term in enumerate([INTERCEPT, *feature_cols])
    )
    models = fit_logistic_groups(
        training_data, countries, ["country"], feature_cols, LABEL
    )
    return models.select("country", explode_rows(*terms))
