"""Test fitted models against exact reference solutions and evaluate them on held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import expr

from tests import brute_force
from tests.awkward_tables import format_line
from tests.support import assert_rows, frame, collect_tuples, write_text
from wayline.jobs import learning
from wayline.operators.errors import NotConvergedError
from wayline.operators.learning.evaluation import evaluate_binary
from wayline.operators.learning.features import CategoryIndex, fold, train_test_split
from wayline.operators.learning.logistic import LogisticModel, fit_logistic
from wayline.operators.learning.logistic_groups import fit_logistic_groups
from wayline.plans import subscribers
from wayline.plans.players import FEATURES, SEED, player_train_test_split
from wayline.plans.subscribers import SubscriberModel
from wayline.queries.catalog import QUERIES
from wayline.sources import feeds, schemas
from wayline.sources.tables import load_table, table_path

PENALTY = (0.3, 0.8)


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def training_data(spark, data_dir):
    players = brute_force.usable(collect_dicts(load_table(spark, data_dir, "players")))
    country_index = brute_force.build_country_index(players)
    return players, country_index, *brute_force.player_matrix(players, country_index)


def make_player(player_id, is_subscriber, **fields):
    features = dict.fromkeys(brute_force.NUMERIC_FEATURES, 1) | {
        "lifetime": 90 if is_subscriber else 2
    }
    label = "yes" if is_subscriber else "no"
    return {
        "player_id": player_id,
        "country": "A",
        "paid_subscriber": label,
        **features,
        **fields,
    }


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_five_iterations_reach_near_optimal_loss(spark, data_dirs, tables):
    _, _, x, y = training_data(spark, data_dirs[tables])
    x = brute_force.standardize(x)
    terms = dict(
        collect_tuples(QUERIES["subscriber_model_fit"](spark, data_dirs[tables]))
    )
    assert list(terms) == [*FEATURES, "intercept"]

    fitted = [terms["intercept"], *(terms[name] for name in FEATURES)]
    intercept_only = [math.log(y.mean() / (1 - y.mean())), *[0] * len(FEATURES)]
    reference = brute_force.fit_logistic_regression(x, y, *PENALTY)
    fitted_loss, baseline_loss, optimal_loss = (
        brute_force.objective(x, y, weights, *PENALTY)
        for weights in (fitted, intercept_only, reference)
    )
    assert baseline_loss > optimal_loss
    assert baseline_loss - fitted_loss >= 0.9 * (baseline_loss - optimal_loss)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_reloaded_model_scores_match_reference(spark, data_dirs, tables):
    _, country_index, x, y = training_data(spark, data_dirs[tables])
    weights = brute_force.fit_logistic_regression(
        brute_force.standardize(x), y, *PENALTY
    )
    new_players = collect_dicts(
        feeds.PLAYERS.records(load_table(spark, data_dirs[tables], "player_lines"))
    )
    scaled = brute_force.standardize(
        brute_force.player_matrix(new_players, country_index)[0], like=x
    )
    probabilities = brute_force.sigmoid(brute_force.log_odds(scaled, weights))
    expected = sorted(
        zip((player["player_id"] for player in new_players), probabilities)
    )

    scored = sorted(
        collect_tuples(QUERIES["subscriber_batch_scoring"](spark, data_dirs[tables]))
    )
    assert [row[0] for row in scored] == [row[0] for row in expected]
    assert [row[1] for row in scored] == pytest.approx(
        [row[1] for row in expected], abs=0.05
    )
    assert all(
        prediction == (probability > 0.5) for _, probability, prediction in scored
    )


def test_model_save_load_round_trip(spark, data_dirs, tmp_path):
    players = load_table(spark, data_dirs["awkward"], "players")
    model = SubscriberModel.fit(players)
    model.save(str(tmp_path))
    loaded = SubscriberModel.load(spark, str(tmp_path))
    assert (loaded.logistic, loaded.encoder.scaling) == (
        model.logistic,
        model.encoder.scaling,
    )
    assert sorted(collect_tuples(loaded.predict(players))) == sorted(
        collect_tuples(model.predict(players))
    )


def test_load_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SubscriberModel.load(spark, str(tmp_path))


@pytest.mark.parametrize("pays", [False, True])
def test_single_class_model_predicts_that_class_and_has_no_terms(spark, tmp_path, pays):
    players = frame(
        spark, schemas.PLAYERS, [make_player(f"p{n}", pays, age=n) for n in range(5)]
    )
    SubscriberModel.fit(players).save(str(tmp_path))
    model = SubscriberModel.load(spark, str(tmp_path))
    assert model.terms().isEmpty()
    assert_rows(
        model.predict(players).select("probability", "prediction"), [(pays, pays)] * 5
    )


def test_subscriber_holdout_metrics_match_reference(spark, data_dirs, tmp_path):
    lines_path = table_path(data_dirs["sample"], "player_lines")
    run = learning.predict_subscribers(spark, lines_path, str(tmp_path))
    rows = run.predictions.collect()
    test = np.array(
        [
            (r.paid_customer, r.probability, r.prediction)
            for r in rows
            if r.split == "test"
        ]
    )
    assert len(rows) == feeds.PLAYERS.records(spark.read.parquet(lines_path)).count()
    assert len(test) == pytest.approx(len(rows) / 10, abs=1.5 * math.sqrt(len(rows)))

    metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert metrics.auc == pytest.approx(brute_force.auc(test[:, 1], test[:, 0]))
    assert metrics.accuracy == pytest.approx(np.mean(test[:, 0] == test[:, 2]))

    parsed = feeds.PLAYERS.records(spark.read.parquet(lines_path))
    players = collect_dicts(
        parsed.withColumn("split", train_test_split("line_id", 0.1, SEED))
    )
    is_test = np.array([player["split"] == "test" for player in players])
    country_index = brute_force.build_country_index(
        [player for player in players if player["split"] == "train"]
    )
    x, y = brute_force.player_matrix(
        players,
        {player["country"]: len(country_index) for player in players} | country_index,
    )
    x = brute_force.standardize(x, like=x[~is_test])
    reference = brute_force.fit_logistic_regression(x[~is_test], y[~is_test], *PENALTY)
    assert is_test.sum() == len(test)
    assert (
        metrics.auc
        >= brute_force.auc(brute_force.log_odds(x[is_test], reference), y[is_test])
        - 0.05
    )


def test_duplicate_players_do_not_skew_train_test_split(spark, tmp_path):
    players = [make_player("same", True)] * 600 + [
        make_player(f"p{n}", n % 2 == 0) for n in range(400)
    ]
    path = write_text(
        tmp_path / "in" / "a.data", [format_line(p, "players") for p in players] + ["x"]
    )
    run = learning.predict_subscribers(spark, path, str(tmp_path / "out"))
    assert run.predictions.filter("split = 'test'").count() == pytest.approx(
        100, abs=47
    )
    assert run.quality.first().auc == 1
    assert spark.read.parquet(str(tmp_path / "out" / "rejected_players")).count() == 1


def test_split_is_unbiased_and_determined_by_id_and_seed(spark, data_dirs):
    players = load_table(spark, data_dirs["sample"], "players")
    split_by_id = dict(collect_tuples(player_train_test_split(players)))
    groups = defaultdict(list)
    for player in players.collect():
        for group in (
            "all",
            ("country", player.country),
            ("label", player.paid_subscriber),
        ):
            groups[group].append(split_by_id[player.player_id] == "test")
    for is_test in groups.values():
        assert sum(is_test) == pytest.approx(
            len(is_test) / 10, abs=2 + 1.5 * math.sqrt(len(is_test))
        )

    subset = players.filter("age > 25").repartition(5)
    assert (
        dict(collect_tuples(player_train_test_split(subset))).items()
        <= split_by_id.items()
    )
    assert (
        dict(collect_tuples(player_train_test_split(players, seed=11))) != split_by_id
    )


def assert_country_models_are_optimal(spark, data_dir):
    players, _, x, y = training_data(spark, data_dir)
    terms = defaultdict(dict)
    player_counts = Counter(player["country"] for player in players)
    for row in QUERIES["subscriber_models_by_country"](spark, data_dir).collect():
        terms[row.country][row.term] = row.weight
        assert row.players == player_counts[row.country]

    for country in player_counts:
        in_country = np.array([player["country"] == country for player in players])
        assert (country in terms) == (len(set(y[in_country])) == 2)
        if country in terms:
            data = brute_force.standardize(x[in_country, :-1]), y[in_country]
            assert len(terms[country]) == 9
            weights = [terms[country][name] for name in ("intercept", *FEATURES[:-1])]
            reference = brute_force.fit_logistic_regression(*data, *PENALTY)
            optimal_loss = brute_force.objective(*data, reference, *PENALTY)
            assert (
                brute_force.objective(*data, weights, *PENALTY) <= optimal_loss + 1e-6
            )


def test_country_models_are_optimal(spark, data_dirs):
    assert_country_models_are_optimal(spark, data_dirs["sample"])


def test_country_models_are_optimal_without_broadcast(
    spark, data_dirs, beyond_broadcast
):
    assert_country_models_are_optimal(spark, data_dirs["awkward"])


def test_grouped_fit_handles_tiny_imbalanced_and_collinear_groups(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(300, 1))
    heavy_tailed = rng.standard_cauchy((300, 3))
    groups = {
        "pair": (np.array([[1.0, 0, 5], [2, 0, 3]]), np.array([0.0, 1])),
        "lopsided": (rng.normal(size=(300, 3)), np.arange(300) == 0),
        "separable": (np.hstack([base, base, -base]), base[:, 0] > 0),
        "outliers": (heavy_tailed, heavy_tailed[:, 0] + rng.normal(size=300) > 4),
    }
    groups = {
        name: (brute_force.standardize(x), y * 1.0) for name, (x, y) in groups.items()
    }
    train_df = frame(
        spark,
        "name string, a double, b double, c double, y double",
        [
            (name, *row)
            for name, data in groups.items()
            for row in np.column_stack(data).tolist()
        ],
    )
    params_df = frame(
        spark,
        "name string, penalty double, l1_share double",
        [
            (name, *penalty)
            for name in groups
            for penalty in (PENALTY, (0.01, 0.0), (0.01, 0.8))
        ],
    )
    fitted = fit_logistic_groups(
        train_df, params_df, ["name"], ["a", "b", "c"], "y"
    ).collect()
    assert len(fitted) == 12
    for name, *penalty, weights in fitted:
        reference = brute_force.fit_logistic_regression(*groups[name], *penalty)
        optimal_loss = brute_force.objective(*groups[name], reference, *penalty)
        assert (
            brute_force.objective(*groups[name], weights, *penalty)
            <= optimal_loss + 1e-4
        )


def test_single_class_group_does_not_block_convergence(spark):
    train_df = frame(
        spark,
        "name string, a double, y double",
        [("all pay", -1.0, 1.0), ("all pay", 1.0, 1.0)],
    )
    params_df = frame(
        spark, "name string, penalty double, l1_share double", [("all pay", *PENALTY)]
    )
    intercept, weight = (
        fit_logistic_groups(train_df, params_df, ["name"], ["a"], "y", max_passes=12)
        .first()
        .weights
    )
    assert (brute_force.sigmoid(intercept), weight) == pytest.approx((1, 0), abs=1e-4)


def test_logistic_fits_raise_when_not_converged(spark, monkeypatch):
    rows = [("g", n / 10, float(n % 5 < n / 5)) for n in range(-15, 16)]
    train_df = frame(spark, "name string, a double, y double", rows)
    params_df = frame(
        spark, "name string, penalty double, l1_share double", [("g", 0.01, 0.0)]
    )
    with pytest.raises(NotConvergedError):
        fit_logistic_groups(train_df, params_df, ["name"], ["a"], "y", max_passes=1)
    monkeypatch.setattr("wayline.operators.learning.logistic.ITERATION_LIMIT", 1)
    with pytest.raises(NotConvergedError):
        fit_logistic(train_df, ["a"], "y")


def test_cross_validation_matches_per_fold_reference_fits(spark, data_dirs):
    players, _, x, y = training_data(spark, data_dirs["sample"])
    x = brute_force.standardize(x)
    players_df = load_table(spark, data_dirs["sample"], "players")
    fold_by_id = dict(
        collect_tuples(players_df.select("player_id", fold("player_id", 3, SEED)))
    )
    folds = np.array([fold_by_id[player["player_id"]] for player in players])

    cv_results, model = subscribers.tune_subscriber_model(players_df)
    rows = cv_results.collect()
    assert {(row.penalty, row.l1_share) for row in rows} == set(
        subscribers.PENALTY_CANDIDATES
    )
    for row in rows:
        fold_metrics = []
        for in_fold in (folds == n for n in range(3)):
            weights = brute_force.fit_logistic_regression(
                x[~in_fold], y[~in_fold], row.penalty, row.l1_share
            )
            logits = brute_force.log_odds(x[in_fold], weights)
            fold_metrics.append(
                (
                    brute_force.auc(logits, y[in_fold]),
                    brute_force.log_loss(logits, y[in_fold]),
                )
            )
        assert (row.mean_auc, row.mean_log_loss) == pytest.approx(
            np.mean(fold_metrics, 0), abs=1e-3
        )

    best_row = max(rows, key=lambda row: (row.mean_auc, row.penalty, row.l1_share))
    assert [row for row in rows if row.best] == [best_row]
    penalty = best_row.penalty, best_row.l1_share
    refitted = [model.logistic.intercept, *model.logistic.weights.values()]
    optimal_loss = brute_force.objective(
        x, y, brute_force.fit_logistic_regression(x, y, *penalty), *penalty
    )
    assert brute_force.objective(x, y, refitted, *penalty) <= optimal_loss + 1e-4


def test_late_arrival_predictions_match_reference(spark, data_dirs, tmp_path):
    flights = load_table(spark, data_dirs["sample"], "flights")
    columns = ["dep_delay", "taxi_out", "distance", "arr_delay", "flight_month"]
    data = np.array(collect_tuples(flights.select(*columns).dropna()), float)
    is_train = data[:, 4] <= 10
    y = (data[:, 3] >= 15) * 1.0
    x = brute_force.standardize(data[:, :3], like=data[is_train, :3])
    logits = brute_force.log_odds(
        x[~is_train],
        brute_force.fit_logistic_regression(x[is_train], y[is_train], 0, 0),
    )

    run = learning.predict_late_arrivals(flights, str(tmp_path))
    expected = np.column_stack(
        [data[~is_train, :3], y[~is_train], brute_force.sigmoid(logits)]
    )
    predicted = sorted(collect_tuples(run.predictions.drop("prediction")))
    np.testing.assert_allclose(predicted, sorted(expected.tolist()), atol=0.01)
    metrics = run.quality.first()
    assert metrics.log_loss == pytest.approx(
        brute_force.log_loss(logits, y[~is_train]), abs=1e-3
    )
    assert metrics.auc == pytest.approx(brute_force.auc(logits, y[~is_train]), abs=1e-3)


def test_holdout_months_do_not_leak_into_late_arrival_model(spark, tmp_path):
    def make_flight(month, dep_delay, is_late):
        features = {"dep_delay": dep_delay, "taxi_out": 10, "distance": 300}
        return {"flight_month": month, "arr_delay": 15 if is_late else 14, **features}

    train_rows = [make_flight(10, n, n % 7 < n / 10) for n in range(70)] + [
        {"flight_month": 3}
    ]
    probabilities = []
    for outliers in ([], [make_flight(12, 10**6, False)] * 50):
        flights = frame(
            spark, schemas.FLIGHTS, [*train_rows, make_flight(11, 60, True), *outliers]
        )
        run = learning.predict_late_arrivals(flights, str(tmp_path))
        probabilities.append(
            run.predictions.filter("dep_delay = 60").first().probability
        )
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-6)
    assert probabilities[0] > 0.5


def test_roc_auc_matches_mllib(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 500)
    logits = np.round(rng.normal(labels, 1.5) ** 3, 1)
    df = frame(
        spark, "label double, log_odds double", zip(map(float, labels), logits.tolist())
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="log_odds", numBins=0)
    auc = evaluate_binary(df, "label").first().auc
    assert auc == pytest.approx(brute_force.auc(logits, labels))
    # MLlib ranks 0.0 above -0.0, so add 0.0 to normalize negative zeros.
    assert auc == pytest.approx(
        evaluator.evaluate(df.withColumn("log_odds", df.log_odds + 0.0))
    )


def test_category_index_matches_string_indexer_at_high_cardinality(spark):
    df = spark.range(3000).select(expr("cast(id * id % 1009 AS string)").alias("name"))
    expected = (
        StringIndexer(inputCol="name", outputCol="name_index").fit(df).transform(df)
    )
    assert_rows(CategoryIndex.fit(df, "name").transform(df), collect_tuples(expected))


def test_unseen_categories_share_next_index_when_kept(spark):
    index = CategoryIndex.fit(
        frame(spark, "name string", [("b",), ("b",), ("a",)]), "name"
    )
    test_df = frame(spark, "name string", [("a",), ("x",), ("y",)])
    assert_rows(index.transform(test_df), [("a", 1.0), ("x", None), ("y", None)])
    assert_rows(
        index.transform(test_df, keep_unseen=True), [("a", 1.0), ("x", 2.0), ("y", 2.0)]
    )


def test_subscriber_predict_accepts_model_with_custom_features(spark):
    players = [
        make_player("a", True, age=30, gender="male"),
        make_player("b", False, age=None),
    ]
    model = LogisticModel({"age": 0.1, "gender": -1}, intercept=-2)
    predicted = subscribers.subscriber_predict(
        frame(spark, schemas.PLAYERS, players), model
    )
    assert_rows(predicted, [("a", 1.0, 0.5, 0.0)])


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_kmeans_cost_is_close_to_best_random_restart(
    spark, data_dirs, tmp_path, tables
):
    players = load_table(spark, data_dirs[tables], "players")
    segmented_df = learning.segment_players(players, str(tmp_path)).join(
        players, "player_id"
    )
    data = np.array(
        collect_tuples(
            segmented_df.select("segment", "distance", *brute_force.NUMERIC_FEATURES)
        )
    )
    segments = data[:, 0].astype(int)
    x = brute_force.standardize(data[:, 2:])
    assert len(x) == players.dropna(subset=list(brute_force.NUMERIC_FEATURES)).count()

    def squared_centroid_distances(labels):
        return np.stack(
            [
                ((x - x[labels == n].mean(axis=0)) ** 2).sum(axis=1)
                for n in np.unique(labels)
            ]
        )

    assert data[:, 1] ** 2 == pytest.approx(
        squared_centroid_distances(segments)[segments, np.arange(len(x))]
    )
    assert (
        np.mean(squared_centroid_distances(segments).argmin(axis=0) != segments) <= 0.01
    )
    for initial_centroids in np.random.default_rng(0).choice(x, (30, 4)):
        labels = ((x[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(30):
            labels = squared_centroid_distances(labels).argmin(axis=0)
        assert (data[:, 1] ** 2).sum() <= 1.05 * squared_centroid_distances(labels).min(
            axis=0
        ).sum()
    assert spark.read.parquet(str(tmp_path / "model")).count() == 7
