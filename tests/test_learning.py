"""Tests for model fitting, reusing fits across candidates, and excluding held-out rows from training."""

import random
import warnings
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor

from creditloom.functions.decisions import default_probability
from creditloom.models import learners
from creditloom.models.boosting import MAX_RESPONSE, fit_boosted_trees
from creditloom.models.classifier import Classifier, score_vectors
from creditloom.models.learners import (
    FITTING_SEED,
    Boosting,
    Forest,
    Logistic,
    ConvergenceWarning,
)
from creditloom.models.ledger import FitCache, compute_active_seconds
from creditloom.models.training import TrainingPipeline, TrainingSet
from creditloom.models.trees import with_margin
from creditloom.operators.bins import N_BINS, Bins
from creditloom.operators.preprocess import Vectoriser
from tests.helpers import assert_same_table, rows_of

COLUMNS = ["x", "gappy", "empty", "kind"]
UNSAMPLED_BOOSTING = Boosting(
    n_trees=4, learning_rate=0.2, row_fraction=1.0, column_fraction=1.0
)
SMALL_MODEL_SETTINGS = [Logistic(), Forest(n_trees=6, max_depth=4), UNSAMPLED_BOOSTING]


@pytest.fixture(scope="module")
def loans(spark):
    """Generate loans whose default risk increases with ``x``, with ``kind == "a"`` and with a missing ``gappy``."""
    rng = np.random.default_rng(0)
    n = 600
    pdf = pd.DataFrame(
        {"sk_id_curr": range(n), "x": rng.normal(size=n), "empty": np.nan}
    )
    pdf["gappy"] = np.where(
        rng.random(n) < 0.3, rng.choice([np.nan, np.inf], n), rng.random(n)
    )
    pdf["kind"] = rng.choice(["a", "b", None], n)
    log_odds = 1.5 * pdf.x + 3 * ~np.isfinite(pdf.gappy) + (pdf.kind == "a") - 3
    pdf["target"] = (rng.logistic(size=n) < log_odds).astype("int32")
    return spark.createDataFrame(pdf).checkpoint()


@pytest.fixture(scope="module")
def training(loans):
    return TrainingSet.prepare(loans, TrainingPipeline(COLUMNS))


def collect_scores(classifier: Classifier, training_set: TrainingSet) -> np.ndarray:
    return (
        score_vectors(training_set.rows, [classifier], [])
        .toPandas()
        .p_default.to_numpy()
    )


def test_exported_tree_scores_match_mllib(training):
    df = training.rows.withColumn("features", array_to_vector("features"))
    common_params = {"labelCol": "target", "weightCol": "weight", "seed": FITTING_SEED}
    forest = RandomForestRegressor(
        **common_params, numTrees=6, maxDepth=4, featureSubsetStrategy="sqrt"
    ).fit(df)
    gbt = GBTClassifier(
        **common_params, maxIter=4, stepSize=0.2, maxDepth=3, minInstancesPerNode=20
    ).fit(df)
    actual = [
        collect_scores(classifier, training)
        for classifier in training.fit_all(SMALL_MODEL_SETTINGS[1:])
    ]
    np.testing.assert_allclose(
        actual[0], [row.prediction for row in forest.transform(df).collect()]
    )
    np.testing.assert_allclose(
        actual[1], [row.probability[1] for row in gbt.transform(df).collect()]
    )


def test_model_pruned_from_larger_ensemble_matches_direct_fit(training):
    settings = Boosting(
        n_trees=2, learning_rate=0.25, row_fraction=0.7, column_fraction=0.7
    )
    pruned, larger = training.fit_all([settings, replace(settings, n_trees=4)])
    np.testing.assert_allclose(
        collect_scores(pruned, training),
        collect_scores(training.fit(settings), training),
    )
    assert pruned.model.value is larger.model.value


def test_bins_are_equal_frequency_and_isolate_frequent_values(table):
    uniform = np.arange(640.0)
    skewed = np.where(np.arange(640) % 4, 7.5, np.arange(640.0))
    features = np.column_stack([uniform, np.ones(640), skewed, uniform > 0])
    df = table(zip(features.tolist()), "features array<double>")
    bins = Bins.learn(df, 640, 4)
    bin_ids = np.array(df.select(bins.of("features", 4)).toArrow()[0].to_pylist())
    assert (
        list(bins.columns) == [0, 2, 3]
        and list(np.bincount(bin_ids[:, 0])) == [640 // N_BINS] * N_BINS
    )
    assert (
        list(bin_ids[:, 1] == 0) == list(skewed == 7.5)
        and list(bin_ids[:, 2]) == [-1] + [0] * 639
    )
    assert list(bin_ids[:, 1] <= -0.5) == list(skewed <= bins.highest_value(1, -0.5))


def test_each_round_takes_a_newton_step_in_every_leaf(training):
    base_learner = RandomForestRegressor(
        labelCol="target", weightCol="weight", numTrees=1, maxDepth=3, bootstrap=False
    )
    trees = fit_boosted_trees(training, [base_learner] * 3, 0.5)
    pdf = training.rows.toPandas()
    ((_, leaf_indices),), margins = trees.leaves(np.stack(pdf.features)), np.zeros(
        len(pdf)
    )
    for root, leaves in zip(trees.roots, leaf_indices.T, strict=True):
        probabilities = 1 / (1 + np.exp(-margins))
        residuals = pdf.target - probabilities
        hessians = np.maximum(
            probabilities * (1 - probabilities), residuals.abs() / MAX_RESPONSE
        )
        grad_sums, hess_sums = (
            (pdf.weight * term).groupby(leaves).sum() for term in (residuals, hessians)
        )
        np.testing.assert_allclose(
            trees.value[grad_sums.index], 0.5 * grad_sums / hess_sums
        )
        assert list(trees.cover[grad_sums.index]) == list(
            pdf.groupby(leaves).size()
        ) and trees.cover[root] == len(pdf)
        assert trees.value[root] == pytest.approx(
            np.average(trees.value[leaves], weights=pdf.weight), abs=1e-12
        )
        margins += trees.value[leaves]


def test_batched_boosting_approximates_sequential_boosting(training):
    settings = Boosting(n_trees=20)
    batched, sequential = training.fit_all(
        [settings, replace(settings, round_step=settings.learning_rate)]
    )
    assert len({str(tree) for tree in batched.model.to_nodes().to_pylist()}) == 20
    assert (
        np.abs(
            collect_scores(batched, training) - collect_scores(sequential, training)
        ).mean()
        < 0.05
    )


def test_boosting_handles_constant_features(loans):
    constant_set = TrainingSet.prepare(loans, TrainingPipeline(["empty"]))
    np.testing.assert_allclose(
        collect_scores(constant_set.fit(Boosting(n_trees=3)), constant_set),
        0.5,
        atol=0.01,
    )


def test_fit_cache_reuses_each_model_type_only_for_the_same_data(
    spark, training, tmp_path
):
    def fit_with_cache(*key_parts: str) -> list[Classifier]:
        cache = FitCache(spark, str(tmp_path)).within(*key_parts)
        return TrainingSet(
            training.vectoriser, training.rows, training.n_rows, cache
        ).fit_all(SMALL_MODEL_SETTINGS)

    first_run = fit_with_cache("these rows")
    second_run = fit_with_cache("these rows")
    for fitted, cached in zip(first_run, second_run):
        assert cached.fit_period == fitted.fit_period
        np.testing.assert_array_equal(
            collect_scores(cached, training), collect_scores(fitted, training)
        )
    assert (
        not FitCache(spark, str(tmp_path))
        .within("other rows")
        .recall(SMALL_MODEL_SETTINGS)
    )
    next(tmp_path.glob("**/_SUCCESS")).unlink()
    assert (
        sum(
            old.fit_period != new.fit_period
            for old, new in zip(first_run, fit_with_cache("these rows"))
        )
        == 1
    )


def test_active_seconds_merges_overlaps_and_excludes_idle_time():
    assert compute_active_seconds([(100, 101), (1, 5), (2, 3), (4, 7)]) == 7


def test_fit_is_independent_of_partitioning_and_row_order(loans, training):
    settings = Boosting(n_trees=3, row_fraction=0.6)
    shuffled = TrainingSet.prepare(
        loans.repartition(5).sortWithinPartitions("x"), TrainingPipeline(COLUMNS)
    )
    assert (
        training.fit(settings).model.to_nodes()
        == shuffled.fit(settings).model.to_nodes()
    )


@pytest.mark.parametrize(
    "settings", SMALL_MODEL_SETTINGS, ids=lambda settings: type(settings).__name__
)
def test_save_and_load_preserves_scores_including_edge_cases(
    spark, table, loans, training, tmp_path, settings
):
    edge_case_df = table([(-1, None, 1.0, -np.inf, "unseen", 0)], loans.schema.toDDL())
    df = loans.union(edge_case_df)
    fitted = training.fit(settings)
    fitted.save(spark, str(tmp_path))
    scores = rows_of(Classifier.load(spark, str(tmp_path)).score(df, ["sk_id_curr"]))
    assert scores == rows_of(fitted.score(df, ["sk_id_curr"]))
    assert all(0 <= p_default <= 1 for _, p_default, _ in scores)


def test_standalone_trees_need_no_preprocessing(loans, training):
    fitted = TrainingSet.prepare(loans, TrainingPipeline(["x", "gappy", "empty"])).fit(
        Boosting(n_trees=6, max_depth=4)
    )
    trees = fitted.standalone_trees()
    assert trees.features == ["gappy", "x"] and trees.threshold.max() > 1e300
    scores_df = with_margin(loans, trees).select(
        "sk_id_curr", default_probability("margin").alias("p_default")
    )
    assert_same_table(scores_df, fitted.score(loans, ["sk_id_curr"]).drop("prediction"))
    with pytest.raises(ValueError, match="stand alone"):
        replace(fitted, vectoriser=training.vectoriser).standalone_trees()


def test_training_requires_both_classes(loans):
    with pytest.raises(ValueError, match="both classes"):
        TrainingSet.prepare(loans.where("target = 0"), TrainingPipeline(["x"]))


def test_columns_share_missing_indicator_only_if_null_patterns_match(table):
    rows = [
        (None, 1.0, np.inf, 1.0, None),
        (1.0, None, 1.0, 2.0, None),
        (2.0, 2.0, 2.0, 3.0, None),
    ] * 2
    df = table(rows, "a double, b double, like_a double, full double, empty double")
    assert Vectoriser.for_trees(df, df.columns).flagged == ["a", "b"]


def test_warns_when_max_iterations_is_reached(training):
    with pytest.warns(ConvergenceWarning, match="max_iterations=2"):
        training.fit(Logistic(max_iterations=2))
    with pytest.warns(ConvergenceWarning, match="max_iterations=2"):
        training.fit_all([Logistic(), Logistic(max_iterations=2)])


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_warns_when_solver_stops_before_convergence(training, monkeypatch, penalty):
    monkeypatch.setattr(
        learners,
        "LogisticRegression",
        lambda **kwargs: LogisticRegression(**kwargs | {"maxIter": 2}),
    )
    with pytest.warns(ConvergenceWarning):
        training.fit(Logistic(penalty))
