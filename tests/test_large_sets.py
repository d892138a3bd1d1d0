"""Tests for sharded tree training, which is used for large training sets."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from creditloom.models import boosting, histograms, learners, shards, training
from creditloom.models.learners import Boosting, Forest
from creditloom.models.training import TrainingPipeline, TrainingSet
from tests import brute_force

COLUMNS = ["x", "y", "rare", "gappy", "constant"]
N_ROWS = 3000


@pytest.fixture(scope="module")
def loans(spark):
    """Build a multi-partition training set where default risk increases with ``x``, ``abs(y)`` and ``rare``."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(N_ROWS, 2)), columns=["x", "y"]).assign(
        sk_id_curr=range(N_ROWS)
    )
    pdf["rare"], pdf["constant"] = 1.0 * (rng.random(N_ROWS) < 0.1), 1.0
    pdf["gappy"] = np.where(rng.random(N_ROWS) < 0.6, np.nan, rng.random(N_ROWS))
    pdf["target"] = (
        rng.logistic(size=N_ROWS) < pdf.x + pdf.y.abs() + 2 * pdf.rare - 3
    ).astype("int32")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "_TASK_VALUES", (4000, 8000))
        return TrainingSet.prepare(
            spark.createDataFrame(pdf).checkpoint(), TrainingPipeline(COLUMNS)
        )


@pytest.fixture(scope="module")
def rows(loans):
    return loans.rows.toPandas()


@pytest.fixture
def make_large(monkeypatch):
    """Return a function that forces training on three shards with a two-level aggregation."""

    def force_sharded_training() -> None:
        monkeypatch.setattr(shards, "MIN_VALUES", 0)
        monkeypatch.setattr(shards, "SHARD_ROWS", N_ROWS // 3)
        monkeypatch.setattr(histograms, "FAN_IN", 2)
        for module in (boosting, learners):
            monkeypatch.setattr(
                module,
                "fit_in_jvm",
                Mock(side_effect=AssertionError("The rows became vectors.")),
            )

    return force_sharded_training


def test_sharded_boosting_matches_mllib_without_subsampling(loans, rows, make_large):
    settings = Boosting(
        n_trees=14, learning_rate=0.07, row_fraction=1.0, column_fraction=1.0
    )
    expected = boosting.fit_boosted_trees(
        loans, settings._rounds(), settings.learning_rate
    )
    make_large()
    trees = boosting.fit_boosted_trees(
        loans, settings._rounds(), settings.learning_rate
    )
    features = np.stack(rows.features)
    assert loans.sharded().count == 3 and sorted(trees.cover) == sorted(expected.cover)
    for depth in (1, 2, 3):
        sharded_margins, mllib_margins = (
            model.pruned(14, depth).totals(features) for model in (trees, expected)
        )
        np.testing.assert_allclose(sharded_margins, mllib_margins, atol=1e-9)


def test_each_boosted_tree_uses_a_distinct_reproducible_sample(
    loans, rows, make_large, monkeypatch
):
    settings = Boosting(n_trees=10, max_depth=2)
    features = np.stack(rows.features)
    expected = brute_force.auc(rows.target, loans.fit(settings).model.totals(features))
    make_large()
    trees = loans.fit(settings).model
    assert len({str(tree) for tree in trees.to_nodes().to_pylist()}) == 10
    assert set(trees.cover[trees.roots]) == {N_ROWS}
    assert brute_force.auc(rows.target, trees.totals(features)) == pytest.approx(
        expected, abs=0.03
    )
    monkeypatch.setattr(histograms, "FAN_IN", 32)
    smaller_model = loans.fit(replace(settings, n_trees=3)).model
    np.testing.assert_allclose(
        smaller_model.totals(features), trees.pruned(3, 2).totals(features), atol=1e-9
    )


def test_sharded_forest_bootstraps_all_rows_and_approximates_mllib(
    loans, rows, make_large
):
    settings = Forest(n_trees=40, max_depth=10)
    features = np.stack(rows.features)
    expected = settings.link()(loans.fit(settings).model.totals(features))
    make_large()
    trees = loans.fit(settings).model
    scores = settings.link()(trees.totals(features))
    is_split = trees.left != trees.right
    assert set(trees.cover[trees.roots]) == {N_ROWS} and len(trees.levels()) == 11
    assert list(trees.cover[is_split]) == list(
        trees.cover[trees.left[is_split]] + trees.cover[trees.right[is_split]]
    )
    assert np.diff(trees.roots).max() > 256 and np.abs(scores - expected).mean() < 0.06
    assert brute_force.auc(rows.target, scores) == pytest.approx(
        brute_force.auc(rows.target, expected), abs=0.02
    )
