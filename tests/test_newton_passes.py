"""Tests for logistic regression on large datasets with many features."""

from unittest.mock import Mock

import numpy as np
import pandas as pd

from creditloom.models import learners, newton, shards
from creditloom.models.examples import Examples
from creditloom.models.learners import Logistic, fit_candidate_group


def test_reused_hessian_stays_within_tolerance():
    rng = np.random.default_rng(0)
    features = rng.random((500, 4))
    base_weights = rng.random(500)
    is_changed = np.arange(500) < 50
    new_weights = base_weights * np.where(is_changed, 3, 1.1)
    for tolerance, weights in (
        (0.0, new_weights),
        (0.2, np.where(is_changed, new_weights, base_weights)),
    ):
        _, hessian = newton._compute_hessians(
            features, [base_weights, new_weights], tolerance
        )
        np.testing.assert_allclose(
            hessian, (features.T * weights @ features)[np.triu_indices(4)]
        )


def test_single_and_grouped_fits_reach_the_same_optimum_on_large_wide_data(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    features = rng.random((2000, 6))
    labels = 1 * (rng.logistic(size=2000) < 3 * features[:, 0] - 2)
    df = spark.createDataFrame(
        pd.DataFrame({"target": labels, "weight": 1.0, "features": features.tolist()})
    )
    examples = Examples(df, 2000, "abcdef")
    grid = [Logistic(penalty, c) for penalty in ("l1", "l2") for c in (0.1, 10.0)]
    expected = fit_candidate_group(grid, examples)
    monkeypatch.setattr(shards, "MIN_VALUES", 0)
    monkeypatch.setattr(
        learners,
        "LogisticRegression",
        Mock(side_effect=AssertionError("This takes many passes.")),
    )
    single_fit = fit_candidate_group(grid[:1], examples)
    monkeypatch.setattr(newton, "_MANY_FEATURES", 0)
    for model, reference in zip(
        single_fit + fit_candidate_group(grid, examples),
        expected[:1] + expected,
        strict=True,
    ):
        np.testing.assert_allclose(
            model.totals(features), reference.totals(features), atol=1e-3
        )
