"""Tests for scoring multiple classifiers on the same rows."""

from unittest.mock import patch

import numpy as np

from creditloom.models.classifier import Classifier, make_joint_scorer
from creditloom.models.learners import Forest
from creditloom.models.trees import TreeEnsemble
from creditloom.operators.preprocess import NumericPreprocessor, Vectoriser


def make_random_ensemble(seed: int) -> TreeEnsemble:
    """Build a random ensemble of six full trees of depth three."""
    rng = np.random.default_rng(seed)
    nodes = np.arange(90)
    is_split = nodes % 15 < 7
    left, (threshold, value) = nodes + is_split * (nodes % 15 + 1), rng.random((2, 90))
    return TreeEnsemble(
        "xyz",
        nodes[::15],
        nodes % 3,
        threshold,
        is_split,
        left,
        left + is_split,
        value,
        nodes,
    )


def test_joint_scorer_shares_one_traversal_between_ensemble_and_pruned_variants():
    first = make_random_ensemble(0)
    second = make_random_ensemble(1)
    models = [
        first.pruned(2, 1),
        first.pruned(6, 2),
        first,
        first.pruned(3, 3),
        first.pruned(4, 0),
    ]
    models += [second.pruned(6, 1), second.pruned(2, 3)]
    classifiers = [
        Classifier(
            Forest(len(model.roots)), Vectoriser(NumericPreprocessor("xyz")), model
        )
        for model in models
    ]
    features = np.random.default_rng(2).random((300, 3))
    with patch.object(
        TreeEnsemble, "leaves", autospec=True, side_effect=TreeEnsemble.leaves
    ) as leaves_spy:
        scores = make_joint_scorer(classifiers)(features)
    assert leaves_spy.call_count == 3
    with_nan_row = np.vstack([features, [np.nan] * 3])
    np.testing.assert_array_equal(
        scores, [model.totals(with_nan_row)[:-1] / len(model.roots) for model in models]
    )
