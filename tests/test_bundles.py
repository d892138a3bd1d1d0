"""Tests that binned features bundled into a shared byte give the same results as unbundled features."""

import numpy as np
import pytest

from creditloom.models.boosting import MAX_RESPONSE, _GradientHistogramBuilder
from creditloom.models.bundles import BundledBins
from creditloom.models.histograms import Tree, sum_leaf_values
from creditloom.models.shards import Shard
from creditloom.operators.bins import N_BINS, Bins

N_ROWS = 2000


@pytest.fixture(scope="module")
def values():
    """Return binned features: two uniform, one skewed to a single bin, one constant and two one-hot categoricals."""
    rng = np.random.default_rng(0)
    numeric_bins = rng.integers(N_BINS, size=(3, N_ROWS))
    numeric_bins[2, rng.random(N_ROWS) < 0.8] = 9
    indicators = (
        rng.integers(size, size=N_ROWS) == np.arange(size)[:, None] for size in (20, 3)
    )
    return np.vstack([numeric_bins, np.zeros(N_ROWS), *indicators]).astype(np.uint8)


def make_random_tree(seed: int, depth: int, values: np.ndarray) -> Tree:
    rng = np.random.default_rng(seed)
    tree = Tree.root((seed, 1))
    for level in range(depth):
        columns = rng.choice([0, 1, 2, 4, 24, 25], tree.n_open)
        thresholds = rng.integers(values.max(axis=1)[columns])
        thresholds[0] = N_BINS if level == 2 else thresholds[0]
        tree = tree.deepened(
            np.vstack([columns, thresholds, rng.normal(size=(6, tree.n_open))])
        )
    return tree


def traverse_tree(tree: Tree, values: np.ndarray) -> np.ndarray:
    nodes = np.zeros(N_ROWS, int)
    for _ in range(tree.depth):
        nodes = tree.left[nodes] + (
            values[tree.feature[nodes], range(N_ROWS)] > tree.cut[nodes]
        )
    return nodes


def test_indicator_columns_are_bundled_losslessly(values):
    bundles = BundledBins.of(values)
    assert len(values) == 27 and bundles.codes.shape == (4, N_ROWS)
    np.testing.assert_array_equal(
        [bundles[column] for column in range(len(values))], values
    )
    np.testing.assert_array_equal(bundles.take(np.arange(values.size)), values.ravel())


def test_sum_leaf_values_matches_tree_traversal_at_any_depth(values):
    trees = [
        make_random_tree(seed, depth, values)
        for seed, depth in enumerate([3, 3, 0, 3, 9, 1, 7, 2, 9])
    ]
    expected = sum(tree.value[traverse_tree(tree, values)] for tree in trees)
    np.testing.assert_allclose(
        sum_leaf_values(trees, BundledBins.of(values)), expected, atol=1e-12
    )


@pytest.mark.parametrize("depth", [0, 3, 9])
def test_bundled_histograms_match_per_column_histograms(values, depth):
    rng = np.random.default_rng(1)
    n_features = len(values)
    shard = Shard(
        0, BundledBins.of(values), 1.0 * (rng.random(N_ROWS) < 0.2), rng.random(N_ROWS)
    )
    previous_tree = make_random_tree(9, 2, values)
    trees = [make_random_tree(seed, depth, values) for seed in range(4)]
    most_frequent_bins = np.array([np.bincount(column).argmax() for column in values])
    builder = _GradientHistogramBuilder(
        [previous_tree],
        Bins(
            np.arange(n_features),
            [np.arange(N_BINS - 1)] * n_features,
            most_frequent_bins,
        ),
        0.8,
        n_features,
    )

    residuals = shard.labels - 1 / (
        1 + np.exp(-previous_tree.value[traverse_tree(previous_tree, values)])
    )
    hessians = abs(residuals) * np.maximum(1 - abs(residuals), 1 / MAX_RESPONSE)
    row_stats = np.array(
        [np.ones(N_ROWS), shard.weights * hessians, shard.weights * residuals]
    )
    for tree, histograms in zip(trees, builder(shard, trees), strict=True):
        nodes = traverse_tree(tree, values) - tree.first_open
        expected = np.zeros((3, tree.n_open, n_features, N_BINS))
        for row in np.flatnonzero(
            (tree.row_draws(shard).random(N_ROWS, np.float32) < 0.8) & (nodes >= 0)
        ):
            expected[:, nodes[row], range(n_features), values[:, row]] += row_stats[
                :, [row]
            ]
        np.testing.assert_allclose(histograms, expected, atol=1e-9)
