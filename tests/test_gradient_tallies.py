"""Check the gradient histograms used to split boosted trees against row-by-row sums."""

import numpy as np

from creditloom.models.boosting import _GradientHistogramBuilder
from creditloom.models.histograms import Tree
from creditloom.models.shards import Shard
from creditloom.operators.bins import N_BINS, Bins

N_ROWS = 5000


def test_trees_with_identical_splits_are_batched_but_keep_separate_histograms():
    rng = np.random.default_rng(0)
    values = rng.integers(N_BINS, size=(3, N_ROWS), dtype=np.uint8)
    values[2, rng.random(N_ROWS) < 0.9] = 0
    shard = Shard(0, values, 1.0 * (rng.random(N_ROWS) < 0.2), rng.random(N_ROWS))
    builder = _GradientHistogramBuilder(
        (), Bins(np.arange(3), [np.arange(N_BINS - 1)] * 3, np.zeros(3, int)), 0.8, 3
    )
    trees = [
        Tree.root((index, 1)).deepened(np.array([0.0, 12, 0, 0, 0, 0, 0, 0]))
        for index in range(14)
    ]
    assert [nodes.shape[1] for _, nodes in builder._teams(shard, trees, 2)] == [7, 7]

    row_stats = np.array(
        [np.ones(N_ROWS), shard.weights / 4, shard.weights * (shard.labels - 0.5)]
    )
    for tree, histogram in zip(trees, builder(shard, trees), strict=True):
        expected = np.zeros((3, 2, 3, N_BINS))
        for row in np.flatnonzero(
            tree.row_draws(shard).random(N_ROWS, np.float32) < 0.8
        ):
            expected[
                :, int(values[0, row] > 12), range(3), values[:, row]
            ] += row_stats[:, [row]]
        np.testing.assert_allclose(histogram, expected, atol=1e-9)
