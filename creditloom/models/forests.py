"""Random forest training for large datasets, using histograms of class counts per node, column and bin."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import functions as F

from creditloom.columns import CLASSES, LABEL
from creditloom.models.examples import Examples
from creditloom.models.histograms import Tree, to_ensemble, grow_trees
from creditloom.models.shards import Shard
from creditloom.models.trees import TreeEnsemble
from creditloom.operators.bins import N_BINS
from creditloom.operators.sampling import WEIGHT

# Histograms cover a whole level, whose node count doubles with depth. This limit caps them at 1 MB per sampled column.
MAX_DEPTH = 12
# Above this average number of rows per node, building histograms node by node is faster than all at once.
_FULL_NODE_ROWS = 500


def get_class_weights(examples: Examples) -> list[float] | None:
    """Return the repaid and defaulted class weights, or None unless each class has a single constant weight."""
    weights_df = examples.sharded().pieces.select(F.inline(F.arrays_zip(LABEL, WEIGHT)))
    weight_ranges = sorted(
        weights_df.groupBy(LABEL).agg(F.min(WEIGHT), F.max(WEIGHT)).collect()
    )
    weights = [low for _, low, high in weight_ranges if low == high]
    return weights if len(weights) == len(CLASSES) else None


def grow_forest(
    examples: Examples,
    weights: Sequence[float],
    n_trees: int,
    max_depth: int,
    seed: int,
) -> TreeEnsemble:
    """Train trees on per-shard bootstrap samples. A node's value is the weighted default rate of its sample."""
    shards = examples.sharded()
    n_tried = min(math.ceil(math.sqrt(len(examples.names))), len(shards.bins.columns))

    def compute_histograms(shard: Shard, trees: Sequence[Tree]) -> Iterator[np.ndarray]:
        for tree in trees:
            yield _compute_class_histograms(
                shard, tree, tree.tried_columns(len(shard.bins), n_tried)
            )

    def compute_moments(counts: np.ndarray) -> np.ndarray:
        repaid, defaulted = (weight * count for weight, count in zip(weights, counts))
        return np.array([counts.sum(axis=0), repaid + defaulted, defaulted])

    trees = grow_trees(
        shards,
        compute_histograms,
        n_trees=n_trees,
        max_depth=max_depth,
        n_tried=n_tried,
        seed=seed,
        moments=compute_moments,
    )
    return to_ensemble(trees, shards.bins, examples.names)


def _compute_class_histograms(
    shard: Shard, tree: Tree, columns: np.ndarray
) -> np.ndarray:
    """Count the tree's bootstrap sample of the shard by class, open node, that node's ``columns`` and bin."""
    n_rows = len(shard.labels)
    bootstrap_counts = np.bincount(tree.row_draws(shard).integers(n_rows, size=n_rows))
    rows = np.flatnonzero(bootstrap_counts > 0)
    nodes = tree.reached(shard.bins, rows)
    node_sizes = np.bincount(nodes, minlength=len(tree.left))[tree.first_open :]
    rows = rows[
        nodes.astype(np.uint16).argsort(kind="stable")[len(rows) - node_sizes.sum() :]
    ]
    class_offsets = shard.labels[rows].astype(np.uint8) * N_BINS
    row_counts = bootstrap_counts[rows].astype(float)
    counts = np.empty(
        (*columns.shape, len(CLASSES) * N_BINS), np.min_scalar_type(n_rows)
    )
    if len(rows) > _FULL_NODE_ROWS * tree.n_open:
        for node, end in enumerate(node_sizes.cumsum()):
            node_rows, node_offsets, node_row_counts = (
                array[end - node_sizes[node] : end]
                for array in (rows, class_offsets, row_counts)
            )
            for index, column in enumerate(columns[node].tolist()):
                bin_indices = shard.bins[column].take(node_rows) + node_offsets
                counts[node, index] = np.bincount(
                    bin_indices, node_row_counts, counts.shape[-1]
                )
    else:
        offsets = (np.arange(tree.n_open) * counts.shape[-1]).repeat(
            node_sizes
        ) + class_offsets
        for column_counts, column in zip(counts.swapaxes(0, 1), columns.T):
            bin_indices = offsets + shard.bins.take(
                (column * n_rows).repeat(node_sizes) + rows
            )
            column_counts[:] = np.bincount(
                bin_indices, row_counts, column_counts.size
            ).reshape(column_counts.shape)
    return np.moveaxis(counts.reshape(*columns.shape, len(CLASSES), N_BINS), 2, 0)
