"""Gradient boosting that grows several trees per round, sharing the same passes over the data.

Growing one tree at a time takes a pass per level of every tree, or thousands of passes per model. At a small learning
rate, however, one tree barely changes the gradients for the next. The trees in a round therefore share gradients and
differ only in their row and column samples. They form a random forest, which MLlib grows in one pass per level. The
forest is fitted to the Newton working response (Friedman, Hastie and Tibshirani, 2000), so a leaf value is the sum of
its rows' gradients divided by the sum of their Hessians, times the learning rate.

Gradients are recomputed from the stored rows and the trees fitted so far, so a round does not depend on executor state
from the previous round.

On large datasets, passing the rows to MLlib in every round is too expensive. The same rounds are then grown by
:mod:`creditloom.models.histograms`, which does its own row and column sampling.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.columns import LABEL
from creditloom.functions.matrices import to_numpy_matrix
from creditloom.models.bundles import MAX_CODES, BundledBins
from creditloom.models.examples import Examples
from creditloom.models.histograms import (
    Tree,
    to_ensemble,
    grow_trees,
    aggregate_histograms,
    sum_leaf_values,
)
from creditloom.models.shards import Shard
from creditloom.models.trees import TreeEnsemble
from creditloom.operators.bins import N_BINS, Bins
from creditloom.operators.preprocess import FEATURES
from creditloom.operators.sampling import WEIGHT
from creditloom.operators.sums import sum_matrices

# The Hessian is near zero for confidently wrong predictions, so it is floored to keep leaf values within this bound.
MAX_RESPONSE = 4
_MIN_HESSIAN = 1e-9
# Limit on the node combinations aggregated together. It scales from the first value to the second with shard size.
_MAX_COMBINATIONS = (256, 1024)
# Limit on the histogram bins that a task aggregates at a time.
_MAX_CELLS = 4_000_000

_DEBUG_STRING_PATTERN = re.compile(
    r"^ *(Tree|If|Else|Predict)\b(?: \(feature (\d+) [<=>]+|:)? ([^\s)]+)", re.MULTILINE
)


def fit_boosted_trees(
    examples: Examples, rounds: Iterable[RandomForestRegressor], learning_rate: float
) -> TreeEnsemble:
    """Fit each round's forest to the residuals of the previous rounds. Leaf values sum to log-odds."""
    if examples.is_large:
        return _fit_boosted_trees_on_shards(examples, rounds, learning_rate)
    bins, binned_df = examples.binned()
    names = [examples.names[column] for column in bins.columns]
    trees = None
    for forest in rounds:
        responses_df = _compute_working_responses(binned_df, trees).persist()
        try:
            new_trees = _parse_debug_string(fit_in_jvm(forest, responses_df), names)
        finally:
            responses_df.unpersist()
        new_trees = replace(new_trees, value=learning_rate * new_trees.value)
        trees = trees.followed_by(new_trees) if trees else new_trees

    trees = _fill_internal_nodes(trees, _compute_leaf_totals(trees, binned_df))
    splits = np.flatnonzero(trees.left != trees.right)
    threshold = np.zeros_like(trees.threshold)
    threshold[splits] = list(
        map(bins.highest_value, trees.feature[splits], trees.threshold[splits])
    )
    return replace(
        trees,
        features=examples.names,
        feature=bins.columns[trees.feature],
        threshold=threshold,
    )


def fit_in_jvm(estimator: JavaEstimator, df: DataFrame) -> JavaObject:
    """Fit the estimator and return the raw JVM model, as wrapping each tree in Python blocks concurrent fits."""
    return estimator._fit_java(df)


def _fit_boosted_trees_on_shards(
    examples: Examples, rounds: Iterable[RandomForestRegressor], learning_rate: float
) -> TreeEnsemble:
    shards, trees = examples.sharded(), []
    for forest in rounds:
        subset_strategy = forest.getFeatureSubsetStrategy()
        n_candidates = math.ceil(
            len(shards.bins.columns)
            * (1 if subset_strategy == "all" else float(subset_strategy))
        )
        new_trees = grow_trees(
            shards,
            _GradientHistogramBuilder(
                tuple(trees), shards.bins, forest.getSubsamplingRate(), n_candidates
            ),
            n_trees=forest.getNumTrees(),
            max_depth=forest.getMaxDepth(),
            n_tried=n_candidates,
            seed=forest.getSeed(),
            min_leaf_rows=forest.getMinInstancesPerNode(),
        )
        trees += [replace(tree, value=learning_rate * tree.value) for tree in new_trees]

    def compute_shard_totals(
        shard: Shard, fitted_trees: Sequence[Tree]
    ) -> Iterator[np.ndarray]:
        for tree in fitted_trees:
            leaves = tree.reached(shard.bins)
            yield np.array(
                [
                    np.bincount(leaves, weights, len(tree.left))
                    for weights in (None, shard.weights)
                ]
            )

    totals = np.hstack(
        [
            hist.reshape(2, -1)
            for hist in aggregate_histograms(shards, trees, compute_shard_totals)
        ]
    )
    return _fill_internal_nodes(to_ensemble(trees, shards.bins, examples.names), totals)


@dataclass(frozen=True)
class _GradientHistogramBuilder:
    """Builds count, Hessian and gradient histograms over each tree's row sample, given the ``earlier`` trees."""

    earlier: Sequence[Tree]
    bins: Bins
    row_fraction: float
    n_tried: int

    def __call__(self, shard: Shard, trees: Sequence[Tree]) -> Iterator[np.ndarray]:
        with np.errstate(over="ignore"):
            residuals = shard.labels - 1 / (
                1 + np.exp(-sum_leaf_values(self.earlier, shard.bins))
            )
        hessians = np.maximum(
            abs(residuals) * np.maximum(1 - abs(residuals), 1 / MAX_RESPONSE),
            _MIN_HESSIAN,
        )
        # Pack each row's Hessian and gradient into a complex number to accumulate both in one operation.
        terms = shard.weights * (hessians + 1j * residuals)
        n_open = max(tree.n_open for tree in trees)
        batch_size = max(1, _MAX_CELLS // (n_open * len(shard.bins) * N_BINS))
        for tree_batch in (
            trees[start : start + batch_size]
            for start in range(0, len(trees), batch_size)
        ):
            for tree, sums in zip(
                tree_batch, self._sums(shard, tree_batch, n_open, terms)
            ):
                yield sums[
                    :,
                    np.arange(tree.n_open)[:, None],
                    tree.tried_columns(len(shard.bins), self.n_tried),
                ]

    def _sums(
        self, shard: Shard, trees: Sequence[Tree], n_open: int, terms: np.ndarray
    ) -> np.ndarray:
        """Return histogram sums indexed by tree, statistic, open node, column and bin.

        A row contributes the same terms to every tree, so it is aggregated once per tree group, keyed by the
        combination of nodes it reaches, and once per feature bundle, keyed by its code. If one code covers most of the
        rows, its sums are derived by subtracting the other codes from the totals.
        """
        bundles, (combinations, groups) = BundledBins.of(shard.bins), zip(
            *self._teams(shard, trees, n_open)
        )
        node_masks = [
            1.0 * (nodes[..., None] == np.arange(n_open) + 1).reshape(len(nodes), -1)
            for nodes in groups
        ]
        buffer = np.empty(len(terms), int)

        def sum_by_node(
            codes: np.ndarray,
            n_codes: int,
            row_terms: np.ndarray,
            *row_combinations: np.ndarray,
        ) -> np.ndarray:
            group_sums, cells = [], buffer[: len(codes)]
            for combination, mask in zip(row_combinations, node_masks):
                cells[:] = (
                    codes.astype(np.min_scalar_type(MAX_CODES * len(mask))) * len(mask)
                    + combination
                )
                cell_sums = np.zeros(n_codes * len(mask), complex)
                np.add.at(cell_sums, cells, row_terms)
                joint_hist = np.array(
                    [
                        np.bincount(cells, minlength=len(cell_sums)),
                        cell_sums.real,
                        cell_sums.imag,
                    ]
                )
                group_sums.append(joint_hist.reshape(-1, len(mask)) @ mask)
            return np.hstack(group_sums).reshape(3, n_codes, -1)

        totals = sum_by_node(np.zeros(len(terms), np.uint8), 1, terms, *combinations)[
            :, 0
        ]
        sums = np.empty((3, len(bundles), N_BINS, len(trees), n_open))
        for bundle_idx, codes in enumerate(bundles.codes):
            columns, n_codes = (
                np.flatnonzero(bundles.bundle_of == bundle_idx),
                int(codes.max()) + 1,
            )
            bins = bundles.bin_of[columns, :n_codes]
            default_code = int(
                (bins == self.bins.fullest[columns, None]).sum(axis=0).argmax()
            )
            if 2 * np.count_nonzero(is_non_default := codes != default_code) < len(
                codes
            ):
                rows = np.flatnonzero(is_non_default)
                by_code = sum_by_node(
                    codes.take(rows),
                    n_codes,
                    *(arr.take(rows) for arr in (terms, *combinations)),
                )
                by_code[:, default_code] = totals - by_code.sum(axis=1)
            else:
                by_code = sum_by_node(codes, n_codes, terms, *combinations)
            is_in_bin = 1.0 * (bins[:, None] == np.arange(N_BINS)[:, None]).reshape(
                -1, n_codes
            )
            sums[:, columns] = (is_in_bin @ by_code).reshape(
                3, len(columns), *sums.shape[2:]
            )
        return sums.transpose(3, 0, 4, 1, 2)

    def _teams(
        self, shard: Shard, trees: Sequence[Tree], n_open: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group consecutive trees, yielding each row's combination id and each combination's open node in each tree.

        Open nodes are numbered from 1, and 0 means that the tree did not sample the row or has already assigned it to
        a leaf. Only observed combinations get an id. Trees in a round have similar splits, so many fit in one group.
        """
        n_rows, base = len(shard.labels), n_open + 1
        max_combinations = np.clip(
            n_rows // (N_BINS * max(n_open, 3)), *_MAX_COMBINATIONS
        )

        def factorize(
            joint_codes: np.ndarray, prev_nodes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            joint_codes = joint_codes.astype(int)
            is_observed = np.bincount(joint_codes) > 0
            prev_codes, last_nodes = np.divmod(np.flatnonzero(is_observed), base)
            dense_ids = (is_observed.cumsum() - is_observed).astype(
                np.min_scalar_type(len(last_nodes))
            )
            return dense_ids.take(joint_codes), np.column_stack(
                [prev_nodes[prev_codes], last_nodes]
            )

        empty_group = np.zeros((1, 0), int)
        codes = np.zeros(n_rows, np.uint8)
        nodes = empty_group
        for tree in trees:
            is_sampled = (
                tree.row_draws(shard).random(n_rows, np.float32) < self.row_fraction
            )
            node_ids = tree.ends(shard.bins)
            open_nodes = (node_ids + 1 - tree.first_open) * (
                is_sampled & (node_ids >= tree.first_open)
            ).view(np.uint8)
            merged = factorize(
                codes.astype(np.min_scalar_type(len(nodes) * base)) * base + open_nodes,
                nodes,
            )
            if nodes.size and len(merged[1]) > max_combinations:
                yield codes, nodes
                merged = factorize(open_nodes, empty_group)
            codes, nodes = merged
        yield codes, nodes


def _compute_working_responses(df: DataFrame, trees: TreeEnsemble | None) -> DataFrame:
    """Replace each row's label with its Newton step on the log loss, and scale its weight by the Hessian."""
    margin = trees.totals_of(F.col(FEATURES)) if trees else F.lit(0.0)
    residual = f"({LABEL} - 1 / (1 + exp(-margin)))"
    hessian = f"greatest(abs({residual}) * greatest(1 - abs({residual}), 1 / {MAX_RESPONSE}), {_MIN_HESSIAN})"
    return df.withColumn("margin", margin).select(
        F.expr(f"{residual} / {hessian} AS {LABEL}"),
        F.expr(f"{WEIGHT} * {hessian} AS {WEIGHT}"),
        array_to_vector(F.expr(f"cast({FEATURES} AS array<double>)")).alias(FEATURES),
    )


def _parse_debug_string(forest: JavaObject, names: list[str]) -> TreeEnsemble:
    """Parse the forest's splits and leaves from its debug string. Saving the model would take seven Spark jobs."""
    roots, nodes, split_stack = [], [], []
    for keyword, feature, number in _DEBUG_STRING_PATTERN.findall(
        forest.toDebugString()
    ):
        node_id = len(nodes)
        if keyword == "Tree":
            roots.append(node_id)
        elif keyword == "If":
            nodes.append(
                {
                    "feature": int(feature),
                    "threshold": float(number),
                    "left": node_id + 1,
                    "value": 0.0,
                }
            )
            split_stack.append(nodes[-1])
        elif keyword == "Else":
            split_stack.pop()["right"] = node_id
        else:
            nodes.append(
                {
                    "feature": 0,
                    "threshold": 0.0,
                    "left": node_id,
                    "right": node_id,
                    "value": float(number),
                }
            )
    if len(nodes) != forest.totalNumNodes():
        raise RuntimeError("This version of MLlib prints its trees in an unknown form.")
    fields = {name: np.array([node[name] for node in nodes]) for name in nodes[0]}
    placeholders = {
        "missing_left": np.ones(len(nodes), bool),
        "cover": np.zeros(len(nodes), int),
    }
    return TreeEnsemble(names, np.array(roots), **fields, **placeholders)


def _compute_leaf_totals(trees: TreeEnsemble, df: DataFrame) -> np.ndarray:
    """Return the row count and total weight of each leaf, indexed by node."""

    def compute_batch_totals(batch: pa.RecordBatch) -> np.ndarray:
        totals = np.zeros((2, len(trees.value)))
        weights = batch[WEIGHT].to_numpy()
        for block, leaves in trees.leaves(
            to_numpy_matrix(batch[FEATURES], len(trees.features))
        ):
            np.add.at(totals[0], leaves.ravel(), 1.0)
            np.add.at(
                totals[1], leaves.ravel(), weights[block].repeat(len(trees.roots))
            )
        return totals

    return sum_matrices(df, compute_batch_totals)


def _fill_internal_nodes(trees: TreeEnsemble, leaf_totals: np.ndarray) -> TreeEnsemble:
    """Set each node's cover to its row count, and each internal node's value to the weighted mean of its leaves."""
    (cover, weight), value = leaf_totals, trees.value.copy()
    for nodes in reversed(trees.levels()):
        splits = nodes[trees.left[nodes] != nodes]
        children = np.array([trees.left[splits], trees.right[splits]])
        cover[splits], weight[splits] = cover[children].sum(axis=0), weight[
            children
        ].sum(axis=0)
        value[splits] = (weight[children] * value[children]).sum(axis=0) / weight[
            splits
        ]
    return replace(trees, value=value, cover=cover.astype(int))
