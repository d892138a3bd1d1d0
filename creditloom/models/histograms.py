"""Histogram-based training of many trees on a large dataset, using sums per node, column and bin.

One pass grows every tree by one level. Each task builds histograms for its shard, the histograms are shuffled by tree,
and the receiving task picks the splits that most reduce the weighted variance, as MLlib does. Only the splits are
collected to the driver. MLlib would vectorise, validate and bin every row again for each fit, and then scan its values
once per tree.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from creditloom.functions.matrices import to_arrays
from creditloom.models.shards import Shard, ShardedDataset
from creditloom.models.trees import TreeEnsemble
from creditloom.operators.bins import N_BINS, Bins
from creditloom.operators.sums import FAN_IN

_BYTE_VALUES = 256
# Trees share one value lookup table as long as it has at most this many node combinations.
_MAX_JOINT_NODES = 4096
# A variance reduction below this threshold is only rounding error.
_MIN_GAIN = 1e-18
_HISTOGRAM_SCHEMA = "tree long, task long, kind string, n_bytes long, sums binary"
_ROW_DRAWS, _COLUMN_DRAWS = range(2)


@dataclass(frozen=True)
class Tree:
    """A decision tree on binned features, stored in level order. The last ``n_open`` nodes can still be split.

    A row goes to ``left`` if its bin for ``feature`` is at most ``cut``, and to ``left + 1`` otherwise. A leaf is its
    own left child and has a cut that no bin exceeds.
    """

    seed: tuple[int, int]
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    n_open: int = 1
    depth: int = 0

    @classmethod
    def root(cls, seed: tuple[int, int]) -> Self:
        """Create a tree with only a root node."""
        return cls(
            seed,
            np.zeros(1, int),
            np.full(1, N_BINS, np.uint8),
            np.zeros(1, int),
            np.zeros(1),
            np.zeros(1),
        )

    @property
    def first_open(self) -> int:
        """The index of the first open node, which equals the number of finalised nodes."""
        return len(self.left) - self.n_open

    def row_draws(self, shard: Shard) -> np.random.Generator:
        """Return the random generator for this tree's row sample of a shard, seeded identically in every pass."""
        return np.random.default_rng([_ROW_DRAWS, shard.number, *self.seed])

    def tried_columns(self, width: int, n_tried: int) -> np.ndarray:
        """Sample candidate columns for each open node. The result is sorted and identical in every task."""
        random_keys = np.random.default_rng(
            [_COLUMN_DRAWS, self.depth, *self.seed]
        ).random((self.n_open, width))
        return np.sort(random_keys.argpartition(n_tried - 1)[:, :n_tried])

    def reached(self, bins: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf index for each row of a shard, or only for ``rows`` if given."""
        n_rows = bins.shape[1]
        if len(self.left) < _BYTE_VALUES:
            return (
                self.ends(bins) if rows is None else self.ends(bins).take(rows)
            ).astype(int)
        rows = np.arange(n_rows) if rows is None else rows
        offsets = self.feature * n_rows
        node = np.zeros(len(rows), int)
        for _ in range(self.depth):
            node = self.left.take(node) + (
                bins.take(offsets.take(node) + rows) > self.cut.take(node)
            )
        return node

    def ends(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for all rows like :meth:`reached`, but as uint8 if the tree is small enough."""
        if len(self.left) >= _BYTE_VALUES:
            return self.reached(bins)
        return (
            self._ends_below(0, bins)
            if self.cut[0] < N_BINS
            else np.zeros(bins.shape[1], np.uint8)
        )

    def _ends_below(self, node: int, bins: np.ndarray) -> np.ndarray | np.uint8:
        """Return leaf indices under ``node``. With few splits, whole-column comparisons beat per-row lookups."""
        if self.cut[node] == N_BINS:
            return np.uint8(node)
        left, right = (
            self._ends_below(self.left[node] + side, bins) for side in range(2)
        )
        leaves = (bins[self.feature[node]] > self.cut[node]).view(np.uint8)
        if left.ndim or right.ndim:
            leaves *= right - left
        leaves += left
        return leaves

    def deepened(self, splits: np.ndarray) -> Self:
        """Return the tree grown by one level, given the :func:`_find_best_splits` result for its open nodes."""
        column, bin_threshold, *node_stats = splits.reshape(-1, self.n_open)
        values = np.array(node_stats[:3])
        covers = np.array(node_stats[3:])
        is_split = bin_threshold < N_BINS
        parents = self.first_open + np.flatnonzero(is_split)
        children = len(self.left) + np.arange(2 * is_split.sum())
        feature = np.append(self.feature, np.zeros_like(children))
        left = np.append(self.left, children)
        cut = np.append(self.cut, np.full(len(children), N_BINS, np.uint8))
        feature[parents], cut[parents], left[parents] = (
            column[is_split],
            bin_threshold[is_split],
            children[::2],
        )
        value, cover = (
            np.concatenate(
                [existing[: self.first_open], new[0], new[1:, is_split].T.ravel()]
            )
            for existing, new in ((self.value, values), (self.cover, covers))
        )
        return Tree(
            self.seed, feature, cut, left, value, cover, len(children), self.depth + 1
        )


# Yields a shard's histogram for each tree in order, indexed by statistic, open node, sampled column and bin.
HistogramFn = Callable[[Shard, Sequence[Tree]], Iterable[np.ndarray]]


def grow_trees(
    shards: ShardedDataset,
    histogram_fn: HistogramFn,
    *,
    n_trees: int,
    max_depth: int,
    n_tried: int,
    seed: int,
    min_leaf_rows: int = 1,
    moments: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> list[Tree]:
    """Grow trees level by level, sampling ``n_tried`` candidate columns at every split.

    ``moments`` converts the histogram statistics to row count, total weight and weighted response sum.
    """
    trees = [Tree.root((tree_id, seed % 2**64)) for tree_id in range(n_trees)]
    width = len(shards.bins.columns)

    def select_splits(tree: Tree, sums: np.ndarray) -> np.ndarray:
        histograms = moments(sums.reshape(-1, tree.n_open, n_tried, N_BINS))
        return _find_best_splits(
            histograms,
            tree.tried_columns(width, n_tried),
            min_leaf_rows if max_depth else np.inf,
        )

    while active := [
        index
        for index, tree in enumerate(trees)
        if tree.n_open and tree.depth < max(max_depth, 1)
    ]:
        for index, splits in zip(
            active,
            aggregate_histograms(
                shards, [trees[i] for i in active], histogram_fn, select_splits
            ),
            strict=True,
        ):
            trees[index] = trees[index].deepened(splits)
    return trees


def aggregate_histograms(
    shards: ShardedDataset,
    trees: Sequence[Tree],
    histogram_fn: HistogramFn,
    finalise_fn: Callable[[Tree, np.ndarray], np.ndarray] | None = None,
) -> list[np.ndarray]:
    """Sum each tree's histograms over all shards and return one flat array per tree.

    If given, ``finalise_fn`` is applied to each sum on the executors. Aggregation runs in stages with bounded fan-in,
    and the summation order is deterministic.
    """

    def compute_partials(shard: Shard) -> Iterator[pa.RecordBatch]:
        for index, sums in enumerate(histogram_fn(shard, trees)):
            yield _serialize_histogram(index, shard.number, sums)

    def merge_partials(partials: pa.Table) -> pa.Table:
        return pa.table(
            _serialize_histogram(
                partials["tree"][0].as_py(),
                partials["team"][0].as_py(),
                _merge_histograms(partials),
            )
        )

    def merge_final(partials: pa.Table) -> pa.Table:
        result = (
            finalise_fn(trees[partials["tree"][0].as_py()], _merge_histograms(partials))
            if finalise_fn
            else _merge_histograms(partials)
        )
        return pa.table(
            {"tree": partials["tree"][:1], "result": to_arrays(result.reshape(1, -1))}
        )

    partials_df = shards.map(compute_partials, _HISTOGRAM_SCHEMA)
    n_tasks = shards.count
    while n_tasks > FAN_IN:
        n_tasks = -(-n_tasks // FAN_IN)
        partials_df = (
            partials_df.withColumn("team", F.col("task") % n_tasks)
            .groupBy("tree", "team")
            .applyInArrow(merge_partials, _HISTOGRAM_SCHEMA)
        )
    results = (
        partials_df.groupBy("tree")
        .applyInArrow(merge_final, "tree long, result array<double>")
        .toArrow()
    )
    return [
        tree_result.values.to_numpy()
        for tree_result in results.sort_by("tree")["result"]
    ]


def sum_leaf_values(trees: Sequence[Tree], bins: np.ndarray) -> np.ndarray:
    """Return the sum of leaf values over all trees for each row of a shard."""
    totals = np.zeros(bins.shape[1])
    pending = list(reversed(trees))
    while pending:
        values = pending[-1].value
        joint_indices = pending.pop().ends(bins)
        while pending and len(values) * len(pending[-1].value) <= _MAX_JOINT_NODES:
            tree = pending.pop()
            joint_indices = joint_indices.astype(np.uint16, copy=False) * len(
                tree.value
            ) + tree.ends(bins)
            values = np.add.outer(values, tree.value).ravel()
        totals += values.take(joint_indices.astype(int))
    return totals


def to_ensemble(
    trees: Sequence[Tree], bins: Bins, names: Sequence[str]
) -> TreeEnsemble:
    """Convert trees that split on bin indices to an ensemble that splits on feature values."""
    sizes = np.array([len(tree.left) for tree in trees])
    roots = sizes.cumsum() - sizes
    thresholds = np.array(
        [np.pad(cuts, (0, N_BINS + 1 - len(cuts))) for cuts in bins.cuts]
    )
    nodes = (
        (tree.feature, tree.cut, tree.left + root, tree.value, tree.cover)
        for tree, root in zip(trees, roots)
    )
    feature, cut, left, value, cover = map(np.concatenate, zip(*nodes))
    return TreeEnsemble(
        features=names,
        roots=roots,
        feature=bins.columns[feature],
        threshold=thresholds[feature, cut],
        missing_left=np.ones(len(left), bool),
        left=left,
        right=left + (cut < N_BINS),
        value=value,
        cover=cover.astype(int),
    )


def _find_best_splits(
    histograms: np.ndarray, columns: np.ndarray, min_leaf_rows: float
) -> np.ndarray:
    """Find the split with the highest gain for each node.

    The result holds the column, the cut (``N_BINS`` if no split has a gain), and then the values and the row counts
    of the node and its two children.
    """
    cumulative = histograms.cumsum(axis=-1).reshape(3, -1)

    def get_child_stats(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        below = cumulative.take(indices, axis=1)
        return (
            below,
            cumulative.take(indices // N_BINS * N_BINS + N_BINS - 1, axis=1) - below,
        )

    non_empty_bins = np.flatnonzero(histograms[0] > 0)
    nodes = np.arange(len(columns))
    (below, above), gains = get_child_stats(non_empty_bins), np.zeros(
        (len(columns), columns.shape[1] * N_BINS)
    )
    is_valid = (np.minimum(below[0], above[0]) >= min_leaf_rows) & (
        np.minimum(below[1], above[1]) > 0
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        scaled_mean_diffs = (below[2] / below[1] - above[2] / above[1]) / (
            below[1] + above[1]
        )
        gains.put(
            non_empty_bins,
            np.where(is_valid, below[1] * above[1] * scaled_mean_diffs**2, 0),
        )
        best = gains.argmax(axis=1)
        left, right = get_child_stats(nodes * gains.shape[1] + best)
        counts, weights, response_sums = np.stack([left + right, left, right], axis=1)
        values = np.where(weights > 0, response_sums / weights, 0)
    cut = np.where(gains[nodes, best] > _MIN_GAIN, best % N_BINS, N_BINS)
    return np.vstack([columns[nodes, best // N_BINS], cut, values, counts])


def _serialize_histogram(tree: int, task: int, sums: np.ndarray) -> pa.RecordBatch:
    """Serialise a histogram for the shuffle in its original dtype, compressed because most bins are empty."""
    buffer = pa.py_buffer(np.ascontiguousarray(sums).ravel())
    fields = {
        "tree": [tree],
        "task": [task],
        "kind": [sums.dtype.str],
        "n_bytes": [buffer.size],
    }
    return pa.record_batch(
        fields | {"sums": [pa.compress(buffer, "zstd", asbytes=True)]}
    )


def _merge_histograms(partials: pa.Table) -> np.ndarray:
    ordered = partials.sort_by("task")
    total = np.float64(0)
    for sums, n_bytes, dtype in zip(
        ordered["sums"], ordered["n_bytes"].to_pylist(), ordered["kind"].to_pylist()
    ):
        total += np.frombuffer(pa.decompress(sums.as_buffer(), n_bytes, "zstd"), dtype)
    return total
