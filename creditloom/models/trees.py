"""Decision tree ensembles in the scoring service's storage format, and batch scoring of DataFrames.

A model consists of the rows with one ``model_name`` in the ``model_trees`` table, one row per tree. Each row's
``nodes`` list starts with the root and references children by list index.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.matrices import to_numpy_matrix
from creditloom.functions.sql_text import columns_as_array
from creditloom.sources.tables import table_path, write_table

MODEL_TABLE = "model_trees"
MODEL_SCHEMA = (
    "tree_id long, model_name string, nodes array<struct<feature: string, threshold: double, "
    "missing_left: boolean, left_child: int, right_child: int, leaf_value: double, cover: long>>"
)
# The basic model reads raw application columns; the full model reads the feature table.
BASIC_MODEL, FULL_MODEL = "basic", "full"

# A model is sent to every executor. These limits keep it under about 250 MB.
MAX_TREES = 20_000
MAX_NODES = 5_000_000
_BLOCK_VALUES = 32_768


class MissingFeaturesError(ValueError):
    """Raised when the model splits on columns that are missing from the table being scored."""


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive tree ensemble, stored as parallel arrays with one element per node.

    At a split, a row goes to ``left`` if its value of ``features[feature]`` is at most ``threshold``, and to
    ``right`` otherwise. Null and infinite values follow ``missing_left``. A leaf's children point to the leaf itself.
    """

    features: Sequence[str]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def __post_init__(self) -> None:
        if len(self.roots) > MAX_TREES or len(self.value) > MAX_NODES:
            raise ValueError(
                f"A model may have at most {MAX_TREES} trees and {MAX_NODES} nodes."
            )

    @classmethod
    def from_nodes(
        cls, trees: pa.ListArray, features: Sequence[str] | None = None
    ) -> Self:
        """Build an ensemble from one node list per tree. ``features`` defaults to the sorted split feature names."""
        nodes = trees.flatten()
        sizes = trees.value_lengths().to_numpy()
        roots = sizes.cumsum() - sizes
        if features is None:
            features = sorted(nodes.field("feature").drop_null().unique().to_pylist())

        def fill_nulls(column: pa.Array, fill_value: float) -> np.ndarray:
            return column.fill_null(fill_value).to_numpy(zero_copy_only=False)

        def get_child_indices(field_name: str) -> np.ndarray:
            child = fill_nulls(nodes.field(field_name), -1)
            return np.where(
                child < 0, np.arange(len(nodes)), child + roots.repeat(sizes)
            )

        return cls(
            features=list(features),
            roots=roots,
            feature=fill_nulls(
                pc.index_in(nodes.field("feature"), pa.array(features, pa.string())), 0
            ),
            threshold=fill_nulls(nodes.field("threshold"), 0.0),
            missing_left=fill_nulls(nodes.field("missing_left"), True),
            left=get_child_indices("left_child"),
            right=get_child_indices("right_child"),
            value=fill_nulls(nodes.field("leaf_value"), 0.0),
            cover=fill_nulls(nodes.field("cover"), 0),
        )

    def to_nodes(self) -> pa.ListArray:
        """Convert the ensemble to one node list per tree, dropping unreachable nodes."""
        reachable = np.sort(np.concatenate(self.levels()))
        offsets = np.searchsorted(reachable, [*self.roots, len(self.value)])
        is_leaf = self.left[reachable] == reachable

        def to_local_indices(children: np.ndarray) -> np.ndarray:
            return (
                np.searchsorted(reachable, children[reachable])
                - offsets[:-1].repeat(np.diff(offsets))
            ).astype(np.int32)

        fields = {
            "feature": pa.array(self.features, pa.string()).take(
                pa.array(self.feature[reachable], mask=is_leaf)
            ),
            "threshold": pa.array(self.threshold[reachable], mask=is_leaf),
            "missing_left": pa.array(self.missing_left[reachable], mask=is_leaf),
            "left_child": pa.array(to_local_indices(self.left), mask=is_leaf),
            "right_child": pa.array(to_local_indices(self.right), mask=is_leaf),
            "leaf_value": pa.array(self.value[reachable], mask=~is_leaf),
            "cover": pa.array(self.cover[reachable]),
        }
        nodes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), nodes)

    def levels(self) -> list[np.ndarray]:
        """Return the node indices at each depth, starting with the roots."""
        levels = [self.roots]
        while (splits := levels[-1][self.left[levels[-1]] != levels[-1]]).size:
            if len(levels) > len(self.value):
                raise ValueError("The model's nodes do not form trees.")
            levels.append(np.union1d(self.left[splits], self.right[splits]))
        return levels

    def pruned(self, n_trees: int, max_depth: int) -> Self:
        """Return the first ``n_trees`` trees, with the nodes at ``max_depth`` turned into leaves."""
        truncated = replace(self, roots=self.roots[:n_trees])
        levels = truncated.levels()
        if len(levels) <= max_depth + 1:
            return truncated
        left, right = self.left.copy(), self.right.copy()
        left[levels[max_depth]] = right[levels[max_depth]] = levels[max_depth]
        return replace(truncated, left=left, right=right)

    def values_along(self, unpruned: Self) -> np.ndarray | None:
        """Return this ensemble's values indexed by the leaf reached in ``unpruned``, or None if not pruned from it."""
        if any(
            getattr(self, name) is not getattr(unpruned, name)
            for name in ("feature", "threshold", "missing_left")
        ):
            return None
        nodes = np.concatenate(self.levels())
        terminal = np.arange(len(self.value))
        splits = nodes[self.left[nodes] != nodes]
        has_same_roots = np.array_equal(self.roots, unpruned.roots[: len(self.roots)])
        if not has_same_roots or (self.left[splits] != unpruned.left[splits]).any():
            return None
        for level in unpruned.levels():
            collapsed = level[self.left[terminal[level]] == terminal[level]]
            terminal[unpruned.left[collapsed]] = terminal[unpruned.right[collapsed]] = (
                terminal[collapsed]
            )
        return self.value[terminal]

    def followed_by(self, other: Self) -> Self:
        """Concatenate this ensemble with another one that uses the same features."""
        shifted = {
            name: getattr(other, name) + len(self.value)
            for name in ("roots", "left", "right")
        }
        arrays = {
            name: array
            for name, array in (vars(other) | shifted).items()
            if name != "features"
        }
        return replace(
            self,
            **{
                name: np.append(getattr(self, name), array)
                for name, array in arrays.items()
            },
        )

    def leaves(self, rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """For each block of feature rows, yield its slice and the leaf index that each row reaches in each tree."""
        # If values are missing, duplicate each feature, filled with +inf and -inf, so a split needs only one comparison.
        has_missing = not np.isfinite(rows).all()
        column = (
            2 * self.feature.astype(int) + self.missing_left
            if has_missing
            else self.feature.astype(int)
        )
        children = np.column_stack([self.left, self.right]).ravel()
        depth = len(self.levels()) - 1
        block_size = max(1, _BLOCK_VALUES // len(self.roots))
        for start in range(0, len(rows), block_size):
            block = rows[start : start + block_size, :, None]
            flat_values = (
                np.where(np.isfinite(block), block, [np.inf, -np.inf])
                if has_missing
                else block
            ).ravel()
            row_offsets = np.arange(len(block))[:, None] * (
                len(flat_values) // len(block)
            )
            node = np.tile(self.roots, (len(block), 1))
            for _ in range(depth):
                goes_right = flat_values.take(
                    row_offsets + column.take(node)
                ) > self.threshold.take(node)
                node = children.take(2 * node + goes_right)
            yield slice(start, start + block_size), node

    def totals(self, rows: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values across all trees for each feature row."""
        totals = np.empty(len(rows))
        for block, leaves in self.leaves(rows):
            totals[block] = self.value.take(leaves).sum(axis=1)
        return totals

    def totals_of(self, features: Column) -> Column:
        """Apply :meth:`totals` to a column of feature arrays using an Arrow UDF."""

        @F.arrow_udf("double")
        def margin(rows: pa.Array) -> pa.Array:
            return pa.array(self.totals(to_numpy_matrix(rows, len(self.features))))

        return margin(features)

    def inputs(self, df: DataFrame) -> Column:
        """Return the model's features as an array column, checking that ``df`` has all of them."""
        available = {column.lower() for column in df.columns}
        if missing := [
            feature for feature in self.features if feature.lower() not in available
        ]:
            raise MissingFeaturesError(
                f"The model splits on features that the table lacks: {missing}"
            )
        return columns_as_array(self.features)


def with_margin(df: DataFrame, trees: TreeEnsemble) -> DataFrame:
    """Add ``margin``, the model's log-odds of default, without a shuffle.

    Only the model's features are sent to Python, in Arrow batches. A single ``CASE`` expression would exceed the
    JVM's size limit for generated methods with as few as a hundred small trees.
    """
    return df.withColumn("margin", trees.totals_of(trees.inputs(df)))


def load_trees(
    spark: SparkSession, folder: str, name: str, features: Sequence[str] | None = None
) -> TreeEnsemble:
    """Load the named model from the ``model_trees`` table in ``folder``."""
    models_df = spark.read.schema(MODEL_SCHEMA).parquet(table_path(folder, MODEL_TABLE))
    trees = (
        models_df.filter(F.col("model_name") == name)
        .orderBy("tree_id")
        .limit(MAX_TREES + 1)
        .toArrow()
    )
    if not trees.num_rows:
        raise LookupError(
            f"There is no model called {name!r} in {table_path(folder, MODEL_TABLE)}."
        )
    return TreeEnsemble.from_nodes(trees["nodes"].combine_chunks(), features)


def save_trees(
    spark: SparkSession, trees: TreeEnsemble, folder: str, name: str
) -> None:
    """Write the model as the ``model_trees`` table in ``folder``."""
    n_trees = len(trees.roots)
    table = pa.table(
        {
            "tree_id": range(n_trees),
            "model_name": [name] * n_trees,
            "nodes": trees.to_nodes(),
        }
    )
    write_table(spark.createDataFrame(table), folder, MODEL_TABLE)
