"""Brute-force reference implementations of the library's computations in NumPy and pandas."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tests.helpers import read_pandas

Tree = Sequence[Mapping]


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive (defaulted) row with every negative (repaid) row."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def find_nearest_neighbours(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Find each query's ``k`` nearest candidates by exhaustive search. Both DataFrames are indexed by id."""
    rows = []
    ids = candidates.index.to_numpy()
    points = np.ascontiguousarray(candidates.to_numpy(float))
    for query_id, vector in zip(queries.index, queries.to_numpy(float)):
        distances = np.sqrt(np.square(points - vector).sum(axis=1))
        nearest = np.lexsort((ids, distances))[:k]
        rows += [
            (query_id, rank, ids[idx], distances[idx])
            for rank, idx in enumerate(nearest, start=1)
        ]
    return pd.DataFrame(
        sorted(rows), columns=["query_id", "rank_no", "neighbour_id", "distance"]
    )


def read_numeric_features(directory: str, name: str) -> pd.DataFrame:
    """Read the numeric features of an application table, indexed by applicant id."""
    table = (
        read_pandas(directory, name)
        .set_index("sk_id_curr")
        .drop(columns="target", errors="ignore")
    )
    return table.select_dtypes("number").astype(float)


def impute_and_scale(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    """Apply median imputation and min-max scaling fitted on ``train_df``. All-null columns stay NaN."""
    value_range = (train_df.max() - train_df.min()).replace(0, 1)
    return (df.fillna(train_df.median()) - train_df.min()) / value_range


def read_trees(directory: str, name: str) -> list[Tree]:
    rows = pq.read_table(f"{directory}/model_trees.parquet").to_pylist()
    return [row["nodes"] for row in rows if row["model_name"] == name]


def predict_tree(tree: Tree, row: Mapping, node_idx: int = 0) -> float:
    """Return the row's leaf value. If a split feature is absent from the row, weight both branches by cover."""
    node = tree[node_idx]
    if node["feature"] is None:
        return node["leaf_value"]
    children = node["left_child"], node["right_child"]
    if node["feature"] not in row:
        return sum(
            tree[child]["cover"] / node["cover"] * predict_tree(tree, row, child)
            for child in children
        )
    value = row[node["feature"]]
    goes_left = (
        value <= node["threshold"]
        if value is not None and math.isfinite(value)
        else node["missing_left"]
    )
    return predict_tree(tree, row, children[0 if goes_left else 1])


def margin(trees: Sequence[Tree], row: Mapping) -> float:
    return sum(predict_tree(tree, row) for tree in trees)


def compute_shapley_values(
    trees: Sequence[Tree], row: Mapping, background: Sequence[Mapping] = ({},)
) -> dict[str, float]:
    """Compute Shapley values by enumerating every subset of each tree's features.

    Without background data, absent features are marginalized using node cover.
    """
    phi = {}
    for tree in trees:

        def evaluate_coalition(coalition: Sequence[str]) -> float:
            fixed_values = {feature: row[feature] for feature in coalition}
            return np.mean(
                [
                    predict_tree(tree, {**background_row, **fixed_values})
                    for background_row in background
                ]
            )

        for feature, value in _compute_exact_shapley(
            sorted({node["feature"] for node in tree} - {None}), evaluate_coalition
        ).items():
            phi[feature] = phi.get(feature, 0.0) + value
    return phi


def _compute_exact_shapley(
    features: list[str], value_fn: Callable[[Sequence[str]], float]
) -> dict[str, float]:
    n = len(features)
    values = {
        frozenset(coalition): value_fn(coalition)
        for size in range(n + 1)
        for coalition in combinations(features, size)
    }
    return {
        feature: sum(
            (values[coalition | {feature}] - values[coalition])
            / (n * math.comb(n - 1, len(coalition)))
            for coalition in values
            if feature not in coalition
        )
        for feature in features
    }
