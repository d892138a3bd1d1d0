"""Tests for tree ensemble scoring and SHAP explanations against a row-by-row brute-force reference."""

import json
import random
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from creditloom.features.table import build_core_features, unlabelled
from creditloom.models.trees import (
    MODEL_SCHEMA,
    MissingFeaturesError,
    TreeEnsemble,
    load_trees,
    save_trees,
    with_margin,
)
from creditloom.plans import explanation
from creditloom.sources.tables import local_table, read_table, read_tables, write_table
from tests import brute_force
from tests.helpers import symlink_tables, read_pandas

FEATURES = ["a", "b", "c", "d"]
SCHEMA = "a double, b double, c double, d double"


def make_random_tree(
    rng: random.Random, thresholds: dict[str, list[float]], max_depth: int
) -> list[dict]:
    """Build a random unbalanced tree whose paths may split on the same feature more than once."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_id = len(nodes)
        node = dict.fromkeys(
            ["feature", "threshold", "missing_left", "left_child", "right_child"]
        )
        nodes.append(node)
        if remaining_depth == 0 or (node_id and rng.random() < 0.2):
            node.update(leaf_value=rng.uniform(-1, 1), cover=rng.randint(1, 50))
        else:
            feature = rng.choice(list(thresholds))
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            node.update(feature=feature, threshold=rng.choice(thresholds[feature]))
            node.update(
                missing_left=rng.random() < 0.5, left_child=left, right_child=right
            )
            node.update(
                leaf_value=None, cover=nodes[left]["cover"] + nodes[right]["cover"]
            )
        return node_id

    build_subtree(max_depth)
    return nodes


@pytest.fixture(scope="module")
def trees():
    rng = random.Random(0)
    return [
        make_random_tree(rng, dict.fromkeys(FEATURES, [0.0, 1.0, 2.0]), depth)
        for depth in (5, 0, 1, 3, 7)
    ]


@pytest.fixture(scope="module")
def model(trees):
    return TreeEnsemble.from_nodes(pa.array(trees))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        tuple(rng.choices([None, inf, -inf, -1.0, 0.0, 1.0, 1.5, 3.0], k=4))
        for _ in range(25)
    ]


@pytest.fixture(scope="module")
def small_models_dir(spark, awkward_dir, tmp_path_factory):
    """Data directory with the edge-case tables and synthetic models small enough for brute-force SHAP."""
    data_dir = symlink_tables(
        awkward_dir, tmp_path_factory.mktemp("small-models"), without="model_trees"
    )
    basic_splits = {
        "ext_source_2": [0.4, 0.6],
        "own_car_age": [8.0],
        "days_birth": [-15000.0],
        "amt_credit": [4e5],
    }
    full_splits = {
        "ext_source_3": [0.5],
        "instal_payment_perc_mean": [0.98],
        "cc_count": [20.0],
        "payment_rate": [0.05],
    }
    rng = random.Random(2)
    model_specs = [("basic", basic_splits), ("full", full_splits)] * 4
    trees = [
        (tree_id, name, make_random_tree(rng, splits, 4))
        for tree_id, (name, splits) in enumerate(model_specs)
    ]
    write_table(local_table(spark, trees, MODEL_SCHEMA), data_dir, "model_trees")
    return data_dir


def compute_expected_shap_values(
    data_dir: str, model_name: str, pdf: pd.DataFrame, background=({},)
) -> pd.DataFrame:
    trees = brute_force.read_trees(data_dir, model_name)
    shap_values = [
        brute_force.compute_shapley_values(trees, row, background)
        for row in pdf.to_dict("records")
    ]
    return (
        pd.DataFrame(shap_values, index=pdf.sk_id_curr).sort_index().sort_index(axis=1)
    )


def test_margins_respect_thresholds_and_missing_values(table, trees, model, rows):
    for row in with_margin(table(rows, SCHEMA), model).collect():
        assert row.margin == pytest.approx(brute_force.margin(trees, row.asDict()))


def test_save_and_load_preserves_all_nodes(spark, trees, model, tmp_path):
    save_trees(spark, model, str(tmp_path), "mine")
    assert load_trees(spark, str(tmp_path), "mine").to_nodes().to_pylist() == trees
    with pytest.raises(LookupError, match="'theirs'"):
        load_trees(spark, str(tmp_path), "theirs")


def test_missing_features_error_lists_feature_names(table, model):
    with pytest.raises(MissingFeaturesError, match="'b', 'd'"):
        with_margin(table([], "a double, c double"), model)


def test_attributions_and_top_reasons_match_brute_force(spark, small_models_dir):
    applicants = read_pandas(small_models_dir, "application_test")
    expected_shap = compute_expected_shap_values(small_models_dir, "basic", applicants)
    actual = explanation.tree_attributions(spark, small_models_dir).toPandas()
    np.testing.assert_allclose(
        actual.pivot(index="sk_id_curr", columns="feature", values="phi"),
        expected_shap,
        atol=1e-12,
    )

    reasons = (
        explanation.top_reasons(spark, small_models_dir, n=3)
        .toPandas()
        .sort_values(["sk_id_curr", "rank_no"])
    )
    np.testing.assert_allclose(
        reasons.phi.abs(),
        -np.sort(-expected_shap.abs(), axis=1)[:, :3].ravel(),
        atol=1e-12,
    )
    for row in reasons.itertuples():
        assert row.phi == pytest.approx(expected_shap.loc[row.sk_id_curr, row.feature])
        np.testing.assert_equal(
            row.feature_value,
            applicants.set_index("sk_id_curr").loc[row.sk_id_curr, row.feature],
        )


def test_global_importance_and_background_attributions_match_brute_force(
    spark, small_models_dir
):
    population = read_pandas(small_models_dir, "application_train")
    expected = (
        compute_expected_shap_values(small_models_dir, "basic", population)
        .abs()
        .mean()
        .sort_values(ascending=False)
    )
    importance = (
        explanation.global_importance(spark, small_models_dir)
        .toPandas()
        .sort_values("rank_no")
    )
    assert list(importance.feature) == list(expected.index)
    np.testing.assert_allclose(importance.mean_abs_phi, expected)

    expected_shap = compute_expected_shap_values(
        small_models_dir, "basic", population.head(10), population.to_dict("records")
    )
    actual = explanation.background_attributions(spark, small_models_dir).toPandas()
    actual = actual.pivot(index="sk_id_curr", columns="feature", values="phi")
    assert len(actual) == len(population)
    np.testing.assert_allclose(
        actual.loc[expected_shap.index], expected_shap, atol=1e-12
    )


def test_refusal_reasons_count_highest_shap_feature_per_applicant(
    spark, small_models_dir
):
    portfolio = unlabelled(
        build_core_features(read_tables(spark, small_models_dir))
    ).toPandas()
    trees = brute_force.read_trees(small_models_dir, "full")
    refused = portfolio[
        [brute_force.margin(trees, row) > 0 for row in portfolio.to_dict("records")]
    ]
    expected_shap = compute_expected_shap_values(small_models_dir, "full", refused)
    actual = (
        explanation.refusal_reasons(spark, small_models_dir)
        .toPandas()
        .set_index("feature")
        .sort_index()
    )
    assert 0 < len(refused) < len(portfolio) and set(actual.n_refused) == {len(refused)}
    assert list(actual.n_main_reason) == [
        sum(expected_shap.idxmax(axis=1) == feature) for feature in expected_shap
    ]
    np.testing.assert_allclose(actual.mean_phi, expected_shap.mean())


def test_stored_model_attributions_and_base_value_sum_to_margin(spark, awkward_dir):
    trees = brute_force.read_trees(awkward_dir, "basic")
    applicants = (
        read_pandas(awkward_dir, "application_test")
        .sort_values("sk_id_curr")
        .to_dict("records")
    )
    actual = (
        explanation.tree_attributions(spark, awkward_dir)
        .toPandas()
        .groupby("sk_id_curr")
    )
    assert list(actual.margin.max()) == [
        brute_force.margin(trees, row) for row in applicants
    ]
    np.testing.assert_allclose(
        actual.phi.sum() + actual.base_value.max(), actual.margin.max(), atol=1e-12
    )
