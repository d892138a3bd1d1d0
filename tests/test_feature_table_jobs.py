"""Tests for the jobs that prepare, compare, tune, publish and explain models trained on the full feature table."""

import numpy as np
import pandas as pd
import pytest

from creditloom.jobs import end_to_end, pruning
from creditloom.models.learners import Boosting
from creditloom.plans.features_sql import CORE_FEATURE_TABLE_SQL
from creditloom.sources.csv_files import write_csv
from creditloom.sources.tables import (
    read_document,
    read_table,
    read_tables,
    write_table,
)
from tests.helpers import read_pandas, rows_of, run_sql

SMALL_BOOSTING = Boosting(
    n_trees=6, learning_rate=0.03, row_fraction=0.8, column_fraction=0.8
)


def load_labelled_features(data_dir: str) -> pd.DataFrame:
    """Compute core features for labelled rows using the reference SQL, replacing infinities with NaN."""
    pdf = (
        run_sql(data_dir, CORE_FEATURE_TABLE_SQL)
        .to_pandas()
        .set_index("sk_id_curr")
        .sort_index()
    )
    return (
        pdf[pdf.target.notna()]
        .drop(columns="target")
        .astype(float)
        .replace([np.inf, -np.inf], np.nan)
    )


def test_pruning_matches_greedy_selection_on_full_correlation_matrix(
    spark, awkward_dir, tmp_path
):
    result = (
        pruning.prune_redundant_features(spark, awkward_dir, str(tmp_path))
        .toPandas()
        .set_index("feature")
    )
    features = load_labelled_features(awkward_dir)
    correlations = features.fillna(features.median()).corr()
    selected = []
    assert sorted(result.index) == sorted(features)
    for name, (status, representative, correlation) in result.sort_index().iterrows():
        if not features[name].max() - features[name].min() > 1e-9:
            assert (status, representative) == ("constant", None)
        elif correlated := [
            other for other in selected if abs(correlations[name][other]) > 0.95
        ]:
            assert (status, representative) == ("redundant", correlated[0])
            assert correlation == pytest.approx(correlations[name][representative])
        else:
            assert (status, representative) == ("kept", None)
            selected.append(name)

    report = read_pandas(tmp_path, "verdicts")
    labelled, unlabelled = (
        read_pandas(tmp_path, f"{split}_features")
        for split in ("labelled", "unlabelled")
    )
    assert (
        set(labelled)
        == set(unlabelled)
        == {"sk_id_curr", "target", *report.feature[report.verdict == "kept"]}
    )
    assert (
        len(report) > len(result) and len(unlabelled) and unlabelled.target.isna().all()
    )
    actual = labelled.set_index("sk_id_curr").sort_index()[selected].astype(float)
    np.testing.assert_allclose(
        actual.replace([np.inf, -np.inf], np.nan),
        features[selected],
        rtol=1e-9,
        atol=1e-9,
    )


def test_undeclared_columns_become_features(spark, small_dir, tmp_path):
    extra_columns = {
        "application_train": ["'k' || cnt_children % 2 AS kind"],
        "credit_card_balance": ["sk_dpd / 7 AS weeks"],
    }
    extra_columns["application_test"] = extra_columns["application_train"]
    for name, df in read_tables(spark, small_dir).items():
        write_csv(
            df.drop("flag_email").selectExpr("*", *extra_columns.get(name, [])),
            str(tmp_path / "csv"),
            name,
        )
    decisions = end_to_end.onboard_undeclared_sources(
        spark, str(tmp_path / "csv"), str(tmp_path), SMALL_BOOSTING
    ).toPandas()

    new_features = [
        *(
            f"cc_weeks_{statistic}"
            for statistic in ("max", "mean", "min", "sum", "var")
        ),
        "kind_k0",
        "kind_k1",
    ]
    assert list(decisions.columns[1:8]) == new_features and set(
        decisions.n_new_features
    ) == {7}
    assert set(new_features) <= set(
        read_document(spark, f"{tmp_path}/model", "model_card")["features"]
    )
    applicants = (
        read_pandas(small_dir, "application_test")
        .query("code_gender != 'XNA'")
        .set_index("sk_id_curr")
    )
    assert (
        decisions.set_index("sk_id_curr").kind_k1.to_dict()
        == (applicants.cnt_children % 2 == 1).to_dict()
    )
