"""Check ROC curves, AUC and threshold metrics against brute-force pair counting."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.operators import metrics
from creditloom.plans import evaluation
from tests import brute_force
from tests.helpers import read_pandas, rows_of

SCHEMA = "target int, score double"


def test_auc_counts_tied_scores_as_half(table):
    scores_df = table(
        [(0, 0.1), (0, 0.4), (0, 0.6), (1, 0.4), (1, 0.9), (1, None)], SCHEMA
    )
    assert rows_of(metrics.roc_auc(scores_df, "score", threshold=0.5)) == [
        (3, 2, 0.75, 2, 1, 1, 1)
    ]


def test_auc_is_exact_across_partitions_with_skewed_groups_and_scores(
    spark, many_partitions
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"team": rng.choice(3, 3000, p=[0.9, 0.05, 0.05])})
    pdf["target"] = rng.integers(2, size=3000)
    pdf["score"] = np.where(
        rng.random(3000) < 1 / 3, 0.0, rng.normal(pdf.target).round(2)
    )
    actual = {
        row.team: row.auc
        for row in metrics.roc_auc(
            spark.createDataFrame(pdf), "score", ["team"]
        ).collect()
    }
    assert actual == pytest.approx(
        {
            team: brute_force.auc(group.target, group.score)
            for team, group in pdf.groupby("team")
        }
    )


def test_roc_curve_drops_intermediate_points_across_partitions(spark, many_partitions):
    scores_df = spark.range(200).selectExpr(
        "int(id >= 150) AS target", "double(id) AS score"
    )
    assert rows_of(metrics.roc_curve(scores_df, "score")) == [
        (0, 0, None, 0, 0),
        (0, 1, 199, 0, 0.02),
        (0, 50, 150, 0, 1),
        (150, 50, 0, 1, 1),
    ]


def test_rates_are_null_for_a_missing_class(table):
    scores_df = table([(0, 0.2), (0, 0.7)], SCHEMA)
    assert rows_of(metrics.roc_auc(scores_df, "score")) == [(2, 0, None)]
    assert [row[3:] for row in rows_of(metrics.roc_curve(scores_df, "score"))] == [
        (0, None),
        (0.5, None),
        (1, None),
    ]
    assert rows_of(metrics.roc_summary(scores_df, "score")) == []
    assert [
        row[3] for row in rows_of(metrics.confusion_matrix(scores_df, F.lit(0)))
    ] == [2, 0, 0, 0]


def test_score_equal_to_threshold_is_predicted_negative(table):
    scores = [percent / 100 for percent in range(101)] + [
        np.nextafter(0.07, 1),
        np.nextafter(0.29, 0),
    ]
    sweep_df = metrics.threshold_sweep(
        table([(0, score) for score in scores], SCHEMA), "score"
    )
    assert {row.threshold_pct: row.fp for row in sweep_df.collect()} == {
        percent: sum(score > percent / 100 for score in scores)
        for percent in range(101)
    }


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_roc_curve_is_close_to_each_target_fpr(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    trees = brute_force.read_trees(input_dir, "basic")
    pdf = read_pandas(input_dir, "application_train")
    margins = np.array(
        [brute_force.margin(trees, row) for row in pdf.to_dict("records")]
    )
    repaid = margins[pdf.target == 0]
    defaulted = margins[pdf.target == 1]
    summary = (
        evaluation.approx_roc_curve(spark, input_dir)
        .toPandas()
        .sort_values("level_pct")
    )
    assert (
        list(summary.level_pct) == list(range(1, 100))
        and summary.cut_margin.is_monotonic_decreasing
    )
    for level, cutoff, fpr, tpr in summary.itertuples(index=False):
        assert (repaid > cutoff).mean() <= level / 100 + 0.002 and (
            repaid >= cutoff
        ).mean() >= level / 100 - 0.002
        assert (fpr, tpr) == pytest.approx(
            ((repaid > cutoff).mean(), (defaulted > cutoff).mean())
        )
