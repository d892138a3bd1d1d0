"""Tests for training random forests of different depths on the same large dataset."""

from unittest.mock import Mock

import numpy as np

from creditloom.models import forests, shards
from creditloom.models.learners import Forest
from creditloom.models.training import TrainingPipeline, TrainingSet


def test_shallow_forest_truncated_from_deep_forest_matches_separate_fit(
    spark, monkeypatch
):
    loans_df = spark.range(1500).selectExpr(
        "id AS sk_id_curr", "sin(id) AS x", "cos(7 * id) AS y", "id % 5 AS z"
    )
    training_set = TrainingSet.prepare(
        loans_df.selectExpr("*", "int(x + sin(31 * y) > 1) AS target"),
        TrainingPipeline(list("xyz")),
    )
    monkeypatch.setattr(shards, "MIN_VALUES", 0)
    monkeypatch.setattr(
        forests, "grow_forest", grow_forest_spy := Mock(wraps=forests.grow_forest)
    )
    shallow, deep = training_set.fit_all([Forest(4, 2), Forest(6, 4)])
    assert grow_forest_spy.call_count == 1 and len(deep.model.levels()) == 5
    features = np.stack(training_set.rows.toPandas().features)
    np.testing.assert_allclose(
        shallow.model.totals(features),
        training_set.fit(Forest(4, 2)).model.totals(features),
        atol=1e-12,
    )
