"""Tests that shards built directly from DataFrame columns match shards built from checkpointed feature vectors."""

from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest

from creditloom.models import shards, training
from creditloom.models.learners import Boosting
from creditloom.models.training import (
    UNDERSAMPLING,
    CLASS_WEIGHTING,
    TrainingPipeline,
    TrainingSet,
)
from creditloom.operators import bins
from creditloom.operators.preprocess import Vectoriser

COLUMN_EXPRS = {
    "x": "sin(id)",
    "gappy": "if(id % 3 = 0, NULL, if(id % 50 = 1, double('inf'), cos(id)))",
    "empty": "double(NULL)",
    "kind": "if(id % 7 = 0, NULL, string(id % 4))",
}


def collect_rows_by_shard(dataset: shards.ShardedDataset) -> dict[int, list]:
    rows_by_shard = {}
    for chunk in dataset.pieces.collect():
        binned_rows = (
            np.frombuffer(chunk.bins, np.uint8)
            .reshape(len(dataset.bins.columns), -1)
            .T.tolist()
        )
        rows_by_shard.setdefault(chunk.shard, []).extend(
            zip(binned_rows, chunk.target, chunk.weight, strict=True)
        )
    return rows_by_shard


@pytest.mark.parametrize(
    ("vectorise", "balance"),
    [
        (Vectoriser.for_trees, CLASS_WEIGHTING),
        (Vectoriser.for_distances, UNDERSAMPLING),
    ],
)
def test_direct_sharding_skips_checkpoint_and_matches_vector_shards(
    spark, monkeypatch, vectorise, balance
):
    ids_df = spark.range(2000, numPartitions=2).union(spark.range(100, numPartitions=1))
    feature_exprs = (f"{sql} AS {name}" for name, sql in COLUMN_EXPRS.items())
    loans_df = ids_df.selectExpr(
        "nullif(id, 5) AS sk_id_curr",
        "int(sin(id) + cos(9 * id) > 0.5) AS target",
        *feature_exprs,
    )
    monkeypatch.setattr(shards, "MIN_VALUES", 0)
    monkeypatch.setattr(shards, "SHARD_ROWS", 700)
    monkeypatch.setattr(training, "_TASK_VALUES", (3000, 6000))
    monkeypatch.setattr(
        shards, "sample_for_cuts", partial(bins.sample_for_cuts, sample_rows=500)
    )
    monkeypatch.setattr(bins.Bins, "learn", partial(bins.Bins.learn, sample_rows=500))
    monkeypatch.setattr(
        training, "checkpointed", checkpoint_spy := Mock(wraps=training.checkpointed)
    )

    training_set = TrainingSet.prepare(
        loans_df, TrainingPipeline(list(COLUMN_EXPRS), vectorise, balance)
    )
    training_set.fit(Boosting(n_trees=2, max_depth=1))
    assert checkpoint_spy.call_count == 0

    actual = training_set.sharded()
    expected = shards.ShardedDataset.of(
        training_set.rows, training_set.n_rows, len(training_set.names)
    )
    assert (
        training_set.rows.count() == training_set.n_rows
        and checkpoint_spy.call_count == 1
    )
    assert list(map(list, actual.bins.cuts)) == list(map(list, expected.bins.cuts))
    assert actual.count == expected.count > 1 and collect_rows_by_shard(
        actual
    ) == collect_rows_by_shard(expected)
