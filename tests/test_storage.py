"""Tests for table storage, Bloom filters, the shared directory and concurrent jobs."""

from types import SimpleNamespace

import pytest

from creditloom.concurrency import map_concurrently
from creditloom.operators import joins
from creditloom.sources.tables import (
    compute_fingerprint,
    read_document,
    read_table,
    write_document,
    write_table,
)
from creditloom.workspace import new_scratch_path, get_shared_folder
from tests.helpers import rows_of

SCHEMA = "id long, value string"


def test_overwrite_replaces_only_target_table_and_keeps_previous_version(
    spark, table, tmp_path
):
    data_dir = str(tmp_path)
    write_document(spark, {"median": 0.1, "名": None}, data_dir, "facts")
    write_table(table([(1, "old")], SCHEMA), data_dir, "facts")
    write_table(table([(2, "new")], SCHEMA), data_dir, "facts")
    assert rows_of(read_table(spark, data_dir, "facts")) == [(2, "new")]
    assert rows_of(spark.read.parquet(*map(str, tmp_path.glob("_earlier/*")))) == [
        (1, "old")
    ]
    assert read_document(spark, data_dir, "facts") == {"median": 0.1, "名": None}


def test_failed_overwrite_preserves_existing_table(spark, table, tmp_path):
    existing_df = write_table(table([(1, "old")], SCHEMA), str(tmp_path), "facts")
    with pytest.raises(Exception, match="stopped"):
        write_table(
            existing_df.selectExpr("id", "string(raise_error('stopped')) AS value"),
            str(tmp_path),
            "facts",
        )
    assert rows_of(read_table(spark, str(tmp_path), "facts")) == [(1, "old")]


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FILTER_BITS", 256)
    matched_ids = {
        row.id
        for row in joins.build_bloom_filter(spark.range(100), "id")(
            spark.range(1000)
        ).collect()
    }
    assert set(range(100)) < matched_ids < set(range(1000))


@pytest.mark.parametrize(
    "scaled_up_to, most_passed", [(10**6, 0.01), (10**8, 0.01), (10**9, 0.15)]
)
def test_bloom_filter_scales_with_key_count(
    spark, monkeypatch, scaled_up_to, most_passed
):
    """Scale down the maximum filter size so that 100,000 keys simulate the load of `scaled_up_to` keys."""
    n_keys = 100_000
    monkeypatch.setattr(
        joins, "MAX_FILTER_BITS", joins.MAX_FILTER_BITS * n_keys // scaled_up_to
    )
    apply_filter = joins.build_bloom_filter(spark.range(n_keys), "id")
    assert apply_filter(spark.range(n_keys)).count() == n_keys
    assert apply_filter(spark.range(-n_keys, 0)).count() < most_passed * n_keys


def test_fingerprint_depends_on_data_and_schema_but_not_row_order(table):
    def fingerprint(*rows: tuple, schema: str = "a long, b long") -> str:
        return compute_fingerprint(
            {"numbers": table(rows, schema).repartition(len(rows) + 1)}
        )

    assert fingerprint((1, None), (2, 3)) == fingerprint((2, 3), (1, None))
    hashes = [
        fingerprint(),
        fingerprint((1, None)),
        fingerprint((None, 1)),
        fingerprint((1, None), (1, None)),
        fingerprint((1, None), schema="a long, c long"),
    ]
    assert len(set(hashes)) == len(hashes)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "risk")
    results = map_concurrently(
        spark, lambda number: (number, sc.getLocalProperty("team")), range(30)
    )
    assert results == [(number, "risk") for number in range(30)]


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda number: 1 / number, [1, 0, 2])
