"""Tests for profiling a history table's vocabulary and skewed keys in a single scan. Edge-case rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from creditloom.features import table as features
from creditloom.features.table import (
    SourceProfile,
    FeatureEncoding,
    MissingColumnsError,
    detect_skewed_keys,
)
from creditloom.jobs import feature_tables
from creditloom.operators.encode import TooManyCategoriesError
from creditloom.sources.schemas import HISTORY_SOURCE_SCHEMAS
from creditloom.sources.tables import read_tables


@pytest.fixture
def every_key_counted(monkeypatch):
    monkeypatch.setattr(features, "_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(features, "MAX_KEY_ROWS", 3)


def read_tables_with_bureau_balance(spark, data_dir, balance_df):
    return read_tables(spark, data_dir) | {
        "bureau_balance": balance_df.withColumn("months_balance", F.lit(-1))
    }


def test_history_tables_are_scanned_once_before_building_features(
    spark, small_dir, tmp_path, monkeypatch
):
    sources = read_tables(spark, small_dir)
    rows_read = {
        name: spark.sparkContext.accumulator(0) for name in HISTORY_SOURCE_SCHEMAS
    }

    def with_row_counter(df, counter):
        def count_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    instrumented_sources = sources | {
        name: with_row_counter(sources[name], counter)
        for name, counter in rows_read.items()
    }
    monkeypatch.setattr(
        features, "TASK_APPLICATIONS", sources["application_train"].count() // 5
    )
    monkeypatch.setattr(
        feature_tables,
        "feature_table",
        lambda *_, **kwargs: sources["application_train"],
    )
    feature_tables.write_feature_table(instrumented_sources, str(tmp_path))
    assert {name: counter.value for name, counter in rows_read.items()} == {
        name: sources[name].count() for name in rows_read
    }


@pytest.mark.parametrize("folder", ["awkward_dir", "bare_dir"])
def test_source_profile_matches_separate_scans(
    spark, request, every_key_counted, folder
):
    sources = read_tables(spark, request.getfixturevalue(folder))
    profile = SourceProfile.take(sources)
    assert set(profile.texts) == set(HISTORY_SOURCE_SCHEMAS) - {"installments_payments"}
    assert FeatureEncoding.learn(sources, census=profile) == FeatureEncoding.learn(
        sources
    )
    assert detect_skewed_keys(sources, profile) == detect_skewed_keys(sources)


@pytest.mark.parametrize(
    "kind, key", [("long", 2**63 - 1), ("long", 0), ("double", 0.1 + 0.2)]
)
def test_keys_and_category_values_do_not_collide(
    spark, table, small_dir, every_key_counted, kind, key
):
    rows = [
        *[(key, "7")] * 4,
        *[(None, None)] * 4,
        *[(7, "")] * 3,
        (None, "only without a key"),
        (8, None),
    ]
    sources = read_tables_with_bureau_balance(
        spark, small_dir, table(rows, f"sk_id_bureau {kind}, status string")
    )
    profile = SourceProfile.take(sources)
    assert profile.crowded["bureau_balance"] == [key]
    assert sorted(row.value for row in profile.texts["bureau_balance"]) == [
        "",
        "7",
        "only without a key",
    ]


def test_skewed_keys_are_not_capped_by_category_limit(
    spark, small_dir, every_key_counted
):
    n_keys = features.MAX_CATEGORIES + 5
    balance_df = spark.range(4 * n_keys).selectExpr(
        "id DIV 4 AS sk_id_bureau", "'C' AS status"
    )
    sources = read_tables_with_bureau_balance(spark, small_dir, balance_df)
    profile = SourceProfile.take(sources)
    assert detect_skewed_keys(sources, profile)["bureau_balance"] == list(range(n_keys))
    assert FeatureEncoding.learn(sources, census=profile).of(
        "bureau_balance"
    ).categories == {"status": ["C"]}


def test_rejects_high_cardinality_and_missing_columns(spark, small_dir, tmp_path):
    balance_df = spark.range(features.MAX_CATEGORIES + 1).selectExpr(
        "id AS sk_id_bureau", "string(id) AS status"
    )
    with pytest.raises(TooManyCategoriesError, match="status"):
        feature_tables.write_feature_table(
            read_tables_with_bureau_balance(spark, small_dir, balance_df), str(tmp_path)
        )
    with pytest.raises(MissingColumnsError, match="bureau_balance lacks sk_id_bureau"):
        feature_tables.write_feature_table(
            read_tables_with_bureau_balance(
                spark, small_dir, balance_df.drop("sk_id_bureau")
            ),
            str(tmp_path),
        )
