"""Tests for computing application codes, vocabulary and row count in a single scan. Edge-case rows are synthetic."""

import pytest

from creditloom.features import applications
from creditloom.features.applications import (
    ApplicationStats,
    learn_codes,
    learn_vocabulary,
    take_tally,
)
from creditloom.jobs import feature_tables
from creditloom.sources.tables import read_tables

SCHEMA = "sk_id_curr long, target int, job string, code_gender string, flag_own_car string, flag_own_realty string"
EDGE_CASE_ROWS = [
    (1, None, "only unlabelled", "X", "Y", None),
    *[(5, 0, "", "M", "N", None)] * 2,
    (3, 1, None, "F", "", None),
    (None, 0, "only without an id", "M", None, None),
    (7, 0, "N", None, "Y", None),
]


def test_applications_are_scanned_once_before_building_features(
    spark, small_dir, tmp_path, monkeypatch
):
    sources = read_tables(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)
    df = sources["application_train"]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_sources = sources | {
        "application_train": df.mapInArrow(count_rows, df.schema)
    }
    monkeypatch.setattr(feature_tables, "feature_table", lambda *_, **kwargs: df)
    feature_tables.write_feature_table(instrumented_sources, str(tmp_path))
    assert rows_read.value == df.count()


@pytest.mark.parametrize("values", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_single_scan_stats_match_separate_scans(table, values):
    df = table(values, SCHEMA)
    stats = take_tally(df)
    assert stats.n_rows == len(values)
    assert learn_codes(df.limit(0), stats.two_valued) == learn_codes(df)
    assert learn_vocabulary(df.limit(0), True, stats.other_texts) == learn_vocabulary(
        df, True
    )


def test_high_cardinality_falls_back_to_separate_scans(table, monkeypatch):
    monkeypatch.setattr(applications, "MAX_CATEGORIES", 5)
    assert take_tally(table(EDGE_CASE_ROWS, SCHEMA)) == ApplicationStats()
