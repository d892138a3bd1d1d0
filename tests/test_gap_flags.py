"""Tests for selecting the columns that get a missing-value indicator."""

from unittest.mock import Mock

from pyspark.sql import functions as F

from creditloom.operators.preprocess import _deduplicate_by_null_pattern
from creditloom.workspace import stored


def test_deduplicates_null_patterns_in_wide_table_without_exploding(spark, monkeypatch):
    missing_when = {
        3: "id % 2 = 0",
        45: "id % 3 = 0",
        90: "id % 2 = 0",
        100: "id = 7",
        109: "id % 3 = 0",
    }
    exprs = (
        f"if({missing_when.get(index, 'false')}, double('inf'), id) AS x{index}"
        for index in range(110)
    )
    df = stored(
        spark.range(200, numPartitions=3).selectExpr(*exprs, "nullif(id, 7) AS last"),
        "wide",
    )
    monkeypatch.setattr(
        F,
        "posexplode_outer",
        Mock(side_effect=AssertionError("The cells became rows.")),
    )
    assert _deduplicate_by_null_pattern(df, df.columns) == ["x100", "x3", "x45"]
    assert _deduplicate_by_null_pattern(df, []) == []
