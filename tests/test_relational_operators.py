"""Tests for aggregation, encoding, join and ordering operators."""

from math import inf

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.operators import encode
from creditloom.operators.aggregate import aggregate, build_aggregate_exprs
from creditloom.operators.categories import (
    category_shares,
    indicator_statistics,
    nested_category_shares,
)
from creditloom.operators.encode import (
    OrdinalEncoding,
    TooManyCategoriesError,
    Vocabulary,
)
from creditloom.operators.joins import attach, attach_packed, join_lookup_table
from creditloom.operators.ordering import with_running_totals, with_row_index
from tests.helpers import rows_of


def test_aggregates_handle_nulls_and_infinities(table):
    df = table(
        [(1, None), (1, None), (2, 1.0), (2, inf), (3, inf), (3, -inf), (None, 1.0)],
        "key long, x double",
    )
    spec = {"x": ["min", "max", "mean", "sum", "var", "size", "nunique"]}
    assert rows_of(aggregate(df, "key", build_aggregate_exprs(spec))) == [
        (1, None, None, None, 0, None, 2, 0),
        (2, 1, inf, inf, inf, None, 2, 2),
        (3, -inf, inf, None, None, None, 2, 2),
    ]


def test_filtered_sum_is_null_for_no_rows_and_zero_for_all_nulls(table):
    df = table(
        [(1, "open", None), (2, "shut", 5.0), (3, None, 5.0)],
        "key long, state string, x double",
    )
    filtered_exprs = build_aggregate_exprs(
        {"x": ["sum", "size"]}, where="state = 'open'"
    )
    assert rows_of(aggregate(df, "key", filtered_exprs)) == [
        (1, 0, 1),
        (2, None, None),
        (3, None, None),
    ]


def test_unknown_aggregate_function_is_rejected():
    with pytest.raises(ValueError, match="median"):
        build_aggregate_exprs({"x": ["median"]})


def test_ordinal_codes_follow_order_of_first_appearance(table):
    df = table(
        [(1, 1, "X"), (0, 2, "M"), (0, 3, "F"), (0, 4, None), (1, 0, "M")],
        "part int, id long, g string",
    )
    encoded_df = OrdinalEncoding.learn(df, ["g"], section="part", position="id").encode(
        df
    )
    assert [row.g for row in encoded_df.orderBy("part", "id").collect()] == [
        0,
        1,
        -1,
        0,
        2,
    ]


@pytest.mark.parametrize("with_missing", [False, True])
def test_one_hot_encoding_resolves_name_collisions_and_ignores_unseen_values(
    table, with_missing
):
    vocabulary = Vocabulary.learn(
        table([("a-b",), ("a b",), ("nan",), (None,)], "c string"), ["c"], with_missing
    )
    new_df = table([("a-b",), ("new",), (None,)], "c string")
    encoded_df = vocabulary.with_indicators(new_df)
    width = 5 if with_missing else 4
    assert encoded_df.columns == ["c", "c_a_b", "c_a_b_2", "c_nan", "c_nan_2"][:width]
    assert rows_of(encoded_df) == [
        row[:width]
        for row in [("a-b", 0, 1, 0, 0), ("new", 0, 0, 0, 0), (None, 0, 0, 0, 1)]
    ]
    names = [row[0] for row in new_df.select(vocabulary.set_names()).collect()]
    assert names == [["c_a-b"], [], ["c_nan"] if with_missing else []]


def test_vocabulary_rejects_high_cardinality_columns(spark):
    with pytest.raises(TooManyCategoriesError):
        Vocabulary.learn(
            spark.range(encode.MAX_CATEGORIES + 1).selectExpr("string(id) AS note"),
            ["note"],
        )


def test_encoders_handle_large_vocabularies(table):
    encoding = OrdinalEncoding({"kind": [f"v{index}" for index in range(500)]})
    df = table(enumerate(["v0", "v499", "unseen", None]), "id long, kind string")
    assert rows_of(encoding.encode(df)) == [(0, 0), (1, 499), (2, -1), (3, -1)]
    indicators = rows_of(
        Vocabulary(encoding.categories, with_missing=True).with_indicator_array(
            df, "set"
        )
    )
    assert [np.flatnonzero(row[2]).tolist() for row in indicators] == [
        [0],
        [499],
        [],
        [500],
    ]


def test_indicator_statistics_have_no_cardinality_limit(spark):
    n_values = encode.MAX_CATEGORIES + 10
    stats_df = indicator_statistics(
        spark.range(n_values).selectExpr("id % 2 AS key", "string(id) AS kind"),
        "key",
        "kind",
    )
    assert tuple(stats_df.agg(F.count("*"), F.sum("indicator_sum")).first()) == (
        2 * (n_values + 1),
        n_values,
    )


def test_null_and_nan_string_are_distinct_categories(table):
    df = table(
        [(1, "nan"), (1, None), (1, None), (1, None), (None, "x")], "key long, c string"
    )
    assert rows_of(category_shares(df, "key", ["c"])) == [
        (1, "c", "nan", False, 0.25),
        (1, "c", "nan", True, 0.75),
    ]
    assert rows_of(indicator_statistics(df, "key", "c")) == [
        (1, "nan", False, 0, 1, 0.25, 1, 0.25),
        (1, "nan", True, 0, 1, 0.75, 3, 0.25),
        (1, "x", False, 0, 0, 0, 0, 0),
    ]


def test_nested_shares_are_a_mean_of_means(table):
    monthly_df = table(
        [(1, "A"), (2, "A"), (2, "B"), (2, "B"), (2, "B"), (9, "B")],
        "credit long, status string",
    )
    credits_df = table([(1, 7), (2, 7), (3, 7)], "credit long, client long")
    shares_df = nested_category_shares(
        monthly_df, "status", credits_df, "credit", "client"
    )
    assert rows_of(shares_df) == [(7, "A", False, 0.625), (7, "B", False, 0.375)]


@pytest.mark.parametrize("join", [attach, attach_packed])
def test_unmatched_parent_rows_get_nulls(table, join):
    parent_df = table([(1, "a"), (2, "b")], "key long, name string")
    child_dfs = [
        table([(1, 3), (9, 4)], "key long, n long"),
        table([(2, 0.5)], "key long, x double"),
    ]
    assert rows_of(join(parent_df, child_dfs, "key")) == [
        (1, "a", 3, None),
        (2, "b", None, 0.5),
    ]


@pytest.mark.parametrize(
    "max_broadcast_rows", [10_000, 1_000, 0], ids=["small table", "few rows", "salted"]
)
def test_every_lookup_strategy_matches_a_left_join(spark, max_broadcast_rows):
    df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 6_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup_table(df, lookup_df, ["key"], "id", max_broadcast_rows)
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key", "left"))


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"team": rng.choice(3, 600, p=[0.9, 0.09, 0.01]), "at": range(600)}
    )
    pdf["n"] = rng.integers(5, size=600)
    totals = with_running_totals(
        spark.createDataFrame(pdf).repartition(5), F.col("at"), ["n"], by=["team"]
    )
    totals = totals.orderBy("at").toPandas()
    by_team = pdf.groupby("team").n
    np.testing.assert_array_equal(totals.n_running, by_team.cumsum())
    np.testing.assert_array_equal(totals.n_next, by_team.shift(-1))
    np.testing.assert_array_equal(totals.n_total, by_team.transform("sum"))


def test_row_index_is_contiguous(spark, many_partitions):
    indexed_df = with_row_index(spark.range(0, 1000, 10), -F.col("id"), "index")
    assert rows_of(indexed_df) == [(10 * i, 99 - i) for i in range(100)]
