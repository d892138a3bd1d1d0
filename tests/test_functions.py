"""Edge-case tests for row-level expressions."""

import json
from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.functions import decisions, numeric
from creditloom.functions.bands import Bins
from creditloom.functions.draws import uniform
from creditloom.functions.names import (
    sanitize_name,
    sanitize_name_column,
    unique_column_names,
)
from creditloom.functions.outcomes import PayoffMatrix, balanced_accuracy, f_beta
from creditloom.functions.sql_text import double_literal, quoted, string_array_literal


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_division_by_zero_returns_signed_infinity(table):
    df = table(
        [(1, 0), (-1, 0), (0, 0), (None, 0), (1, None), (3, 2)], "a long, b long"
    )
    assert values(df, numeric.ratio("a", "b")) == [inf, -inf, None, None, None, 1.5]


def test_finite_replaces_infinities_and_nan_with_null(table):
    assert values(
        table([(inf,), (-inf,), (nan,), (2.0,)], "x double"), numeric.finite("x")
    ) == [None, None, None, 2]


def test_converts_days_to_years(table):
    df = table([(-100,), (-366,), (-548,), (365243,)], "days long")
    assert values(df, F.floor(numeric.years_ago("days"))) == [0, 1, 1, -1001]
    assert values(
        df, numeric.rounded_years_ago(numeric.nullify_days_sentinel("days"))
    ) == [0, 1, 2, None]


def test_bins_include_only_their_upper_edge(table):
    df = table([(0,), (5,), (6,), (11,), (-1001,), (None,)], "x long")
    bins = Bins([0, 5, 10], ["low", "high"])
    assert values(df, bins.label(F.col("x"))) == [None, "low", "high", None, None, None]
    assert values(df, bins.number(F.col("x"))) == [None, 1, 2, None, None, None]


@pytest.mark.parametrize(
    "edges, labels", [([0, 0, 1], ["a", "b"]), ([0, 1], ["a", "b"])]
)
def test_invalid_bins_are_rejected(edges, labels):
    with pytest.raises(ValueError):
        Bins(edges, labels)


def test_name_sanitization_matches_in_python_and_spark(table):
    names = {
        "s_Single / un-wed.": "S_SINGLE_UN_WED",
        "o_Straße": "O_STRASSE",
        "o_工房": "O_",
        "a_/_/_b": "A__B",
    }
    assert [sanitize_name(name) for name in names] == list(names.values())
    assert values(
        table(zip(names), "name string"), sanitize_name_column(F.col("name"))
    ) == list(names.values())


def test_colliding_column_names_get_unused_suffixes():
    assert unique_column_names(["a b", "a-b", "A_b_2", "c"], taken=["C"]) == [
        "a_b",
        "a_b_3",
        "a_b_2",
        "c_2",
    ]


@given(st.lists(st.text("aA _-/2é", max_size=4)))
def test_column_names_are_always_unique_and_sanitized(names):
    unique_names = unique_column_names(names)
    assert len(set(unique_names)) == len(names)
    assert all(sanitize_name(name).lower() == name for name in unique_names)


def test_sql_identifiers_and_literals_round_trip_edge_cases(spark):
    strings = ["it's", 'a "b"', "back\\slash", "${env:HOME}", "工房", None]
    numbers = [0.1, -5e-324, 1.7976931348623157e308, -inf, None]
    df = (
        spark.range(1)
        .toDF("a.`b` c")
        .select(
            quoted("a.`b` c"),
            string_array_literal(strings),
            *(F.expr(double_literal(number)) for number in numbers),
        )
    )
    assert list(df.first()) == [0, strings, *numbers]


def test_random_draws_are_uniform_and_independent_across_streams(spark):
    draws = (
        spark.range(20_000)
        .select(uniform("id", 1, "a").alias("a"), uniform("id", 1, "b").alias("b"))
        .toPandas()
    )
    assert 0 <= draws.a.min() and draws.a.max() < 1
    assert draws.a.mean() == pytest.approx(0.5, abs=0.01)
    assert draws.a.corr(draws.b) == pytest.approx(0, abs=0.03)


def test_decision_grants_at_threshold_and_uses_unrounded_probability(table):
    scores_df = table([(0.5,), (0.50001,), (0.249996,), (1.0,), (None,)], "p double")
    assert values(scores_df, decisions.decision(decisions.prediction("p"))) == [
        "granted",
        "refused",
        "granted",
        "refused",
        None,
    ]
    assert values(scores_df, decisions.risk_band(decisions.risk_pct("p"))) == [
        "50-75",
        "50-75",
        "25-50",
        "75-100",
        None,
    ]


def test_score_record_reports_repayment_probability_and_round_trips(table):
    scores_df = table([(0.75,), (None,)], "p double")
    response = F.to_json(decisions.score_record("p"))
    payload, null_payload = values(scores_df, response)
    assert (
        json.loads(payload) == {"prediction": 1, "proba": 0.25} and null_payload is None
    )
    assert values(scores_df, decisions.parse_score_record(response)) == [
        (1, 0.25),
        None,
    ]


def test_confusion_matrix_metrics(table):
    counts_df = table(
        [(2, 1, 1, 1), (0, 92, 0, 8), (5, 0, 0, 0)],
        "tn long, fp long, fn long, tp long",
    )
    assert values(counts_df, PayoffMatrix().gain()) == [-9, -92, 5]
    assert values(counts_df, PayoffMatrix().business_score()) == [0.4, -1.3, None]
    assert values(counts_df, f_beta(2)) == [0.5, 40 / 132, 0]
    assert values(counts_df, balanced_accuracy()) == [7 / 12, 0.5, None]
