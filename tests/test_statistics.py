"""Check quantiles, profiles, correlations and densities against NumPy."""

from math import inf, nan
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from creditloom.columns import ID_COLUMNS
from creditloom.operators import profile, quantiles, redundancy, sums
from creditloom.operators.correlation import correlate_with, correlation_matrix
from creditloom.operators.quantiles import Distribution
from creditloom.plans import exploration, profiling
from creditloom.plans.exploration_sql import identity_exprs, densities_sql
from creditloom.plans.features_sql import NUMERIC_COLUMNS
from creditloom.sources.schemas import HISTORY_SOURCE_SCHEMAS
from tests.helpers import read_pandas, rows_of, run_sql

FRACTIONS = [0, 0.001, 0.25, 0.5, 0.75, 1]


@pytest.fixture(scope="module")
def awkward_numbers():
    rng = np.random.default_rng(0)
    n = 5_000
    return pd.DataFrame(
        {
            "bell": rng.normal(size=n),
            "every_magnitude": rng.choice([-1, 1], n)
            * 10.0 ** rng.uniform(-300, 300, n),
            "a_third_equal": np.where(rng.random(n) < 1 / 3, 0.5, rng.random(n)),
            "crowded": 1e9 + rng.integers(200, size=n) * 2.0**-22,
            "constant": np.full(n, 0.1),
        }
    )


@pytest.mark.parametrize(
    "budget", [quantiles._BUCKET_BUDGET, 0], ids=["few scans", "many scans"]
)
def test_quantiles_are_exact(spark, awkward_numbers, monkeypatch, budget):
    monkeypatch.setattr(quantiles, "_BUCKET_BUDGET", budget)
    actual = Distribution(
        spark.createDataFrame(awkward_numbers), list(awkward_numbers)
    ).quantiles(FRACTIONS)
    for column, values in awkward_numbers.items():
        np.testing.assert_allclose(
            actual[column], np.quantile(values, FRACTIONS), rtol=1e-12
        )


def test_approximate_quantiles_are_within_rank_error(spark, awkward_numbers):
    actual = Distribution(
        spark.createDataFrame(awkward_numbers), list(awkward_numbers)
    ).quantiles(FRACTIONS, 0.002)
    for column, values in awkward_numbers.items():
        for fraction, estimate in zip(FRACTIONS, actual[column]):
            assert_near_rank(values, estimate, fraction, 0.002)


def test_medians_ignore_non_finite_values(table):
    df = table(
        [(x, None) for x in (1, 2, 3, 4, None, inf, -inf, nan)],
        "x double, empty double",
    )
    dist = Distribution(df, ["x", "empty"])
    assert dist.medians() == {"x": 2.5, "empty": None}
    assert (
        dist.count("x"),
        dist.minimum("x"),
        dist.maximum("x"),
        dist.maximum("empty"),
    ) == (4, 1, 4, None)


def test_nearly_equal_values_need_no_extra_scan(table, monkeypatch):
    close_values = [1.01 + step * 1e-13 for step in range(10)]
    values = [*[1.001] * 45, *close_values, *[1.02] * 45]
    dist = Distribution(table(zip([*values, None, inf, nan]), "x double"), ["x"])
    monkeypatch.setattr(
        quantiles, "_histograms", scan_spy := Mock(wraps=quantiles._histograms)
    )
    assert dist.values_at({"x": range(100)}) == {
        ("x", rank): value for rank, value in enumerate(values)
    }
    assert scan_spy.call_count == 1
    assert dist.medians(rank_error=0.05) == {"x": close_values[-1]}


def test_long_ids_keep_full_precision(table):
    ids = [-(2**63), *range(2**63 - 9, 2**63)]
    actual = Distribution(table(zip(ids), "id long"), ["id"], "long").values_at(
        {"id": range(10)}
    )
    assert [actual["id", rank] for rank in range(10)] == ids


def test_history_quartiles_are_within_rank_error(spark, awkward_dir):
    actual = (
        profiling.approx_history_quartiles(spark, awkward_dir)
        .toPandas()
        .set_index(["table_name", "column_name"])
    )
    for name in HISTORY_SOURCE_SCHEMAS:
        numeric_pdf = (
            read_pandas(awkward_dir, name)
            .select_dtypes("number")
            .drop(columns=list(ID_COLUMNS), errors="ignore")
        )
        assert set(actual.loc[name].index) == set(numeric_pdf)
        for column in numeric_pdf:
            values = numeric_pdf[column].dropna()
            row = actual.loc[name, column]
            assert row.n_values == len(values)
            np.testing.assert_equal(
                (row.min_value, row.max_value), (values.min(), values.max())
            )
            for fraction, estimate in zip(profile.QUARTILES, (row.q1, row.q2, row.q3)):
                assert_near_rank(values, estimate, fraction, 0.001)


def test_table_summary_reports_duplicate_rate_per_cell_and_per_row(table):
    df = table([(1, None), (1, None), (2, "a"), (2, "A")], "x long, y string")
    assert rows_of(profile.table_summary(df)) == [(4, 2, 2, 1, 25.0, 12.5, 25.0)]


def test_box_plot_whiskers_never_end_inside_the_iqr(table):
    profile_df = profile.outlier_profile(table([(0,), (0,), (0,), (100,)], "x double"))
    assert rows_of(profile_df) == [("x", 0, 25, 0, 25, 0, 1)]


def test_constant_column_has_null_correlation_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "0.1D AS constant", "if(id = 3, double('inf'), -id) AS x", "id"
    )
    actual = rows_of(correlate_with(df, ["constant", "x"], "id"))
    assert actual == [
        ("constant", 0, 0, 1000, None),
        ("x", 0, 1, 999, pytest.approx(-1)),
    ]


def test_binned_densities_are_within_one_percent(spark, medium_dir):
    key = ["feature", "target", "point_no"]
    binned = (
        exploration.approx_class_density(spark, medium_dir)
        .toPandas()
        .set_index(key)
        .sort_index()
    )
    exact = (
        run_sql(medium_dir, densities_sql(identity_exprs(*NUMERIC_COLUMNS)))
        .to_pandas()
        .set_index(key)
        .sort_index()
    )
    assert binned.index.equals(exact.index)
    np.testing.assert_allclose(
        binned[["x", "bandwidth"]], exact[["x", "bandwidth"]], rtol=1e-9, atol=1e-12
    )
    peak = exact.density.groupby(key[:2]).transform("max")
    assert ((binned.density - exact.density).abs() <= 0.01 * peak).all()


def assert_near_rank(values, estimate, fraction, rank_error):
    assert (values < estimate).sum() <= (fraction + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (fraction - rank_error) * len(values) - 1


def test_sum_matrices_with_multi_level_aggregation(spark, monkeypatch):
    monkeypatch.setattr(sums, "FAN_IN", 3)
    df = spark.range(1000, numPartitions=11).where("id >= 200")
    power_sums = sums.sum_matrices(
        df,
        lambda batch: np.power.outer(
            batch["id"].to_numpy(), [[0.0, 1.0], [2.0, 3.0]]
        ).sum(0),
    )
    assert power_sums.ravel().tolist() == [
        sum(number**power for number in range(200, 1000)) for power in range(4)
    ]


@pytest.mark.parametrize("columns_per_scan", [2, 100])
def test_column_is_redundant_only_if_correlated_with_a_retained_column(
    spark, monkeypatch, columns_per_scan
):
    monkeypatch.setattr(redundancy, "COLUMNS_PER_SCAN", columns_per_scan)
    a, noise = np.random.default_rng(0).normal(size=(2, 501))
    columns = {
        "a": a + 1e9,
        "near_a": a + 0.25 * noise,
        "near_that": a + 0.5 * noise,
        "flat": 1 + 1e-12 * a,
    }
    columns |= {
        "void": np.where(a > 0, inf, nan),
        "mirror": np.where(a == np.median(a), -inf, -a),
    }
    df = spark.createDataFrame(pd.DataFrame(columns)).repartition(3).checkpoint()
    assert redundancy.check_column_redundancy(df, list(columns)) == [
        ("a", "kept", None, None),
        (
            "near_a",
            "redundant",
            "a",
            pytest.approx(np.corrcoef(a, columns["near_a"])[0, 1]),
        ),
        ("near_that", "kept", None, None),
        ("flat", "constant", None, None),
        ("void", "constant", None, None),
        ("mirror", "redundant", "a", pytest.approx(-1)),
    ]
