"""Tests for sampling, splits, folds, class weights and baselines."""

from collections import Counter
from functools import partial

import pytest
from creditloom.operators import sampling
from creditloom.plans import sampling as sampling_plans
from creditloom.plans import training
from tests.helpers import read_pandas, rows_of


def make_loans(spark, n_repaid, n_defaulted):
    return spark.range(n_repaid + n_defaulted).selectExpr(
        "7 * id AS sk_id_curr", f"int(id >= {n_repaid}) AS target"
    )


def assert_spread_over_ids(sample, population):
    assert (sample.sk_id_curr < population.sk_id_curr.median()).mean() == pytest.approx(
        0.5, abs=2 / len(sample) ** 0.5
    )


def test_sample_sizes_are_exact(spark, medium_dir):
    population = read_pandas(medium_dir, "application_train")
    samples = sampling_plans.sample_exact(
        spark, medium_dir, [100_000, 100, 0]
    ).toPandas()
    assert samples.groupby("sample_size").sk_id_curr.nunique().to_dict() == {
        100: 100,
        100_000: len(population),
    }
    assert_spread_over_ids(samples[samples.sample_size == 100], population)


def test_stratified_split_preserves_class_proportions_exactly(spark, medium_dir):
    split = sampling_plans.stratified_split(spark, medium_dir).toPandas()
    assert sorted(split.sk_id_curr) == sorted(
        read_pandas(medium_dir, "application_train").sk_id_curr
    )
    for _, group in split.groupby("target"):
        assert (group.split == "train").sum() == round(0.8 * len(group))
        assert_spread_over_ids(group[group.split == "holdout"], group)


def test_undersampling_keeps_all_minority_class_rows(spark, medium_dir):
    population = read_pandas(medium_dir, "application_train")
    sample = sampling_plans.undersample(spark, medium_dir).toPandas()
    assert sample.sk_id_curr.is_unique
    assert Counter(sample.target) == {
        0: population.target.sum(),
        1: population.target.sum(),
    }
    assert_spread_over_ids(
        sample[sample.target == 0], population[population.target == 0]
    )


@pytest.mark.parametrize(
    "sizes, kept", [((3, 3), 6), ((2, 9), 4), ((5, 0), 0), ((0, 0), 0)]
)
def test_undersampling_handles_class_size_edge_cases(spark, sizes, kept):
    assert sampling.undersample(make_loans(spark, *sizes)).count() == kept


@pytest.mark.parametrize(
    "choose",
    [
        sampling.stratified_split,
        sampling.stratified_folds,
        sampling.undersample,
        partial(sampling.sample_exact, n=9),
    ],
    ids=["split", "folds", "undersample", "sample"],
)
def test_sampling_is_independent_of_partitioning(spark, choose):
    df = make_loans(spark, 300, 30)
    assert rows_of(choose(df.coalesce(1))) == rows_of(choose(df.repartition(7)))


def test_class_smaller_than_fold_count_is_absent_from_some_folds(spark):
    folds_df = sampling.stratified_folds(make_loans(spark, 6, 2))
    assert [fold for _, _, fold in rows_of(folds_df)] == [0, 0, 1, 2, 3, 4, 0, 2]


def test_unlabelled_rows_get_a_null_split(table):
    split_df = sampling.stratified_split(
        table([(1, 0), (2, None)], "sk_id_curr long, target int")
    )
    assert rows_of(split_df) == [(1, 0, "train"), (2, None, None)]


def test_weights_balance_the_classes(spark):
    assert {
        row.target: row.weight
        for row in sampling.balanced_weights(make_loans(spark, 8, 2)).collect()
    } == {
        0: 0.625,
        1: 2.5,
    }


def test_stratified_baseline_predicts_defaults_at_the_observed_rate(spark, medium_dir):
    rate = read_pandas(medium_dir, "application_train").target.mean()
    baseline = training.baseline_stratified(spark, medium_dir).toPandas()
    assert set(baseline.default_share) == {rate}
    assert baseline.prediction.mean() == pytest.approx(
        rate, abs=4 * (rate * (1 - rate) / len(baseline)) ** 0.5
    )
