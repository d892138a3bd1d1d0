"""Tests for the feature table's categorical encoding, query plan and incremental updates."""

import json
import re
from dataclasses import asdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.features.histories import pos_cash_block
from creditloom.features.incremental import PosCashFeatureStore
from creditloom.features.table import (
    FeatureEncoding,
    MissingColumnsError,
    build_core_features,
    feature_names,
    feature_table,
    estimate_partition_count,
    filter_sources_by_applications,
    unlabelled,
)
from creditloom.jobs.feature_tables import (
    export_unlabelled_features,
    write_feature_table,
)
from creditloom.plans.features import one_hot_applications
from creditloom.sources.tables import read_table, read_tables
from tests.helpers import assert_same_table, read_pandas


@pytest.fixture(scope="module")
def stored(spark, awkward_dir, tmp_path_factory):
    return write_feature_table(
        read_tables(spark, awkward_dir), str(tmp_path_factory.mktemp("features"))
    )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_categories_are_encoded_as_indicators_and_proportions(stored, awkward_dir):
    features = stored[0].toPandas().set_index("sk_id_curr")
    table_names = (
        "application_train",
        "bureau",
        "bureau_balance",
        "previous_application",
        "credit_card_balance",
    )
    applications, bureau, bureau_balance, previous, card_balance = (
        read_pandas(awkward_dir, name) for name in table_names
    )
    paid_rate_by_credit = (
        (bureau_balance.status == "paid").groupby(bureau_balance.sk_id_bureau).mean()
    )
    is_running = card_balance.name_contract_status == "Running"
    expected = {
        "buro_credit_active_active_mean": (bureau.credit_active == "Active")
        .groupby(bureau.sk_id_curr)
        .mean(),
        "buro_status_paid_mean_mean": bureau.sk_id_bureau.map(paid_rate_by_credit)
        .groupby(bureau.sk_id_curr)
        .mean(),
        "prev_channel_type_nan_mean": previous.channel_type.isna()
        .groupby(previous.sk_id_curr)
        .mean(),
        "cc_name_contract_status_running_var": is_running.groupby(
            card_balance.sk_id_curr
        ).var(),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(
            features[name], values.reindex(features.index), atol=1e-12, err_msg=name
        )
    single_ids = features.index[
        (features.name_family_status_single_never_wed == 1) & features.target.notna()
    ]
    assert set(single_ids) == set(
        applications.sk_id_curr[applications.name_family_status == "Single / never wed"]
    ) & set(features.index)


@pytest.mark.parametrize(
    "prefix",
    ["buro_credit_type_", "buro_status_", "prev_channel_", "pos_name_contract_"],
)
def test_category_proportions_sum_to_one(stored, prefix):
    proportions = (
        stored[0]
        .select([name for name in stored[0].columns if name.startswith(prefix)])
        .toPandas()
        .dropna()
    )
    assert len(proportions) and np.allclose(proportions.sum(axis=1), 1)


def test_reloaded_encoding_produces_same_schema_on_new_data(spark, stored, medium_dir):
    features_df, encoding = stored
    reloaded = FeatureEncoding.from_document(json.loads(json.dumps(asdict(encoding))))
    assert (
        feature_table(read_tables(spark, medium_dir), reloaded).dtypes
        == features_df.dtypes
    )


def test_csv_export_round_trips_exactly(spark, stored, awkward_dir):
    assert_same_table(
        export_unlabelled_features(spark, awkward_dir),
        unlabelled(stored[0]).drop("target"),
    )


def test_id_label_and_ignored_columns_are_not_features(table):
    df = table([], "sk_id_curr long, target int, code_gender int, amt_credit double")
    with pytest.warns(UserWarning, match="absent"):
        assert feature_names(df, ignore=["CODE_GENDER", "absent"]) == ["amt_credit"]


@pytest.mark.parametrize(
    "column, derived",
    [
        ("name_family_status", "name_family_status_.*"),
        ("status", "buro_status_.*"),
        ("name_contract_type", "(prev_)?name_contract_type_.*"),
        ("days_birth", "days_birth|days_employed_perc"),
        ("sk_dpd", "(pos|cc)_sk_dpd_(?!def).*"),
    ],
)
def test_ignoring_column_removes_only_its_derived_features(stored, column, derived):
    features_df, encoding = stored
    removed = set(feature_names(features_df)) - set(
        feature_names(features_df, [column], encoding)
    )
    assert len(removed) > 1 and removed == {
        name for name in features_df.columns if re.fullmatch(derived, name)
    }


def test_missing_columns_error_includes_column_names(spark, small_dir):
    sources = {
        name: df.drop("amt_payment", "flag_email")
        for name, df in read_tables(spark, small_dir).items()
    }
    with pytest.raises(
        MissingColumnsError, match="built: installments_payments lacks amt_payment.$"
    ):
        FeatureEncoding.learn(sources)


def test_null_is_encoded_as_category_only_in_selected_tables(spark, small_dir):
    sources = read_tables(spark, small_dir)
    columns = feature_table(
        sources, FeatureEncoding.learn(sources, missing_as_category=["applications"])
    ).columns
    assert (
        "occupation_type_nan" in columns and "prev_channel_type_nan_mean" not in columns
    )


def test_history_tables_are_filtered_to_selected_applicants(spark, small_dir, capsys):
    sources = read_tables(spark, small_dir)
    applications_df = sources["application_test"]
    filtered_sources = filter_sources_by_applications(applications_df, sources)
    payments_df = filtered_sources["installments_payments"]
    assert_same_table(
        payments_df,
        sources["installments_payments"].join(
            applications_df, "sk_id_curr", "left_semi"
        ),
    )
    assert (
        0
        < filtered_sources["bureau_balance"].count()
        < sources["bureau_balance"].count() / 2
    )
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(payments_df, capsys)


def test_indicator_names_are_stored_in_column_metadata(spark, awkward_dir):
    encoded_df = one_hot_applications(spark, awkward_dir, with_missing=True)
    names = encoded_df.schema["indicators"].metadata["names"]
    for row in encoded_df.collect():
        assert [
            name for name, is_set in zip(names, row.indicators, strict=True) if is_set
        ] == row.set_names
        assert len(row.set_names) == 9


def test_sources_are_scanned_once_and_feature_joins_add_no_shuffles(
    spark, stored, small_dir, capsys
):
    plan = get_query_plan(
        feature_table(read_tables(spark, small_dir), stored[1]), capsys
    )
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Scan") == 8
    assert operators.count("Exchange") == 9
    assert not [
        op for op in operators if re.search("Python|Broadcast|Cartesian|Window", op)
    ]


def test_only_requested_features_are_computed(spark, small_dir, capsys):
    plan = get_query_plan(
        build_core_features(
            read_tables(spark, small_dir), {"pos_count", "pos_sk_dpd_max"}
        ),
        capsys,
    )
    assert "ReadSchema: struct<sk_id_curr:bigint,sk_dpd:bigint>" in plan
    assert "installments_payments" not in plan


def test_incremental_merge_matches_full_rebuild_despite_replays_and_failures(
    spark, awkward_dir, tmp_path
):
    balance_df = read_table(spark, awkward_dir, "pos_cash_balance")
    loads = [
        balance_df.where(F.pmod(F.xxhash64("months_balance"), 3) == bucket)
        for bucket in range(3)
    ]
    store = PosCashFeatureStore(spark, str(tmp_path))
    assert store.merge(loads[0], 10)
    with pytest.raises(Exception, match="stopped"):
        store.merge(
            loads[1].withColumn("sk_dpd", F.raise_error("stopped").cast("long")), 20
        )
    assert_same_table(store.read().drop("last_load"), pos_cash_block(loads[0]))

    assert [
        store.merge(loads[1], 20),
        store.merge(loads[2], 30),
        store.merge(loads[1], 20),
    ] == [True, True, False]
    assert_same_table(store.read().drop("last_load"), pos_cash_block(balance_df))
    with pytest.raises(ValueError, match="below load 30"):
        store.merge(loads[0], 15)


def test_large_sources_are_repartitioned_before_adding_feature_columns(
    spark, awkward_dir, stored, monkeypatch, capsys
):
    sources, (expected_df, encoding) = read_tables(spark, awkward_dir), stored
    assert estimate_partition_count(sources) is None
    monkeypatch.setattr(
        "creditloom.features.table.TASK_APPLICATIONS", -(-expected_df.count() // 5)
    )
    assert estimate_partition_count(sources) == 5
    features_df = feature_table(sources, encoding, n_partitions=5)
    shuffle_widths = re.findall(
        r"\) Exchange\nInput \[(\d+)\]", get_query_plan(features_df, capsys)
    )
    assert len(shuffle_widths) == 8 and max(map(int, shuffle_widths)) <= len(
        sources["application_train"].columns
    )
    assert_same_table(features_df, expected_df)

    skewed_df = spark.range(3_000_000).selectExpr("1L AS sk_id_curr")
    assert estimate_partition_count(sources | {"pos_cash_balance": skewed_df}) is None
