"""Tests for building the feature table from sources with skewed keys that have too many rows for one task."""

from unittest.mock import Mock

import pandas as pd
from pyspark.sql import functions as F

from creditloom.features import table as features
from creditloom.jobs import feature_tables
from creditloom.sources.tables import read_tables

KEY_COLUMNS = {
    "bureau": "sk_id_curr",
    "bureau_balance": "sk_id_bureau",
    "installments_payments": "sk_id_curr",
}


def test_skew_handling_preserves_features_and_partitioning(
    spark, small_dir, tmp_path, monkeypatch
):
    sources = read_tables(spark, small_dir)
    for name, key in KEY_COLUMNS.items():
        parent_df = sources[
            "bureau" if name == "bureau_balance" else "application_train"
        ]
        first_row_df = (
            sources[name]
            .join(parent_df, key, "left_semi")
            .orderBy(sources[name].columns)
            .limit(1)
        )
        duplicates_df = first_row_df.withColumn(
            "copy",
            F.explode(
                F.sequence(F.lit(1), F.lit(20_000 if name != "bureau" else 9000))
            ),
        )
        sources[name] = (
            sources[name].unionByName(duplicates_df.drop("copy")).checkpoint()
        )
    monkeypatch.setattr(
        features, "TASK_APPLICATIONS", sources["application_train"].count() // 5
    )
    monkeypatch.setattr(features, "MAX_KEY_ROWS", 5000)
    monkeypatch.setattr(features, "_KEY_SAMPLE", 0.1)
    monkeypatch.setattr(
        feature_tables,
        "feature_table",
        feature_table_spy := Mock(wraps=features.feature_table),
    )

    features_df, encoding = feature_tables.write_feature_table(sources, str(tmp_path))
    call_kwargs = feature_table_spy.call_args.kwargs
    assert call_kwargs["n_partitions"] is not None
    assert {name for name, keys in call_kwargs["crowded"].items() if keys} == set(
        KEY_COLUMNS
    )
    partition_id = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("int")
    assert features_df.where(
        partition_id != F.pmod(F.hash("sk_id_curr"), F.lit(call_kwargs["n_partitions"]))
    ).isEmpty()
    actual, expected = (
        df.toArrow().to_pandas()
        for df in (features_df, features.feature_table(sources, encoding))
    )
    pd.testing.assert_frame_equal(
        *(pdf.set_index("sk_id_curr").sort_index() for pdf in (actual, expected)),
        rtol=1e-9,
    )
