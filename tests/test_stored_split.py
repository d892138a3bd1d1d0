"""Tests for the stored feature table's train/holdout split. The edge-case applications are synthetic."""

import pytest
from pyspark.sql import functions as F

from creditloom.features.table import feature_names, labelled
from creditloom.jobs.feature_tables import write_feature_table
from creditloom.operators.sampling import stratified_split
from creditloom.sources.tables import read_table, read_tables, write_table
from tests.helpers import symlink_tables, rows_of


@pytest.fixture(scope="module")
def odd_dir(spark, awkward_dir, tmp_path_factory):
    """Data directory whose labelled applications include duplicate IDs, null IDs, and null or invalid labels."""
    data_dir = symlink_tables(
        awkward_dir, tmp_path_factory.mktemp("odd"), without="application_train"
    )
    train_df = read_table(spark, awkward_dir, "application_train")
    sample_df = train_df.orderBy("sk_id_curr").limit(9)
    for column, sql_expr in [
        ("target", "target"),
        ("sk_id_curr", "NULL"),
        ("target", "NULL"),
        ("target", "2"),
    ]:
        train_df = train_df.union(sample_df.withColumn(column, F.expr(sql_expr)))
    write_table(train_df, data_dir, "application_train")
    return data_dir


def test_split_with_explicit_labels_does_not_evaluate_input(spark):
    labels = spark.range(50).selectExpr("id AS sk_id_curr", "int(id % 5 = 0) AS target")
    stratified_split(
        labels.filter("assert_true(sk_id_curr < 0) IS NULL"), labels=labels
    )
    assert rows_of(stratified_split(labels.repartition(3), labels=labels)) == rows_of(
        stratified_split(labels)
    )
