"""Feature engineering queries for each feature group, and feature quality checks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.columns import (
    APPLICANT_ID,
    BUREAU_CREDIT_ID,
    PREVIOUS_APPLICATION_ID,
    LABEL,
    string_columns,
)
from creditloom.features import applications, histories
from creditloom.features.table import (
    FeatureEncoding,
    build_core_features,
    feature_names,
    feature_table,
    labelled,
)
from creditloom.functions.names import sanitize_name_column
from creditloom.functions.numeric import finite
from creditloom.operators import categories
from creditloom.operators.correlation import correlate_with
from creditloom.operators.reshape import union_table_reports
from creditloom.sources.schemas import APPLICATION_SOURCE_SCHEMAS
from creditloom.sources.tables import read_table, read_tables


def application_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union, clean and ordinal-encode labelled and unlabelled applications, and add five affordability ratios."""
    valid_df = _read_usable_applications(spark, input_dir)
    return applications.build_application_features(
        valid_df, applications.learn_codes(valid_df)
    )


def one_hot_applications(
    spark: SparkSession, input_dir: str, with_missing: bool = False
) -> DataFrame:
    """One-hot encode categorical columns into an ``indicators`` array and list the active indicator names.

    The ordered names of all indicators are stored in the column's metadata under ``names``.
    """
    valid_df = _read_usable_applications(spark, input_dir)
    vocabulary = applications.learn_vocabulary(valid_df, with_missing)
    return vocabulary.with_indicator_array(valid_df, "indicators").select(
        APPLICANT_ID,
        F.col("indicators").alias("indicators", metadata={"names": vocabulary.names()}),
        vocabulary.set_names().alias("set_names"),
    )


def bureau_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the age, amount and arrears of each applicant's bureau credits (all, active and closed)."""
    return histories.build_bureau_features(
        *read_tables(spark, input_dir, ["bureau", "bureau_balance"]).values()
    )


def previous_application_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the amounts and terms of each applicant's previous applications (all, approved and refused)."""
    return histories.previous_block(
        read_table(spark, input_dir, "previous_application")
    )


def pos_cash_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate recency and days past due over each applicant's monthly point-of-sale and cash loan balances."""
    return histories.pos_cash_block(read_table(spark, input_dir, "pos_cash_balance"))


def installment_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the payment amounts, shortfalls and timeliness of each applicant's previous instalments."""
    return histories.installment_block(
        read_table(spark, input_dir, "installments_payments")
    )


def credit_card_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute min, max, mean, sum and variance of each numeric credit card balance column per applicant."""
    return histories.credit_card_block(
        read_table(spark, input_dir, "credit_card_balance")
    )


def clean_previous_applications(spark: SparkSession, input_dir: str) -> DataFrame:
    """Null out sentinel dates in previous applications and add the requested-to-offered ratio (raw and finite-only)."""
    return histories.clean_previous(
        read_table(spark, input_dir, "previous_application")
    ).select(
        PREVIOUS_APPLICATION_ID,
        APPLICANT_ID,
        *histories.LOAN_DATE_COLUMNS,
        "app_credit_perc",
        finite("app_credit_perc").alias("app_credit_perc_finite"),
    )


def payment_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the payment ratio, shortfall, days past due and days before due for each instalment payment."""
    return histories.with_payment_features(
        read_table(spark, input_dir, "installments_payments")
    ).select(
        APPLICANT_ID,
        PREVIOUS_APPLICATION_ID,
        "num_instalment_number",
        "payment_perc",
        "payment_diff",
        "dpd",
        "dbd",
    )


def history_category_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-applicant category shares over bureau credits, previous applications and monthly loan balances."""
    tables = read_tables(
        spark, input_dir, ["bureau", "previous_application", "pos_cash_balance"]
    )
    return union_table_reports(
        tables,
        lambda df: categories.category_shares(df, APPLICANT_ID, string_columns(df)),
    )


def bureau_status_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of months in each repayment status per credit, then average per applicant."""
    bureau_df, balances_df = read_tables(
        spark, input_dir, ["bureau", "bureau_balance"]
    ).values()
    return categories.nested_category_shares(
        balances_df, "status", bureau_df, BUREAU_CREDIT_ID, APPLICANT_ID
    )


def credit_card_status_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute min, max, mean, sum and variance of each credit card contract status indicator per applicant."""
    balances_df = read_table(spark, input_dir, "credit_card_balance")
    return categories.indicator_statistics(
        balances_df, APPLICANT_ID, "name_contract_status"
    )


def clean_feature_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the sanitized column name for every source category and flag name collisions within each table."""
    categorical_tables = {
        name: df
        for name, df in read_tables(spark, input_dir).items()
        if string_columns(df)
    }
    counts_df = union_table_reports(
        categorical_tables, lambda df: categories.value_counts(df, string_columns(df))
    )
    sanitized_df = counts_df.withColumn(
        "clean_name", sanitize_name_column(F.concat_ws("_", "column_name", "category"))
    )
    return sanitized_df.withColumn(
        "clashes", F.count("*").over(Window.partitionBy("table_name", "clean_name")) > 1
    )


def screen_features(
    spark: SparkSession, input_dir: str, all_features: bool = False
) -> DataFrame:
    """Report missing and infinite value counts and label correlation for each core feature on the labelled rows.

    Set ``all_features`` to also include the one-hot indicators and category shares.
    """
    sources = read_tables(spark, input_dir)
    features_df = labelled(
        feature_table(sources, FeatureEncoding.learn(sources))
        if all_features
        else build_core_features(sources)
    )
    return correlate_with(
        features_df, feature_names(features_df), LABEL
    ).withColumnRenamed("n_pairs", "n_finite")


def _read_usable_applications(spark: SparkSession, input_dir: str) -> DataFrame:
    return applications.union_valid_applications(
        *read_tables(spark, input_dir, APPLICATION_SOURCE_SCHEMAS).values()
    )
