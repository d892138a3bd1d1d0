"""Data quality profiles of the source tables: schemas, distributions, missing values and referential integrity."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import (
    APPLICANT_ID,
    BUREAU_CREDIT_ID,
    PREVIOUS_APPLICATION_ID,
    numeric_columns,
)
from creditloom.operators import profile
from creditloom.operators.reshape import union_table_reports, union_all
from creditloom.sources.schemas import (
    APPLICATION_SOURCE_SCHEMAS,
    HISTORY_SOURCE_SCHEMAS,
)
from creditloom.sources.tables import read_table, read_tables

# Amount and day-count columns included in the distribution and outlier reports, by table.
KEY_NUMERIC_COLUMNS = {
    "application_train": (
        "amt_annuity",
        "amt_income_total",
        "amt_credit",
        "amt_goods_price",
        "days_birth",
        "cnt_children",
        "days_employed",
    ),
    "previous_application": (
        "amt_annuity",
        "amt_application",
        "amt_credit",
        "amt_goods_price",
        "sellerplace_area",
        "cnt_payment",
        "days_decision",
    ),
}

# Map each key to its parent tables (primary key) and child tables (foreign key).
_LOAN_HISTORY_TABLES = (
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
KEY_RELATIONSHIPS = {
    APPLICANT_ID: (
        tuple(APPLICATION_SOURCE_SCHEMAS),
        ("bureau", "previous_application", *_LOAN_HISTORY_TABLES),
    ),
    PREVIOUS_APPLICATION_ID: (("previous_application",), _LOAN_HISTORY_TABLES),
    BUREAU_CREDIT_ID: (("bureau",), ("bureau_balance",)),
}


def schema_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every source column with its ordinal position, data type and non-null count."""
    return union_table_reports(read_tables(spark, input_dir), profile.column_listing)


def missing_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the columns that contain nulls in each source by descending null count."""
    return profile.rank_columns_by_nulls(
        schema_profile(spark, input_dir), by=["table_name"]
    )


def preview_rows(
    spark: SparkSession, input_dir: str, table: str = "installments_payments"
) -> DataFrame:
    """Return a deterministic five-row preview of a table, defaulting to the largest one."""
    return profile.preview(read_table(spark, input_dir, table))


def select_key_numeric_columns(
    spark: SparkSession, input_dir: str
) -> dict[str, DataFrame]:
    """Select the ``KEY_NUMERIC_COLUMNS`` of each table, keyed by table name."""
    tables = read_tables(spark, input_dir, KEY_NUMERIC_COLUMNS)
    return {name: df.select(*KEY_NUMERIC_COLUMNS[name]) for name, df in tables.items()}


def numeric_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quartiles of the key numeric columns."""
    return union_table_reports(
        select_key_numeric_columns(spark, input_dir), profile.numeric_summary
    )


def outlier_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box-plot whiskers and outlier counts for the key numeric columns."""
    return union_table_reports(
        select_key_numeric_columns(spark, input_dir), profile.outlier_profile
    )


def approx_history_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quartiles of every numeric column in the history tables, within 0.1% rank error."""
    tables = read_tables(spark, input_dir, HISTORY_SOURCE_SCHEMAS)
    return union_table_reports(
        tables, lambda df: profile.approximate_quartiles(df.select(numeric_columns(df)))
    )


def check_referential_integrity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report null keys, orphan rows, childless parents and maximum rows per key for each foreign key."""
    tables = read_tables(spark, input_dir)
    return union_all(
        profile.profile_foreign_keys(
            union_all(tables[name].select(key) for name in parents),
            {name: tables[name] for name in children},
            key,
        )
        for key, (parents, children) in KEY_RELATIONSHIPS.items()
    )
