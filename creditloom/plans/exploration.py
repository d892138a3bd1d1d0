"""Exploratory analysis of labelled applications: default rates by category and bin, densities and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.columns import (
    APPLICANT_ID,
    LABEL,
    EXTERNAL_SCORE_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    numeric_columns,
    string_columns,
)
from creditloom.features.applications import binned_features
from creditloom.features.histories import installment_block
from creditloom.functions.bands import Bins
from creditloom.functions.numeric import DAYS_PER_YEAR, years_ago
from creditloom.operators import categories, correlation
from creditloom.operators.density import class_densities
from creditloom.operators.joins import attach
from creditloom.sources.tables import read_table

LATENESS_BANDS = Bins(
    [-1, 2, 4, 6, 100], ["up to 2 days", "2 to 4 days", "4 to 6 days", "6 to 100 days"]
)
CORRELATED_COLUMNS = (LABEL, *EXTERNAL_SCORE_COLUMNS, "days_birth")


def value_frequencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute value frequencies for the label and every string column."""
    applications_df = _read_labelled_applications(spark, input_dir)
    return categories.value_frequencies(
        applications_df, [LABEL, *string_columns(applications_df)]
    )


def default_rate_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute repaid and defaulted counts and the default rate per demographic category and number of children."""
    return categories.default_rate_by_category(
        _read_labelled_applications(spark, input_dir),
        [*DEMOGRAPHIC_COLUMNS, "cnt_children"],
    )


def band_applications(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each applicant's age and job tenure in years, with age, tenure, credit and income bin labels."""
    return _read_labelled_applications(spark, input_dir).select(
        APPLICANT_ID,
        years_ago("days_birth").alias("age_exact"),
        F.floor(years_ago("days_birth")).alias("age"),
        F.floor(years_ago("days_employed")).alias("years_employed"),
        *(
            bins.label(expr).alias(name)
            for name, (expr, bins) in binned_features().items()
        ),
    )


def default_rate_by_band(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of applicants and the default rate per age, tenure, credit and income bin."""
    return categories.default_rate_by_band(
        _read_labelled_applications(spark, input_dir), binned_features()
    )


def default_rate_by_lateness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the default rate per bin of mean days past due on previous instalments."""
    installments_df = installment_block(
        read_table(spark, input_dir, "installments_payments")
    )
    applications_df = attach(
        _read_labelled_applications(spark, input_dir), [installments_df], APPLICANT_ID
    )
    rates_df = categories.default_rate_by_band(
        applications_df, {"lateness": (F.col("instal_dpd_mean"), LATENESS_BANDS)}
    )
    return rates_df.select(
        "band_no", F.col("n_rows").alias("n_applicants"), "n_defaulted", "default_pct"
    )


def class_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact per-class KDE curves for age, relative job start year, credit amount and external scores."""
    year_exprs = {
        "days_birth": years_ago("days_birth"),
        "days_employed": F.floor(F.col("days_employed") / DAYS_PER_YEAR),
    }
    applications_df = _read_labelled_applications(spark, input_dir).withColumns(
        year_exprs
    )
    return class_densities(
        applications_df, [*year_exprs, "amt_credit", *EXTERNAL_SCORE_COLUMNS]
    )


def approx_class_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute binned per-class KDE curves for every numeric column, accurate to within 1%."""
    applications_df = _read_labelled_applications(spark, input_dir)
    return class_densities(
        applications_df, numeric_columns(applications_df), binned=True
    )


def target_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation of every numeric column with the label."""
    applications_df = _read_labelled_applications(spark, input_dir)
    correlations_df = correlation.correlate_with(
        applications_df, numeric_columns(applications_df), LABEL
    )
    return correlations_df.select("feature", "n_pairs", "correlation")


def top_correlations(spark: SparkSession, input_dir: str, n: int = 15) -> DataFrame:
    """Return the top ``n`` and bottom ``n`` columns by signed correlation with the label."""
    return correlation.select_extreme_correlations(
        target_correlation(spark, input_dir), n
    )


def correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations among the label, the three external scores and ``days_birth``."""
    return correlation.correlation_matrix(
        _read_labelled_applications(spark, input_dir), CORRELATED_COLUMNS
    )


def _read_labelled_applications(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "application_train")
