"""Pre-modelling reports: data quality profiling and exploratory analysis of default drivers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import LABEL
from creditloom.concurrency import map_concurrently
from creditloom.operators import profile
from creditloom.operators.categories import value_frequencies
from creditloom.operators.reshape import union_table_reports
from creditloom.plans import exploration, profiling
from creditloom.sources.tables import (
    build_tables,
    read_table,
    read_tables,
    write_table,
    write_tables,
)
from creditloom.workspace import resolve_output_folder


def profile_sources(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the eight sources, and return the size, null count and duplicate row count of each.

    Writes this ``summary``, a ``columns`` listing, a ``missing_values`` ranking and a preview of each table.
    """
    folder = resolve_output_folder(spark, output_dir, "source-profile")
    sources = read_tables(spark, input_dir)
    outputs = {
        "summary": union_table_reports(sources, profile.table_summary),
        "columns": union_table_reports(sources, profile.column_listing),
        **{f"preview_{name}": profile.preview(df) for name, df in sources.items()},
    }
    written_tables = write_tables(outputs, folder)
    write_table(
        profile.rank_columns_by_nulls(written_tables["columns"], by=["table_name"]),
        folder,
        "missing_values",
    )
    return written_tables["summary"]


def explore_default_drivers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploratory report on the labelled applications, and return its default rates by category."""
    numeric_tables = profiling.select_key_numeric_columns(spark, input_dir)
    quartiles = dict(
        zip(
            numeric_tables.values(),
            map_concurrently(spark, profile.exact_quartiles, numeric_tables.values()),
        )
    )

    def build_distribution_report(report_fn: Callable[..., DataFrame]) -> DataFrame:
        return union_table_reports(
            numeric_tables, lambda df: report_fn(df, quartiles[df])
        )

    section_builders = {
        "class_balance": lambda: value_frequencies(
            read_table(spark, input_dir, "application_train"), [LABEL]
        ),
        "default_rate_by_category": lambda: exploration.default_rate_by_category(
            spark, input_dir
        ),
        "default_rate_by_band": lambda: exploration.default_rate_by_band(
            spark, input_dir
        ),
        "numeric_summary": lambda: build_distribution_report(profile.numeric_summary),
        "outlier_profile": lambda: build_distribution_report(profile.outlier_profile),
        "class_density": lambda: exploration.class_density(spark, input_dir),
        "target_correlation": lambda: exploration.target_correlation(spark, input_dir),
        "correlation_matrix": lambda: exploration.correlation_matrix(spark, input_dir),
    }
    return build_tables(
        spark, section_builders, resolve_output_folder(spark, output_dir, "exploration")
    )["default_rate_by_category"]
