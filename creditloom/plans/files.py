"""Queries that read raw CSV files directly. ``input_dir`` contains ``<source>.csv`` files or directories."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.columns import APPLICANT_ID
from creditloom.concurrency import map_concurrently
from creditloom.operators.reshape import union_table_reports
from creditloom.sources.csv_files import find_csv, read_csv
from creditloom.sources.schemas import (
    COLUMN_DICTIONARY_SCHEMA,
    COLUMN_DICTIONARY_ENCODING,
    SOURCE_SCHEMAS,
)

# Sources whose first column is the primary key.
KEYED_SOURCES = (
    "application_train",
    "application_test",
    "bureau",
    "previous_application",
)


def read_source_files(
    spark: SparkSession,
    input_dir: str,
    names: Iterable[str] = SOURCE_SCHEMAS,
    limit: int | None = None,
    infer_types: bool = False,
    single_line: bool = False,
) -> dict[str, DataFrame]:
    """Read the named sources, limiting each to its first ``limit`` rows if a limit is given.

    Use ``infer_types`` for files whose columns differ from the declared schema. Set ``single_line`` only if no field
    contains a line break; it lets multiple tasks read one large file in parallel.
    """

    def read_source(name: str) -> DataFrame:
        schema = None if infer_types else SOURCE_SCHEMAS[name]
        return read_csv(
            spark,
            find_csv(spark, input_dir, name),
            schema,
            limit=limit,
            single_line=single_line,
        )

    names = list(names)
    return dict(zip(names, map_concurrently(spark, read_source, names)))


def profile_limited_read(
    spark: SparkSession, input_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the row and applicant IDs that a trial run on the first ``limit`` rows of each keyed source would read."""
    sources = read_source_files(spark, input_dir, KEYED_SOURCES, limit)
    return union_table_reports(
        sources, lambda df: df.select(df[0].alias("row_id"), APPLICANT_ID)
    )


def build_dictionary_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the column dictionary file, which is not UTF-8 encoded, and apply :func:`get_first_descriptions`."""
    path = find_csv(spark, input_dir, "column_dictionary")
    return get_first_descriptions(
        read_csv(spark, path, COLUMN_DICTIONARY_SCHEMA, COLUMN_DICTIONARY_ENCODING)
    )


def get_first_descriptions(dictionary_df: DataFrame) -> DataFrame:
    """Return the first description and entry count for each documented column, numbered in name order."""
    grouped = dictionary_df.filter(F.col("column_name").isNotNull()).groupBy(
        "column_name"
    )
    entries_df = grouped.agg(
        F.min_by("description", "line_no").alias("description"),
        F.count("*").alias("n_entries"),
    )
    return entries_df.withColumn(
        "ordinal", F.row_number().over(Window.orderBy("column_name"))
    )
