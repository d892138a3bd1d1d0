"""Reshaping helpers for unpivoting columns into rows and unioning DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.concurrency import map_concurrently
from creditloom.functions.sql_text import columns_as_array, string_array_literal

# Above _MAX_FUSED_COLUMNS columns, Spark reads files row by row and disables whole-stage codegen for the scan.
_MAX_FUSED_COLUMNS = 100
_COLUMNS_PER_GROUP = 40


def split_column_groups(
    df: DataFrame, columns: Sequence[str]
) -> dict[int, Sequence[str]]:
    """Split the columns into groups to scan separately, keyed by start index. Only wide Parquet scans are split."""
    is_wide = len(columns) > _MAX_FUSED_COLUMNS
    if not (
        is_wide
        and (files := df.inputFiles())
        and all(file.endswith(".parquet") for file in files)
    ):
        return {0: columns}
    return {
        start: columns[start : start + _COLUMNS_PER_GROUP]
        for start in range(0, len(columns), _COLUMNS_PER_GROUP)
    }


def stack(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot to one row per cell, with the ``keep`` columns, the 0-based column index ``place`` and the ``value``.

    One ``groupBy`` on the result then aggregates any number of columns in a single scan. Unlike with ``unpivot``,
    the generated code does not grow with the column count, and the grouping key is an integer.
    """
    array_df = df.select(*keep, columns_as_array(columns, value_type).alias("_cells"))
    exploded_df = array_df.select(
        *keep, F.posexplode_outer("_cells").alias("place", "value")
    )
    return exploded_df if columns else exploded_df.limit(0)


def stack_values(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot with :func:`stack` and drop null values."""
    return stack(df, columns, keep, value_type).filter(F.col("value").isNotNull())


def name_at(names: Sequence[str], index: Column | str = "place") -> Column:
    """Look up a name by 0-based index, e.g. to map the ``place`` column of :func:`stack` back to column names."""
    return F.get(string_array_literal(names), index)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_table_reports(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, with ``table_name`` as the first column."""

    def build_report(name: str) -> DataFrame:
        return report_fn(tables[name]).select(F.lit(name).alias("table_name"), "*")

    spark = next(iter(tables.values())).sparkSession
    return union_all(map_concurrently(spark, build_report, tables))
