"""Table profiling: schema, null counts, duplicates, summary statistics and outliers.

The number of scans never depends on the number of columns.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import percent
from creditloom.functions.sql_text import (
    sql_array,
    double_literal,
    finite_double,
    quoted,
)
from creditloom.operators.ordering import top_rows
from creditloom.operators.quantiles import Distribution
from creditloom.operators.reshape import name_at, union_all
from creditloom.sources.tables import local_table

QUARTILES = (0.25, 0.5, 0.75)
# Box-plot fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, ordered by all columns from left to right so the result is deterministic."""
    return top_rows(
        df, [F.asc_nulls_last(quoted(name)) for name in df.columns], n, "ordinal"
    )


def column_listing(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, along with the table's row count."""
    counts = _aggregate_per_column(
        df, lambda name: {"n_rows": "count(1)", "n_values": f"count({quoted(name)})"}
    )
    data_type = name_at([data_type for _, data_type in df.dtypes], "ordinal")
    return counts.select(
        "column_name", "ordinal", data_type.alias("data_type"), "n_rows", "n_values"
    )


def column_contents(df: DataFrame) -> DataFrame:
    """Return per-column counts, with min and max for numeric columns and total length for string columns."""
    dtypes = dict(df.dtypes)

    def build_aggs(name: str) -> dict[str, str]:
        column = quoted(name)
        is_string = dtypes[name] == "string"
        return {
            "n_rows": "count(1)",
            "n_values": f"count({column})",
            "min_value": "double(NULL)" if is_string else f"double(min({column}))",
            "max_value": "double(NULL)" if is_string else f"double(max({column}))",
            "total_chars": (
                f"coalesce(sum(length({column})), 0L)" if is_string else "bigint(NULL)"
            ),
        }

    return _aggregate_per_column(df, build_aggs).drop("ordinal")


def rank_columns_by_nulls(listing_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank the columns in a :func:`column_listing` by descending null count, omitting those with no nulls."""
    n_missing = F.col("n_rows") - F.col("n_values")
    rank_window = Window.partitionBy(*by).orderBy(n_missing.desc(), "column_name")
    return listing_df.filter(n_missing > 0).select(
        *by,
        "column_name",
        n_missing.alias("n_missing"),
        percent(n_missing, "n_rows").alias("missing_pct"),
        F.row_number().over(rank_window).alias("rank_no"),
    )


def table_summary(df: DataFrame) -> DataFrame:
    """Return one row with the table's dimensions, null cell count and duplicate row count.

    Duplicates are reported as a percentage of both cells and rows. Percentages are rounded to two decimals.
    """
    distinct_rows = df.groupBy(*map(quoted, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    null_count_expr = " + ".join(f"int({quoted(name)} IS NULL)" for name in df.columns)
    totals = distinct_rows.selectExpr(
        "coalesce(sum(_copies), 0L) AS n_rows",
        f"{len(df.columns)}L AS n_columns",
        f"coalesce(sum(_copies * ({null_count_expr})), 0L) AS n_missing",
        "coalesce(sum(_copies - 1), 0L) AS n_repeated",
    )
    n_cells = F.col("n_rows") * F.col("n_columns")
    return totals.select(
        "*",
        F.bround(percent("n_missing", n_cells), 2).alias("missing_pct"),
        F.bround(percent("n_repeated", n_cells), 2).alias("duplicate_cell_pct"),
        F.bround(percent("n_repeated", "n_rows"), 2).alias("duplicate_row_pct"),
    )


def exact_quartiles(df: DataFrame) -> dict[str, list[float | None]]:
    """Compute the exact quartiles of every column."""
    return Distribution(df, df.columns).quantiles(QUARTILES)


def numeric_summary(
    df: DataFrame, quartiles: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values.

    Pass the result of :func:`exact_quartiles` to avoid recomputing it.
    """
    quartiles = quartiles or exact_quartiles(df)

    def build_aggs(name: str) -> dict[str, str]:
        value = finite_double(name)
        return {
            "n_values": f"count({value})",
            "mean_value": f"avg({value})",
            "std_value": f"stddev_samp({value})",
            "min_value": f"min({value})",
            **dict(zip(("q1", "q2", "q3"), map(double_literal, quartiles[name]))),
            "max_value": f"max({value})",
        }

    return _aggregate_per_column(df, build_aggs).drop("ordinal")


def outlier_profile(
    df: DataFrame, quartiles: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Compute each column's box-plot statistics and the number of outliers beyond each fence.

    A whisker ends at the most extreme value within its fence, but never between Q1 and Q3.
    """
    quartiles = quartiles or exact_quartiles(df)

    def build_aggs(name: str) -> dict[str, str]:
        value = finite_double(name)
        q1, _, q3 = map(double_literal, quartiles[name])
        fence_offset = f"{double_literal(IQR_MULTIPLIER)} * ({q3} - {q1})"
        low_fence = f"{q1} - {fence_offset}"
        high_fence = f"{q3} + {fence_offset}"
        return {
            "q1": q1,
            "q3": q3,
            "whisker_low": f"least({q1}, min({value}) FILTER (WHERE {value} >= {low_fence}))",
            "whisker_high": f"greatest({q3}, max({value}) FILTER (WHERE {value} <= {high_fence}))",
            "n_below": f"count_if({value} < {low_fence})",
            "n_above": f"count_if({value} > {high_fence})",
        }

    return _aggregate_per_column(df, build_aggs).drop("ordinal")


def approximate_quartiles(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute each column's exact count, min and max, and its quartiles to within a relative ``rank_error``."""
    distribution = Distribution(df, df.columns)
    rows = [
        (
            name,
            distribution.count(name),
            distribution.minimum(name),
            *quartiles,
            distribution.maximum(name),
        )
        for name, quartiles in distribution.quantiles(QUARTILES, rank_error).items()
    ]
    schema = "column_name string, n_values long, min_value double, q1 double, q2 double, q3 double"
    return local_table(df.sparkSession, rows, f"{schema}, max_value double")


def profile_foreign_keys(
    parent_df: DataFrame, child_dfs: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Report each child table's null keys, orphan rows, parents without children and maximum rows per key.

    All tables are unioned and counted by key in a single shuffle, with no join.
    """
    keys_df = union_all(
        table.select(key, F.lit(source).alias("source"))
        for source, table in enumerate([parent_df, *child_dfs.values()])
    )
    rows_per_key = keys_df.groupBy(key).agg(
        F.bool_or(F.col("source") == 0).alias("_is_parent"),
        *(
            F.count_if(F.col("source") == source).alias(name)
            for source, name in enumerate(child_dfs, start=1)
        ),
    )

    def build_aggs(child_name: str) -> dict[str, str]:
        count_col = quoted(child_name)
        has_key = f"{quoted(key)} IS NOT NULL"
        return {
            "n_rows": f"coalesce(sum({count_col}), 0L)",
            "n_null_keys": f"coalesce(sum({count_col}) FILTER (WHERE NOT {has_key}), 0L)",
            "n_orphan_rows": f"coalesce(sum({count_col}) FILTER (WHERE {has_key} AND NOT _is_parent), 0L)",
            "n_childless_parents": f"count_if({has_key} AND _is_parent AND {count_col} = 0)",
            "max_rows_per_key": f"coalesce(max({count_col}) FILTER (WHERE {has_key}), 0L)",
        }

    key_stats = _aggregate_per_column(rows_per_key, build_aggs, list(child_dfs))
    return key_stats.select(
        F.col("column_name").alias("child_table"),
        F.lit(key).alias("key_column"),
        *key_stats.columns[2:],
    )


def _aggregate_per_column(
    df: DataFrame,
    build_aggs: Callable[[str], Mapping[str, str]],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per column with ``column_name``, ``ordinal`` and the named SQL aggregates, in a single scan."""
    columns = columns or df.columns
    struct_fields = (
        ", ".join(f"{sql} AS {name}" for name, sql in build_aggs(column).items())
        for column in columns
    )
    agg_df = df.agg(
        sql_array(f"struct({fields})" for fields in struct_fields).alias("rows")
    )
    exploded_df = agg_df.select(F.posexplode_outer("rows").alias("ordinal", "row"))
    return exploded_df.select(
        name_at(columns, "ordinal").alias("column_name"), "ordinal", "row.*"
    )
