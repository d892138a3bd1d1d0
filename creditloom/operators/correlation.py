"""Pairwise Pearson correlations, each computed over the rows where both columns are finite."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import finite
from creditloom.functions.sql_text import columns_as_array
from creditloom.operators.ordering import top_rows
from creditloom.operators.reshape import name_at, stack, union_all
from creditloom.sources.tables import local_table


def pearson(x: Column, y: Column) -> list[Column]:
    """Return the aggregate expressions ``n_pairs`` and ``correlation``, which is null if either input is constant.

    Constant inputs are detected by comparing min and max, because floating-point error can make their variance nonzero.
    """
    x, y = F.when(finite(y).isNotNull(), finite(x)), F.when(
        finite(x).isNotNull(), finite(y)
    )
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clipped_r = F.when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r)
    return [
        F.count(x).alias("n_pairs"),
        F.when(both_vary, clipped_r).alias("correlation"),
    ]


def correlate_with(df: DataFrame, columns: Sequence[str], target_col: str) -> DataFrame:
    """Compute ``n_missing``, ``n_infinite`` and :func:`pearson` against ``target_col`` for each ``feature``."""
    long_df = stack(
        df.withColumn("_other", F.col(target_col).cast("double")), columns, ["_other"]
    )
    # Placeholder rows keep every column in the result even if the input is empty. They do not affect the statistics.
    placeholders = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS place"
    )
    value = F.col("value")
    stats = (
        union_all([long_df.withColumn("is_row", F.lit(True)), placeholders])
        .groupBy("place")
        .agg(
            F.count_if(F.col("is_row") & (value.isNull() | F.isnan(value))).alias(
                "n_missing"
            ),
            F.count_if(F.abs(value) == math.inf).alias("n_infinite"),
            *pearson(value, F.col("_other")),
        )
    )
    return stats.select(name_at(columns).alias("feature"), *stats.columns[1:])


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute :func:`pearson` for every ordered pair of columns by mirroring the upper triangle."""
    pairs = [(a, b) for a in range(len(columns)) for b in range(a, len(columns))]
    pair_array = F.expr(
        f"array({', '.join(f'struct({a} AS a, {b} AS b)' for a, b in pairs)})"
    )
    pairs_df = df.select(columns_as_array(columns).alias("row")).select(
        "row", F.inline(pair_array)
    )
    pairs_df = pairs_df.selectExpr("a", "b", "row[a] AS x", "row[b] AS y")
    placeholders = local_table(df.sparkSession, pairs, "a int, b int")
    upper_triangle = (
        union_all([pairs_df, placeholders])
        .groupBy("a", "b")
        .agg(*pearson(F.col("x"), F.col("y")))
    )
    mirrored = upper_triangle.withColumn(
        "pair", F.expr("explode(array_distinct(array(array(a, b), array(b, a))))")
    )
    return mirrored.select(
        name_at(columns, F.col("pair")[0]).alias("column_a"),
        name_at(columns, F.col("pair")[1]).alias("column_b"),
        "n_pairs",
        F.expr("if(a = b AND correlation IS NOT NULL, 1D, correlation) AS correlation"),
    )


def select_extreme_correlations(correlations: DataFrame, n: int) -> DataFrame:
    """Select the ``n`` highest and ``n`` lowest non-null results of :func:`correlate_with`, breaking ties by name."""
    non_null_df = correlations.select("feature", "correlation").filter(
        F.col("correlation").isNotNull()
    )
    sort_orders = {"highest": F.desc("correlation"), "lowest": F.asc("correlation")}
    return union_all(
        top_rows(non_null_df, [order, F.asc("feature")], n, "rank_no").select(
            F.lit(side).alias("side"), "*"
        )
        for side, order in sort_orders.items()
    )
