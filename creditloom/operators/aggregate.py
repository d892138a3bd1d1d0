"""Compute multiple statistics per key in a single aggregation, specified as ``{column: statistics}``."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from creditloom.functions.sql_text import quoted

AggregationSpec = Mapping[str, Sequence[str]]

ROW_COUNT = "count(1)"
SUMMARY_STATISTICS = ("min", "max", "mean", "sum", "var")

STATISTICS = {
    "min": "min({})",
    "max": "max({})",
    "mean": "avg({})",
    "sum": "sum({})",
    "var": "var_samp({})",
    "count": "count({})",
    "nunique": "count(DISTINCT {})",
    "size": ROW_COUNT,
}


def build_aggregate_exprs(
    spec: AggregationSpec, prefix: str = "", where: str | None = None
) -> dict[str, str]:
    """Return the SQL expression for each statistic, keyed by ``<prefix><column>_<statistic>``.

    Statistics ignore nulls, except ``size``, which counts rows. The sum of an all-null group is 0.

    ``where`` filters the rows being aggregated without requiring a second grouping. A key with no matching
    rows gets null for every statistic, including sums and counts.
    """
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    expressions = {}
    for column, stats in spec.items():
        for stat in stats:
            if stat not in STATISTICS:
                raise ValueError(
                    f"Unknown statistic {stat!r} for {column}; choose from {list(STATISTICS)}."
                )
            sql = STATISTICS[stat].format(quoted(column)) + filter_clause
            if stat == "sum":
                sql = f"coalesce({sql}, 0)"
            if where and stat in ("sum", "count", "nunique", "size"):
                sql = f"if(bool_or({where}), {sql}, NULL)"
            expressions[f"{prefix}{column}_{stat}"] = sql
    return expressions


def aggregate(df: DataFrame, key: str, expressions: Mapping[str, str]) -> DataFrame:
    """Group by ``key`` and evaluate the named SQL aggregates, dropping rows with a null key.

    Infinities are treated as values, and NaN results such as ``inf - inf`` become null. Every aggregate has a
    small buffer and is partially aggregated before the shuffle, so a skewed key does not overload a single task.
    """
    agg_exprs = [
        F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()
    ]
    agg_df = df.filter(F.col(key).isNotNull()).groupBy(key).agg(*agg_exprs)
    nan_to_null_exprs = (
        (
            f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
            if data_type == "double"
            else quoted(name)
        )
        for name, data_type in agg_df.dtypes
    )
    return agg_df.selectExpr(*nan_to_null_exprs)


def repartition_by_key(df: DataFrame, key: str, n_partitions: int | None) -> DataFrame:
    """Hash-partition by ``key`` into ``n_partitions``, or return ``df`` unchanged if no count is given.

    A later :func:`aggregate` or join on that key needs no shuffle. When a key has few rows per task, the raw rows
    are much smaller to shuffle than their partial aggregation buffers.
    """
    return df.repartition(n_partitions, key) if n_partitions else df


def aggregate_with_skew(
    df: DataFrame,
    key: str,
    agg_fn: Callable[[DataFrame], DataFrame],
    n_partitions: int | None,
    skewed_keys: Collection = (),
) -> DataFrame:
    """Apply ``agg_fn`` after :func:`repartition_by_key`, returning one row per non-null key.

    ``skewed_keys`` have too many rows for one task, so they are aggregated separately without repartitioning. Each
    gets a placeholder row in its partition that its result then replaces, so a later join on the key needs no shuffle.
    """
    if not (n_partitions and skewed_keys):
        return agg_fn(repartition_by_key(df, key, n_partitions))
    is_skewed = F.col(key).isin(list(skewed_keys))
    exploded_keys = F.explode(
        F.lit(list(skewed_keys)).cast(ArrayType(df.select(key).schema[0].dataType))
    )
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        exploded_keys.alias(key)
    )
    unskewed_df = df.filter(~is_skewed).unionByName(
        placeholders, allowMissingColumns=True
    )
    agg_df = agg_fn(repartition_by_key(unskewed_df, key, n_partitions))
    skewed_agg_df = agg_fn(df.filter(is_skewed)).select(
        key, F.struct("*").alias("_apart")
    )
    joined = agg_df.join(F.broadcast(skewed_agg_df), key, "left").filter(
        ~is_skewed | F.col("_apart").isNotNull()
    )
    names = (quoted(name) for name in agg_df.drop(key).columns)
    return joined.selectExpr(
        quoted(key),
        *(f"if(_apart IS NULL, {name}, _apart.{name}) AS {name}" for name in names),
    )
