"""Shuffle helpers that tolerate heavy skew (one key with a third of all rows) and clean up shuffle files eagerly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.workspace import stored

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_group_stats(
    df: DataFrame,
    key: str,
    position: Column,
    value: Column | None = None,
    min_total: int = 0,
) -> DataFrame:
    """Add ``group_first``, the minimum ``position`` per key, and ``group_total``, the sum of ``value`` per key.

    Without ``value``, the total is the row count. Groups whose total is below ``min_total`` are dropped.

    Rows are salted by ``position`` to spread each key over all partitions, so the final aggregation sees only one
    subtotal per salt. The input is read twice, so it should be materialized or cheap to compute.
    """
    salted_df = with_salt(df, position)
    subtotals = salted_df.groupBy(key, "salt").agg(
        F.min(position).alias("first"),
        F.sum(F.lit(1) if value is None else value).alias("total"),
    )
    key_window = Window.partitionBy(key)
    totals = subtotals.select(
        key,
        "salt",
        F.min("first").over(key_window).alias("group_first"),
        F.sum("total").over(key_window).alias("group_total"),
    )
    return salted_df.join(
        totals.filter(F.col("group_total") >= min_total), [key, "salt"]
    ).drop("salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_source: Column
) -> DataFrame:
    """Join a materialized, skewed DataFrame to a lookup table with one row per key, replicated for each salt in use."""
    salted_df = with_salt(df, salt_source)
    return salted_df.join(
        salted_df.select(key, "salt").distinct().join(lookup_df, key), [key, "salt"]
    ).drop("salt")


def materialize(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to the shared folder, and have Spark delete its upstream shuffle files immediately.

    Otherwise shuffle files remain until garbage collection, and a multi-step job needs disk space for all of them.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stored(df, name, compression)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_salt(df: DataFrame, salt_source: Column) -> DataFrame:
    """Add a ``salt`` column: the hash of ``salt_source`` modulo the number of shuffle partitions."""
    return df.withColumn("salt", F.pmod(F.xxhash64(salt_source), _n_salts(df)))


def _n_salts(df: DataFrame) -> Column:
    return F.lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
