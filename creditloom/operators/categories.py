"""Category counts, rates and shares in long format, with one row per category instead of one column.

Rows are always aggregated first, so window functions run over one row per category rather than the raw data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.columns import DEFAULTED, LABEL, REPAID
from creditloom.functions.bands import Bins
from creditloom.functions.numeric import percent
from creditloom.operators.encode import MISSING_CATEGORY
from creditloom.operators.joins import join_lookup_table
from creditloom.operators.ordering import with_row_index
from creditloom.operators.reshape import name_at, stack, stack_values
from creditloom.sources.tables import local_table
from creditloom.workspace import checkpointed


def class_counts() -> list[Column]:
    """Return the aggregate expressions ``n_repaid`` and ``n_defaulted``."""
    label = F.col(LABEL)
    return [
        F.count_if(label == REPAID).alias("n_repaid"),
        F.count_if(label == DEFAULTED).alias("n_defaulted"),
    ]


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per ``column_name`` and non-null ``category``."""
    counts = (
        stack_values(df, columns, value_type="string").groupBy("place", "value").count()
    )
    return counts.select(name_at(columns), "value", "count").toDF(
        "column_name", "category", "n_rows"
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`value_counts` with each value's ``pct`` of its column and ``rank_no`` by descending count."""
    column_window = Window.partitionBy("column_name")
    return value_counts(df, columns).select(
        "*",
        percent("n_rows", F.sum("n_rows").over(column_window)).alias("pct"),
        F.row_number()
        .over(column_window.orderBy(F.desc("n_rows"), "category"))
        .alias("rank_no"),
    )


def default_rate_by_category(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute class counts and ``default_pct`` per ``feature`` and non-null ``category``, ranked by descending rate."""
    counts = (
        stack_values(df, columns, [LABEL], "string")
        .groupBy("place", "value")
        .agg(*class_counts())
    )
    rates = counts.select(
        name_at(columns).alias("feature"),
        F.col("value").alias("category"),
        "n_repaid",
        "n_defaulted",
        percent("n_defaulted", F.col("n_repaid") + F.col("n_defaulted")).alias(
            "default_pct"
        ),
    )
    rank_window = Window.partitionBy("feature").orderBy(
        F.desc("default_pct"), "category"
    )
    return rates.withColumn("rank_no", F.row_number().over(rank_window))


def default_rate_by_band(
    df: DataFrame, features: Mapping[str, tuple[Column, Bins]]
) -> DataFrame:
    """Compute the row count, share and default rate for each band of each feature, including empty bands.

    A row whose value falls outside all bands is excluded for that feature only.
    """
    banded_df = df.select(
        LABEL,
        *(bands.number(value).alias(name) for name, (value, bands) in features.items()),
    )
    long_df = stack_values(banded_df, list(features), [LABEL], "int").select(
        "place",
        "value",
        F.lit(1).alias("is_row"),
        (F.col(LABEL) == DEFAULTED).cast("int").alias("is_default"),
    )
    band_counts = [len(bands) for _, bands in features.values()]
    placeholders = local_table(
        df.sparkSession,
        [
            (i, band + 1, 0, 0)
            for i, n_bands in enumerate(band_counts)
            for band in range(n_bands)
        ],
        "place int, value int, is_row int, is_default int",
    )
    counts = (
        long_df.unionByName(placeholders)
        .groupBy("place", "value")
        .agg(F.sum("is_row").alias("n_rows"), F.sum("is_default").alias("n_defaulted"))
    )
    return counts.select(
        name_at(list(features)).alias("feature"),
        F.col("value").alias("band_no"),
        "n_rows",
        "n_defaulted",
        percent("n_rows", F.sum("n_rows").over(Window.partitionBy("place"))).alias(
            "share_pct"
        ),
        percent("n_defaulted", "n_rows").alias("default_pct"),
    )


def category_shares(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the share of each key's rows in each of its observed categories, treating null as a category."""
    long_df = stack(df.filter(F.col(key).isNotNull()), columns, [key], "string")
    counts = long_df.groupBy(key, "place", "value").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy(key, "place"))
    return counts.select(
        key,
        name_at(columns).alias("column_name"),
        *_category_columns("value"),
        share.alias("share"),
    )


def nested_category_shares(
    df: DataFrame, column: str, items_df: DataFrame, item_key: str, key: str
) -> DataFrame:
    """Compute category shares per item, then take the unweighted mean over each key's items that have rows.

    ``items_df`` has one row per ``item_key`` and maps it to its parent ``key``. Items are weighted equally
    regardless of history length, so the result differs from pooling all of a key's rows.
    """
    counts = df.filter(F.col(item_key).isNotNull()).groupBy(item_key, column).count()
    item_window = Window.partitionBy(item_key)
    item_shares = counts.select(
        item_key,
        column,
        (F.col("count") / F.sum("count").over(item_window)).alias("share"),
        (F.row_number().over(item_window.orderBy(column)) == 1).alias("is_first"),
    )
    joined = item_shares.join(
        items_df.select(item_key, key).filter(F.col(key).isNotNull()), item_key
    )
    sums = joined.groupBy(key, column).agg(
        F.sum("share").alias("share"), F.count_if("is_first").alias("items")
    )
    share = F.col("share") / F.sum("items").over(Window.partitionBy(key))
    return sums.select(key, *_category_columns(column), share.alias("share"))


def indicator_statistics(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute the min, max, mean, sum and variance of the 0/1 indicator per key, for every category and null.

    All five are derived from two counts, so no indicator columns are built and cardinality is not limited.
    """
    category_cols = ["category", "is_missing"]
    counts = checkpointed(df.groupBy(key, *_category_columns(column)).count())
    null_category = local_table(
        df.sparkSession,
        [(MISSING_CATEGORY, True)],
        "category string, is_missing boolean",
    )
    distinct = counts.select(category_cols).union(null_category).distinct()
    categories = checkpointed(
        with_row_index(distinct, F.struct(*category_cols), "place")
    )
    n_categories = categories.count()

    key_counts = (
        counts.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("count").alias("n"))
    )
    exploded = key_counts.withColumn(
        "place", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_categories - 1)))
    )
    key_categories = join_lookup_table(
        exploded, categories, ["place"], spread_by=key, table_size=n_categories
    )
    dense_counts = key_categories.join(counts, [key, *category_cols], "left")
    n = F.col("n")
    n_matches = F.coalesce("count", F.lit(0))
    return dense_counts.select(
        key,
        *category_cols,
        (n_matches == n).cast("int").alias("indicator_min"),
        (n_matches > 0).cast("int").alias("indicator_max"),
        (n_matches / n).alias("indicator_mean"),
        n_matches.alias("indicator_sum"),
        F.try_divide(n_matches / n * (n - n_matches), n - 1).alias("indicator_var"),
    )


def _category_columns(column: str) -> list[Column]:
    """Return ``category`` and ``is_missing``, which distinguishes null from a literal ``MISSING_CATEGORY`` value."""
    return [
        F.coalesce(column, F.lit(MISSING_CATEGORY)).alias("category"),
        F.isnull(column).alias("is_missing"),
    ]
