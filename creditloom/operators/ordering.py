"""Running totals and row numbers over a global ordering, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.workspace import checkpointed


def with_running_totals(
    df: DataFrame, order: Column, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_running``, ``<column>_next`` and ``<column>_total`` for each of ``columns``, per ``by`` group.

    These hold the cumulative sum including the current row, the next row's value, and the group total.
    ``order`` is sorted ascending and must be unique within a group. Rows with a null in ``by`` are dropped.

    Rows are range-partitioned into partitions of similar size, regardless of group size. One window computes sums
    within each partition, and a second window over the partition subtotals computes each partition's offset.
    """
    ordered = df.withColumn("_order", order).repartitionByRange(*by, "_order")
    # Range boundaries are sampled, so checkpoint to keep the partitions stable across both reads.
    partitioned = checkpointed(ordered.withColumn("_slice", F.spark_partition_id()))
    partition_key = [*by, "_slice"]

    subtotals = partitioned.groupBy(partition_key).agg(
        *(F.sum(column).alias(f"_sum_{column}") for column in columns),
        *(F.min_by(column, "_order").alias(f"_first_{column}") for column in columns),
    )
    group_window = Window.partitionBy(*by)
    subtotal_window = group_window.orderBy("_slice")
    row_window = Window.partitionBy(partition_key).orderBy("_order")

    carry_cols, output_cols = [], []
    for column in columns:
        subtotal = F.col(f"_sum_{column}")
        carry_cols += [
            (F.sum(subtotal).over(subtotal_window) - subtotal).alias(
                f"_before_{column}"
            ),
            F.lead(f"_first_{column}").over(subtotal_window).alias(f"_after_{column}"),
            F.sum(subtotal).over(group_window).alias(f"{column}_total"),
        ]
        local_cumsum = F.sum(column).over(
            row_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        output_cols += [
            (F.col(f"_before_{column}") + local_cumsum).alias(f"{column}_running"),
            F.coalesce(F.lead(column).over(row_window), f"_after_{column}").alias(
                f"{column}_next"
            ),
            f"{column}_total",
        ]
    return partitioned.join(
        subtotals.select(*partition_key, *carry_cols), partition_key
    ).select(*df.columns, *output_cols)


def with_row_index(df: DataFrame, order: Column, output_col: str) -> DataFrame:
    """Add a consecutive zero-based row index sorted by ``order``, which must be unique."""
    running_counts = with_running_totals(
        df.withColumn("_one", F.lit(1)), order, ["_one"]
    )
    return running_counts.select(
        *df.columns, (F.col("_one_running") - 1).alias(output_col)
    )


def top_rows(
    df: DataFrame, order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order``, ranked from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )
