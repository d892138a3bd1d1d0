"""Distributed summation of per-batch matrices, such as gradients and cross products.

Each task sums its own batches, then the partial sums are combined by tree aggregation, keyed by matrix row.
This keeps the input to any task or the driver independent of table size and makes the summation order deterministic.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PartialSumFn = Callable[[pa.RecordBatch], np.ndarray]

FAN_IN = 32


def sum_matrices_by_row(df: DataFrame, terms: PartialSumFn) -> DataFrame:
    """Apply ``terms`` to each batch of a materialized DataFrame and sum the resulting same-shaped matrices.

    The result has one row per matrix row: ``key`` is the row index and ``sums`` holds its doubles as bytes.
    An empty input returns no rows.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(terms, filter(len, batches)), np.float64(0))
        if total.ndim:
            yield pa.record_batch(
                {"key": range(len(total)), "sums": [row.tobytes() for row in total]}
            )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        total = sum(unpack_sums(partials.sort_by("task")))
        return pa.table(
            {
                "key": partials["key"][:1],
                "task": partials["team"][:1],
                "sums": [total.tobytes()],
            }
        )

    sums = df.mapInArrow(sum_partition, "key long, sums binary").withColumn(
        "task", F.spark_partition_id()
    )
    n_tasks = df.rdd.getNumPartitions()
    while n_tasks > 1:
        n_tasks = -(-n_tasks // FAN_IN)
        grouped = sums.withColumn("team", F.col("task") % n_tasks).groupBy(
            "key", "team"
        )
        sums = grouped.applyInArrow(
            merge_partial_sums, "key long, task int, sums binary"
        )
    return sums.drop("task")


def unpack_sums(sums: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Deserialize each row of :func:`sum_matrices_by_row` output into an array of doubles."""
    return [np.frombuffer(row.as_py()) for row in sums["sums"]]


def sum_matrices(df: DataFrame, terms: PartialSumFn) -> np.ndarray:
    """Collect the result of :func:`sum_matrices_by_row` to the driver as a NumPy matrix."""
    return np.array(
        unpack_sums(sum_matrices_by_row(df, terms).toArrow().sort_by("key"))
    )
