"""Prefix sums over a distributed linked list, using pointer jumping (Wyllie, 1979).

Each task first computes prefix sums over its local segments of the list. Only the tail of each segment then takes
part in pointer jumping, where each iteration doubles the range that its sum covers. No element has two successors, so
the joins have no hot keys, and the number of iterations is logarithmic in the number of segments.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.batches import Columns, computed_rows
from creditloom.llm.shuffles import materialize


def prefix_sums(links: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return each ``element`` with the inclusive prefix sums of ``value_cols``, starting from the head of its list.

    ``links`` has a unique ``element``, its predecessor ``previous`` (null for a head) and the value columns, all 64-bit
    integers. Row order does not affect the result, but co-locating adjacent elements reduces the number of iterations.
    """

    def sum_local_segments(batch: pa.RecordBatch) -> Columns:
        sums = np.array([batch[name].to_numpy() for name in value_cols])
        prev_index = (
            pc.index_in(batch["previous"], batch["element"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_last = ~np.isin(np.arange(len(batch)), prev_index)
        head_index = np.arange(len(batch))
        while (active := np.flatnonzero(prev_index >= 0)).size:
            sums[:, active] += sums[:, prev_index[active]]
            head_index[active], prev_index[active] = (
                head_index[prev_index[active]],
                prev_index[prev_index[active]],
            )
        segment_columns = {
            "element": batch["element"],
            "previous": batch["previous"].take(head_index),
            "is_last": is_last,
        }
        return segment_columns | dict(zip(value_cols, sums))

    def jump_pointers(df: DataFrame, targets: DataFrame) -> DataFrame:
        # Elements that have reached the head use their own id as the join key, to avoid skew from null keys.
        keyed = df.withColumn("_target", F.coalesce("previous", "element"))
        lookup = targets.select(
            F.col("element").alias("_target"),
            F.struct("previous", *value_cols).alias("_behind"),
        )
        predecessor = F.when(F.col("previous").isNotNull(), F.col("_behind"))
        sums = (
            (F.col(name) + F.coalesce(predecessor[name], F.lit(0))).alias(name)
            for name in value_cols
        )
        joined = keyed.join(lookup.hint("shuffle_hash"), "_target", "left")
        return joined.select(
            "element", predecessor["previous"].alias("previous"), *sums
        )

    schema = ", ".join(
        [
            "element long, previous long, is_last boolean",
            *(f"{name} long" for name in value_cols),
        ]
    )
    segments = materialize(
        computed_rows(links, sum_local_segments, schema), "list-stretches"
    )
    tails = segments.filter("is_last")
    for _ in range(max(tails.count() - 1, 0).bit_length()):
        tails = materialize(jump_pointers(tails, tails), "list-jumps")
    return jump_pointers(segments, tails).drop("previous")
