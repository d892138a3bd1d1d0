"""Incrementally update point-of-sale features from monthly loads without rescanning historical rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.columns import APPLICANT_ID
from creditloom.features.histories import POS_CASH_STATISTICS
from creditloom.operators.aggregate import ROW_COUNT, aggregate, build_aggregate_exprs
from creditloom.sources.batched_tables import UpsertedTable
from creditloom.workspace import checkpointed

# Means cannot be merged, so store exact sums and counts and compute the means on read.
_PARTIAL_AGGREGATES = build_aggregate_exprs(
    dict.fromkeys(POS_CASH_STATISTICS, ("max", "sum", "count"))
) | {"n_rows": ROW_COUNT}
_MERGE_AGGREGATES = {
    name: f"max({name})" if name.endswith("_max") else f"sum({name})"
    for name in _PARTIAL_AGGREGATES
}
_FINALIZE_TEMPLATES = {
    "max": "{0}_max",
    "mean": "try_divide({0}_sum, {0}_count)",
    "size": "n_rows",
}


class PosCashFeatureStore:
    """Persisted ``pos_`` features that always match a full rebuild from all loads merged so far."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType.fromDDL(
            f"{' long, '.join([APPLICANT_ID, *_PARTIAL_AGGREGATES])} long, last_load int"
        )
        self._table = UpsertedTable(spark, path, schema, key=APPLICANT_ID)

    def merge(self, balances: DataFrame, load_id: int) -> bool:
        """Merge one load of monthly balances and return whether it was new.

        Load ids must be increasing. The merge is idempotent and atomic: replaying a load is a no-op, and an
        interrupted merge leaves the table unchanged. Only applicants present in the load are upserted.
        """
        if (
            last_load_id := self._table.last_batch()
        ) is not None and load_id <= last_load_id:
            if self._table.last_batch(before=load_id + 1) == load_id:
                return False
            raise ValueError(
                f"Load {load_id} is new but numbered below load {last_load_id}, which is merged already."
            )
        updates_df = checkpointed(
            aggregate(balances, APPLICANT_ID, _PARTIAL_AGGREGATES).withColumn(
                "last_load", F.lit(load_id)
            )
        )
        combined_df = updates_df.unionByName(self._table.read(about=updates_df))
        merged_df = aggregate(
            combined_df,
            APPLICANT_ID,
            _MERGE_AGGREGATES | {"last_load": "max(last_load)"},
        )
        self._table.upsert(merged_df.filter(F.col("last_load") == load_id), load_id)
        return True

    def read(self) -> DataFrame:
        """Return the ``pos_`` features and ``last_load``, the latest load containing each applicant."""
        feature_exprs = (
            f"{_FINALIZE_TEMPLATES[statistic].format(column)} AS pos_{column}_{statistic}"
            for column, statistics in POS_CASH_STATISTICS.items()
            for statistic in statistics
        )
        return self._table.read().selectExpr(
            APPLICANT_ID, *feature_exprs, "n_rows AS pos_count", "last_load"
        )
