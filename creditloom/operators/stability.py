"""Population stability index (PSI), which measures drift between the labelled and unlabelled rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.columns import LABEL
from creditloom.functions.numeric import finite
from creditloom.operators.quantiles import Distribution
from creditloom.operators.reshape import name_at, stack
from creditloom.sources.tables import local_table

N_BINS = 10
# Lower bound on bin proportions, so that a bin that is empty in one population does not make the PSI infinite.
MIN_SHARE = 1e-4
# Floating-point sums that differ only by summation order must not fall on opposite sides of a bin edge.
_TOLERANCE = 1e-9


def compute_psi(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return both population counts, the bin's ``psi_part`` and the total ``psi`` per ``feature`` and non-empty bin.

    Bins 1 to 10 are bounded by the exact deciles of the labelled values and include their upper edge. Null and
    infinite values go in bin 0. The PSI is null if either population is empty. ``df`` is scanned several times, so
    materialise it first.
    """
    is_labelled = F.col(LABEL).isNotNull()
    deciles = _compute_deciles(df.filter(is_labelled), columns)
    edges_df = local_table(
        df.sparkSession, enumerate(deciles), "place int, edges array<double>"
    )
    value = finite("value")

    def exceeds_edge(edge: Column) -> Column:
        return value - edge > _TOLERANCE * F.greatest(
            F.lit(1.0), F.abs(value), F.abs(edge)
        )

    bin_no = F.when(value.isNull(), 0).otherwise(
        1 + F.size(F.filter("edges", exceeds_edge))
    )
    values_df = stack(df, columns, [LABEL]).join(F.broadcast(edges_df), "place")
    counts_df = values_df.groupBy("place", bin_no.alias("bin_no")).agg(
        F.count_if(is_labelled).alias("n_labelled"),
        F.count_if(~is_labelled).alias("n_unlabelled"),
    )

    feature_window = Window.partitionBy("place")
    shares = [
        F.try_divide(count, F.sum(count).over(feature_window))
        for count in ("n_labelled", "n_unlabelled")
    ]
    expected, actual = (
        F.when(share.isNotNull(), F.greatest(share, F.lit(MIN_SHARE)))
        for share in shares
    )
    bin_psi_df = counts_df.withColumn(
        "psi_part", (actual - expected) * F.log(actual / expected)
    )
    psi = F.sum("psi_part").over(feature_window).alias("psi")
    return bin_psi_df.select(
        name_at(columns).alias("feature"), *bin_psi_df.columns[1:], psi
    )


def _compute_deciles(df: DataFrame, columns: Sequence[str]) -> list[list[float]]:
    distribution = Distribution(df, columns)
    ranks = {
        column: [
            -(-i * distribution.count(column) // N_BINS) - 1
            for i in range(1, N_BINS)
            if distribution.count(column)
        ]
        for column in columns
    }
    values = distribution.values_at(ranks)
    return [[values[column, rank] for rank in ranks[column]] for column in columns]
