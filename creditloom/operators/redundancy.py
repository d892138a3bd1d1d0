"""Detection of constant and highly correlated numeric columns."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.matrices import to_numpy_matrix
from creditloom.functions.sql_text import columns_as_array
from creditloom.operators.quantiles import Distribution
from creditloom.operators.sums import sum_matrices

KEPT = "kept"
CONSTANT = "constant"
REDUNDANT = "redundant"
MAX_CORRELATION = 0.95
# A range (max - min) no larger than this is attributed to rounding error.
CONSTANT_RANGE_TOLERANCE = 1e-9
# Columns checked per scan. This bounds the size of the cross-product matrix that each task holds.
COLUMNS_PER_SCAN = 1024


class RedundancyResult(NamedTuple):
    """The result for one column. If it is redundant, ``stand_in`` is the kept column that it correlates with."""

    feature: str
    verdict: str
    stand_in: str | None = None
    correlation: float | None = None


def check_column_redundancy(
    df: DataFrame, columns: Sequence[str], max_correlation: float = MAX_CORRELATION
) -> list[RedundancyResult]:
    """Classify each column of a materialised DataFrame, in order, as kept, constant or redundant.

    All rows are used, with missing and infinite values imputed with the exact median. An empty or single-valued
    column is constant. Any other column is redundant if its absolute Pearson correlation with an earlier kept column
    exceeds ``max_correlation``, and the first such column is its ``stand_in``. No two kept columns therefore
    correlate above the threshold.
    """
    distribution = Distribution(df, columns)
    spans = {
        column: distribution.maximum(column) - distribution.minimum(column)
        for column in columns
        if distribution.count(column)
    }
    non_constant = [
        column for column, span in spans.items() if span > CONSTANT_RANGE_TOLERANCE
    ]
    medians = distribution.medians()

    kept_cols = []
    results = {column: RedundancyResult(column, CONSTANT) for column in columns}
    for start in range(0, len(non_constant), COLUMNS_PER_SCAN):
        candidate_cols = non_constant[start : start + COLUMNS_PER_SCAN]
        scan_cols = [*kept_cols, *candidate_cols]
        is_kept = np.arange(len(scan_cols)) < len(kept_cols)
        centres, scales = (
            np.array([stats[column] for column in scan_cols])
            for stats in (medians, spans)
        )
        for i, correlations in enumerate(
            _compute_correlations(df, scan_cols, len(kept_cols), centres, scales),
            start=len(kept_cols),
        ):
            column, matches = scan_cols[i], np.flatnonzero(
                is_kept & (np.abs(correlations) > max_correlation)
            )
            if matches.size:
                results[column] = RedundancyResult(
                    column,
                    REDUNDANT,
                    scan_cols[matches[0]],
                    correlations[matches[0]].item(),
                )
            else:
                results[column], is_kept[i] = RedundancyResult(column, KEPT), True
                kept_cols.append(column)
    return list(results.values())


def _compute_correlations(
    df: DataFrame,
    columns: Sequence[str],
    first: int,
    medians: np.ndarray,
    spans: np.ndarray,
) -> np.ndarray:
    """Compute the correlations of ``columns[first:]`` with all ``columns`` in a single scan.

    Values are shifted by the median, which is within one standard deviation of the mean, so centring the cross
    products does not lose precision.
    """

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        values = to_numpy_matrix(batch["values"], len(columns))
        scaled = np.where(np.isfinite(values), (values - medians) / spans, 0)
        moments = [
            np.full(len(columns), len(values)),
            scaled.sum(axis=0),
            np.square(scaled).sum(axis=0),
        ]
        return np.vstack([*moments, scaled[:, first:].T @ scaled])

    count, sums, sum_squares, *cross_products = sum_matrices(
        df.select(columns_as_array(columns).alias("values")), compute_moments
    )
    norms = np.sqrt(sum_squares - sums**2 / count)
    centred_products = cross_products - np.outer(sums[first:], sums / count)
    return np.clip(centred_products / np.outer(norms[first:], norms), -1, 1)
