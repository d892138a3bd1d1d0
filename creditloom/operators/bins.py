"""Quantile binning: encode each feature value as a one-byte bin index, which is sufficient for tree training."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.matrices import to_arrays, to_numpy_matrix
from creditloom.operators.preprocess import FEATURES
from creditloom.operators.sampling import SAMPLING_SEED

N_BINS = 32
SAMPLE_ROWS = 20_000
_TASK_COLUMNS = 256


@dataclass(frozen=True)
class Bins:
    """Ascending cut points (``cuts``) for each of ``columns``, which are indices into the feature array.

    Bins include their upper cut point. Bin indices are offset so that each column's most frequent bin (``fullest``)
    is 0, because MLlib skips zeros when searching for split thresholds.
    """

    columns: np.ndarray
    cuts: Sequence[np.ndarray]
    fullest: np.ndarray

    @classmethod
    def learn(
        cls, rows: DataFrame, n_rows: int, width: int, sample_rows: int = SAMPLE_ROWS
    ) -> Self:
        """Fit cut points on about ``sample_rows`` of the materialized rows, as MLlib does on 10,000."""
        return cls.from_sample(sample_for_cuts(rows, n_rows, sample_rows), width)

    @classmethod
    def from_sample(cls, sample_df: DataFrame, width: int) -> Self:
        """Fit cut points on a sample drawn by :func:`sample_for_cuts`.

        A value frequent enough to fill a bin gets its own bin. Columns that are constant in the sample have no cut
        points and are dropped. If all columns are constant, the first is kept.
        """

        def fit_block(block: pa.Table) -> pa.Table:
            offset = block["first"][0].as_py()
            values = to_numpy_matrix(
                block["values"], min(_TASK_COLUMNS, width - offset)
            )
            cuts, mode_bins = zip(*map(_compute_cuts_and_mode_bin, values.T))
            return pa.table(
                {
                    "column": range(offset, offset + len(cuts)),
                    "cuts": cuts,
                    "fullest": mode_bins,
                }
            )

        offsets = sample_df.select(
            FEATURES,
            F.explode(F.lit(list(range(0, width, _TASK_COLUMNS)))).alias("first"),
        )
        blocks = offsets.select(
            "first",
            F.slice(FEATURES, F.col("first") + 1, _TASK_COLUMNS).alias("values"),
        )
        rows = (
            blocks.groupBy("first")
            .applyInArrow(fit_block, "column long, cuts array<double>, fullest long")
            .collect()
        )
        columns, cuts, mode_bins = zip(
            *(sorted(row for row in rows if row.cuts) or [min(rows)])
        )
        return cls(
            np.array(columns),
            [np.array(column_cuts) for column_cuts in cuts],
            np.array(mode_bins),
        )

    def of(self, features_col: str, width: int) -> Column:
        """Return the bin indices for an array column of ``width`` finite features."""

        @F.arrow_udf("array<tinyint>")
        def assign_bins(arrays: pa.Array) -> pa.Array:
            values = to_numpy_matrix(arrays, width)
            bin_indices = np.empty((len(values), len(self.columns)), np.int8)
            for i, (column, cuts) in enumerate(zip(self.columns, self.cuts)):
                bin_indices[:, i] = (
                    np.searchsorted(cuts, values[:, column]) - self.fullest[i]
                )
            return to_arrays(bin_indices)

        return assign_bins(features_col)

    def lines(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Bin finite feature values into a uint8 matrix with one row of zero-based bin indices per binned column."""
        above_cut_masks = (
            features[column] > cuts[:, None]
            for column, cuts in zip(self.columns, self.cuts)
        )
        return np.array(
            [
                mask.view(np.uint8).sum(axis=0, dtype=np.uint8)
                for mask in above_cut_masks
            ]
        )

    def highest_value(self, column_index: int, bin_threshold: float) -> float:
        """Return the largest value of a binned column whose bin index does not exceed ``bin_threshold``."""
        return self.cuts[column_index][
            int(np.floor(bin_threshold)) + self.fullest[column_index]
        ]


def sample_for_cuts(
    rows: DataFrame, n_rows: int, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Sample about ``sample_rows`` rows. The selection depends only on partitioning and row order."""
    return rows.sample(min(1.0, sample_rows / n_rows), SAMPLING_SEED)


def _compute_cuts_and_mode_bin(values: np.ndarray) -> tuple[np.ndarray, int]:
    distinct, counts = np.unique(values, return_counts=True)
    bin_indices = (N_BINS * (counts.cumsum() - counts / 2) / len(values)).astype(int)
    bin_ends = np.flatnonzero(np.diff(bin_indices))
    lower = distinct[bin_ends]
    upper = distinct[bin_ends + 1]
    cuts = np.minimum(lower / 2 + upper / 2, np.nextafter(upper, -np.inf))
    return cuts, int(np.add.reduceat(counts, np.append(0, bin_ends + 1)).argmax())
