"""Lossless feature bundling: each bundle of binned columns takes one byte per row.

One-hot encoded and low-cardinality columns have few distinct value combinations. A bundle dictionary-encodes those
combinations, so storing it, reading it and building its histograms costs the same as for a single column.
"""

from typing import Self

import numpy as np

MAX_CODES = 64
_BYTE_VALUES = 256


class BundledBins:
    """A matrix of bin indices with shape (columns, rows). Each column is decoded lazily on first access.

    ``codes`` has shape (bundles, rows). ``bundle_of[column]`` is the bundle that contains a column, and
    ``bin_of[column, code]`` maps a bundle code to that column's bin.
    """

    def __init__(
        self, codes: np.ndarray, bundle_of: np.ndarray, bin_of: np.ndarray
    ) -> None:
        self.codes = codes
        self.bundle_of = bundle_of
        self.bin_of = bin_of
        self.shape = len(bundle_of), codes.shape[1]
        self._is_alone = np.bincount(bundle_of)[bundle_of] == 1
        self._decoded = np.empty(self.shape, np.uint8)
        self._is_decoded = np.zeros(len(bundle_of), bool)

    @classmethod
    def of(cls, bins: np.ndarray | Self) -> Self:
        """Bundle columns greedily in ascending order of bin count. A single-column bundle uses its bins as codes."""
        if isinstance(bins, cls):
            return bins
        bin_counts = bins.max(axis=1).astype(int) + 1
        bundle_codes = []
        members = []
        bundle_of = np.empty(len(bins), int)
        bin_of = np.zeros((len(bins), MAX_CODES), np.uint8)
        for column in bin_counts.argsort(kind="stable").tolist():
            n_bins = int(bin_counts[column])
            joint_codes = (
                (bundle_codes[-1].astype(np.uint16) * n_bins + bins[column]).astype(int)
                if bundle_codes
                else np.zeros(0, int)
            )
            is_present = np.bincount(joint_codes) > 0
            previous_codes, column_bins = np.divmod(np.flatnonzero(is_present), n_bins)
            if 0 < len(column_bins) <= MAX_CODES:
                bundle_codes[-1] = (
                    (is_present.cumsum() - is_present)
                    .astype(np.uint8)
                    .take(joint_codes)
                )
                bin_of[members, : len(column_bins)] = bin_of[members][:, previous_codes]
            else:
                members, column_bins = [], np.arange(n_bins)
                bundle_codes.append(bins[column])
            members.append(column)
            bundle_of[column], bin_of[column, : len(column_bins)] = (
                len(bundle_codes) - 1,
                column_bins,
            )
        return cls(np.array(bundle_codes), bundle_of, bin_of)

    def __len__(self) -> int:
        return len(self.bundle_of)

    def __getitem__(self, column: int) -> np.ndarray:
        return (
            self.codes[self.bundle_of[column]]
            if self._is_alone[column]
            else self._decode(column)
        )

    def whole(self) -> np.ndarray:
        """Return the fully decoded matrix."""
        for column in np.flatnonzero(~self._is_decoded):
            self._decode(column)
        return self._decoded

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the bins at the given indices of the flattened matrix."""
        return self.whole().take(indices)

    def _decode(self, column: int) -> np.ndarray:
        if not self._is_decoded[column]:
            codes = self.codes[self.bundle_of[column]]
            lookup_table = self.bin_of[column].tobytes().ljust(_BYTE_VALUES)
            self._decoded[column] = np.frombuffer(
                codes.tobytes().translate(lookup_table), np.uint8
            )
            self._is_decoded[column] = True
        return self._decoded[column]
