"""Binning of numeric values into labelled intervals."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bins:
    """Contiguous, right-closed intervals of the form ``(lower, upper]``."""

    edges: Sequence[float]
    labels: Sequence[str]

    def __post_init__(self) -> None:
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError(f"Band edges must rise: {self.edges}")
        if len(self.labels) != len(self.edges) - 1:
            raise ValueError(
                f"{len(self.edges)} edges need {len(self.edges) - 1} labels: {self.labels}"
            )

    def __len__(self) -> int:
        return len(self.labels)

    def number(self, value: Column) -> Column:
        """Return the 1-based bin index, or null if the value is null or out of range."""
        return self._choose(value, range(1, len(self) + 1))

    def label(self, value: Column) -> Column:
        """Return the bin label, or null if the value is null or out of range."""
        return self._choose(value, self.labels)

    def _choose(self, value: Column, bin_values: Sequence) -> Column:
        case_expr = F.when(value <= self.edges[0], None)
        for upper_edge, bin_value in zip(self.edges[1:], bin_values):
            case_expr = case_expr.when(value <= upper_edge, bin_value)
        return case_expr
