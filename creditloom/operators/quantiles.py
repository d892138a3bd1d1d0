"""Exact or approximate order statistics for many columns, without sorting or shuffling their values.

Spark's ``percentile`` collects every distinct value in one task, and ``percentile_approx`` merges all
sketches in one task. This module instead builds a histogram with log-scale buckets in a first scan. Each later
scan subdivides only the buckets that contain a requested rank, until the value at that rank is resolved.
A hundred thousand rows take two scans, and a trillion take four or five. Only bucket counts are shuffled
and collected, and the number of buckets does not depend on the number of rows.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql_text import sql_array, double_literal
from creditloom.operators.reshape import stack
from creditloom.operators.subsets import GROUP, SUBSET, Subsets
from creditloom.sources.tables import local_table

# First scan: buckets per factor of e, and an offset that makes the logarithm of any double positive.
_COARSE_RESOLUTION = 32
_LOG_OFFSET = 746
# Later scans: the total number of buckets shared by all unresolved ranges, and the minimum per range.
_BUCKET_BUDGET = 500_000
_MIN_BUCKETS = 16


@dataclass(frozen=True)
class _Range:
    """A range of ``count`` column values from ``low`` to ``high``, starting at rank ``first``."""

    column: str
    first: int
    count: int
    low: float
    high: float

    def value_at(self, rank: int, tolerance: float) -> float | None:
        """Return a value within ``tolerance`` ranks of ``rank``, or None if the range is too coarse."""
        from_low = rank - self.first
        from_high = self.first + self.count - 1 - rank
        if self.low == self.high or min(from_low, from_high) <= tolerance:
            return self.low if from_low <= from_high else self.high
        return None


@dataclass(frozen=True)
class _Histogram:
    """Consecutive value ranges of one column. Range ``i`` covers the ranks ``[starts[i], starts[i + 1])``."""

    column: str
    starts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def range_of(self, rank: int) -> _Range:
        if not self.starts[0] <= rank < self.starts[-1]:
            raise IndexError(
                f"{self.column} has no value at rank {rank}. Did it change between two scans?"
            )
        idx = int(np.searchsorted(self.starts, rank, side="right")) - 1
        start, end = self.starts[idx : idx + 2].tolist()
        return _Range(
            self.column,
            start,
            end - start,
            self.lows[idx].item(),
            self.highs[idx].item(),
        )


class Distribution:
    """The distribution of finite values in numeric columns. The constructor scans the DataFrame once.

    Every scan must return the same values, so materialise a computed DataFrame first. Use
    ``value_type="long"`` to preserve the full precision of 64-bit integers.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], value_type: str = "double"
    ) -> None:
        self.columns = list(columns)
        self._df = df
        self._value_type = value_type
        buckets = _count_coarse_buckets(
            stack(df, self.columns, value_type=value_type), F.col("place").alias("part")
        )
        histograms = _histograms(buckets, [(column, 0) for column in self.columns])
        self._coarse = dict(zip(self.columns, histograms))

    def count(self, column: str) -> int:
        """Return the number of finite values."""
        return int(self._coarse[column].starts[-1])

    def minimum(self, column: str) -> float | None:
        """Return the smallest finite value, or None if there are none."""
        return self._coarse[column].lows[0].item() if self.count(column) else None

    def maximum(self, column: str) -> float | None:
        """Return the largest finite value, or None if there are none."""
        return self._coarse[column].highs[-1].item() if self.count(column) else None

    def values_at(
        self, ranks: Mapping[str, Iterable[int]], rank_error: float = 0.0
    ) -> dict[tuple[str, int], float]:
        """Return the value at each requested 0-based rank, keyed by ``(column, rank)``.

        A value's true rank may differ from the requested rank by up to ``rank_error`` times the column's count.
        """
        resolved = {}
        pending = {
            (column, rank): self._coarse[column]
            for column in ranks
            for rank in ranks[column]
        }
        while pending:
            unresolved = {}
            for (column, rank), histogram in pending.items():
                value_range = histogram.range_of(rank)
                value = value_range.value_at(rank, rank_error * self.count(column))
                if value is None:
                    unresolved[column, rank] = value_range
                else:
                    resolved[column, rank] = value
            refined = (
                self._split(
                    list(dict.fromkeys(unresolved.values())), is_exact=not rank_error
                )
                if unresolved
                else {}
            )
            pending = {
                key: refined[value_range] for key, value_range in unresolved.items()
            }
        return resolved

    def quantiles(
        self, probabilities: Sequence[float], rank_error: float = 0.0
    ) -> dict[str, list[float | None]]:
        """Return each column's quantiles, which are None for an empty column.

        The exact quantile for probability ``p`` is linearly interpolated at position ``p * (n - 1)`` of the ``n``
        sorted values. With a nonzero ``rank_error``, an observed value near that position is returned instead.
        """
        positions = {
            column: [
                probability * (self.count(column) - 1) for probability in probabilities
            ]
            for column in self.columns
            if self.count(column)
        }
        if rank_error:
            positions = {
                column: [round(position) for position in targets]
                for column, targets in positions.items()
            }
        ranks = {
            column: {*map(math.floor, targets), *map(math.ceil, targets)}
            for column, targets in positions.items()
        }
        values = self.values_at(ranks, rank_error)

        def interpolate(column: str, position: float) -> float:
            lower = values[column, math.floor(position)]
            upper = values[column, math.ceil(position)]
            return lower + (upper - lower) * (position % 1)

        results = {
            column: [interpolate(column, position) for position in positions[column]]
            for column in positions
        }
        return {
            column: results.get(column, [None] * len(probabilities))
            for column in self.columns
        }

    def medians(self, rank_error: float = 0.0) -> dict[str, float | None]:
        """Return each column's median. For an even count, the exact median is the mean of the two middle values."""
        return {
            column: median
            for column, (median,) in self.quantiles([0.5], rank_error).items()
        }

    def _split(self, ranges: list[_Range], is_exact: bool) -> dict[_Range, _Histogram]:
        """Rescan the ranges' columns and build a finer histogram for each range."""
        col_indices = {
            column: i
            for i, column in enumerate(dict.fromkeys(rng.column for rng in ranges))
        }
        bounds_df = local_table(
            self._df.sparkSession,
            [
                (range_id, col_indices[rng.column], rng.count, rng.low, rng.high)
                for range_id, rng in enumerate(ranges)
            ],
            f"part int, place int, n_values long, low {self._value_type}, high {self._value_type}",
        )
        values_df = stack(
            self._df, list(col_indices), value_type=self._value_type
        ).join(F.broadcast(bounds_df), "place")
        return _refine_histograms(
            values_df, ranges, _buckets_per_range(len(ranges)), is_exact
        )


class SubsetDistribution(Distribution):
    """Distributions of overlapping subsets, computed with shared scans. Columns are keyed by ``(subset, name)``.

    All results, including approximate ones, match those of a separate :class:`Distribution` per subset.
    """

    def __init__(self, subsets: Subsets, columns: Sequence[str]) -> None:
        self.columns = list(product(subsets.numbers, columns))
        self._subsets = subsets
        group_buckets = _count_coarse_buckets(
            stack(subsets.rows, columns, [GROUP]), GROUP, "place"
        )
        histogram_id = (F.col(SUBSET) * len(columns) + F.col("place")).alias("part")
        merge_aggs = (
            F.sum("n").alias("n"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        buckets = (
            subsets.spread(group_buckets)
            .groupBy(histogram_id, "bucket")
            .agg(*merge_aggs)
        )
        self._coarse = dict(
            zip(
                self.columns,
                _histograms(buckets, [(column, 0) for column in self.columns]),
            )
        )

    def _split(self, ranges: list[_Range], is_exact: bool) -> dict[_Range, _Histogram]:
        subset_ids, names = zip(*(rng.column for rng in ranges))
        n_ranges = Counter(subset_ids)
        col_indices = {name: i for i, name in enumerate(dict.fromkeys(names))}
        bounds = []
        lows = [math.inf] * len(col_indices)
        highs = [-math.inf] * len(col_indices)
        for range_id, (rng, subset_id, col_idx) in enumerate(
            zip(ranges, subset_ids, map(col_indices.get, names))
        ):
            bounds.append(
                (
                    range_id,
                    subset_id,
                    col_idx,
                    rng.count,
                    rng.low,
                    rng.high,
                    _buckets_per_range(n_ranges[subset_id]),
                )
            )
            lows[col_idx], highs[col_idx] = min(lows[col_idx], rng.low), max(
                highs[col_idx], rng.high
            )
        df = self._subsets.rows
        schema = f"part int, {SUBSET} int, place int, n_values long, low double, high double, n_buckets int"
        # Most values fall outside every subset's ranges, so filter them out before exploding by subset.
        limits = (
            sql_array(map(double_literal, endpoints))[F.col("place")]
            for endpoints in (lows, highs)
        )
        candidates_df = self._subsets.spread(
            stack(df, list(col_indices), [GROUP]).filter(
                F.col("value").between(*limits)
            )
        )
        values_df = candidates_df.join(
            F.broadcast(local_table(df.sparkSession, bounds, schema)), [SUBSET, "place"]
        )
        return _refine_histograms(values_df, ranges, F.col("n_buckets"), is_exact)


def _buckets_per_range(n_ranges: int) -> int:
    return max(_MIN_BUCKETS, _BUCKET_BUDGET // n_ranges)


def _count_coarse_buckets(values_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the finite values in log-scale buckets."""
    value = F.col("value").cast("double")
    magnitude = F.ceil((F.ln(F.abs(value)) + _LOG_OFFSET) * _COARSE_RESOLUTION)
    bucket = F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
    return _count_buckets(values_df.filter(F.abs(value) < math.inf), keys, bucket)


def _refine_histograms(
    values_df: DataFrame,
    ranges: Sequence[_Range],
    n_buckets: Column | int,
    is_exact: bool,
) -> dict[_Range, _Histogram]:
    """Build a histogram per range. ``values_df`` must already be joined to each range's bounds and id (``part``).

    Equal-width buckets need several scans to separate values that differ only by rounding error. In exact mode,
    a range with no more values than buckets therefore gets one bucket per distinct value, which resolves it.
    """
    bucket = F.floor(F.expr("(value - low) / (high - low)") * n_buckets)
    if is_exact:
        bucket = F.when(F.col("n_values") <= n_buckets, F.col("value")).otherwise(
            bucket
        )
    buckets = _count_buckets(
        values_df.filter("value BETWEEN low AND high"), ["part"], bucket
    )
    return dict(
        zip(ranges, _histograms(buckets, [(rng.column, rng.first) for rng in ranges]))
    )


def _count_buckets(
    values_df: DataFrame, keys: Sequence[Column | str], bucket: Column
) -> DataFrame:
    """Compute count, min and max per key and ``bucket``, which must be a non-decreasing function of the value."""
    return values_df.groupBy(*keys, bucket.alias("bucket")).agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _histograms(
    buckets: DataFrame, origins: Sequence[tuple[str, int]]
) -> list[_Histogram]:
    """Collect the buckets into one histogram per ``part``. ``origins`` gives the column and first rank of each."""
    table = buckets.toArrow().sort_by([("part", "ascending"), ("bucket", "ascending")])
    histogram_ids, counts, lows, highs = (
        table[name].to_numpy() for name in ("part", "n", "low", "high")
    )
    offsets = np.searchsorted(histogram_ids, np.arange(len(origins) + 1))
    return [
        _Histogram(
            column,
            np.append(first_rank, counts[start:end]).cumsum(),
            lows[start:end],
            highs[start:end],
        )
        for (column, first_rank), start, end in zip(origins, offsets, offsets[1:])
    ]
