"""Imputation and scaling, with statistics fitted on one DataFrame and applied to any other.

Infinite values are treated as missing throughout. The fitted objects are plain dataclasses, so they
can be serialised with ``dataclasses.asdict``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import xor
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.columns import string_columns
from creditloom.concurrency import run_concurrently, map_concurrently
from creditloom.functions.matrices import to_numpy_vector
from creditloom.functions.names import unique_column_names
from creditloom.functions.sql_text import (
    sql_array,
    double_literal,
    finite_double,
    quoted,
)
from creditloom.operators.encode import EMPTY_VOCABULARY, Vocabulary
from creditloom.operators.quantiles import Distribution, SubsetDistribution
from creditloom.operators.reshape import split_column_groups
from creditloom.operators.subsets import GROUP, Subsets

FEATURES = "features"
_TREE_RANK_ERROR = 0.001


@dataclass(frozen=True)
class NumericPreprocessor:
    """Median imputation followed by min-max scaling for numeric columns.

    Either step is skipped for a column that is absent from its mapping. Scaling maps the range to [0, 1]
    without clipping, and a zero-width range is treated as 1. Columns with no finite values during fitting
    are listed in ``empty`` and are transformed to null.
    """

    columns: Sequence[str]
    empty: Sequence[str] = ()
    medians: Mapping[str, float] = field(default_factory=dict)
    ranges: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        impute: bool = True,
        scale: bool = True,
        rank_error: float = 0.0,
    ) -> Self:
        """Fit on ``df``. Medians are exact unless ``rank_error`` is nonzero."""
        return cls.of(Distribution(df, columns), impute, scale, rank_error)

    @classmethod
    def learn_each(
        cls,
        subsets: Subsets,
        columns: Sequence[str],
        scale: bool = True,
        rank_error: float = 0.0,
    ) -> list[Self]:
        """Fit one preprocessor per subset as in :meth:`learn`, sharing scans across subsets."""
        combined = cls.of(
            SubsetDistribution(subsets, columns), scale=scale, rank_error=rank_error
        )

        def extract_subset(subset_id: int) -> Self:
            empty, medians, ranges = (
                {
                    column: value
                    for (stat_subset_id, column), value in stats.items()
                    if stat_subset_id == subset_id
                }
                for stats in (
                    dict.fromkeys(combined.empty),
                    combined.medians,
                    combined.ranges,
                )
            )
            return cls(list(columns), list(empty), medians, ranges)

        return [extract_subset(subset_id) for subset_id in subsets.numbers]

    @classmethod
    def of(
        cls,
        distribution: Distribution,
        impute: bool = True,
        scale: bool = True,
        rank_error: float = 0.0,
    ) -> Self:
        """Fit from an existing distribution."""
        non_empty = [
            column for column in distribution.columns if distribution.count(column)
        ]
        medians = distribution.medians(rank_error) if impute else {}
        return cls(
            columns=distribution.columns,
            empty=[
                column
                for column in distribution.columns
                if not distribution.count(column)
            ],
            medians={column: medians[column] for column in non_empty if impute},
            ranges={
                column: [distribution.minimum(column), distribution.maximum(column)]
                for column in non_empty
                if scale
            },
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its preprocessed value."""
        exprs = {
            column: f"{self.sql(column)} AS {quoted(column)}" for column in self.columns
        }
        return df.selectExpr(
            *(exprs.get(column, quoted(column)) for column in df.columns)
        )

    def without_empty(self) -> Self:
        """Return a copy that excludes the empty columns."""
        return replace(
            self,
            columns=[column for column in self.columns if column not in self.empty],
            empty=[],
        )

    def sql(self, column: str) -> str:
        """Return the SQL expression that preprocesses a column."""
        if column in self.empty:
            return double_literal(None)
        expr = finite_double(column)
        if column in self.medians:
            expr = f"coalesce({expr}, {double_literal(self.medians[column])})"
        if column in self.ranges:
            low, high = self.ranges[column]
            expr = (
                f"({expr} - {double_literal(low)}) / {double_literal(high - low or 1)}"
            )
        return expr

    def prepared(self, column: str, values: np.ndarray) -> np.ndarray:
        """Apply the NumPy equivalent of :meth:`sql` to a non-empty column, using NaN for null."""
        values = np.where(np.isfinite(values), values, self.medians.get(column, np.nan))
        if column in self.ranges:
            low, high = self.ranges[column]
            values = (values - low) / (high - low or 1)
        return values


@dataclass(frozen=True)
class Vectoriser:
    """Assembles each row into a ``features`` array.

    The array holds the preprocessed numeric values, then a missing-value indicator for each ``flagged``
    column, then the one-hot encoded string columns.
    """

    numbers: NumericPreprocessor
    flagged: Sequence[str] = ()
    text: Vocabulary = EMPTY_VOCABULARY

    @classmethod
    def for_distances(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit with exact medians and min-max scaling, for linear models and nearest-neighbour search."""
        numeric_cols, string_cols = _split_columns_by_type(df, columns)
        return cls(
            NumericPreprocessor.learn(df, numeric_cols),
            text=Vocabulary.learn(df, string_cols),
        )

    @classmethod
    def for_trees(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit for tree models, with approximate medians, no scaling and missing-value indicators.

        The indicators let a tree distinguish imputed from observed values. Columns with the same null pattern,
        which is common for those derived from one history table, share an indicator.
        """
        numeric_cols, string_cols = _split_columns_by_type(df, columns)
        preprocessor = NumericPreprocessor.learn(
            df, numeric_cols, scale=False, rank_error=_TREE_RANK_ERROR
        )
        flagged = [
            column
            for column in _deduplicate_by_null_pattern(df, numeric_cols)
            if column not in preprocessor.empty
        ]
        return cls(preprocessor, flagged, Vocabulary.learn(df, string_cols))

    @classmethod
    def each_for_distances(cls, subsets: Subsets, columns: Sequence[str]) -> list[Self]:
        """Fit one vectoriser per subset as in :meth:`for_distances`, sharing scans across subsets."""
        numeric_cols, string_cols = _split_columns_by_type(subsets.rows, columns)
        fitted = zip(
            NumericPreprocessor.learn_each(subsets, numeric_cols),
            Vocabulary.learn_each(subsets, string_cols),
        )
        return [
            cls(preprocessor, text=vocabulary) for preprocessor, vocabulary in fitted
        ]

    @classmethod
    def each_for_trees(cls, subsets: Subsets, columns: Sequence[str]) -> list[Self]:
        """Fit one vectoriser per subset as in :meth:`for_trees`, sharing scans across subsets."""
        numeric_cols, string_cols = _split_columns_by_type(subsets.rows, columns)
        fitted = run_concurrently(
            subsets.rows.sparkSession,
            lambda: NumericPreprocessor.learn_each(
                subsets, numeric_cols, scale=False, rank_error=_TREE_RANK_ERROR
            ),
            lambda: _deduplicate_by_null_pattern_per_subset(subsets, numeric_cols),
            lambda: Vocabulary.learn_each(subsets, string_cols),
        )
        return [
            cls(
                preprocessor,
                [
                    column
                    for column in cols_with_nulls
                    if column not in preprocessor.empty
                ],
                vocabulary,
            )
            for preprocessor, cols_with_nulls, vocabulary in zip(*fitted)
        ]

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Self:
        """Deserialise a vectoriser from its stored document."""
        return cls(
            NumericPreprocessor(**document["numbers"]),
            document["flagged"],
            Vocabulary(**document["text"]),
        )

    def names(self) -> list[str]:
        """Return a unique name for each feature, in array order."""
        derived_names = [
            *(f"{column}_is_missing" for column in self.flagged),
            *self.text.names(),
        ]
        return [
            *self.numbers.columns,
            *unique_column_names(derived_names, taken=self.numbers.columns),
        ]

    def apply(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and ``features``. Empty columns are set to 0 so that they have no effect."""
        numeric_exprs = [
            "0D" if name in self.numbers.empty else self.numbers.sql(name)
            for name in self.numbers.columns
        ]
        missing_exprs = [
            f"double({finite_double(column)} IS NULL)" for column in self.flagged
        ]
        one_hot_exprs = [
            f"double({indicator})" for indicator in self.text.indicator_sql()
        ]
        features = sql_array(numeric_exprs + missing_exprs + one_hot_exprs).cast(
            "array<double>"
        )
        return self.text.with_places(df).select(*keep_cols, features.alias(FEATURES))

    def inputs(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the inputs of :meth:`features_of`: raw numeric values and category indices."""
        numeric_exprs = (
            f"double({quoted(name)}) AS _number_{i}"
            for i, name in enumerate(self.numbers.columns)
        )
        index_exprs = (
            f"double(_place_{i}) AS _place_{i}"
            for i in range(len(self.text.categories))
        )
        return self.text.with_places(df).selectExpr(
            *map(quoted, keep_cols), *numeric_exprs, *index_exprs
        )

    def features_of(
        self, batch: pa.RecordBatch, placed_by: Vocabulary | None = None
    ) -> list[np.ndarray]:
        """Compute the same features as :meth:`apply` for an Arrow batch, as one array per feature.

        If several vectorisers share the batch, ``placed_by`` is the combined vocabulary that indexed its categories.
        """
        preprocessor = self.numbers
        raw = {
            name: to_numpy_vector(batch[f"_number_{i}"])
            for i, name in enumerate(preprocessor.columns)
        }
        zeros = np.zeros(len(batch))
        features = [
            (
                zeros
                if name in preprocessor.empty
                else preprocessor.prepared(name, raw[name])
            )
            for name in preprocessor.columns
        ]
        features += [1.0 * ~np.isfinite(raw[name]) for name in self.flagged]
        for i, (column, values) in enumerate(
            (placed_by or self.text).categories.items()
        ):
            indices, known_values = to_numpy_vector(batch[f"_place_{i}"]), set(
                self.text.categories[column]
            )
            features += [
                1.0 * (indices == idx)
                for idx, value in enumerate(values, start=1)
                if value in known_values
            ]
            features += [1.0 * np.isnan(indices)] if self.text.with_missing else []
        return features


class PassthroughVectoriser(Vectoriser):
    """Vectoriser for DataFrames whose ``features`` column is already assembled."""

    def apply(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Select ``keep_cols`` and the existing ``features`` column."""
        return df.select(*keep_cols, FEATURES)


def _deduplicate_by_null_pattern(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return one column per distinct null pattern, excluding columns with no missing values."""
    return _deduplicate_by_null_pattern_per_subset(Subsets.whole(df), columns)[0]


def _deduplicate_by_null_pattern_per_subset(
    subsets: Subsets, columns: Sequence[str]
) -> list[list[str]]:
    """Return the first column with each null pattern, per subset. Patterns are compared by XOR of row hashes."""
    hashed_df = subsets.rows.withColumn(
        "_row", F.xxhash64(F.monotonically_increasing_id())
    )

    def hash_null_patterns(cols: Sequence[str]) -> dict[tuple[int, str], int]:
        hash_aggs = sql_array(
            f"bit_xor(if({finite_double(column)} IS NULL, _row, NULL))"
            for column in cols
        )
        rows = hashed_df.groupBy(GROUP).agg(hash_aggs).collect() if cols else []
        return {
            (group, name): h
            for group, hashes in rows
            for name, h in zip(cols, hashes)
            if h is not None
        }

    results = map_concurrently(
        hashed_df.sparkSession,
        hash_null_patterns,
        split_column_groups(subsets.rows, columns).values(),
    )
    patterns = {key: pattern for result in results for key, pattern in result.items()}

    def deduplicate_columns(groups: Sequence[int]) -> list[str]:
        column_by_pattern = {}
        for column in columns:
            if group_hashes := [
                patterns[group, column]
                for group in groups
                if (group, column) in patterns
            ]:
                column_by_pattern.setdefault(reduce(xor, group_hashes), column)
        return sorted(column_by_pattern.values())

    return [deduplicate_columns(groups) for groups in subsets.groups]


def _split_columns_by_type(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    string_cols = set(string_columns(df))
    return [column for column in columns if column not in string_cols], [
        column for column in columns if column in string_cols
    ]
