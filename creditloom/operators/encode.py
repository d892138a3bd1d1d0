"""Ordinal and one-hot encoding of categorical string columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creditloom.functions.names import unique_column_names
from creditloom.functions.sql_text import sql_array, quoted, string_array_literal
from creditloom.operators.reshape import stack_values
from creditloom.operators.subsets import GROUP, SUBSET, Subsets
from creditloom.sources.tables import local_table

MISSING_CATEGORY = "nan"
MAX_CATEGORIES = 20_000
# Up to this many categories, a linear search is cheaper than a join.
_MAX_LINEAR_SEARCH_SIZE = 64


class TooManyCategoriesError(ValueError):
    """Raised when the string columns have too many distinct values to encode."""


@dataclass(frozen=True)
class OrdinalEncoding:
    """Zero-based integer codes for string columns. Null and unseen values are encoded as -1."""

    categories: Mapping[str, Sequence[str]]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        section: str,
        position: str,
        found: Sequence[Row] | None = None,
    ) -> Self:
        """Assign codes to each column's values in order of first appearance, by ``section`` and then ``position``.

        To skip the scan, pass ``found``: rows with each ``place`` and ``value`` and its first position per section.
        """
        if found is None:
            long_df = stack_values(df, columns, [section, position], "string")
            first_positions = long_df.groupBy("place", "value", section).agg(
                F.min(position).alias(position)
            )
            found = _collect_categories(first_positions, columns)
        return cls(
            _group_by_column(
                sorted(found, key=lambda row: (row[section], row[position])), columns
            )
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the values of each categorical column with their integer codes."""
        index_cols = {column: f"_place_{i}" for i, column in enumerate(self.categories)}
        codes = {
            column: F.coalesce(F.col(index_col) - 1, F.lit(-1))
            for column, index_col in index_cols.items()
        }
        return (
            _with_category_indices(df, self.categories)
            .withColumns(codes)
            .drop(*index_cols.values())
        )


@dataclass(frozen=True)
class Vocabulary:
    """One-hot encoding with a 0/1 indicator per category and, optionally, a null indicator per column.

    Out-of-vocabulary values set no indicator, so the output schema stays the same for new data.
    """

    categories: Mapping[str, Sequence[str]]
    with_missing: bool = False

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        with_missing: bool = False,
        found: Sequence[Row] | None = None,
    ) -> Self:
        """Collect the distinct values of each column in a single scan, sorted by code point.

        To skip the scan, pass previously collected distinct ``place`` and ``value`` rows as ``found``.
        """
        if not columns:
            return cls({}, with_missing)
        if found is None:
            found = _collect_categories(
                stack_values(df, columns, value_type="string").distinct(), columns
            )
        return cls(
            _group_by_column(sorted(found, key=lambda row: row.value), columns),
            with_missing,
        )

    @classmethod
    def learn_each(cls, subsets: Subsets, columns: Sequence[str]) -> list[Self]:
        """Fit one vocabulary per subset, as :meth:`learn` would, in a single scan."""
        if not columns:
            return [cls({}) for _ in subsets.numbers]
        by_group = stack_values(subsets.rows, columns, [GROUP], "string").distinct()
        distinct = subsets.spread(by_group).drop(GROUP).distinct()
        all_rows = sorted(
            distinct.limit(len(subsets.numbers) * MAX_CATEGORIES + 1).collect(),
            key=lambda row: row.value,
        )
        by_subset = (
            [row for row in all_rows if row[SUBSET] == subset_id]
            for subset_id in subsets.numbers
        )
        return [
            cls(_group_by_column(_check_category_limit(rows, columns), columns))
            for rows in by_subset
        ]

    @classmethod
    def union(cls, vocabularies: Sequence[Self]) -> Self:
        """Merge vocabularies over the same columns into one that contains all of their values."""
        mappings = [vocabulary.categories for vocabulary in vocabularies]
        return cls(
            {
                column: sorted({value for m in mappings for value in m[column]})
                for column in mappings[0]
            }
        )

    def entries(self) -> list[tuple[str, str | None]]:
        """Return the ``(column, value)`` pair for each indicator, in order."""
        null_entry = [None] if self.with_missing else []
        return [
            (column, value)
            for column, values in self.categories.items()
            for value in [*values, *null_entry]
        ]

    def names(self) -> list[str]:
        """Return the unsanitized ``<column>_<value>`` name of each indicator."""
        return [
            f"{column}_{MISSING_CATEGORY if value is None else value}"
            for column, value in self.entries()
        ]

    def column_names(self, df: DataFrame) -> list[str]:
        """Return the sanitized names of the indicator columns that :meth:`with_indicators` adds to ``df``."""
        return unique_column_names(self.names(), taken=df.columns)

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add one column per indicator."""
        exprs = (
            f"{sql} AS {quoted(name)}"
            for sql, name in zip(self.indicator_sql(), self.column_names(df))
        )
        return self.with_places(df).selectExpr(*map(quoted, df.columns), *exprs)

    def with_indicator_array(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add all indicators as one array column."""
        indicators = sql_array(self.indicator_sql()).cast("array<int>")
        return self.with_places(df).select(
            *map(quoted, df.columns), indicators.alias(output_col)
        )

    def set_names(self) -> Column:
        """Return an array column with the :meth:`names` of the indicators that are 1 in each row."""

        def get_active_name(column: str) -> Column:
            known_value = F.when(
                F.col(quoted(column)).isin(list(self.categories[column])),
                F.col(quoted(column)),
            )
            value = known_value.when(
                F.isnull(quoted(column)),
                MISSING_CATEGORY if self.with_missing else None,
            )
            return F.concat(F.lit(f"{column}_"), value)

        return F.array_compact(F.array(*map(get_active_name, self.categories))).cast(
            "array<string>"
        )

    def with_unseen(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array naming the columns, in schema order, that hold a non-null, out-of-vocabulary value."""
        indices = {column.lower(): i for i, column in enumerate(self.categories)}
        vocab_cols = [column for column in df.columns if column.lower() in indices]
        unseen = F.array(
            *(
                F.when(F.col(f"_place_{indices[column.lower()]}") == 0, column)
                for column in vocab_cols
            )
        )
        unseen_names = F.array_compact(unseen.cast("array<string>"))
        return self.with_places(df).select(
            *map(quoted, df.columns), unseen_names.alias(output_col)
        )

    def with_places(self, df: DataFrame) -> DataFrame:
        """Add a category index per column, so each string is looked up once and indicators only compare integers."""
        return _with_category_indices(df, self.categories)

    def indicator_sql(self) -> list[str]:
        """Return the SQL expression for each indicator, to be evaluated on the output of :meth:`with_places`."""
        null_entry = ["NULL"] if self.with_missing else []
        return [
            f"int(_place_{column_index} <=> {category_index})"
            for column_index, values in enumerate(self.categories.values())
            for category_index in [*range(1, len(values) + 1), *null_entry]
        ]


EMPTY_VOCABULARY = Vocabulary({})


def _with_category_indices(
    df: DataFrame, categories: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ``_place_<n>``: the 1-based category index of the n-th column's value, 0 if unseen and null if null.

    High-cardinality columns use a broadcast hash join. ``MAX_CATEGORIES`` bounds the size of the broadcast.
    """
    index_exprs = {}
    for i, (column, values) in enumerate(categories.items()):
        index_col = f"_place_{i}"
        category = F.col(quoted(column))
        if len(values) <= _MAX_LINEAR_SEARCH_SIZE:
            index_exprs[index_col] = F.array_position(
                string_array_literal(values), category
            ).cast("int")
        else:
            lookup_df = local_table(
                df.sparkSession,
                enumerate(values, start=1),
                f"{index_col} int, _value string",
            )
            df = df.join(
                F.broadcast(lookup_df), category == F.col("_value"), "left"
            ).drop("_value")
            index_exprs[index_col] = F.when(
                category.isNotNull(), F.coalesce(index_col, F.lit(0))
            )
    return df.withColumns(index_exprs)


def _collect_categories(categories_df: DataFrame, columns: Sequence[str]) -> list:
    return _check_category_limit(
        categories_df.limit(MAX_CATEGORIES + 1).collect(), columns
    )


def _check_category_limit(rows: list, columns: Sequence[str]) -> list:
    if len(rows) > MAX_CATEGORIES:
        raise TooManyCategoriesError(
            f"The columns {list(columns)} have more than {MAX_CATEGORIES} distinct values between them. "
            "Leave free text out, or use the long form in creditloom.operators.categories, which has no limit."
        )
    return rows


def _group_by_column(rows: Sequence, columns: Sequence[str]) -> dict[str, list[str]]:
    values_by_column = {column: {} for column in columns}
    for row in rows:
        values_by_column[columns[row.place]].setdefault(row.value)
    return {column: list(values) for column, values in values_by_column.items()}
