"""Overlapping subsets of a DataFrame, such as each fold's training rows, that can be aggregated in one scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql_text import sql_array

GROUP, SUBSET = "_group", "_subset"


@dataclass(frozen=True)
class Subsets:
    """Subsets defined as unions of disjoint groups. Each row has one ``GROUP`` id, and ``groups`` lists ids per subset.

    Aggregates are computed once per group and then merged, so a row in many subsets adds no extra cost.
    """

    rows: DataFrame
    groups: Sequence[Sequence[int]]

    @classmethod
    def of(
        cls, df: DataFrame, group_col: Column, groups: Sequence[Sequence[int]]
    ) -> Self:
        """Create one subset per entry in ``groups``, with the rows whose integer ``group_col`` is in that entry."""
        return cls(df.withColumn(GROUP, group_col), groups)

    @classmethod
    def whole(cls, df: DataFrame) -> Self:
        """Create a single subset containing all rows."""
        return cls.of(df, F.lit(0), [[0]])

    @property
    def numbers(self) -> range:
        """The 0-based subset ids."""
        return range(len(self.groups))

    def holds(self, subset_id: int) -> Column:
        """Return a predicate that is true for rows in the given subset."""
        return F.col(GROUP).isin(list(self.groups[subset_id]))

    def rows_of(self, subset_id: int) -> DataFrame:
        """Return the rows of the given subset."""
        return self.rows.filter(self.holds(subset_id)).drop(GROUP)

    def spread(self, df: DataFrame) -> DataFrame:
        """Explode each row, such as a per-group aggregate, into one row per ``SUBSET`` that contains its group."""
        subset_exprs = (
            f"if({GROUP} IN ({', '.join(map(str, self.groups[i]))}), {i}, NULL)"
            for i in self.numbers
        )
        return df.withColumn(SUBSET, F.explode(sql_array(subset_exprs))).filter(
            F.col(SUBSET).isNotNull()
        )
