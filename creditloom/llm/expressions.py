"""SQL expressions over the arrays within one row, whose cost stays near linear in the length of a text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once. Used directly in a lambda, it would be computed per element."""
    return F.transform(F.array(value), body)[0]


def index_range(count: Column) -> Column:
    """The numbers from 0 to ``count - 1``; none if the count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, as in a running sum. Every pass doubles how far back it reaches."""

    def reach_back(so_far: Column, distance: Column) -> Column:
        return F.transform(
            so_far,
            lambda value, at: F.when(
                at >= distance, combine(so_far[at - distance], value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        n_passes = F.length(F.bin(F.size(array)))
        return F.aggregate(
            F.transform(index_range(n_passes), lambda n: F.pow(2, n).cast("int")),
            array,
            reach_back,
        )

    return let(values, scan)
