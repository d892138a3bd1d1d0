"""Arithmetic helpers that handle division by zero, infinities and sentinel day offsets."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value that the source systems use for a missing day offset.
DAYS_SENTINEL = 365243
DAYS_PER_YEAR = 365


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning infinity with the sign of ``x`` for ``x/0`` and null for ``0/0``.

    Infinity is preserved so that an average over the ratio is visibly undefined. A null would be
    skipped by the aggregation, producing a plausible but incorrect result.
    """
    num = as_column(numerator)
    denom = as_column(denominator)
    return F.when((denom == 0) & (num != 0), F.signum(num) * math.inf).otherwise(
        F.try_divide(num, denom)
    )


def finite(column: Column | str) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(column) < math.inf, as_column(column))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(as_column(part) * 100.0, total)


def clip_at_zero(column: Column) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(column, F.lit(0))


def nullify_days_sentinel(days: Column | str) -> Column:
    """Replace ``DAYS_SENTINEL`` with null in a day offset column."""
    return F.when(as_column(days) != DAYS_SENTINEL, as_column(days))


def years_ago(days: Column | str) -> Column:
    """Convert a day offset (negative for the past) to fractional years (positive for the past)."""
    return as_column(days) / -DAYS_PER_YEAR


def rounded_years_ago(days: Column | str) -> Column:
    """Return :func:`years_ago` rounded to the nearest whole year."""
    return F.bround(years_ago(days)).cast("long")
