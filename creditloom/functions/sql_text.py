"""Helpers for building Spark SQL expression strings.

Every ``Column`` operation is a call into the JVM, so expressions over hundreds of columns are built as
SQL strings and parsed in a single call.
"""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def finite_double(name: str) -> str:
    """Return SQL that casts the column to double and replaces infinities and NaN with null."""
    return (
        f"if(abs(double({quoted(name)})) < double('inf'), double({quoted(name)}), NULL)"
    )


def sql_array(elements: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr(f"array({', '.join(elements)})")


def string_array_literal(values: Iterable[str | None]) -> Column:
    """Build a constant string array. Values are passed as one JSON literal, so they are never parsed as SQL."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def columns_as_array(names: Iterable[str], element_type: str = "double") -> Column:
    """Cast the named columns to ``element_type`` and combine them into an array column."""
    elements = sql_array(f"cast({quoted(name)} AS {element_type})" for name in names)
    return elements.cast(f"array<{element_type}>")
