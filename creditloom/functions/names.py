"""Sanitization of category values for use as column names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators are replaced with underscores in this order; any remaining invalid characters are then removed.
SEPARATORS = (" ", "-", "_/_")
INVALID_CHARS_PATTERN = "[^A-Z0-9_]+"


def sanitize_name(name: str) -> str:
    """Return the name in upper case, containing only ASCII letters, digits and underscores."""
    for separator in SEPARATORS:
        name = name.replace(separator, "_")
    return re.sub(INVALID_CHARS_PATTERN, "", name.upper())


def sanitize_name_column(name: Column) -> Column:
    """Apply the :func:`sanitize_name` rules to a string column."""
    for separator in SEPARATORS:
        name = F.replace(name, F.lit(separator), F.lit("_"))
    return F.regexp_replace(F.upper(name), INVALID_CHARS_PATTERN, "")


def unique_column_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Return a unique, sanitized, lower-case column name for each input name.

    Values such as ``Self-run`` and ``Self run`` collide after sanitization. Later ones are suffixed with ``_2``, ``_3``
    and so on, so that no category is merged into another or shadows a column in ``taken``.
    """
    sanitized_names = [sanitize_name(name).lower() for name in names]
    base_names = set(sanitized_names)
    used_names = {name.lower() for name in taken}
    unique_names = []
    for name in sanitized_names:
        candidate, suffix = name, 1
        while candidate in used_names or (suffix > 1 and candidate in base_names):
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate)
        unique_names.append(candidate)
    return unique_names
