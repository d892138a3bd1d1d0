"""Parse a column of raw CSV lines into typed records, with an error code for each malformed line.

``from_csv`` reports only that a line is malformed, and accepts numbers such as ``NaN`` or ``1d``. This module
validates lines with regular expressions instead, while still running inside the JVM.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from creditloom.functions.numeric import finite
from creditloom.functions.sql_text import quoted

ERROR_COLUMN = "fault"

# Match one field and its trailing comma. Possessive quantifiers never backtrack, so a line of any length is safe.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",][^,]*+|),'
NUMERIC_PATTERNS = {
    LongType(): r"\A[+-]?[0-9]++\z",
    DoubleType(): r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
}


def parse_lines(lines_df: DataFrame, text_col: str, schema: StructType) -> DataFrame:
    """Drop header lines, and add ``fault`` and the schema's string, long and double columns to the rest.

    ``fault`` holds the first error code that applies, in which case all parsed columns are null:

    - ``field_count``: the line is null, has unbalanced quotes or has the wrong number of fields;
    - ``missing_id``: the first field is empty;
    - ``bad_number``: a numeric field is not a finite literal of its type.

    Empty fields become null. Whitespace is not trimmed.
    """
    if unsupported := [
        field.name
        for field in schema
        if field.dataType not in (StringType(), *NUMERIC_PATTERNS)
    ]:
        raise TypeError(
            f"Only text, long and double columns can be parsed, and not {unsupported}."
        )
    line = F.col(text_col)
    is_header = line.rlike(rf'(?i)\A("?){re.escape(schema.names[0])}\1(,|\z)')
    records_df = lines_df.filter(line.isNull() | ~is_header)

    # Parse the fields into one array column per type, named after that type. Fields of other types are null in it.
    records_df = _with_column_evaluated_once(
        records_df,
        "_fields",
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1),
    )
    records_df = _with_column_evaluated_once(
        records_df, "_string", F.transform("_fields", _unquote)
    )
    has_invalid_number = F.lit(False)
    for numeric_type in NUMERIC_PATTERNS:
        positions = [
            position
            for position, field in enumerate(schema)
            if field.dataType == numeric_type
        ]
        array_col = f"_{numeric_type.typeName()}"
        records_df = _with_column_evaluated_once(
            records_df, array_col, _parse_numeric_fields(positions, numeric_type)
        )
        has_invalid_number |= _has_unparsed_numbers(positions, array_col)

    is_well_formed = (F.size("_fields") == len(schema)) & (
        F.array_join("_fields", ",") == line
    )
    error_code = (
        F.when(line.isNull() | ~is_well_formed, "field_count")
        .when(F.get("_string", 0).isNull(), "missing_id")
        .when(has_invalid_number, "bad_number")
    )
    field_exprs = (
        f"if({ERROR_COLUMN} IS NULL, get(_{field.dataType.typeName()}, {position}), NULL) AS {quoted(field.name)}"
        for position, field in enumerate(schema)
    )
    return _with_column_evaluated_once(records_df, ERROR_COLUMN, error_code).selectExpr(
        *map(quoted, lines_df.columns), ERROR_COLUMN, *field_exprs
    )


def parse_valid_lines(
    lines_df: DataFrame, text_col: str, schema: StructType
) -> DataFrame:
    """Apply :func:`parse_lines` and keep only the lines that parse without errors."""
    return (
        parse_lines(lines_df, text_col, schema)
        .filter(F.col(ERROR_COLUMN).isNull())
        .drop(ERROR_COLUMN)
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator, so that downstream filters do not re-evaluate it for each reference."""
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _parse_numeric_fields(
    positions: list[int], numeric_type: LongType | DoubleType
) -> Column:
    def parse_number(text: Column, position: Column) -> Column:
        return F.when(
            position.isin(positions) & text.rlike(NUMERIC_PATTERNS[numeric_type]),
            text.try_cast(numeric_type),
        )

    numbers = F.transform("_string", parse_number)
    return F.transform(numbers, finite) if numeric_type == DoubleType() else numbers


def _has_unparsed_numbers(positions: list[int], array_col: str) -> Column:
    def is_unparsed(position: Column) -> Column:
        return (
            F.get("_string", position).isNotNull() & F.get(array_col, position).isNull()
        )

    return F.exists(F.lit(positions).cast("array<int>"), is_unparsed)
