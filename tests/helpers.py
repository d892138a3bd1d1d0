"""Helpers for reading the sample tables without Spark and comparing results."""

import math
import os
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_pandas(directory: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{directory}/{name}.parquet")


def symlink_tables(source_dir: str, target_dir: Path, without: str) -> str:
    """Symlink every table into ``target_dir`` except ``without``, which the caller writes itself."""
    for path in Path(source_dir).glob("*.parquet"):
        if path.stem != without:
            (target_dir / path.name).symlink_to(path)
    return str(target_dir)


def run_sql(directory: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in the directory."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns, types and rows match in any order, comparing doubles to nine significant digits."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    names = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )

    def sort_rows(table: pa.Table) -> list[tuple]:
        return sorted(zip(*(table[name].to_pylist() for name in names)), key=_sort_key)

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(names, actual_row, expected_row)
            if not _is_close(a, b)
        }
        assert (
            not mismatches
        ), f"(actual, expected) differ in the row that begins {actual_row[:4]}: {mismatches}"


def _get_column_types(table: pa.Table) -> dict[str, str]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list<{data_type.value_type}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return {field.name: format_type(field.type) for field in table.schema}


def _sort_key(row: tuple) -> list:
    return [(value is None, 0 if value is None else value) for value in row]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
    return a == b
