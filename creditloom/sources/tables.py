"""Read and write Parquet tables and small JSON documents by name within a directory."""

import hashlib
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.concurrency import map_concurrently
from creditloom.functions.sql_text import quoted
from creditloom.sources.folders import replacing
from creditloom.sources.schemas import SOURCE_SCHEMAS


def table_path(directory: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{directory}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the named table using its stored schema."""
    return spark.read.parquet(table_path(directory, name))


def read_tables(
    spark: SparkSession, directory: str, names: Iterable[str] = SOURCE_SCHEMAS
) -> dict[str, DataFrame]:
    """Read the named tables concurrently, defaulting to the eight source tables."""
    names = list(names)
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, directory, name), names
            ),
        )
    )


def compute_fingerprint(tables: Mapping[str, DataFrame]) -> str:
    """Hash the tables' names, schemas and rows in a single scan, independent of row order and partitioning."""

    def summarize_table(name: str) -> list:
        # xxhash64 skips nulls, so include null flags to detect a value shifting to an adjacent column.
        hash_args = ", ".join(
            f"{column} IS NULL, {column}"
            for column in map(quoted, tables[name].columns)
        )
        totals = tables[name].selectExpr(
            "count(*)", f"string(sum(cast(xxhash64({hash_args}) AS decimal(38, 0))))"
        )
        return [name, tables[name].dtypes, *totals.first()]

    summaries = map_concurrently(
        next(iter(tables.values())).sparkSession, summarize_table, sorted(tables)
    )
    return hashlib.sha256(json.dumps(summaries).encode()).hexdigest()


def write_table(df: DataFrame, directory: str, name: str) -> DataFrame:
    """Overwrite the named table and return a DataFrame backed by the written files."""
    path = table_path(directory, name)
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], directory: str
) -> dict[str, DataFrame]:
    """Write multiple tables concurrently with :func:`write_table`."""
    spark = next(iter(tables.values())).sparkSession
    written = map_concurrently(
        spark, lambda name: write_table(tables[name], directory, name), tables
    )
    return dict(zip(tables, written))


def build_tables(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], directory: str
) -> dict[str, DataFrame]:
    """Build and write tables like :func:`write_tables`, also running the builders' own Spark jobs concurrently."""
    written = map_concurrently(
        spark, lambda name: write_table(builders[name](), directory, name), builders
    )
    return dict(zip(builders, written))


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as statistics or settings, without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def document_path(directory: str, name: str) -> str:
    """Return the path of the named JSON document."""
    return f"{directory}/{name}.json"


def write_document(
    spark: SparkSession, content: Any, directory: str, name: str
) -> None:
    """Write settings or fitted statistics as JSON, overwriting any existing version."""
    json_df = local_table(spark, [(json.dumps(content),)], "value string")
    with replacing(spark, document_path(directory, name)) as staging_path:
        json_df.write.text(staging_path)


def read_document(spark: SparkSession, directory: str, name: str) -> Any:
    """Read a JSON document written by :func:`write_document`."""
    return json.loads(spark.read.text(document_path(directory, name)).first().value)
