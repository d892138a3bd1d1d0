"""Read and write CSV files with a header row, preserving string values exactly."""

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from creditloom.functions.sql_text import quoted
from creditloom.operators.reshape import stack_values
from creditloom.sources.csv_lines import NUMERIC_PATTERNS
from creditloom.sources.csv_records import split_into_records, is_ambiguous_record
from creditloom.sources.folders import base_name, list_children, replacing

# Quotes inside a field are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Minimum size at which a file is worth splitting across tasks.
LARGE_FILE_BYTES = 32 * 2**20
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}
_INFERENCE_SAMPLE_ROWS = 1000
# For each type in NUMERIC_PATTERNS, a pattern for literals that are guaranteed to be within its range.
_SAFE_NUMERIC_PATTERNS = (
    r"[+-]?[0-9]{1,18}+",
    r"[+-]?[0-9]++\.?+[0-9]*+(?:[eE][+-]?[0-9]{1,2}+)?+",
)


class HeaderMismatchError(ValueError):
    """Raised when a source's header does not match its declared schema."""


def find_csv(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the file or directory named ``<name>.csv``, matched case-insensitively."""
    for path in list_children(spark, folder):
        if base_name(path).lower() == f"{name}.csv".lower():
            return path
    raise FileNotFoundError(f"There is no {name}.csv in {folder}.")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    encoding: str = "UTF-8",
    limit: int | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, converting empty fields and NaN to null and lowercasing column names.

    With a ``schema``, a mismatched header or a malformed record fails the read. Without one, the schema is
    inferred, which requires an extra scan. With a ``limit``, only the first rows are read, taking the files
    in name order.

    Large files are inferred and read in parallel. Because quoted fields may span lines, a preliminary scan checks that
    every line is a complete record; it is skipped if ``single_line`` is set or the schema is entirely numeric. Large
    files that fail the check are split into records by :mod:`~creditloom.sources.csv_records`, falling back to a
    single task if that fails. A gzipped file is always read by a single task.
    """
    options = {
        **CSV_OPTIONS,
        "encoding": encoding,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    files = list_children(spark, path)
    string_schema = spark.read.csv(path, multiLine=True, **options).schema
    is_numeric = schema is not None and all(
        field.dataType != StringType() for field in schema
    )
    if single_line or is_numeric:
        large_files, splittable_files = [], set(files)
    else:
        large_files = (
            list_children(spark, path, LARGE_FILE_BYTES) if limit is None else []
        )
        large_files = [file for file in large_files if not file.endswith(".gz")]
        splittable_files = _find_single_line_files(spark, large_files, encoding)
    records = split_into_records(
        spark,
        [file for file in large_files if file not in splittable_files],
        string_schema.names,
        encoding,
    )

    def read_files(selected_files: list[str], read_schema: StructType) -> DataFrame:
        remaining_files = [file for file in selected_files if file not in records.files]
        files_by_mode = {
            multiline: [
                file
                for file in remaining_files
                if (file not in splittable_files) == multiline
            ]
            for multiline in (True, False)
        }
        dfs = [
            spark.read.csv(paths, read_schema, multiLine=multiline, **options)
            for multiline, paths in files_by_mode.items()
            if paths
        ]
        if records.files:
            dfs.append(
                records.rows.select(
                    F.from_csv("text", read_schema.toDDL(), options).alias("row")
                ).select("row.*")
            )
        return reduce(DataFrame.union, dfs)

    if schema is None:
        schema = _infer_schema(read_files(files, string_schema))
    _validate_header(path, string_schema.names, schema.names)
    if limit is None:
        return _normalise_columns(read_files(files, schema))

    limited_dfs = [read_files(files, schema).limit(0)]
    for file in files:
        if limit == 0:
            break
        limited_dfs.append(read_files([file], schema).limit(limit))
        limit -= limited_dfs[-1].count()
    return _normalise_columns(reduce(DataFrame.union, limited_dfs))


def write_csv(
    df: DataFrame,
    folder: str,
    name: str,
    encoding: str = "UTF-8",
    compressed: bool = False,
) -> str:
    """Write the DataFrame to a directory of CSV files named ``<name>.csv``, and return its path.

    With ``compressed``, the files are gzipped. Gzip is not splittable, so the number of rows per file is capped.
    """
    path = f"{folder}/{name}.csv"
    with replacing(df.sparkSession, path) as staging_path:
        df.write.options(
            **CSV_OPTIONS,
            **(_GZIP_OPTIONS if compressed else {}),
            encoding=encoding,
            emptyValue="",
        ).csv(staging_path)
    return path


def _find_single_line_files(
    spark: SparkSession, files: list[str], encoding: str
) -> set[str]:
    """Return the files that yield the same rows with ``multiLine`` disabled.

    Files with a stray quote are excluded as a precaution, as are files with a whitespace-only line, which Spark skips.
    """
    if not files or '",\n'.encode(encoding) != b'",\n':
        return set()
    ambiguous_df = (
        spark.read.text(files)
        .filter(is_ambiguous_record(F.col("value")))
        .select("_metadata.file_name")
        .distinct()
    )
    ambiguous_names = {unquote(row.file_name) for row in ambiguous_df.collect()}
    return {file for file in files if base_name(file) not in ambiguous_names}


def _infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the narrowest type that fits all values of each string column: long, double or string.

    Candidate types are inferred from a sample. Every row is then validated against them with a single regex, and only
    the rows that fail are unpivoted and checked value by value.
    """
    types = [*NUMERIC_PATTERNS, StringType()]
    sample_indices = _infer_type_indices(raw_df.limit(_INFERENCE_SAMPLE_ROWS))
    column_patterns = {
        name: _SAFE_NUMERIC_PATTERNS[index]
        for name, index in zip(raw_df.columns, sample_indices)
        if index < len(_SAFE_NUMERIC_PATTERNS)
    }
    line = F.concat_ws(
        ",", *(F.coalesce(quoted(name), F.lit("")) for name in column_patterns)
    )
    row_pattern = ",".join(
        f"(?:{pattern}|NaN)?+" for pattern in column_patterns.values()
    )
    type_indices = map(
        max,
        sample_indices,
        _infer_type_indices(raw_df.filter(~line.rlike(rf"\A{row_pattern}\z"))),
    )
    return StructType(
        [
            StructField(name, types[index])
            for name, index in zip(raw_df.columns, type_indices)
        ]
    )


def _infer_type_indices(raw_df: DataFrame) -> list[int]:
    """Return, for each string column, the index of the first type in ``NUMERIC_PATTERNS`` that fits all its values.

    Non-numeric columns get ``len(NUMERIC_PATTERNS)``.
    """
    value = F.col("value")
    type_checks = [
        value.rlike(pattern) & value.try_cast(data_type).isNotNull()
        for data_type, pattern in NUMERIC_PATTERNS.items()
    ]
    narrowest_index = F.coalesce(
        *(F.when(is_match, index) for index, is_match in enumerate(type_checks)),
        F.lit(len(type_checks)),
    )
    values_df = stack_values(raw_df, raw_df.columns, value_type="string").filter(
        ~value.isin("", "NaN")
    )
    type_indices = dict(
        values_df.groupBy("place").agg(F.max(narrowest_index)).collect()
    )
    return [type_indices.get(position, 0) for position in range(len(raw_df.columns))]


def _validate_header(path: str, header: list[str], expected: list[str]) -> None:
    header, expected = [name.lower() for name in header], [
        name.lower() for name in expected
    ]
    if header == expected:
        return
    missing = [name for name in expected if name not in header]
    unexpected = [name for name in header if name not in expected]
    reason = (
        f"missing {missing}, unexpected {unexpected}"
        if missing or unexpected
        else "wrong column order"
    )
    raise HeaderMismatchError(
        f"The header of {path} does not match its schema: {reason}. Expected {expected}."
    )


def _normalise_columns(df: DataFrame) -> DataFrame:
    """Lowercase the column names and replace NaN with null."""
    exprs = (
        f"nanvl({quoted(name)}, NULL)" if dtype == "double" else quoted(name)
        for name, dtype in df.dtypes
    )
    return df.selectExpr(*exprs).toDF(*(name.lower() for name in df.columns))
