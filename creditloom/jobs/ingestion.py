"""Jobs that ingest source CSV files and raw lines into typed Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.profile import column_contents
from creditloom.operators.reshape import union_table_reports, union_all
from creditloom.plans.files import read_source_files
from creditloom.sources.csv_lines import ERROR_COLUMN, parse_lines
from creditloom.sources.schemas import APPLICATION_SCHEMA
from creditloom.sources.tables import read_table, write_tables
from creditloom.workspace import checkpointed, resolve_output_folder


def load_source_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
    infer_types: bool = False,
    single_line: bool = False,
) -> DataFrame:
    """Write the eight CSV sources as Parquet tables, and return a profile of every written column.

    All headers are validated before anything is written. ``limit`` loads only the first rows of each source.
    """
    sources = read_source_files(
        spark, input_dir, limit=limit, infer_types=infer_types, single_line=single_line
    )
    return union_table_reports(
        write_tables(sources, resolve_output_folder(spark, output_dir, "sources")),
        column_contents,
    )


def ingest_application_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and parse raw application lines, and return them all with any parse error in ``fault``.

    Writes valid rows to ``applications``, and malformed lines with their raw text to ``quarantine``.
    """
    lines_df = read_table(spark, input_dir, "application_lines").dropDuplicates(
        ["line_id"]
    )
    parsed_df = checkpointed(parse_lines(lines_df, "line_text", APPLICATION_SCHEMA))
    outputs = {
        "applications": parsed_df.filter(F.col(ERROR_COLUMN).isNull()).drop(
            "line_text", ERROR_COLUMN
        ),
        "quarantine": parsed_df.filter(F.col(ERROR_COLUMN).isNotNull()).select(
            *lines_df.columns, ERROR_COLUMN
        ),
    }
    written_tables = write_tables(
        outputs, resolve_output_folder(spark, output_dir, "application-lines")
    )
    return union_all(written_tables.values()).select(
        "line_id", "file_name", ERROR_COLUMN, *APPLICATION_SCHEMA.names
    )
