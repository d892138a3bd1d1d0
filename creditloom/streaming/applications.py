"""Upsert and score new and corrected applications from a stream of raw lines. Malformed lines are skipped."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import APPLICANT_ID
from creditloom.functions.decisions import decision, default_probability, prediction
from creditloom.models.trees import BASIC_MODEL, load_trees, with_margin
from creditloom.sources.batched_tables import AppendedTable, UpsertedTable
from creditloom.sources.csv_lines import parse_valid_lines
from creditloom.sources.schemas import APPLICATION_SCHEMA, APPLICATION_LINES_SCHEMA
from creditloom.sources.tables import read_table
from creditloom.streaming.feeds import Feed, without_copies

_INITIAL_BATCH_ID = -1


def stream_application_upsert(
    spark: SparkSession, lines: Feed, input_dir: str, output_dir: str
) -> DataFrame:
    """Upsert the lines into a persisted copy of the unlabelled applications and return that table.

    The most recently exported line, identified by ``line_id``, replaces an applicant's entire row. Updates are
    ordered by export time rather than arrival time, so a late-arriving line never overwrites a newer one.
    """
    version_columns = ["exported_at", "line_id"]
    updates = parse_valid_lines(
        lines.read(spark, APPLICATION_LINES_SCHEMA), "line_text", APPLICATION_SCHEMA
    )
    updates = updates.select(*APPLICATION_SCHEMA.names, *version_columns)
    table = UpsertedTable(
        spark, output_dir, updates.schema, key=APPLICANT_ID, version=version_columns
    )
    if table.last_batch() is None:
        table.upsert(
            read_table(spark, input_dir, "application_test").to(updates.schema),
            _INITIAL_BATCH_ID,
        )
    lines.run(updates, table.upsert)
    return table.read().drop("exported_at")


def stream_score_applications(
    spark: SparkSession, lines: Feed, input_dir: str, output_dir: str
) -> DataFrame:
    """Score each valid line once with the ``basic`` model and return the persisted decisions."""
    distinct_lines = without_copies(
        lines.read(spark, APPLICATION_LINES_SCHEMA), ["line_id"]
    )
    applications = parse_valid_lines(distinct_lines, "line_text", APPLICATION_SCHEMA)
    scored = with_margin(applications, load_trees(spark, input_dir, BASIC_MODEL))
    risk_scores = scored.select(
        "line_id", APPLICANT_ID, default_probability("margin").alias("p_default")
    )
    decisions = risk_scores.withColumn("decision", decision(prediction("p_default")))
    table = AppendedTable(spark, output_dir, decisions.schema)
    lines.run(decisions, table.append)
    return table.read()
