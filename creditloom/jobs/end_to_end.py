"""Resumable end-to-end pipeline from source files to decisions with explanations."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.columns import APPLICANT_ID
from creditloom.features.table import (
    validate_columns,
    feature_names,
    read_encoding,
    unlabelled,
)
from creditloom.functions.sql_text import quoted
from creditloom.jobs import publishing
from creditloom.jobs.feature_tables import read_feature_table, write_feature_table
from creditloom.jobs.scoring import with_decisions
from creditloom.jobs.stages import Stages
from creditloom.models import explanations
from creditloom.models.learners import Boosting
from creditloom.models.shapley import Explainer, with_attributions
from creditloom.models.trees import load_trees
from creditloom.operators.sampling import holdout_rows
from creditloom.plans.files import read_source_files
from creditloom.sources import tables
from creditloom.sources.schemas import SOURCE_SCHEMAS
from creditloom.workspace import checkpointed, resolve_output_folder


def files_to_decisions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Boosting = publishing.PRODUCTION_SETTINGS,
    ignore: Sequence[str] = (),
    max_train_rows: int | None = None,
    infer_types: bool = False,
    single_line: bool = False,
) -> DataFrame:
    """Load the CSV sources, build features, train a model, and return each decision with its main reason.

    The stages write to ``sources``, ``features``, ``model`` and ``decisions`` under the output directory, and their
    durations to ``stage_times``. Rerun with the same directory to resume an interrupted run; use a new directory
    for new input data. ``infer_types`` and ``single_line`` control CSV parsing, as in ``load_source_files``.
    """
    folder = resolve_output_folder(spark, output_dir, "decisions")
    sources_dir, features_dir, model_dir, decisions_dir = (
        f"{folder}/{name}" for name in ("sources", "features", "model", "decisions")
    )

    def ingest_sources() -> None:
        sources = read_source_files(
            spark, input_dir, infer_types=infer_types, single_line=single_line
        )
        validate_columns(sources)
        tables.write_tables(sources, sources_dir)

    def train_and_publish() -> None:
        features_df = read_feature_table(spark, features_dir)
        encoding = read_encoding(spark, features_dir)
        split_df, classifier = publishing.train(
            features_df, encoding, settings, ignore, max_train_rows
        )
        publishing.publish(classifier, encoding, holdout_rows(split_df), model_dir)

    stages = Stages(spark, f"{folder}/stages")
    stages.run("sources", [input_dir, infer_types, single_line], ingest_sources)
    stages.run(
        "features",
        None,
        lambda: write_feature_table(
            tables.read_tables(spark, sources_dir), features_dir
        ),
    )
    stages.run(
        "model", [asdict(settings), list(ignore), max_train_rows], train_and_publish
    )
    stages.run(
        "decisions",
        None,
        lambda: _write_decisions(
            read_feature_table(spark, features_dir), model_dir, decisions_dir
        ),
    )
    stage_times_df = tables.local_table(
        spark, stages.times, "stage string, seconds double, was_reused boolean"
    )
    tables.write_table(stage_times_df, folder, "stage_times")
    return tables.read_table(spark, decisions_dir, "decisions")


def onboard_undeclared_sources(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Boosting = publishing.PRODUCTION_SETTINGS,
    single_line: bool = False,
) -> DataFrame:
    """Run the full pipeline on CSV sources whose columns differ from the declared schemas.

    Runs :func:`files_to_decisions` with schema inference. To show the effect of the schema drift, each decision
    includes the features derived from undeclared columns and their count, ``n_new_features``.
    """
    folder = resolve_output_folder(spark, output_dir, "onboarding")
    decisions_df = files_to_decisions(
        spark, input_dir, folder, settings, infer_types=True, single_line=single_line
    )
    features_df = read_feature_table(spark, f"{folder}/features")
    encoding = read_encoding(spark, f"{folder}/features")
    sources = tables.read_tables(spark, f"{folder}/sources")
    undeclared_columns = {
        column
        for name in SOURCE_SCHEMAS
        for column in sources[name].columns
        if column not in SOURCE_SCHEMAS[name].names
    }
    new_features = sorted(
        {
            name
            for column in undeclared_columns
            for name in encoding.features_from(column, feature_names(features_df))
        }
    )
    new_features_df = unlabelled(features_df).select(
        APPLICANT_ID,
        *map(quoted, new_features),
        F.lit(len(new_features)).alias("n_new_features"),
    )
    return new_features_df.join(decisions_df, APPLICANT_ID)


def _write_decisions(table: DataFrame, model_dir: str, folder: str) -> None:
    trees = load_trees(table.sparkSession, model_dir, publishing.PUBLISHED_MODEL)
    attributions_df = with_attributions(
        with_decisions(unlabelled(table), trees), Explainer.by_cover(trees)
    )
    attributions_df = checkpointed(
        attributions_df.select(APPLICANT_ID, "p_default", "decision", "phi")
    )
    main_reason = F.get(explanations.reason_names(trees.features, 1), 0)
    outputs = {
        "decisions": attributions_df.withColumn("main_reason", main_reason)
        .drop("phi")
        .orderBy(APPLICANT_ID),
        "feature_importance": explanations.importance(attributions_df, trees.features),
    }
    tables.write_tables(outputs, folder)
