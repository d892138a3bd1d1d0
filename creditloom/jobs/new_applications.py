"""Batch inference on applications that arrive after training, without access to the training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import APPLICANT_ID, LABEL
from creditloom.features.applications import BINARY_COLUMNS
from creditloom.features.table import (
    APPLICATIONS,
    MissingColumnsError,
    validate_columns,
    feature_table,
    read_encoding,
    filter_sources_by_applications,
)
from creditloom.jobs import publishing
from creditloom.jobs.feature_tables import write_feature_table
from creditloom.jobs.scoring import with_decisions
from creditloom.models.learners import Boosting
from creditloom.models.stored import LABELLED, UNLABELLED
from creditloom.models.trees import load_trees
from creditloom.operators.encode import Vocabulary
from creditloom.operators.sampling import holdout_rows
from creditloom.sources.schemas import HISTORY_SOURCE_SCHEMAS
from creditloom.sources.tables import read_document, read_tables, write_table
from creditloom.workspace import checkpointed, new_scratch_path, resolve_output_folder


def decide_after_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Boosting = publishing.PRODUCTION_SETTINGS,
    ignore: Sequence[str] = (),
    max_train_rows: int | None = None,
) -> DataFrame:
    """Train and publish a model on labelled applications only, then run :func:`decide_new_applications` with it.

    The categorical encoding is also fitted without ``application_test``. The model is saved to the ``model`` subdirectory.
    """
    folder = resolve_output_folder(spark, output_dir, "new-decisions")
    sources = read_tables(spark, input_dir, [LABELLED, *HISTORY_SOURCE_SCHEMAS])
    sources[UNLABELLED] = sources[LABELLED].drop(LABEL).limit(0)
    features_df, encoding = write_feature_table(
        sources, new_scratch_path(spark, "features")
    )
    split_df, classifier = publishing.train(
        features_df, encoding, settings, ignore, max_train_rows
    )
    publishing.publish(classifier, encoding, holdout_rows(split_df), f"{folder}/model")
    return decide_new_applications(spark, input_dir, f"{folder}/model", folder)


def decide_new_applications(
    spark: SparkSession, input_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``decisions`` for ``application_test``, using only its history tables and a published model.

    Features are built with the encoding saved with the model, so an applicant's result does not depend on the rest of
    the batch. A category not seen in training is encoded as -1 and sets no one-hot indicator; ``unseen_columns`` lists
    the application columns that contain one. Raises ``MissingColumnsError`` if a feature cannot be built.
    """
    encoding = read_encoding(spark, model_dir)
    trees = load_trees(spark, model_dir, publishing.PUBLISHED_MODEL)
    model_features = read_document(spark, model_dir, publishing.MODEL_CARD)["features"]
    sources = read_tables(spark, input_dir, [UNLABELLED, *HISTORY_SOURCE_SCHEMAS])
    validate_columns(sources, encoding)
    features_df = feature_table(
        filter_sources_by_applications(sources[UNLABELLED], sources),
        encoding,
        {*model_features, *BINARY_COLUMNS},
    )
    if missing_features := sorted(set(model_features) - set(features_df.columns)):
        raise MissingColumnsError(
            f"The sources lack the columns behind the model's features {', '.join(missing_features)}."
        )

    training_vocabulary = Vocabulary(
        {**encoding.codes.categories, **encoding.of(APPLICATIONS).categories}
    )
    unseen_df = training_vocabulary.with_unseen(
        sources[UNLABELLED], "unseen_columns"
    ).select(APPLICANT_ID, "unseen_columns")
    scored_df = with_decisions(features_df, trees).join(unseen_df, APPLICANT_ID)
    decisions_df = checkpointed(
        scored_df.select(
            APPLICANT_ID, *BINARY_COLUMNS, "unseen_columns", "p_default", "decision"
        )
    )
    return write_table(
        decisions_df.orderBy(APPLICANT_ID),
        resolve_output_folder(spark, output_dir, "new-decisions"),
        "decisions",
    )
