"""Baselines and individual classifiers trained only on the application table columns.

``max_train_rows`` caps the number of labelled rows sampled for each fit. All rows are still scored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.columns import APPLICANT_ID, LABEL, numeric_columns
from creditloom.features.table import feature_names
from creditloom.functions.decisions import prediction
from creditloom.models import baselines
from creditloom.models.classifier import Classifier
from creditloom.models.learners import Boosting, Forest, Logistic, Hyperparameters
from creditloom.models.selection import CrossValidation
from creditloom.models.training import TrainingPipeline, TrainingSet
from creditloom.operators.preprocess import Vectoriser
from creditloom.operators.sampling import (
    FOLD,
    SPLIT,
    class_sizes,
    stratified_split,
    train_rows,
)
from creditloom.sources.schemas import APPLICATION_SOURCE_SCHEMAS
from creditloom.sources.tables import local_table, read_table, read_tables


def baseline_majority(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the unlabelled applications by always predicting the majority class."""
    labelled_df, unlabelled_df = read_tables(
        spark, input_dir, APPLICATION_SOURCE_SCHEMAS
    ).values()
    majority_label = F.lit(baselines.majority_class(class_sizes(labelled_df)))
    return unlabelled_df.select(
        APPLICANT_ID,
        majority_label.alias("prediction"),
        majority_label.cast("double").alias("p_default"),
    )


def baseline_stratified(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the unlabelled applications by sampling each prediction from the class distribution."""
    labelled_df, unlabelled_df = read_tables(
        spark, input_dir, APPLICATION_SOURCE_SCHEMAS
    ).values()
    default_rate = baselines.default_share(class_sizes(labelled_df))
    sampled_label = baselines.drawn_prediction(default_rate)
    return unlabelled_df.select(
        APPLICANT_ID,
        F.lit(default_rate).alias("default_share"),
        sampled_label.alias("prediction"),
    )


def logistic_regression(
    spark: SparkSession,
    input_dir: str,
    c: float = 1.0,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Score the unlabelled applications with a class-balanced, L2-penalised logistic regression."""
    labelled_df, unlabelled_df = read_tables(
        spark, input_dir, APPLICATION_SOURCE_SCHEMAS
    ).values()
    return _fit_on_numeric_features(
        labelled_df, Logistic("l2", c, tolerance=1e-9), max_train_rows
    ).score(unlabelled_df, [APPLICANT_ID])


def sparse_logistic_regression(
    spark: SparkSession,
    input_dir: str,
    c: float = 0.1,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Return the coefficients of a class-balanced, L1-penalised logistic regression, flagging the non-zero ones."""
    labelled_df = read_table(spark, input_dir, "application_train")
    classifier = _fit_on_numeric_features(
        labelled_df, Logistic("l1", c), max_train_rows
    )
    terms = [
        *zip(classifier.vectoriser.names(), classifier.model.coefficients),
        ("intercept", classifier.model.intercept),
    ]
    rows = [(term, coefficient, coefficient != 0) for term, coefficient in terms]
    return local_table(spark, rows, "term string, coefficient double, kept boolean")


def random_forest(
    spark: SparkSession,
    input_dir: str,
    settings: Forest = Forest(),
    max_train_rows: int | None = None,
) -> DataFrame:
    """Train a class-balanced random forest on 80% of the applications, and score all of them."""
    return _score_both_splits(
        read_table(spark, input_dir, "application_train"), settings, max_train_rows
    )


def boosted_trees(
    spark: SparkSession,
    input_dir: str,
    settings: Boosting = Boosting(),
    max_train_rows: int | None = None,
) -> DataFrame:
    """Train class-balanced boosted trees on 80% of the applications, and score all of them."""
    return _score_both_splits(
        read_table(spark, input_dir, "application_train"), settings, max_train_rows
    )


def out_of_fold_predictions(
    spark: SparkSession,
    input_dir: str,
    settings: Hyperparameters = Boosting(),
    max_train_rows: int | None = None,
) -> DataFrame:
    """Score each labelled application with a model trained on the other four folds."""
    labelled_df = read_table(spark, input_dir, "application_train")
    pipeline = TrainingPipeline(feature_names(labelled_df), max_rows=max_train_rows)
    scores_df = CrossValidation.prepare(labelled_df, pipeline).out_of_fold([settings])
    return scores_df.select(
        APPLICANT_ID,
        LABEL,
        FOLD,
        "p_default",
        prediction("p_default").alias("prediction"),
    )


def _fit_on_numeric_features(
    labelled_df: DataFrame, settings: Logistic, max_rows: int | None
) -> Classifier:
    pipeline = TrainingPipeline(
        numeric_columns(labelled_df), Vectoriser.for_distances, max_rows=max_rows
    )
    return TrainingSet.prepare(labelled_df, pipeline).fit(settings)


def _score_both_splits(
    labelled_df: DataFrame, settings: Hyperparameters, max_rows: int | None
) -> DataFrame:
    split_df = stratified_split(labelled_df)
    classifier = TrainingSet.prepare(
        train_rows(split_df),
        TrainingPipeline(feature_names(labelled_df), max_rows=max_rows),
    ).fit(settings)
    return classifier.score(split_df, [APPLICANT_ID, LABEL, SPLIT])
