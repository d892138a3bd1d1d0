"""Cross-validation jobs for classifiers on the raw application columns. Each job saves its refitted ``Classifier``.

``max_train_rows`` limits the labelled rows sampled for each fit. All rows are still scored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.columns import LABEL, numeric_columns
from creditloom.concurrency import run_concurrently
from creditloom.features.table import feature_names
from creditloom.functions.decisions import REFUSAL_THRESHOLD
from creditloom.functions.outcomes import balanced_accuracy, f_beta
from creditloom.models.learners import Boosting, Forest, Logistic, Hyperparameters
from creditloom.models.selection import (
    BOOSTING_GRID,
    FOREST_GRID,
    LOGISTIC_GRID,
    CandidateResult,
    best_of,
    prepare_search,
)
from creditloom.models.training import OVERSAMPLING, UNDERSAMPLING, TrainingPipeline
from creditloom.operators.metrics import roc_auc
from creditloom.operators.preprocess import Vectoriser
from creditloom.operators.sampling import (
    FOLD,
    HOLDOUT,
    holdout_rows,
    stratified_split,
    train_rows,
)
from creditloom.session import compilable_code
from creditloom.sources.tables import local_table, read_table, write_table
from creditloom.workspace import checkpointed, resolve_output_folder

_CV_RESULT_SCHEMA = "mean_train_auc double, mean_valid_auc double, is_best boolean"


def logistic_grid_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    grid: Sequence[Logistic] = LOGISTIC_GRID,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Tune the penalty and regularization strength of a class-balanced logistic regression on the numeric columns."""
    labelled_df = read_table(spark, input_dir, "application_train")
    pipeline = TrainingPipeline(
        numeric_columns(labelled_df), Vectoriser.for_distances, max_rows=max_train_rows
    )
    results = _run_grid_search(labelled_df, pipeline, grid, output_dir)
    rows = [
        (result.settings.penalty, result.settings.c, *_cv_result_row(result, results))
        for result in results
    ]
    return local_table(spark, rows, f"penalty string, c double, {_CV_RESULT_SCHEMA}")


def forest_grid_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    grid: Sequence[Forest] = FOREST_GRID,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Tune the tree count and depth of a random forest trained on undersampled rows."""
    labelled_df = read_table(spark, input_dir, "application_train")
    pipeline = TrainingPipeline(
        feature_names(labelled_df), balance=UNDERSAMPLING, max_rows=max_train_rows
    )
    results = _run_grid_search(labelled_df, pipeline, grid, output_dir)
    rows = [
        (
            result.settings.n_trees,
            result.settings.max_depth,
            result.n_fitted,
            *_cv_result_row(result, results),
        )
        for result in results
    ]
    return local_table(
        spark, rows, f"n_trees int, max_depth int, n_fitted long, {_CV_RESULT_SCHEMA}"
    )


def boosted_grid_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    grid: Sequence[Boosting] = BOOSTING_GRID,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Tune the tree count and learning rate of class-balanced boosted trees."""
    labelled_df = read_table(spark, input_dir, "application_train")
    results = _run_grid_search(
        labelled_df,
        TrainingPipeline(feature_names(labelled_df), max_rows=max_train_rows),
        grid,
        output_dir,
    )
    rows = [
        (
            result.settings.n_trees,
            result.settings.learning_rate,
            *_cv_result_row(result, results),
        )
        for result in results
    ]
    return local_table(
        spark, rows, f"n_trees int, learning_rate double, {_CV_RESULT_SCHEMA}"
    )


def oversampled_grid_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    grid: Sequence[Logistic] = LOGISTIC_GRID,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Tune a logistic regression with oversampling and return per-fold results.

    Oversampling happens inside each fold, so validation uses only real rows.
    """
    labelled_df = read_table(spark, input_dir, "application_train")
    pipeline = TrainingPipeline(
        numeric_columns(labelled_df),
        Vectoriser.for_distances,
        OVERSAMPLING,
        max_train_rows,
    )
    results = _run_grid_search(
        labelled_df, pipeline, grid, output_dir, with_train_auc=False
    )
    best = best_of(results)
    rows = [
        (
            result.settings.penalty,
            result.settings.c,
            fold_index,
            fold.n_fitted,
            fold.n_valid,
            fold.valid_auc,
            result is best,
        )
        for result in results
        for fold_index, fold in enumerate(result.folds)
    ]
    schema = "penalty string, c double, fold int, n_fitted long, n_valid long, valid_auc double, is_best boolean"
    return local_table(spark, rows, schema)


def evaluate_by_fold(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Hyperparameters = Boosting(),
    max_train_rows: int | None = None,
) -> DataFrame:
    """Compute F2 and AUC on each fold of the training set, and on the holdout set after a refit.

    ``auc_hard`` is the AUC of the 0/1 predictions. Writes the ``fold_metrics`` and ``mean_fold_auc`` tables.
    """
    output_folder = resolve_output_folder(spark, output_dir, "fold-evaluation")
    labelled_df = read_table(spark, input_dir, "application_train")
    split_df = stratified_split(labelled_df)
    folds, full_train_set = prepare_search(
        train_rows(split_df),
        TrainingPipeline(feature_names(labelled_df), max_rows=max_train_rows),
    )
    out_of_fold_df, model = run_concurrently(
        spark,
        lambda: folds.out_of_fold([settings]),
        lambda: full_train_set.fit(settings),
    )

    fold_scores_df = out_of_fold_df.select(
        F.concat(F.lit("fold_"), FOLD).alias("subset"), LABEL, "p_default"
    )
    holdout_scores_df = model.score(holdout_rows(split_df), [LABEL]).select(
        F.lit(HOLDOUT), LABEL, "p_default"
    )
    with compilable_code(spark):
        metrics_df, _ = run_concurrently(
            spark,
            lambda: checkpointed(
                roc_auc(
                    fold_scores_df.union(holdout_scores_df),
                    "p_default",
                    ["subset"],
                    REFUSAL_THRESHOLD,
                )
            ),
            lambda: model.save(spark, output_folder),
        )
    mean_auc_df = metrics_df.filter(F.col("subset") != HOLDOUT).agg(
        F.avg("auc").alias("mean_fold_auc")
    )
    write_table(mean_auc_df, output_folder, "mean_fold_auc")
    report_df = metrics_df.select(
        "subset",
        "n_repaid",
        "n_defaulted",
        "fp",
        "tp",
        F.when(F.expr("n_defaulted + fp > 0"), F.bround(f_beta(2), 3)).alias("f2"),
        F.bround("auc", 3).alias("auc"),
        F.bround(balanced_accuracy(), 3).alias("auc_hard"),
    )
    return write_table(report_df, output_folder, "fold_metrics")


def _run_grid_search(
    labelled_df: DataFrame,
    pipeline: TrainingPipeline,
    grid: Sequence[Hyperparameters],
    output_dir: str | None,
    with_train_auc: bool = True,
) -> list[CandidateResult]:
    """Cross-validate the grid, refit the best candidate on all rows and save the model."""
    spark = labelled_df.sparkSession
    folds, full_train_set = prepare_search(labelled_df, pipeline)
    results = folds.evaluate(grid, with_train_auc)
    full_train_set.fit(best_of(results).settings).save(
        spark, resolve_output_folder(spark, output_dir, "best-classifier")
    )
    return results


def _cv_result_row(
    result: CandidateResult, results: Sequence[CandidateResult]
) -> tuple:
    return result.mean_train_auc, result.mean_valid_auc, result is best_of(results)
