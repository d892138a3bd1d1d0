"""Removal of redundant features before training."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.table import core_columns, feature_names, labelled, unlabelled
from creditloom.jobs.feature_tables import write_feature_table
from creditloom.operators.redundancy import (
    KEPT,
    MAX_CORRELATION,
    check_column_redundancy,
)
from creditloom.sources.tables import local_table, read_tables, write_tables
from creditloom.workspace import new_scratch_path, resolve_output_folder

_PRUNING_RESULT_SCHEMA = (
    "feature string, verdict string, stand_in string, correlation double"
)


def prune_redundant_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_correlation: float = MAX_CORRELATION,
) -> DataFrame:
    """Drop constant and highly correlated features, and report the retained feature that replaces each correlated one.

    Features are evaluated on the labelled rows, without using the labels: core features first, in name order, then the
    one-hot indicators and category shares. This keeps the results for core features independent of which categories occur.

    Writes the results for all features to ``verdicts``, and the retained features, with their values unchanged, to
    ``labelled_features`` and ``unlabelled_features``. Returns the results for the core features.
    """
    sources = read_tables(spark, input_dir)
    features_df, encoding = write_feature_table(
        sources, new_scratch_path(spark, "features")
    )
    core_names = set(core_columns(sources, encoding))
    ordered_features = sorted(
        feature_names(features_df), key=lambda name: (name not in core_names, name)
    )
    results = check_column_redundancy(
        labelled(features_df), ordered_features, max_correlation
    )

    pruned_df = features_df.drop(
        *(result.feature for result in results if result.verdict != KEPT)
    )
    outputs = {
        "verdicts": local_table(spark, results, _PRUNING_RESULT_SCHEMA),
        "labelled_features": labelled(pruned_df),
        "unlabelled_features": unlabelled(pruned_df),
    }
    results_df = write_tables(
        outputs, resolve_output_folder(spark, output_dir, "pruned-features")
    )["verdicts"]
    return results_df.filter(results_df["feature"].isin(core_names))
