"""Jobs that build and write the feature table."""

from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import APPLICANT_ID, LABEL
from creditloom.features.applications import union_valid_applications
from creditloom.features.incremental import PosCashFeatureStore
from creditloom.features.table import (
    ENCODING,
    SourceProfile,
    FeatureEncoding,
    Sources,
    core_columns,
    detect_skewed_keys,
    feature_table,
    labelled,
    estimate_partition_count,
    filter_sources_by_applications,
)
from creditloom.operators.sampling import SPLIT, stratified_split
from creditloom.sources.csv_files import read_csv, write_csv
from creditloom.sources.folders import replacing
from creditloom.sources.schemas import HISTORY_SOURCE_SCHEMAS
from creditloom.sources.tables import (
    read_table,
    read_tables,
    table_path,
    write_document,
)
from creditloom.workspace import resolve_output_folder

FEATURE_TABLE = "features"
_PARTITION_COLUMN = "is_labelled"


def write_feature_table(
    sources: Sources,
    folder: str,
    missing_as_category: Collection[str] = HISTORY_SOURCE_SCHEMAS,
    with_split: bool = False,
) -> tuple[DataFrame, FeatureEncoding]:
    """Materialize the full feature table, write it with its encoding, and return both.

    Labelled and unlabelled rows are written to separate partitions, each sorted by applicant. ``with_split`` adds a
    ``split`` column for the labelled rows and partitions by it instead, so that reading one split prunes the others.
    """
    spark = sources["application_train"].sparkSession
    source_profile = SourceProfile.take(sources)
    encoding = FeatureEncoding.learn(
        sources, missing_as_category=missing_as_category, census=source_profile
    )
    n_partitions = estimate_partition_count(
        sources, crowded_apart=True, census=source_profile
    )
    skewed_keys = detect_skewed_keys(sources, source_profile) if n_partitions else None
    features_df = feature_table(
        sources, encoding, n_partitions=n_partitions, crowded=skewed_keys
    )
    if with_split:
        applications_df = union_valid_applications(
            sources["application_train"], sources["application_test"]
        )
        features_df = stratified_split(features_df, labels=labelled(applications_df))
        partition_column = SPLIT
    else:
        features_df = features_df.selectExpr(
            "*", f"{LABEL} IS NOT NULL AS {_PARTITION_COLUMN}"
        )
        partition_column = _PARTITION_COLUMN
    with replacing(spark, table_path(folder, FEATURE_TABLE)) as staging_path:
        features_df.sortWithinPartitions(
            partition_column, APPLICANT_ID
        ).write.partitionBy(partition_column).parquet(staging_path)
    write_document(spark, asdict(encoding), folder, ENCODING)
    return read_feature_table(spark, folder), encoding


def read_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by :func:`write_feature_table`."""
    return read_table(spark, folder, FEATURE_TABLE).drop(_PARTITION_COLUMN)


def build_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    all_features: bool = False,
    missing_as_category: Collection[str] = tuple(HISTORY_SOURCE_SCHEMAS),
) -> DataFrame:
    """Write one row of features per application, including all one-hot indicators and category shares.

    Returns the core columns, whose schema does not depend on the data, or every column if ``all_features`` is set.
    ``missing_as_category`` lists the tables in which null is treated as a category: history tables or ``applications``.
    """
    sources = read_tables(spark, input_dir)
    features_df, encoding = write_feature_table(
        sources,
        resolve_output_folder(spark, output_dir, "features"),
        missing_as_category,
    )
    return (
        features_df
        if all_features
        else features_df.select(core_columns(sources, encoding))
    )


def export_unlabelled_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all features of the unlabelled applications to CSV for other tools, and return the data read back."""
    sources = read_tables(spark, input_dir)
    features_df = feature_table(
        filter_sources_by_applications(sources["application_test"], sources),
        FeatureEncoding.learn(sources),
    ).drop(LABEL)
    path = write_csv(
        features_df,
        resolve_output_folder(spark, output_dir, "feature-export"),
        "unlabelled_features",
    )
    return read_csv(spark, path, features_df.schema)


def refresh_pos_cash_features(
    spark: SparkSession, input_dir: str, output_dir: str, load: int
) -> DataFrame:
    """Incrementally merge the ``pos_cash_balance`` table into the stored ``pos_`` features as batch number ``load``."""
    store = PosCashFeatureStore(spark, output_dir)
    store.merge(read_table(spark, input_dir, "pos_cash_balance"), load)
    return store.read()
