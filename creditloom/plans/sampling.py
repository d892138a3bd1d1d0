"""Samples, splits, folds and class balancing of the labelled applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.columns import APPLICANT_ID, LABEL
from creditloom.concurrency import map_concurrently
from creditloom.operators import sampling
from creditloom.operators.reshape import union_all
from creditloom.sources.tables import read_table


def sample_exact(
    spark: SparkSession, input_dir: str, sizes: Sequence[int] = (100_000, 100)
) -> DataFrame:
    """Draw a reproducible, exact-size random sample for each of ``sizes``."""
    labels_df = _read_labels(spark, input_dir)

    def draw_sample(size: int) -> DataFrame:
        return sampling.sample_exact(labels_df, size).select(
            F.lit(size).alias("sample_size"), "*"
        )

    return union_all(map_concurrently(spark, draw_sample, sizes))


def stratified_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Randomly split the applications 80/20 into train and holdout sets, preserving class proportions exactly."""
    return sampling.stratified_split(_read_labels(spark, input_dir))


def stratified_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign five cross-validation folds, each with a contiguous, near-equal slice of both classes."""
    return sampling.stratified_folds(_read_labels(spark, input_dir))


def undersample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep all minority-class applications and an equally sized random sample of the majority class."""
    return sampling.undersample(_read_labels(spark, input_dir))


def balanced_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a sample weight per application so that both classes contribute equally to training."""
    return sampling.balanced_weights(_read_labels(spark, input_dir))


def _read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "application_train").select(APPLICANT_ID, LABEL)
