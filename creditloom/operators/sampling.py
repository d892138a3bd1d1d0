"""Exact-size samples, splits and folds that never shuffle or sort the rows.

Each is defined by a few thresholds on a unique sort key: a seeded hash, or the id itself. The thresholds
are computed with narrow scans and applied as a plain filter or projection, so the result is independent of
partitioning and class imbalance causes no data skew.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.columns import APPLICANT_ID, CLASSES, LABEL
from creditloom.functions.draws import random_hash
from creditloom.operators.categories import class_counts
from creditloom.operators.quantiles import Distribution
from creditloom.operators.subsets import GROUP, Subsets

SPLIT = "split"
TRAIN = "train"
HOLDOUT = "holdout"
FOLD = "fold"
WEIGHT = "weight"

SAMPLING_SEED = 42
BALANCING_SEED = 6


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Count the rows in each class."""
    return dict(zip(CLASSES, df.agg(*class_counts()).first()))


def class_sizes_per_subset(subsets: Subsets) -> list[dict[int, int]]:
    """Compute :func:`class_sizes` for each subset in a single scan."""
    group_counts = subsets.rows.groupBy(GROUP).agg(*class_counts()).collect()
    return [
        {
            label: sum(sizes[i] for group, *sizes in group_counts if group in groups)
            for i, label in enumerate(CLASSES)
        }
        for groups in subsets.groups
    ]


def sample_exact(
    df: DataFrame, n: int, key: str = APPLICANT_ID, seed: int = SAMPLING_SEED
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or return all rows if there are fewer."""
    row_hash = random_hash(key, seed, "sample")
    distribution = Distribution(df.select(row_hash.alias("number")), ["number"], "long")
    if distribution.count("number") <= n:
        return df
    return df.filter(row_hash < distribution.values_at({"number": [n]})["number", n])


def stratified_split(
    df: DataFrame,
    train_share: float = 0.8,
    key: str = APPLICANT_ID,
    seed: int = SAMPLING_SEED,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Add a ``split`` column: ``train`` for a random ``train_share`` of each class and ``holdout`` for the rest.

    If ``df`` is expensive to compute, pass ``labels``, a DataFrame with the same keys and labels, to scan instead.
    """
    ordering = _ClassOrder(
        df if labels is None else labels, random_hash(key, seed, "split")
    )
    split_idx = ordering.part(
        {label: [round(train_share * size)] for label, size in ordering.sizes.items()}
    )
    return df.withColumn(SPLIT, F.get(F.lit([TRAIN, HOLDOUT]), split_idx))


def train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training rows of a :func:`stratified_split`."""
    return split_df.filter(F.col(SPLIT) == TRAIN)


def holdout_rows(split_df: DataFrame) -> DataFrame:
    """Return the holdout rows of a :func:`stratified_split`, which are reserved for evaluation."""
    return split_df.filter(F.col(SPLIT) == HOLDOUT)


def stratified_folds(
    df: DataFrame, n_folds: int = 5, key: str = APPLICANT_ID
) -> DataFrame:
    """Add a ``fold`` column. In a class of ``n`` rows ordered by key, row ``i`` gets fold ``i * n_folds // n``."""
    ordering = _ClassOrder(df, F.col(key))
    start_ranks = {
        label: [-(-fold * size // n_folds) for fold in range(1, n_folds)]
        for label, size in ordering.sizes.items()
    }
    return df.withColumn(FOLD, ordering.part(start_ranks))


def undersample(
    df: DataFrame, key: str = APPLICANT_ID, seed: int = BALANCING_SEED
) -> DataFrame:
    """Keep all minority-class rows and an equally sized random sample of the majority class."""
    return df.filter(is_in_undersample(df, key, seed))


def is_in_undersample(
    df: DataFrame, key: str = APPLICANT_ID, seed: int = BALANCING_SEED
) -> Column:
    """Return a predicate that is true for the rows of ``df`` that :func:`undersample` keeps."""
    ordering = _ClassOrder(df, random_hash(key, seed, "undersample"))
    return (
        ordering.part({label: [min(ordering.sizes.values())] for label in CLASSES}) == 0
    )


def balanced_weights(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column such that each class's weights sum to half the row count."""
    return df.withColumn(WEIGHT, balancing_weight(class_sizes(df)))


def balancing_weight(sizes: Mapping[int, int]) -> Column:
    """Return the weight expression used by :func:`balanced_weights` for the given class sizes."""
    weights = {
        label: sum(sizes.values()) / (2 * size) if size else None
        for label, size in sizes.items()
    }
    return _value_by_class(weights).cast("double")


class _ClassOrder:
    """An ordering of the rows within each class by ``number``, a unique 64-bit sort key."""

    def __init__(self, df: DataFrame, number: Column) -> None:
        self._number = number
        per_class_df = df.select(
            *(
                F.when(F.col(LABEL) == label, number).alias(str(label))
                for label in CLASSES
            )
        )
        self._numbers = Distribution(per_class_df, per_class_df.columns, "long")
        self.sizes = {label: self._numbers.count(str(label)) for label in CLASSES}

    def part(self, start_ranks: Mapping[int, list[int]]) -> Column:
        """Return each row's 0-based bucket index, where a new bucket begins at each of its class's ``start_ranks``."""
        valid_ranks = {
            str(label): [
                rank for rank in start_ranks[label] if rank < self.sizes[label]
            ]
            for label in CLASSES
        }
        thresholds = self._numbers.values_at(valid_ranks)

        def bucketise(label: str) -> Column:
            return sum(
                (
                    (self._number >= thresholds[label, rank]).cast("int")
                    for rank in valid_ranks[label]
                ),
                F.lit(0),
            )

        return _value_by_class({label: bucketise(str(label)) for label in CLASSES})


def _value_by_class(values: Mapping[int, Column | float | None]) -> Column:
    return F.coalesce(
        *(F.when(F.col(LABEL) == label, value) for label, value in values.items())
    )
