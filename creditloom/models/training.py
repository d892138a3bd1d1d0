"""Build class-balanced training sets and fit candidate models on them."""

import math
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.columns import APPLICANT_ID, LABEL
from creditloom.concurrency import once, map_concurrently
from creditloom.models.classifier import Classifier
from creditloom.models.examples import Examples
from creditloom.models.forests import MAX_DEPTH
from creditloom.models.inputs import Inputs, SharedModelInputs
from creditloom.models.learners import (
    Forest,
    Hyperparameters,
    fit_candidate_group,
    group_candidates,
)
from creditloom.models.ledger import FitResult, FitCache
from creditloom.models.shards import ShardedDataset
from creditloom.operators.oversampling import synthetic_rows, with_synthetic
from creditloom.operators.preprocess import FEATURES, PassthroughVectoriser, Vectoriser
from creditloom.operators.sampling import (
    WEIGHT,
    balanced_weights,
    balancing_weight,
    class_sizes_per_subset,
    is_in_undersample,
    sample_exact,
    undersample,
)
from creditloom.operators.subsets import Subsets
from creditloom.session import compilable_code
from creditloom.workspace import checkpointed

# A fit runs hundreds of short jobs, so each task should hold millions of feature values. Tasks stay at the
# lower bound until the target task count is reached, and then grow to the upper bound.
_TASK_VALUES = (3_000_000, 16_000_000)
_TARGET_TASK_COUNT = 256
# Vectoriser factories with a variant that fits multiple subsets in shared scans.
_MULTI_SUBSET_VECTORISERS = {
    Vectoriser.for_trees: Vectoriser.each_for_trees,
    Vectoriser.for_distances: Vectoriser.each_for_distances,
}


@dataclass(frozen=True)
class BalancingStrategy:
    """A class-balancing method. ``apply`` returns the weighted rows and ``n_rows`` their count, given the class sizes.

    Strategies that depend only on applicant ID and label also define ``weight``, which derives each row's weight from
    the rows and class sizes before any features are computed. The weight is null for excluded rows.
    """

    apply: Callable[[DataFrame], DataFrame]
    n_rows: Callable[[Collection[int]], int]
    weight: Callable[[DataFrame, Mapping[int, int]], Column] | None = None


def _apply_undersampling(vectors: DataFrame) -> DataFrame:
    return undersample(vectors).withColumn(WEIGHT, F.lit(1.0))


def _undersampling_weight(rows: DataFrame, _: Mapping[int, int]) -> Column:
    return F.when(is_in_undersample(rows), 1.0)


def _apply_oversampling(vectors: DataFrame) -> DataFrame:
    return with_synthetic(vectors, synthetic_rows(vectors, slack=0.0)).withColumn(
        WEIGHT, F.lit(1.0)
    )


# Equalise total class weights, undersample the majority class, or oversample the minority (SMOTE, exact neighbours).
CLASS_WEIGHTING = BalancingStrategy(
    balanced_weights, sum, lambda _, sizes: balancing_weight(sizes)
)
UNDERSAMPLING = BalancingStrategy(
    _apply_undersampling, lambda sizes: 2 * min(sizes), _undersampling_weight
)
OVERSAMPLING = BalancingStrategy(
    _apply_oversampling, lambda sizes: 2 * max(sizes) if min(sizes) > 1 else sum(sizes)
)


@dataclass(frozen=True)
class TrainingPipeline:
    """Preprocessing steps that turn labelled rows into a training set. Every step is fitted on those rows only.

    If ``max_rows`` is set, the input is randomly sampled down to that many rows.
    """

    columns: Sequence[str]
    vectorise: Callable[[DataFrame, Sequence[str]], Vectoriser] = Vectoriser.for_trees
    balance: BalancingStrategy = CLASS_WEIGHTING
    max_rows: int | None = None


class TrainingSet(Examples):
    """Class-balanced examples, checkpointed to shared storage. With a :class:`FitCache`, no model is fitted twice."""

    def __init__(
        self,
        vectoriser: Vectoriser,
        rows: DataFrame,
        n_rows: int,
        cache: FitCache | None = None,
    ) -> None:
        super().__init__(rows, n_rows, vectoriser.names())
        self.vectoriser, self.ledger = vectoriser, cache

    @classmethod
    def prepare(
        cls,
        labelled_df: DataFrame,
        pipeline: TrainingPipeline,
        cache: FitCache | None = None,
    ) -> "TrainingSet":
        """Vectorise and balance the rows.

        Rows are partitioned and sorted by their key columns only, so that MLlib's seeded sampling produces the
        same model regardless of input partitioning or cluster size.
        """
        if pipeline.max_rows is not None:
            labelled_df = sample_exact(labelled_df, pipeline.max_rows)
        return cls.prepare_each(
            Subsets.whole(labelled_df), replace(pipeline, max_rows=None), [cache]
        )[0]

    @classmethod
    def prepare_each(
        cls,
        subsets: Subsets,
        pipeline: TrainingPipeline,
        caches: Sequence[FitCache | None],
    ) -> list["TrainingSet"]:
        """Apply :meth:`prepare` to each subset. Scans are shared, but each subset is fitted on its own rows only."""
        spark = subsets.rows.sparkSession
        subset_dfs = [subsets.rows_of(index) for index in subsets.numbers]
        is_single = len(subset_dfs) == 1
        if pipeline.max_rows is not None or not (
            is_single or pipeline.vectorise in _MULTI_SUBSET_VECTORISERS
        ):
            return map_concurrently(
                spark,
                lambda i: cls.prepare(subset_dfs[i], pipeline, caches[i]),
                subsets.numbers,
            )
        class_sizes = class_sizes_per_subset(subsets)
        for sizes in class_sizes:
            if not all(sizes.values()):
                raise ValueError(
                    f"Training needs rows of both classes, but their counts are {sizes}."
                )

        @once
        def get_shared_inputs() -> SharedModelInputs:
            weights = map_concurrently(
                spark,
                lambda args: pipeline.balance.weight(*args),
                zip(subset_dfs, class_sizes),
            )
            return SharedModelInputs(subsets, vectorisers, weights)

        def build_training_set(index: int) -> TrainingSet:
            labelled_df = subset_dfs[index]
            vectoriser = vectorisers[index]
            cache = caches[index]
            n_rows = pipeline.balance.n_rows(class_sizes[index].values())
            width = len(vectoriser.names())
            max_tasks, min_tasks = (
                n_rows * max(width, 1) / values for values in _TASK_VALUES
            )
            n_tasks = math.ceil(max(min_tasks, min(max_tasks, _TARGET_TASK_COUNT)))

            def build_vectors() -> DataFrame:
                with compilable_code(spark):
                    balanced_df = pipeline.balance.apply(
                        vectoriser.apply(labelled_df, [APPLICANT_ID, LABEL])
                    )
                    key_columns = [
                        column
                        for column in balanced_df.columns
                        if column not in (LABEL, WEIGHT, FEATURES)
                    ]
                    partitioned_df = balanced_df.repartition(
                        n_tasks, *key_columns
                    ).sortWithinPartitions(*key_columns)
                    return checkpointed(partitioned_df.select(LABEL, WEIGHT, FEATURES))

            def build_shards() -> ShardedDataset:
                inputs = (
                    Inputs.of(labelled_df, vectoriser, pipeline.balance.apply)
                    if is_single
                    else get_shared_inputs().fitted(index)
                )
                return ShardedDataset.of_inputs(inputs, n_rows, width, n_tasks)

            def get_holdout_inputs(group: int) -> Inputs | None:
                return None if is_single else get_shared_inputs().left_out(index, group)

            lazy_set = _LazyTrainingSet(
                vectoriser,
                labelled_df,
                n_rows,
                cache,
                build_vectors,
                build_shards,
                get_holdout_inputs,
            )
            if (
                lazy_set.is_large
                and pipeline.balance.weight
                and not isinstance(vectoriser, PassthroughVectoriser)
            ):
                return lazy_set
            return cls(vectoriser, build_vectors(), n_rows, cache)

        with compilable_code(spark):
            if is_single:
                vectorisers = [pipeline.vectorise(subset_dfs[0], pipeline.columns)]
            else:
                vectorisers = _MULTI_SUBSET_VECTORISERS[pipeline.vectorise](
                    subsets, pipeline.columns
                )
            return map_concurrently(spark, build_training_set, subsets.numbers)

    def inputs_of_group(self, group: int) -> Inputs | None:
        """Return the model inputs for a group of the parent table, if available without materialising vectors."""
        return None

    def fit(self, settings: Hyperparameters) -> Classifier:
        """Fit one classifier."""
        return self.fit_all([settings])[0]

    def fit_all(self, candidates: Sequence[Hyperparameters]) -> list[Classifier]:
        """Fit one classifier per candidate."""
        return fit_classifiers([self], candidates)[0]


class _LazyTrainingSet(TrainingSet):
    """A large training set that materialises its ``vectors`` on first access. Tree models only need the shards."""

    def __init__(
        self,
        vectoriser: Vectoriser,
        labelled_df: DataFrame,
        n_rows: int,
        cache: FitCache | None,
        vectors: Callable[[], DataFrame],
        build_shards: Callable[[], ShardedDataset],
        get_holdout_inputs: Callable[[int], Inputs | None],
    ) -> None:
        super().__init__(vectoriser, labelled_df, n_rows, cache)
        self._vectors = once(vectors)
        self._pack_inputs = build_shards
        self._left_out = get_holdout_inputs

    @property
    def rows(self) -> DataFrame:
        """The training rows, checkpointed on first access."""
        return self._vectors()

    def inputs_of_group(self, group: int) -> Inputs | None:
        """Return a group of the parent table with this set's features, or None if the set was prepared on its own."""
        return self._left_out(group)

    def _pack(self) -> ShardedDataset:
        with compilable_code(self.spark):
            return self._pack_inputs()


def fit_classifiers(
    training_sets: Sequence[TrainingSet], candidates: Sequence[Hyperparameters]
) -> list[list[Classifier]]:
    """Fit one classifier per training set and candidate. Submodels are extracted from a larger model, not refitted.

    Every running fit caches its own copy of the rows, so all fits share one bounded pool. Each result is written to
    its training set's :class:`FitCache` as soon as the fit finishes.
    """
    spark = training_sets[0].spark
    distinct = list(dict.fromkeys(candidates))

    def is_submodel(
        candidate: Hyperparameters, other: Hyperparameters, dataset: TrainingSet
    ) -> bool:
        # On shards, a forest's random draws do not depend on its depth, so a shallow forest is a truncated deeper one.
        if (
            dataset.is_large
            and isinstance(candidate, Forest)
            and isinstance(other, Forest)
            and other.max_depth <= MAX_DEPTH
        ):
            candidate = replace(
                candidate, max_depth=max(candidate.max_depth, other.max_depth)
            )
        return candidate.is_part_of(other)

    def get_maximal_candidates(dataset: TrainingSet) -> list[Hyperparameters]:
        return [
            c
            for c in distinct
            if not any(is_submodel(c, other, dataset) for other in set(distinct) - {c})
        ]

    def load_cached_fits(dataset: TrainingSet) -> dict[Hyperparameters, FitResult]:
        return (
            dataset.ledger.recall(get_maximal_candidates(dataset))
            if dataset.ledger
            else {}
        )

    def fit_group(dataset: TrainingSet, group: Sequence[Hyperparameters]) -> None:
        start_time = time.time()
        models = fit_candidate_group(group, dataset)
        results = {
            settings: FitResult(model, (start_time, time.time()))
            for settings, model in zip(group, models)
        }
        if dataset.ledger:
            dataset.ledger.record(results)
        fits[dataset].update(results)

    def build_classifier(dataset: TrainingSet, settings: Hyperparameters) -> Classifier:
        parent_fit = fits[dataset][
            next(
                c
                for c in get_maximal_candidates(dataset)
                if is_submodel(settings, c, dataset)
            )
        ]
        return Classifier(
            settings,
            dataset.vectoriser,
            settings.read_off(parent_fit.model),
            parent_fit.period,
        )

    fits = dict(
        zip(training_sets, map_concurrently(spark, load_cached_fits, training_sets))
    )
    pending = [
        (dataset, group)
        for dataset, cached in fits.items()
        for group in group_candidates(
            [c for c in get_maximal_candidates(dataset) if c not in cached],
            len(dataset.names),
        )
    ]
    map_concurrently(spark, lambda args: fit_group(*args), pending)
    return [
        [build_classifier(dataset, settings) for settings in candidates]
        for dataset in training_sets
    ]
