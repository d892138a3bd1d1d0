"""Hyperparameters and training logic for the three classifier types.

Fitting returns only the model's parameters. This allows many models to be scored in one pass over a table, and
smaller ensembles to be extracted from a larger one instead of being trained separately.
"""

import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.columns import LABEL
from creditloom.models import forests, newton
from creditloom.models.boosting import fit_boosted_trees, fit_in_jvm
from creditloom.models.examples import Examples
from creditloom.models.trees import TreeEnsemble
from creditloom.operators.bins import N_BINS
from creditloom.operators.preprocess import FEATURES
from creditloom.operators.sampling import WEIGHT
from creditloom.workspace import new_scratch_path

LinkFn = Callable[[np.ndarray], np.ndarray]

FITTING_SEED = 42
_COLUMN_PARAMS = {"featuresCol": FEATURES, "labelCol": LABEL, "weightCol": WEIGHT}
_L1_RATIOS = {"l1": 1.0, "l2": 0.0}
# Maximum remaining improvement for a fit to count as converged, as a multiple of its tolerance.
_NEGLIGIBLE_GAIN = 10
# MLlib adds the partition index to the seed, so the seeds of different rounds must be far apart.
_SEED_STRIDE = 2**32


class ConvergenceWarning(UserWarning):
    """A fit stopped before converging because it hit the iteration limit or could not find a valid step."""


@dataclass(frozen=True)
class LinearModel:
    """Coefficients and intercept of a linear model for the log-odds."""

    coefficients: Sequence[float]
    intercept: float

    def totals(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of the feature matrix."""
        return (features * self.coefficients).sum(axis=1) + self.intercept


@dataclass(frozen=True)
class Logistic:
    """Logistic regression that minimises ``c`` times the total weighted log loss, plus a regularisation penalty.

    The penalty is the L1 norm of the coefficients (``l1``) or half their squared L2 norm (``l2``). Fitting runs to
    convergence, and emits :class:`ConvergenceWarning` if it hits ``max_iterations`` or stops with a large gradient.
    """

    penalty: str = "l2"
    c: float = 1.0
    tolerance: float = 1e-6
    max_iterations: int = 10_000

    def fit(self, examples: Examples) -> LinearModel:
        """Fit a logistic regression with MLlib."""
        train_df = examples.as_vectors()
        model = LogisticRegression(
            **_COLUMN_PARAMS,
            family="binomial",
            regParam=1 / (self.c * examples.n_rows),
            elasticNetParam=_L1_RATIOS[self.penalty],
            standardization=False,
            tol=self.tolerance,
            maxIter=self.max_iterations,
        ).fit(train_df)
        gain_threshold = (
            _NEGLIGIBLE_GAIN
            * self.tolerance
            * examples.n_rows
            * model.summary.objectiveHistory[-1]
        )
        if (
            model.summary.totalIterations >= self.max_iterations
            or self._gain_left(model, train_df) > gain_threshold
        ):
            _warn_not_converged(self)
        return LinearModel(model.coefficients.toArray().tolist(), model.intercept)

    def descent(self, n_features: int) -> newton.NewtonSolver:
        """Create a Newton solver for the same objective that can share data passes with other candidates."""
        is_l1 = _L1_RATIOS[self.penalty] == 1
        return newton.NewtonSolver(
            1 / self.c,
            is_l1,
            self.tolerance,
            self.max_iterations,
            np.zeros(n_features + 1),
        )

    def is_part_of(self, other: object) -> bool:
        """Check whether this model can be extracted from one fitted with ``other``."""
        return self == other

    def read_off(self, model: LinearModel) -> LinearModel:
        """Return ``model`` unchanged, as it was fitted with the same hyperparameters."""
        return model

    def link(self) -> LinkFn:
        """Return the function that converts raw scores to probabilities of default."""
        return _sigmoid

    def _gain_left(self, model: LogisticRegressionModel, train_df: DataFrame) -> float:
        """Estimate the largest reduction in total loss plus penalty from a Newton step on a single coefficient."""
        probability = vector_to_array(F.col("probability"))[1]
        weight = F.col(WEIGHT)
        features = F.col(FEATURES)
        stats_df = model.transform(train_df).select(
            Summarizer.sum(features, weight * probability),
            Summarizer.sum(features, weight * F.col(LABEL)),
            Summarizer.normL2(features, weight * probability * (1 - probability)),
        )
        expected, observed, sqrt_hessian_diag = (
            vector.toArray() for vector in stats_df.first()
        )
        gradient = expected - observed
        coefficients = model.coefficients.toArray()
        if self.penalty == "l2":
            gradient += coefficients / self.c
        else:
            gradient += (
                np.where(
                    coefficients,
                    np.sign(coefficients),
                    np.clip(-gradient * self.c, -1, 1),
                )
                / self.c
            )
        return (gradient**2 / (sqrt_hessian_diag**2 + 1 / self.c)).max() / 2


@dataclass(frozen=True)
class Forest:
    """A random forest of bootstrapped trees that sample sqrt(n_features) candidate features at every split."""

    n_trees: int = 100
    max_depth: int = 10

    def fit(self, examples: Examples) -> TreeEnsemble:
        """Fit a random forest.

        On a 0/1 label, variance is half the Gini impurity, so MLlib's regressor grows the same trees as its
        classifier. Unlike the classifier it does not merge leaves that predict the same class, which would
        make the probabilities coarser.

        MLlib shuffles a full histogram for every node from every partition, so large datasets use
        :mod:`creditloom.models.forests`, which does its own row and column sampling.
        """
        if (
            examples.is_large
            and self.max_depth <= forests.MAX_DEPTH
            and (weights := forests.get_class_weights(examples))
        ):
            return forests.grow_forest(
                examples, weights, self.n_trees, self.max_depth, FITTING_SEED
            )
        forest = RandomForestRegressor(
            **_COLUMN_PARAMS,
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            seed=FITTING_SEED,
        )
        return _convert_mllib_ensemble(
            fit_in_jvm(forest, examples.as_vectors()), np.ones(self.n_trees), examples
        )

    def is_part_of(self, other: object) -> bool:
        """Check whether this model can be extracted from one fitted with ``other``. Forest trees are independent."""
        return (
            isinstance(other, Forest)
            and self.n_trees <= other.n_trees
            and self.max_depth == other.max_depth
        )

    def read_off(self, model: TreeEnsemble) -> TreeEnsemble:
        """Extract this model by pruning an ensemble that contains it."""
        return model.pruned(self.n_trees, self.max_depth)

    def link(self) -> LinkFn:
        """Return the function that converts raw scores to probabilities of default."""
        return partial(_average_tree_outputs, self.n_trees)


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss, subsampling rows per tree and columns per split.

    Trees are grown in rounds whose learning rates sum to at most ``round_step``: see
    :mod:`creditloom.models.boosting`. If ``round_step`` is 0, or subsampling is off (which would make all trees in a
    round identical), MLlib's GBT grows them sequentially instead. It learns about twice as fast at the same rate.
    """

    n_trees: int = 100
    learning_rate: float = 0.05
    max_depth: int = 3
    row_fraction: float = 0.8
    column_fraction: float = 0.8
    min_leaf_rows: int = 20
    round_step: float = 0.5

    def fit(self, examples: Examples) -> TreeEnsemble:
        """Fit boosted trees whose leaf values sum to the log-odds."""
        if self.round_step and min(self.row_fraction, self.column_fraction) < 1:
            return fit_boosted_trees(examples, self._rounds(), self.learning_rate)
        boosting_params = {
            "maxIter": self.n_trees,
            "stepSize": self.learning_rate,
            "seed": FITTING_SEED,
        }
        model = fit_in_jvm(
            GBTClassifier(**self._tree_options(), **boosting_params),
            examples.as_vectors(),
        )
        # MLlib's weighted sum of trees is half the log-odds.
        return _convert_mllib_ensemble(
            model, 2 * np.array(list(model.treeWeights())), examples
        )

    def is_part_of(self, other: object) -> bool:
        """Check whether this model is a prefix of one fitted with ``other``. Later trees never change earlier ones."""
        return (
            isinstance(other, Boosting)
            and replace(self, n_trees=max(self.n_trees, other.n_trees)) == other
        )

    def read_off(self, model: TreeEnsemble) -> TreeEnsemble:
        """Extract this model by pruning an ensemble that contains it."""
        return model.pruned(self.n_trees, self.max_depth)

    def link(self) -> LinkFn:
        """Return the function that converts raw scores to probabilities of default."""
        return _sigmoid

    def _tree_options(self) -> dict:
        return _COLUMN_PARAMS | {
            "maxDepth": self.max_depth,
            "maxBins": N_BINS,
            "subsamplingRate": self.row_fraction,
            "featureSubsetStrategy": (
                "all" if self.column_fraction == 1 else str(self.column_fraction)
            ),
            "minInstancesPerNode": self.min_leaf_rows,
        }

    def _rounds(self) -> Iterator[RandomForestRegressor]:
        trees_per_round = max(1, int(self.round_step / self.learning_rate))
        for start in range(0, self.n_trees, trees_per_round):
            n_trees = min(trees_per_round, self.n_trees - start)
            seed = FITTING_SEED + start * _SEED_STRIDE
            yield RandomForestRegressor(
                **self._tree_options(), numTrees=n_trees, bootstrap=False, seed=seed
            )


Hyperparameters = Logistic | Forest | Boosting


def group_candidates(
    candidates: Sequence[Hyperparameters], n_features: int
) -> list[list[Hyperparameters]]:
    """Group candidates for :func:`fit_candidate_group`.

    Logistic regressions are batched together unless there are too many features. Other candidates each get their
    own group.
    """
    batchable = [
        candidate
        for candidate in candidates
        if isinstance(candidate, Logistic) and n_features <= newton.MAX_FEATURES
    ]
    groups = [
        batchable[start : start + newton.MAX_CANDIDATES]
        for start in range(0, len(batchable), newton.MAX_CANDIDATES)
    ]
    return groups + [
        [candidate] for candidate in candidates if candidate not in batchable
    ]


def fit_candidate_group(
    group: Sequence[Hyperparameters], examples: Examples
) -> list[LinearModel | TreeEnsemble]:
    """Fit one model per candidate. Logistic regressions share data passes, and each converges to its own optimum.

    On large datasets even a single one uses Newton's method, which takes a few passes instead of MLlib's hundreds.
    """
    supports_newton = (
        isinstance(group[0], Logistic) and len(examples.names) <= newton.MAX_FEATURES
    )
    if len(group) == 1 and not (supports_newton and examples.is_large):
        return [group[0].fit(examples)]
    solvers = [settings.descent(len(examples.names)) for settings in group]
    newton.run_solvers(examples, solvers)
    for settings, solver in zip(group, solvers):
        if not solver.has_converged:
            _warn_not_converged(settings)
    return [
        LinearModel(solver.point[:-1].tolist(), solver.point[-1].item())
        for solver in solvers
    ]


def _warn_not_converged(settings: Logistic) -> None:
    warnings.warn(
        f"{settings} stopped before it had converged.", ConvergenceWarning, stacklevel=3
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _average_tree_outputs(n_trees: int, totals: np.ndarray) -> np.ndarray:
    return np.clip(totals / n_trees, 0, 1)


def _convert_mllib_ensemble(
    model: JavaObject, tree_weights: np.ndarray, examples: Examples
) -> TreeEnsemble:
    """Convert an MLlib ensemble, scaling each tree by its weight. Only the saved model exposes the full node data."""
    spark = examples.rows.sparkSession
    model_path = new_scratch_path(spark, "mllib")
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").selectExpr(
        "treeID",
        "nodeData.id",
        "nodeData.split.featureIndex",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D)",
        "nodeData.leftChild",
        "nodeData.rightChild",
        "nodeData.prediction",
        "nodeData.rawCount",
    )
    nodes = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_id, node_id, feature, threshold, left, right, value, cover = (
        column.to_numpy() for column in nodes.columns
    )
    roots = np.flatnonzero(node_id == 0)
    return TreeEnsemble(
        features=examples.names,
        roots=roots,
        feature=np.maximum(feature, 0),
        threshold=threshold,
        missing_left=np.ones(len(node_id), bool),
        left=roots[tree_id] + np.where(left < 0, node_id, left),
        right=roots[tree_id] + np.where(right < 0, node_id, right),
        value=value * tree_weights[tree_id],
        cover=cover,
    )
