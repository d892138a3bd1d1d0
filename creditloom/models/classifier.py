"""Scoring and persistence for a fitted model and its preprocessing."""

import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.decisions import prediction
from creditloom.functions.matrices import to_arrays, to_numpy_matrix
from creditloom.models.inputs import Inputs
from creditloom.models.learners import (
    Boosting,
    Forest,
    LinearModel,
    Logistic,
    Hyperparameters,
)
from creditloom.models.trees import TreeEnsemble, load_trees, save_trees
from creditloom.operators.preprocess import FEATURES, Vectoriser
from creditloom.sources.tables import read_document, write_document

_DOCUMENT_NAME = "classifier"
_PARAMS_BY_NAME = {
    params_cls.__name__: params_cls for params_cls in (Logistic, Forest, Boosting)
}


@dataclass(frozen=True)
class Classifier:
    """A fitted vectoriser and model that predict the probability of default from raw columns.

    ``fit_period`` holds the start and end times of training. It is None for a loaded classifier.
    """

    settings: Hyperparameters
    vectoriser: Vectoriser
    model: LinearModel | TreeEnsemble
    fit_period: tuple[float, float] | None = None

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score every row and return ``keep_cols``, ``p_default`` and ``prediction``."""
        scored_df = score_vectors(
            self.vectoriser.apply(df, keep_cols), [self], keep_cols
        )
        return scored_df.select(
            *keep_cols, "p_default", prediction("p_default").alias("prediction")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a directory, overwriting any existing one."""
        model_type = type(self.settings).__name__
        document = {
            "kind": model_type,
            "settings": asdict(self.settings),
            "vectoriser": asdict(self.vectoriser),
        }
        if isinstance(self.model, LinearModel):
            document["model"] = asdict(self.model)
        else:
            save_trees(spark, self.model, path, model_type)
        write_document(spark, document, path, _DOCUMENT_NAME)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written by :meth:`save`."""
        document = read_document(spark, path, _DOCUMENT_NAME)
        vectoriser = Vectoriser.from_document(document["vectoriser"])
        if "model" in document:
            model = LinearModel(**document["model"])
        else:
            model = load_trees(spark, path, document["kind"], vectoriser.names())
        return cls(
            _PARAMS_BY_NAME[document["kind"]](**document["settings"]), vectoriser, model
        )

    def standalone_trees(self) -> TreeEnsemble:
        """Return boosted trees that compute the same margins directly from raw columns, as serving requires.

        Missing values were imputed with the median, so they follow the median's branch. A split on a missing-value
        indicator becomes a split on the source column that sends all non-missing values left.
        """
        numeric = self.vectoriser.numbers
        flagged_columns = self.vectoriser.flagged
        trees = self.model
        if (
            not isinstance(self.settings, Boosting)
            or numeric.ranges
            or self.vectoriser.text.categories
        ):
            raise ValueError(
                "Only boosted trees on unscaled numeric columns can stand alone."
            )
        columns = list(numeric.columns)
        source_indices = np.array(
            [*range(len(columns)), *map(columns.index, flagged_columns)]
        )[trees.feature]
        medians = np.array([numeric.medians.get(column, 0.0) for column in columns])
        is_indicator = trees.feature >= len(columns)
        remapped_trees = replace(
            trees,
            features=columns,
            feature=source_indices,
            threshold=np.where(is_indicator, sys.float_info.max, trees.threshold),
            missing_left=~is_indicator & (medians[source_indices] <= trees.threshold),
        )
        return TreeEnsemble.from_nodes(remapped_trees.to_nodes())


def score_vectors(
    vectors_df: DataFrame, classifiers: Sequence[Classifier], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``p_default`` for each row and ``candidate`` (the 0-based classifier index) in a single pass.

    All classifiers must share the vectoriser that produced the ``features`` column.
    """
    n_features = len(classifiers[0].vectoriser.names())
    score = make_joint_scorer(classifiers)

    @F.arrow_udf("array<double>")
    def predict_proba(features: pa.Array) -> pa.Array:
        return to_arrays(np.column_stack(score(to_numpy_matrix(features, n_features))))

    return vectors_df.select(
        *keep_cols,
        F.posexplode_outer(predict_proba(FEATURES)).alias("candidate", "p_default"),
    )


def score_inputs(
    inputs: Inputs, classifiers: Sequence[Classifier], keep_cols: Sequence[str]
) -> DataFrame:
    """Score rows like :func:`score_vectors`, but compute their features inside the scoring task."""
    score = make_joint_scorer(classifiers)

    def score_batch(
        batch: pa.RecordBatch, features: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        scores = np.column_stack(score(np.array(features).T.copy()))
        return batch.select(keep_cols).append_column("scores", to_arrays(scores))

    scored_df = inputs.map(
        score_batch,
        f"{inputs.rows.select(*keep_cols).schema.toDDL()}, scores array<double>",
    )
    return scored_df.select(
        *keep_cols, F.posexplode_outer("scores").alias("candidate", "p_default")
    )


def make_joint_scorer(
    classifiers: Sequence[Classifier],
) -> Callable[[np.ndarray], list[np.ndarray]]:
    """Build a function that maps a feature matrix to each classifier's probabilities of default.

    Each ensemble is traversed once, and its leaf indices are reused for all sub-ensembles derived from it.
    """
    links = [clf.settings.link() for clf in classifiers]
    models = dict(enumerate(clf.model for clf in classifiers))
    linear_models = {
        index: model
        for index, model in models.items()
        if isinstance(model, LinearModel)
    }
    ensemble_groups: list[tuple[TreeEnsemble, list[tuple[int, int, np.ndarray]]]] = []
    for index in sorted(
        models.keys() - linear_models.keys(),
        key=lambda index: -sum(map(len, models[index].levels())),
    ):
        trees = models[index]
        for full_ensemble, members in ensemble_groups:
            if (values := trees.values_along(full_ensemble)) is not None:
                members.append((index, len(trees.roots), values))
                break
        else:
            ensemble_groups.append((trees, [(index, len(trees.roots), trees.value)]))

    def score(features: np.ndarray) -> list[np.ndarray]:
        raw_scores = np.empty((len(links), len(features)))
        for index, model in linear_models.items():
            raw_scores[index] = model.totals(features)
        for full_ensemble, members in ensemble_groups:
            for block, leaves in full_ensemble.leaves(features):
                for index, n_trees, values in members:
                    raw_scores[index, block] = values.take(leaves[:, :n_trees]).sum(
                        axis=1
                    )
        return [link(model_scores) for link, model_scores in zip(links, raw_scores)]

    return score
