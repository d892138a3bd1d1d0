"""A quality classifier that learns from few labels and many unlabelled documents by co-training (Blum and
Mitchell, 1998).

One logistic classifier reads a document's text and another its page metadata. In each exchange both score all
unlabelled documents, and what one of them is confident about becomes a training label for the other. At the end
their calibrated opinions are weighed against each other on the labelled documents.

Features, pseudo-labels and scores are computed for all documents on the cluster. Each label's coefficients are fitted
by one task, on a number of rows that :class:`CoTraining` bounds. Only the coefficients reach the calling process.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.draws import random_hash
from creditloom.functions.matrices import to_arrays
from creditloom.functions.sql_text import quoted, string_array_literal
from creditloom.llm.batches import Columns, with_batch_columns
from creditloom.llm.documents import has_words
from creditloom.llm.quality_views import (
    VIEWS,
    Vocabulary,
    select_informative_terms,
    view_input_columns,
    compute_views,
)
from creditloom.llm.shuffles import materialize
from creditloom.operators.reshape import union_all

FeatureViews = Mapping[str, np.ndarray]

_N_FOLDS = 3
_FEATURE_COLUMNS = (*VIEWS, "has_words")
_VIEW_SCHEMA = ", ".join(f"{view} array<float>" for view in VIEWS)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training parameters for the quality classifier.

    ``wanted`` maps each 0/1 label column to the value required to keep a document. Training uses at most
    ``max_labelled`` labelled documents, and each of the ``exchanges`` rounds adds at most ``max_exchanged`` documents
    that some view predicts with at least ``confidence``. Both are random samples. Every informative term is counted:
    each label's top ``terms_per_label`` get dedicated features, and the rest share a fixed number of hash buckets.
    """

    wanted: Mapping[str, int] = field(
        default_factory=lambda: {"quality": 1, "toxic": 0}
    )
    max_labelled: int = 10_000
    exchanges: int = 2
    max_exchanged: int = 2_000
    confidence: float = 0.97
    terms_per_label: int = 96
    seed: int = 42


@dataclass(frozen=True)
class LinearModel:
    """A linear model that maps features to log-odds."""

    weights: np.ndarray
    intercept: float

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return rows @ self.weights + self.intercept

    @classmethod
    def fit(
        cls, rows: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.3
    ) -> Self:
        """Fit a ridge logistic regression by Newton's method, halving any step that increases the loss."""
        feature_means = rows.sum(axis=0, dtype=float) / max(len(rows), 1)
        design = np.column_stack([rows - feature_means, np.ones(len(rows))])

        def loss(weights: np.ndarray) -> float:
            margins = design @ weights
            return (
                np.logaddexp(0, margins) - targets * margins
            ).sum() + l2_penalty * weights @ weights / 2

        weights, improvement = np.zeros(design.shape[1]), np.inf
        while improvement > 1e-3:
            probs = _sigmoid(design @ weights)
            prev_loss = loss(weights)
            scaled = design * np.sqrt(probs * (1 - probs))[:, None]
            hessian = scaled.T @ scaled + l2_penalty * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design.T @ (targets - probs) - l2_penalty * weights
            )
            while (improvement := prev_loss - loss(weights + step)) < 0:
                step /= 2
            weights += step
        return cls(weights[:-1], weights[-1] - feature_means @ weights[:-1])


@dataclass(frozen=True)
class TwoViewClassifier:
    """The classifier for one label: a calibrated model per view, plus a model that combines their log-odds."""

    by_view: Mapping[str, LinearModel]
    combined: LinearModel

    @classmethod
    def from_lists(cls, coefficients: Sequence[Sequence[float]]) -> Self:
        """Deserialize a classifier from the output of :meth:`to_lists`."""
        *view_models, combined = (
            LinearModel(np.array(values[:-1]), values[-1]) for values in coefficients
        )
        return cls(dict(zip(VIEWS, view_models)), combined)

    def to_lists(self) -> list[list[float]]:
        """Serialize each view's model, then the combined model, as a list of weights followed by the intercept."""
        return [
            [*model.weights, model.intercept]
            for model in (*map(self.by_view.get, VIEWS), self.combined)
        ]

    def probabilities(self, rows: FeatureViews) -> tuple[np.ndarray, FeatureViews]:
        """Return the combined and per-view probabilities that the label is 1."""
        margins = {view: self.by_view[view](rows[view]) for view in VIEWS}
        combined_margin = self.combined(np.column_stack(list(margins.values())))
        return _sigmoid(combined_margin), {
            view: _sigmoid(margin) for view, margin in margins.items()
        }


@dataclass(frozen=True)
class QualityModel:
    """The text view's vocabulary, and a classifier for each label that had training examples."""

    wanted: Mapping[str, int]
    vocabulary: Vocabulary
    classifiers: Mapping[str, TwoViewClassifier]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train a model on ``docs``, some of which have a row in ``labels`` with a matching ``doc_id``.

    Null labels and labels of blank or missing documents are ignored, and multiple labels for a document are averaged.
    Training rows are deduplicated by id. A null or missing ``source`` or ``lang`` is treated as its own category.
    """
    return _co_train(docs, labels, config, ["doc_id"])[0]


def with_quality_scores(
    docs: DataFrame, model: QualityModel, min_probability: float = 0.5
) -> DataFrame:
    """Add ``p_<label>``, ``p_<label>_text`` and ``p_<label>_page`` for each label, and a ``kept`` flag.

    A document is kept if every label has its wanted value with at least ``min_probability``. A label without training
    examples has null probabilities and rejects nothing. A null or blank text is never kept. Rows are scored
    independently, regardless of id, and without a shuffle.
    """
    inputs = [*view_input_columns(docs), has_words().alias("has_words")]
    return _with_predictions(
        docs,
        model,
        min_probability,
        inputs,
        lambda rows: compute_views(rows, model.vocabulary),
    )


def train_and_score_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    min_probability: float = 0.5,
) -> DataFrame:
    """Train on ``docs`` and return each row's ``doc_id`` with the columns that :func:`with_quality_scores` adds.

    Scoring reuses the features materialized during training instead of recomputing them from the text.
    """
    model, features = _co_train(docs, labels, config, ["doc_id"])
    return _with_predictions(features, model, min_probability).drop(
        "row", *_FEATURE_COLUMNS
    )


def remove_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`train_and_score_quality` keeps, with their original columns.

    No copy of the corpus is materialized. The join key is a 128-bit hash of the id and all feature inputs, so rows
    with duplicate or null ids are still filtered independently.
    """
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "doc_id", *view_input_columns(docs)).alias(half)
            for half in ("low", "high")
        )
    )
    model, features = _co_train(
        docs.withColumn("digest", digest), labels, config, ["digest"]
    )
    low_quality = (
        _with_predictions(features, model, min_probability)
        .filter("NOT kept")
        .select("row.digest")
    )
    rejected = materialize(low_quality.distinct(), "quality-rejected").hint(
        "shuffle_hash"
    )
    return docs.join(rejected, digest == rejected["digest"], "left_anti")


def _co_train(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig,
    passthrough_columns: Sequence[str],
) -> tuple[QualityModel, DataFrame]:
    """Return the trained model and every document's id and features, with ``passthrough_columns`` in a ``row`` struct."""
    label_names = list(config.wanted)
    is_usable = "doc_id IS NOT NULL AND has_words"
    row = F.struct(*map(quoted, passthrough_columns)).alias("row")
    inputs = docs.select(
        "doc_id", row, has_words().alias("has_words"), *view_input_columns(docs)
    )
    usable_docs = inputs.filter(is_usable).drop("row")
    input_columns = inputs.columns[3:]
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(*(F.avg(name).alias(name) for name in label_names))
        .dropna("all", subset=label_names)
    )
    matched_labels = doc_labels.join(
        usable_docs.select("doc_id"), "doc_id", "left_semi"
    )
    labelled = materialize(
        _sample_rows(usable_docs, matched_labels, config.max_labelled, config.seed),
        "quality-labelled",
    )
    vocabulary = select_informative_terms(labelled, label_names, config.terms_per_label)

    def with_views(rows: DataFrame) -> DataFrame:
        def featurize(batch: pa.RecordBatch) -> Columns:
            return {
                view: to_arrays(matrix)
                for view, matrix in compute_views(batch, vocabulary).items()
            }

        return with_batch_columns(rows, featurize, input_columns, _VIEW_SCHEMA)

    examples = materialize(
        with_views(labelled).select("doc_id", *label_names, *VIEWS), "quality-examples"
    )
    classifiers = _fit_classifiers(examples, label_names, [], config.confidence)
    teachers = []
    features = with_views(inputs).select("doc_id", "row", *_FEATURE_COLUMNS)
    if not (classifiers and config.exchanges):
        return QualityModel(config.wanted, vocabulary, classifiers), features

    features = materialize(features, "quality-views")
    candidates = features.filter(is_usable).select("doc_id", *VIEWS)
    excluded_ids = doc_labels.select("doc_id")
    for round_index in range(config.exchanges):
        confident_ids = (
            _select_confident_ids(candidates, classifiers, config.confidence)
            .join(excluded_ids, "doc_id", "left_anti")
            .distinct()
        )
        new_examples = materialize(
            _sample_rows(candidates, confident_ids, config.max_exchanged, config.seed),
            "quality-exchanged",
        )
        if new_examples.isEmpty():
            break
        examples = union_all(
            [examples, new_examples.withColumn("_exchange", F.lit(round_index))]
        )
        teachers.append(classifiers)
        classifiers = _fit_classifiers(
            examples, list(classifiers), teachers, config.confidence
        )
        excluded_ids = excluded_ids.union(new_examples.select("doc_id"))
    return QualityModel(config.wanted, vocabulary, classifiers), features


def _fit_classifiers(
    examples: DataFrame,
    label_names: Sequence[str],
    teachers: Sequence[Mapping[str, TwoViewClassifier]],
    confidence: float,
) -> dict[str, TwoViewClassifier]:
    """Fit a classifier for each label with examples. Rows in ``_exchange`` i are pseudo-labelled by ``teachers[i]``."""

    def fit_label(rows: pa.Table) -> pa.Table:
        name = rows["_label"][0].as_py()
        rows = rows.sort_by("doc_id")
        trainer = _LabelTrainer(rows.filter(rows[name].is_valid()), name)
        coefficients = []
        for round_index, round_teachers in enumerate(teachers):
            trainer.exchange(
                _to_view_matrices(
                    rows.filter(pc.equal(rows["_exchange"], round_index))
                ),
                round_teachers[name],
                confidence,
            )
        if trainer.outcomes.size:
            coefficients = trainer.fit().to_lists()
        return pa.table(
            {
                "name": [name],
                "coefficients": pa.array(
                    [coefficients], pa.list_(pa.list_(pa.float64()))
                ),
            }
        )

    by_label = examples.withColumn(
        "_label", F.explode(string_array_literal(label_names))
    ).groupBy("_label")
    label_coefficients = dict(
        by_label.applyInArrow(
            fit_label, "name string, coefficients array<array<double>>"
        ).collect()
    )
    return {
        name: TwoViewClassifier.from_lists(label_coefficients[name])
        for name in label_names
        if label_coefficients.get(name)
    }


def _with_predictions(
    docs: DataFrame,
    model: QualityModel,
    min_probability: float,
    inputs: Sequence[Column | str] = _FEATURE_COLUMNS,
    featurize: Callable[[pa.RecordBatch], FeatureViews] | None = None,
) -> DataFrame:
    """Score rows from their precomputed features, or from the features that ``featurize`` derives from ``inputs``."""
    score_columns = {
        name: [f"p_{name}", *(f"p_{name}_{view}" for view in VIEWS)]
        for name in model.wanted
    }

    def score_batch(rows: pa.RecordBatch) -> Columns:
        features = (featurize or _to_view_matrices)(rows)
        scores = {
            column: pa.nulls(len(rows), pa.float64())
            for columns in score_columns.values()
            for column in columns
        }
        keep_mask = rows["has_words"].to_numpy(zero_copy_only=False)
        for name, classifier in model.classifiers.items():
            combined_probs, view_probs = classifier.probabilities(features)
            scores |= zip(score_columns[name], [combined_probs, *view_probs.values()])
            keep_mask = keep_mask & (
                (combined_probs if model.wanted[name] else 1 - combined_probs)
                >= min_probability
            )
        return scores | {"kept": keep_mask}

    schema = ", ".join(
        [
            *(
                f"{column} double"
                for columns in score_columns.values()
                for column in columns
            ),
            "kept boolean",
        ]
    )
    return with_batch_columns(docs, score_batch, inputs, schema)


class _LabelTrainer:
    """Trains one label's classifier on the labelled rows plus each view's pseudo-labels from the other view."""

    def __init__(self, labelled: pa.Table, label: str) -> None:
        self.rows = _to_view_matrices(labelled)
        self.outcomes = labelled[label].to_numpy()
        self.taught = {view: (self.rows[view][:0], self.outcomes[:0]) for view in VIEWS}

    def exchange(
        self, rows: FeatureViews, classifier: TwoViewClassifier, confidence: float
    ) -> None:
        """Add each view's confident predictions to the other view's training data as pseudo-labels."""
        _, view_probs = classifier.probabilities(rows)
        for teacher, student in (VIEWS, VIEWS[::-1]):
            is_confident = _is_confident(view_probs[teacher], confidence)
            pseudo_labelled = (
                rows[student][is_confident],
                view_probs[teacher][is_confident].round(),
            )
            self.taught[student] = tuple(
                map(np.concatenate, zip(self.taught[student], pseudo_labelled))
            )

    def fit(self) -> TwoViewClassifier:
        """Fit both views. Calibration and combination use only true labels and their out-of-fold predictions."""
        fold_ids = np.arange(len(self.outcomes)) % _N_FOLDS
        by_view = {}
        calibrated_margins = []
        for view in VIEWS:
            margins = np.empty((len(fold_ids), 1))
            for fold in range(_N_FOLDS):
                margins[fold_ids == fold, 0] = self._fit_view(view, fold_ids != fold)(
                    self.rows[view][fold_ids == fold]
                )
            raw_model = self._fit_view(view, fold_ids >= 0)
            calibrator = LinearModel.fit(margins, self.outcomes)
            by_view[view] = LinearModel(
                raw_model.weights * calibrator.weights,
                float(calibrator(np.array([raw_model.intercept]))),
            )
            calibrated_margins.append(calibrator(margins))
        return TwoViewClassifier(
            by_view, LinearModel.fit(np.column_stack(calibrated_margins), self.outcomes)
        )

    def _fit_view(self, view: str, train_mask: np.ndarray) -> LinearModel:
        pseudo_rows, pseudo_labels = self.taught[view]
        return LinearModel.fit(
            np.vstack([self.rows[view][train_mask], pseudo_rows]),
            np.append(self.outcomes[train_mask], pseudo_labels),
        )


def _select_confident_ids(
    features: DataFrame, classifiers: Mapping[str, TwoViewClassifier], confidence: float
) -> DataFrame:
    """Return the ids of documents with a confident prediction from at least one view."""

    def flag_confident(rows: pa.RecordBatch) -> Columns:
        matrices = _to_view_matrices(rows)
        view_probs = [
            probs
            for classifier in classifiers.values()
            for probs in classifier.probabilities(matrices)[1].values()
        ]
        return {"is_sure": _is_confident(np.array(view_probs), confidence).any(axis=0)}

    return (
        with_batch_columns(features, flag_confident, VIEWS, "is_sure boolean")
        .filter("is_sure")
        .select("doc_id")
    )


def _sample_rows(
    rows: DataFrame, eligible: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample at most ``size`` ids from ``eligible`` and return one row per id, with the columns of both DataFrames."""
    sampled = eligible.orderBy(random_hash("doc_id", seed, "co-training")).limit(size)
    joined = rows.join(F.broadcast(sampled), "doc_id")
    return (
        joined.groupBy("doc_id").agg(F.max(F.struct("*")).alias("row")).select("row.*")
    )


def _to_view_matrices(rows: pa.Table | pa.RecordBatch) -> FeatureViews:
    return {
        view: pc.list_flatten(rows[view]).to_numpy().reshape(max(len(rows), 1), -1)
        for view in VIEWS
    }


def _is_confident(probs: np.ndarray, confidence: float) -> np.ndarray:
    return np.maximum(probs, 1 - probs) >= confidence


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
