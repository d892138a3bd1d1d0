"""Score documents for toxicity using weak supervision (Ratner et al., 2016).

1. Lexicon and regex labeling functions vote on every document (:mod:`~creditloom.llm.toxicity_voters`).
2. Spark counts the documents per vote combination, and :mod:`~creditloom.llm.label_model` uses those counts to
   estimate the accuracy of the labeling functions and the correlations between them.
3. The label model's posterior is the soft label for each document without a ground-truth label. A logistic regression
   is fitted to all documents on the cluster, using count and word features instead of raw votes, and outputs the score.

A score depends only on the text. A null or empty text is treated as having no lexicon or pattern matches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.columns import LABEL
from creditloom.functions.matrices import to_arrays, to_numpy_matrix
from creditloom.llm.batches import Columns, with_batch_columns
from creditloom.llm.documents import select_id_and_text, sanitize_text, join_doc_results
from creditloom.llm.label_model import LabelModel
from creditloom.llm.shuffles import materialize
from creditloom.llm.toxicity_voters import LabelingFunctions, learn_labeling_functions
from creditloom.models.examples import Examples
from creditloom.models.learners import LinearModel, Logistic
from creditloom.models.newton import run_solvers
from creditloom.operators.joins import build_bloom_filter
from creditloom.operators.preprocess import FEATURES
from creditloom.operators.sampling import WEIGHT

MAX_TERMS = 100_000
LOGISTIC_PARAMS = Logistic("l2", c=3.0)
# Label smoothing, which keeps the coefficients finite when all documents belong to one class.
_MIN_UNCERTAINTY = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, the label model fitted to their votes, and the classifier trained on its soft labels."""

    voters: LabelingFunctions
    label_model: LabelModel
    classifier: LinearModel

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the toxicity probability for each row of labeling function features."""
        return np.exp(-np.logaddexp(0, -self.classifier.totals(features)))


def score_corpus(
    docs: DataFrame, labels: DataFrame, max_terms: int = MAX_TERMS
) -> tuple[ToxicityModel, DataFrame]:
    """Train a model on all documents, and return it with each row's ``doc_id`` and ``toxicity`` score in [0, 1].

    ``labels`` holds a 0/1 ``toxic`` column for a subset of ids, and may be empty. Null labels and labels with no
    matching document are ignored, and a document with multiple labels is toxic if any is 1. Duplicate rows and rows
    with null ids are scored as usual. ``max_terms`` limits the learned words and the learned stems separately.
    """
    texts_df = select_id_and_text(docs)
    labels_by_doc = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    gold_df = materialize(
        labels_by_doc.agg(F.max(F.col("toxic") == 1).alias("is_toxic")).dropna(),
        "toxicity-labels",
    )
    # The Bloom filter drops unlabeled texts at the scan, so only labeled texts are shuffled for the join.
    labeled_df = build_bloom_filter(gold_df, "doc_id")(texts_df).join(
        gold_df.hint("shuffle_hash"), "doc_id"
    )
    labelers = learn_labeling_functions(labeled_df.drop("doc_id"), max_terms)

    def featurize(batch: pa.RecordBatch) -> Columns:
        return dict(
            zip(("votes", FEATURES), map(to_arrays, labelers.describe(batch["text"])))
        )

    def score(batch: pa.RecordBatch) -> Columns:
        return {
            "toxicity": model.scores(
                to_numpy_matrix(batch[FEATURES], len(labelers.feature_names))
            )
        }

    features_df = with_batch_columns(
        texts_df, featurize, ["text"], f"votes array<tinyint>, {FEATURES} array<float>"
    ).drop("text")
    features_df = materialize(join_doc_results(features_df, gold_df), "toxicity-votes")
    label_model = _fit_label_model(features_df, len(labelers.names))
    model = ToxicityModel(
        labelers, label_model, _fit_classifier(features_df, labelers, label_model)
    )
    return model, with_batch_columns(
        features_df, score, [FEATURES], "toxicity double"
    ).select("doc_id", "toxicity")


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column to unseen documents by scoring each full text. Requires no shuffle."""

    def score(batch: pa.RecordBatch) -> Columns:
        return {"toxicity": model.scores(model.voters.describe(batch["text"])[1])}

    return with_batch_columns(
        docs, score, [sanitize_text().alias("text")], "toxicity double"
    )


def _fit_label_model(features_df: DataFrame, n_labelers: int) -> LabelModel:
    """Fit the label model to the document count of each vote combination.

    Only the counts are collected: at most 9 * 2^13 rows for the usual 14 labeling functions, regardless of corpus size.
    """
    counts_df = features_df.groupBy(
        "votes", F.col("is_toxic").cast("double").alias("known")
    ).count()
    table = counts_df.orderBy("votes", "known").toArrow()
    return LabelModel.fit(
        to_numpy_matrix(table["votes"], n_labelers),
        table["count"].to_numpy(),
        table["known"].to_numpy(),
    )


def _fit_classifier(
    features_df: DataFrame, labelers: LabelingFunctions, label_model: LabelModel
) -> LinearModel:
    def compute_posterior(batch: pa.RecordBatch) -> Columns:
        return {
            "posterior": label_model.posterior(
                to_numpy_matrix(batch["votes"], len(labelers.names))
            )
        }

    soft_label = F.coalesce(F.col("is_toxic").cast("double"), "posterior")
    smoothed_label = (_MIN_UNCERTAINTY + (1 - 2 * _MIN_UNCERTAINTY) * soft_label).alias(
        LABEL
    )
    posterior_df = with_batch_columns(
        features_df, compute_posterior, ["votes"], "posterior double"
    )
    train_df = materialize(
        posterior_df.select(smoothed_label, F.lit(1.0).alias(WEIGHT), FEATURES),
        "toxicity-examples",
    )
    solver = LOGISTIC_PARAMS.descent(len(labelers.feature_names))
    if n_rows := train_df.count():
        run_solvers(Examples(train_df, n_rows, labelers.feature_names), [solver])
    return LinearModel(solver.point[:-1].tolist(), solver.point[-1].item())
