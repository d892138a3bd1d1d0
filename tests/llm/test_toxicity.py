"""Tests for toxicity labeling functions, the label model and held-out accuracy. All abusive text is synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import queries
from creditloom.llm.label_model import LabelModel
from creditloom.llm.toxicity import score_corpus, with_toxicity
from creditloom.llm.toxicity_voters import (
    LexiconLabeler,
    LabelingFunctions,
    learn_labeling_functions,
)
from tests import brute_force
from tests.helpers import symlink_tables, read_pandas, rows_of, sample_dir


def make_three_letter_words(n_words: int, seed: int) -> list[str]:
    """Generate random three-letter words."""
    return [
        "".join(letters)
        for letters in np.random.default_rng(seed).choice(
            list("bdgklmnptv"), (n_words, 3)
        )
    ]


def test_each_labeling_function_flags_its_abuse_category():
    labelers = LabelingFunctions(
        {**LabelingFunctions().lexicons, "own": LexiconLabeler(["zorp"], ["grumb"])}
    )
    expected = {
        "You are such an IDIOT, and a liar.": {
            "all lexicons",
            "insults",
            "name calling",
        },
        "Shut up or I will hurt you": {"dismissal", "threat"},
        "what the f**k. STOP DOING THAT!": {"masked word", "shouting"},
        "zorp, Grumbling": {"all lexicons", "own"},
        "zorps in Scunthorpe": set(),
        "stupid " + "word " * 5000: set(),
        "": set(),
    }
    votes, features = labelers.describe(pa.array(expected))
    assert [
        set(np.array(labelers.names)[doc_votes > 0]) for doc_votes in votes
    ] == list(expected.values())
    assert list(votes[-3:, 0]) == [-1] * 3 and features.shape == (
        len(expected),
        len(labelers.feature_names),
    )


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    accuracies = [0.9, 0.85, 0.8, 0.8, 0.75, 0.7]
    y_true = rng.choice([-1, 1], (100_000, 1), p=[0.7, 0.3])
    votes = np.where(rng.random((len(y_true), 6)) < accuracies, y_true, -y_true)
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(
        votes[:, [0, 1, 2, 3, 4, 5, 5, 5]], axis=0, return_counts=True
    )
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    np.testing.assert_allclose(model.accuracies(), [*accuracies, 0.7, 0.7], atol=0.02)
    assert model.correlations()[5, 7] > 0.99 and abs(model.correlations()[0, 5]) < 0.05

    # The posterior must match Bayes' rule on the six independent labelers, despite two duplicates of the last one.
    log_odds = np.log(0.3 / 0.7) + patterns[:, :6] @ np.log(
        np.divide(accuracies, np.subtract(1, accuracies))
    )
    assert (
        np.average(
            np.abs(model.posterior(patterns) - 1 / (1 + np.exp(-log_odds))),
            weights=counts,
        )
        < 0.01
    )


def test_learns_toxic_terms_without_overfitting_to_duplicate_documents(table):
    toxic = [
        " ".join(
            [
                *make_three_letter_words(20, seed),
                "zorp",
                *make_three_letter_words(20, seed + 50),
            ]
        )
        for seed in range(20)
    ]
    duplicates = ["an innocent remark, zorp"] * 300
    clean = [" ".join(make_three_letter_words(200, seed)) for seed in range(100, 200)]
    rows = [(text, True) for text in toxic + duplicates] + [
        (text, False) for text in clean
    ]
    labelers = learn_labeling_functions(
        table(rows, "text string, is_toxic boolean"), max_terms=100
    )
    learned = {
        word
        for name, lexicon in labelers.lexicons.items()
        if name.startswith("learned")
        for word in lexicon.words
    }
    assert "zorp" in learned and learned.isdisjoint({"an", "innocent", "remark"})


def test_classifier_trains_on_built_in_labeling_functions_without_labels(corpus, table):
    toxic_phrases = [
        "you stupid idiot",
        "shut up, you pathetic loser",
        "worthless crap, moron",
    ]
    texts = [
        " ".join(
            [*make_three_letter_words(60, seed), toxic_phrases[seed % 3] * (seed < 30)]
        )
        for seed in range(200)
    ]
    model, scored_df = score_corpus(corpus(texts), table([], "doc_id long, toxic int"))
    scores = [score for _, score in rows_of(scored_df)]
    assert max(scores[30:]) < 0.1 and min(scores[:30]) > 0.9
    rescored = [
        row[-1] for row in rows_of(with_toxicity(corpus([*texts, None, ""]), model))
    ]
    assert rescored[:-2] == pytest.approx(scores) and rescored[-1] == rescored[-2] < 0.1


def test_classifies_held_out_documents_accurately(spark):
    data_dir = sample_dir("sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).toPandas()
    assert sorted(scored.doc_id) == sorted(read_pandas(data_dir, "documents").doc_id)
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    assert scored.score.between(0, 1).all() and list(scored.predicted) == list(
        scored.score >= 0.7
    )
    held_out = scored[scored.held_out].merge(read_pandas(data_dir, "labels"))
    positive_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
    # Exclude low-quality documents from the AUC: some are labelled toxic but no longer contain any toxic words.
    high_quality = held_out[held_out.quality == 1]
    assert brute_force.auc(high_quality.toxic, high_quality.score) > 0.99


def test_held_out_labels_do_not_leak_into_scores(spark, medium_dir, tmp_path):
    scored = queries.toxicity_scores(spark, medium_dir).toPandas()
    labels = read_pandas(medium_dir, "labels")
    is_held_out = labels.doc_id.isin(scored.doc_id[scored.held_out])
    flipped_dir = symlink_tables(medium_dir, tmp_path, without="labels")
    labels.assign(toxic=labels.toxic.where(~is_held_out, 1 - labels.toxic)).to_parquet(
        f"{flipped_dir}/labels.parquet"
    )
    joined = scored.merge(
        queries.toxicity_scores(spark, flipped_dir).toPandas(), on="doc_id"
    )
    np.testing.assert_allclose(joined.score_x, joined.score_y)
