"""Test the quality rules and classifier against brute-force references and held-out labels."""

from itertools import product

import numpy as np
import pytest
from pyspark import TaskContext

from creditloom.llm import queries
from creditloom.llm.quality_classifier import (
    CoTrainingConfig,
    LinearModel,
    train_and_score_quality,
    train_quality_model,
    with_quality_scores,
)
from creditloom.llm.quality_rules import LabelingRule, fit_vote_model, with_text_metrics
from creditloom.llm.quality_views import view_input_columns, compute_views
from creditloom.sources.tables import read_table
from tests.helpers import read_pandas, rows_of, sample_dir
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text, make_fuzz_texts

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_text_metrics_match_brute_force(corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x\n x\nx\n\n\n",
        *make_fuzz_texts(300),
        make_random_text(3000, 0, vocabulary=20),
    ]
    actual = rows_of(with_text_metrics(corpus(texts)).select("doc_id", *METRIC_COLUMNS))
    assert [row[1:] for row in actual] == list(map(brute_force.measures, texts))


def test_counts_unicode_letters_and_distinct_words(corpus):
    metrics_df = with_text_metrics(corpus(["Ab, ab\tÉté 42\u00a0 ab\n言葉!", None]))
    counts_df = metrics_df.select(
        "doc_id", "n_letters", "n_capitals", "n_distinct_words"
    )
    assert rows_of(counts_df) == [(0, 11, 2, 5), (1, 0, 0, 0)]


def test_learns_rule_accuracies_without_labels(table):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.75, "d": 0.55}
    true_labels = rng.choice([-1, 1], (20_000, 1), p=[0.3, 0.7])
    votes = np.where(
        rng.random((20_000, 4)) < list(accuracies.values()), true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.8
    rules = [LabelingRule(name, f"{name} < 0", f"{name} > 0") for name in accuracies]
    schema = "a int, b int, c int, d int"
    model = fit_vote_model(table(votes.tolist(), schema), rules)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert table([(1, 0, -1, -1)], schema).select(model.probability()).first()[0] > 0.9


def test_rule_predictions_agree_with_labels(spark, medium_dir, sample_texts):
    predictions = (
        queries.quality_votes(spark, medium_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(predictions[METRIC_COLUMNS].itertuples(index=False)) == list(
        map(brute_force.measures, sample_texts.values())
    )
    assert predictions.base_failed.equals(
        (predictions.n_words < 50)
        | (100 * predictions.n_repeat_words > 50 * predictions.n_words)
    )
    assert not predictions.kept[predictions.base_failed].any()
    labelled = predictions[~predictions.base_failed].join(
        read_pandas(medium_dir, "labels").set_index("doc_id"), how="inner"
    )
    assert (labelled.kept == labelled.quality).mean() > 0.98


def test_classifier_is_accurate_and_calibrated_on_held_out_labels(spark):
    docs, labels = (
        read_table(spark, sample_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs, labels.where("doc_id % 3 > 0"), CoTrainingConfig(max_labelled=2_000)
    )
    held_out = with_quality_scores(
        docs.join(labels.where("doc_id % 3 = 0"), "doc_id"), model
    ).toPandas()
    for label in ("quality", "toxic"):
        assert ((held_out[f"p_{label}"] > 0.5) == held_out[label]).mean() > 0.98
        assert held_out[f"p_{label}"].mean() == pytest.approx(
            held_out[label].mean(), abs=0.015
        )
    assert ((held_out.p_quality_page > 0.5) == held_out.quality).mean() > 0.93
    assert held_out.query("quality == 1 and toxic == 0").kept.mean() > 0.99


def test_co_training_matches_numpy_reference(spark, small_dir):
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    config = CoTrainingConfig({"quality": 1}, confidence=0.9)
    vocabulary = train_quality_model(
        docs, labels, CoTrainingConfig({"quality": 1}, exchanges=0)
    ).vocabulary
    (batch,) = (
        docs.select("doc_id", *view_input_columns(docs))
        .toArrow()
        .sort_by("doc_id")
        .combine_chunks()
        .to_batches()
    )
    known_labels = (
        read_pandas(small_dir, "labels")
        .set_index("doc_id")
        .quality.reindex(batch["doc_id"].to_numpy())
        .to_numpy()
    )
    expected = [
        brute_force.run_co_training(
            compute_views(batch, vocabulary), known_labels, n, 0.9
        )
        for n in (config.exchanges, 0)
    ]
    actual = rows_of(
        train_and_score_quality(docs, labels, config).select("doc_id", "p_quality")
    )
    np.testing.assert_allclose(
        [probability for _, probability in actual], expected[0], atol=1e-3
    )
    assert np.abs(expected[0] - expected[1]).max() > 0.01


def test_co_training_improves_weaker_view_with_few_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )

    def compute_page_view_mse(exchanges: int) -> float:
        config = CoTrainingConfig({"quality": 1}, exchanges=exchanges, confidence=0.9)
        model = train_quality_model(docs, labels.where("doc_id < 200"), config)
        scored_df = with_quality_scores(
            docs.join(labels.where("doc_id >= 200"), "doc_id"), model
        )
        return scored_df.selectExpr("avg(pow(p_quality_page - quality, 2))").first()[0]

    assert compute_page_view_mse(2) < compute_page_view_mse(0)


def test_learns_partially_null_label_from_non_null_rows(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    partial_labels = labels.selectExpr(
        "doc_id", "if(doc_id % 3 > 0, quality, NULL) AS quality", "toxic"
    )
    scored_df = with_quality_scores(
        docs.join(labels.where("doc_id % 3 = 0"), "doc_id"),
        train_quality_model(docs, partial_labels),
    )
    assert (
        scored_df.selectExpr("avg(int(round(p_quality) = quality))").first()[0] > 0.97
    )


def test_model_uses_all_predictive_terms(corpus, table):
    # Synthetic data: 300 letter strings act as toxic words, and each toxic document contains 20 of them.
    words = ["".join(letters) for letters in product("abcdefg", repeat=3)]
    toxic_texts = [" ".join(words[start : start + 20]) for start in range(0, 300, 20)]
    clean_text = " ".join(words[300:320])
    texts = toxic_texts * 20 + [clean_text] * 300
    labels = table(
        [(doc_id, None, int(text != clean_text)) for doc_id, text in enumerate(texts)],
        LABELS_SCHEMA,
    )
    model = train_quality_model(corpus(texts), labels, CoTrainingConfig(exchanges=0))
    scored_df = with_quality_scores(
        corpus([clean_text, " ".join(words[320:340]), *toxic_texts]), model
    )
    p_clean, p_unseen, *p_toxic = (
        probability
        for _, probability in rows_of(scored_df.select("doc_id", "p_toxic_text"))
    )
    assert p_clean < 0.5 < min(p_toxic) and 1 - min(p_toxic) < (1 - p_unseen) / 2
    assert len(model.vocabulary.terms) == 2 * 320, "each word and its stem"


@pytest.mark.parametrize(
    "labels, kept",
    [
        ([], True),
        ([(None, 0, 1), (99, 0, 1), (0, None, None)], True),
        ([(0, 1, None), (0, 1, None)], True),
        ([(0, 0, 0), (1, 0, None)], False),
    ],
    ids=["none", "unusable", "only good", "only poor"],
)
def test_handles_missing_or_single_class_labels(corpus, table, labels, kept):
    docs = corpus([make_random_text(40, 0), make_random_text(50, 1), None, " \n"])
    scored_df = with_quality_scores(
        docs, train_quality_model(docs, table(labels, LABELS_SCHEMA))
    )
    assert [row[-1] for row in rows_of(scored_df)] == [kept, kept, False, False]


def test_fits_coefficients_on_executors_not_driver(spark, medium_dir, monkeypatch):
    original_fit = LinearModel.fit.__func__

    def fit_in_task(*args):
        if TaskContext.get() is None:
            raise AssertionError("The training rows were collected.")
        return original_fit(*args)

    monkeypatch.setattr(LinearModel, "fit", classmethod(fit_in_task))
    model = train_quality_model(
        *(read_table(spark, medium_dir, name) for name in ("documents", "labels"))
    )
    assert list(model.classifiers) == ["quality", "toxic"]
    assert all(
        classifier.by_view["text"].weights.any()
        for classifier in model.classifiers.values()
    )
