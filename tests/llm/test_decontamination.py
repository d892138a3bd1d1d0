"""Test WAND retrieval against exhaustive scoring, and benchmark contamination detection on synthetic documents."""

import random

import numpy as np
import pytest

from creditloom.llm import block_max_wand, queries
from creditloom.llm.block_max_wand import InvertedIndex
from creditloom.llm.decontamination import (
    split_question_answer,
    with_contamination,
    remove_contaminated,
)
from creditloom.llm.leak_rule import ContaminationCriteria
from tests.helpers import rows_of
from tests.llm import brute_force
from tests.llm.corpora import replace_random_words, make_random_text

BENCHMARK_SCHEMA = "item_id long, question string, answer string"
QUESTION = make_random_text(30, 1)
ANSWER = make_random_text(8, 2)


@pytest.mark.parametrize("threshold", [0.2, 2.0, 4.5, 99.0])
def test_wand_search_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(block_max_wand, "_WORKING_SET", 5_000)
    rng = np.random.default_rng(0)
    frequency = 1 / np.arange(1, 201) ** 0.6
    weights = rng.random((100, 200)) * (rng.random((100, 200)) < frequency)
    query_term_mask = rng.random((300, 200)) < frequency * rng.random((300, 1))
    items, terms = np.nonzero(weights)
    hits = sorted(
        InvertedIndex(terms, items, weights[items, terms]).search(
            *np.nonzero(query_term_mask), threshold
        )
    )
    scores = query_term_mask @ weights.T
    assert [hit[:2] for hit in hits] == list(zip(*np.nonzero(scores >= threshold)))
    np.testing.assert_allclose([hit[2] for hit in hits], scores[scores >= threshold])


def test_detects_item_at_any_offset(corpus, table):
    texts = [
        f"{make_random_text(offset, 3)} {QUESTION} {ANSWER} {make_random_text(offset % 7 * 9, 4)}"
        for offset in [*range(90), 30_000]
    ]
    actual = with_contamination(
        corpus(texts), table([(5, QUESTION, ANSWER)], BENCHMARK_SCHEMA)
    ).collect()
    assert [list(map(tuple, row.leaks)) for row in actual] == [
        [(5, pytest.approx(1), 1, 1)]
    ] * len(texts)


@pytest.mark.parametrize("index_words", [10**6, 60])
def test_removes_near_duplicates_but_keeps_scattered_word_matches(
    corpus, table, index_words
):
    other_items = [
        (item_id, make_random_text(20, item_id), None) for item_id in range(10, 15)
    ]
    items = table(
        [(5, QUESTION, ANSWER)] * 2
        + [(None, None, None), (6, "yes", ""), *other_items],
        BENCHMARK_SCHEMA,
    )
    contaminated = [
        QUESTION.upper().replace(" ", ",\n") + f"? {ANSWER}!",
        f"{replace_random_words(QUESTION, 2, 0)} {ANSWER}",
        QUESTION,
    ]
    clean = [
        " ".join(reversed(f"{QUESTION} {ANSWER}".split())),
        ANSWER,
        "yesterday",
        make_random_text(500, 9),
        None,
    ]
    docs = corpus([*contaminated, "Yes.", make_random_text(20, 12), *clean])
    assert [
        row[1]
        for row in rows_of(
            remove_contaminated(
                docs, items, ContaminationCriteria(index_words=index_words)
            )
        )
    ] == clean


def test_reports_question_and_answer_overlap_separately(corpus, table):
    items = table([(1, QUESTION, ANSWER), (2, QUESTION, None)], BENCHMARK_SCHEMA)
    leaks = with_contamination(corpus([QUESTION]), items).first().leaks
    assert [
        (leak.item_id, leak.question_overlap, leak.answer_overlap) for leak in leaks
    ] == [(1, 1, 0), (2, 1, None)]


def test_detects_item_when_only_shorter_part_matches(corpus, table):
    question = make_random_text(12, 5)
    answer = make_random_text(10, 6)
    items = table(
        [(1, question, make_random_text(60, 7)), (2, make_random_text(60, 8), answer)],
        BENCHMARK_SCHEMA,
    )
    docs = corpus(
        [
            f"{make_random_text(100, 3)} {part} {make_random_text(100, 4)}"
            for part in (question, answer)
        ]
    )
    actual = [
        list(map(tuple, row[2])) for row in rows_of(with_contamination(docs, items))
    ]
    assert actual == [
        [(1, pytest.approx(12 / 72), 1, 0)],
        [(2, pytest.approx(10 / 70), 0, 1)],
    ]


def test_detects_overlap_at_threshold_despite_low_term_weights(corpus, table):
    common_words = make_random_text(12, 5).split()
    other_items = [
        (item_id, " ".join(reversed(common_words)), None) for item_id in range(10, 30)
    ]
    items = table(
        [
            (1, f"{' '.join(common_words)} {make_random_text(8, 6)}", ANSWER),
            *other_items,
        ],
        BENCHMARK_SCHEMA,
    )
    actual = rows_of(
        with_contamination(
            corpus([" ".join(common_words), " ".join(common_words[1:])]), items
        )
    )
    assert [
        [(leak.item_id, leak.question_overlap) for leak in row[2]] for row in actual
    ] == [[(1, 0.6)], []]


def test_short_items_require_full_match(corpus, table):
    question = "What is the capital city of Burkina Faso?"
    items = table(
        [
            (1, question, "Ouagadougou"),
            (2, "veni vidi vici", None),
            (3, "Seven squared?", "49"),
        ],
        BENCHMARK_SCHEMA,
    )
    expected_by_text = {
        f"Q: {question} Answer: Ouagadougou": [1],
        "He said veni, vidi, vici.": [2],
        "seven squared is 49": [3],
    }
    expected_by_text |= dict.fromkeys(
        [
            question,
            "Ouagadougou",
            "veni vidi",
            f"{question} {make_random_text(40, 0)} Ouagadougou",
        ],
        [],
    )
    actual = rows_of(with_contamination(corpus(list(expected_by_text)), items))
    assert [[leak.item_id for leak in row[2]] for row in actual] == list(
        expected_by_text.values()
    )


@pytest.mark.parametrize("unrelated_words", [0, 900])
def test_best_span_overlaps_match_brute_force(corpus, table, unrelated_words):
    rng = random.Random(0)
    items = [
        (
            item_id,
            make_random_text(rng.randint(1, 24), item_id, 60),
            make_random_text(item_id % 8, -item_id, 60),
        )
        for item_id in range(1, 25)
    ]

    def make_text_from_fragments(seed: int) -> str:
        words = " ".join(rng.choice(items)[1:]).split()
        fragments = [
            words[rng.choice([0, rng.randrange(len(words))]) :][: rng.randint(3, 20)]
            for _ in range(4)
        ]
        return " ".join(
            f"{' '.join(fragment)} {make_random_text(rng.choice([0, 3, 40]), seed, 90)}"
            for fragment in fragments
        )

    texts = list(map(make_text_from_fragments, range(60)))
    actual = with_contamination(
        corpus(texts),
        table(
            [*items, (99, make_random_text(unrelated_words, 99), None)],
            BENCHMARK_SCHEMA,
        ),
    )
    for (_, _, leaks), text in zip(rows_of(actual), texts, strict=True):
        expected = {
            item_id: brute_force.compute_leak_overlaps(text, *parts)
            for item_id, *parts in items
        }
        assert {leak.item_id: list(leak[2:]) for leak in leaks} == {
            item_id: overlaps for item_id, overlaps in expected.items() if overlaps
        }


def test_empty_benchmark_reports_no_leaks(corpus, table):
    assert rows_of(
        with_contamination(corpus([QUESTION]), table([], BENCHMARK_SCHEMA))
    ) == [(0, QUESTION, [])]


def test_split_uses_last_sentence_as_answer(table):
    benchmark = table(
        enumerate(["One. Two? Three.", "Pi is 3.14. ", "Q\nA", None]),
        "item_id long, text string",
    )
    expected = [("One. Two? ", "Three."), ("Pi is 3.14. ", ""), ("Q\n", "A"), ("", "")]
    assert [row[1:] for row in rows_of(split_question_answer(benchmark))] == expected


def test_flags_only_sample_documents_containing_benchmark_items(
    spark, medium_dir, sample_texts
):
    items = [
        row.text.upper()
        for row in spark.read.parquet(f"{medium_dir}/benchmark.parquet").collect()
    ]
    counts = [
        sum(item in text.upper() for item in items) for text in sample_texts.values()
    ]
    actual = rows_of(queries.benchmark_leaks(spark, medium_dir))
    assert any(counts) and [row[1:3] for row in actual] == [
        (count > 0, count) for count in counts
    ]
