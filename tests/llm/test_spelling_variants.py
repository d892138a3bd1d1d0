"""Test acceptors, their composition and spelling variant grouping against brute force. All words are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.llm import queries, spelling_variants
from creditloom.llm.automata import Acceptor, find_one_edit_pairs, to_code_point_matrix
from creditloom.llm.spelling_variants import group_spelling_variants, explode_words
from tests.helpers import read_pandas, rows_of
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, SCHEMA

WORD_LISTS = st.lists(
    st.sets(st.text("ab\x00é🙂", max_size=5), min_size=1).map(sorted),
    min_size=1,
    max_size=4,
)


def build_acceptor(word_lists: list[list[str]]) -> Acceptor:
    offsets = np.cumsum([0, *map(len, word_lists[:-1])])
    return Acceptor.of(
        to_code_point_matrix(
            pa.array([word for words in word_lists for word in words])
        ),
        offsets,
    )


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@given(WORD_LISTS)
def test_acceptor_has_one_state_per_distinct_suffix_set(lists):
    def get_suffixes(words: list[str], prefix: str) -> frozenset:
        return frozenset(
            word.removeprefix(prefix) for word in words if word.startswith(prefix)
        )

    suffix_sets = {
        get_suffixes(words, word[:i])
        for words in lists
        for word in words
        for i in range(len(word) + 1)
    }
    assert np.count_nonzero(np.diff(build_acceptor(lists).first_arc)) == len(
        suffix_sets
    )


@given(WORD_LISTS)
def test_composition_accepts_exactly_the_pairs_at_edit_distance_one(lists):
    words = [
        (list_index, word)
        for list_index, word_list in enumerate(lists)
        for word in word_list
    ]
    pairs = combinations(enumerate(words), 2)
    expected = [
        [a, b]
        for (a, left), (b, right) in pairs
        if left[0] == right[0] and is_one_edit_apart(left[1], right[1])
    ]
    assert (
        sorted(map(sorted, zip(*find_one_edit_pairs(build_acceptor(lists)))))
        == expected
    )


@pytest.mark.parametrize("partition_words", [3, 10_000])
def test_splitting_oversized_partitions_does_not_change_groups(
    table, monkeypatch, partition_words
):
    monkeypatch.setattr(spelling_variants, "PARTITION_WORDS", partition_words)
    rng = random.Random(0)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(500)]
    occurrences = [word for word in words for _ in range(rng.choice([1, 2, 2, 6, 20]))]
    groups_df = group_spelling_variants(
        table(zip([None, None, *occurrences]), "word string"),
        min_letters=2,
        dominance=2,
    )
    expected = brute_force.spelling_groups(occurrences, min_letters=2, dominance=2)
    assert rows_of(groups_df) == expected and any(
        parent not in (None, root) for _, parent, root, *_ in expected
    )


def test_groups_edge_case_rows_and_very_long_words(table):
    long_word = "a" * 400 + "b" * 600
    variant = "a" * 399 + "b" * 600
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_word} " * 10 + variant,
        "c" * 100_000,
        "ÉCRITURE écriture",
    ]
    conflicting_columns = dict.fromkeys(["word", "run", "n"], F.lit(0))
    docs = table([(None, text) for text in texts] * 2, SCHEMA).withColumns(
        conflicting_columns
    )
    actual = {
        row[0]: row[1:] for row in rows_of(group_spelling_variants(explode_words(docs)))
    }
    assert actual[variant] == (long_word, long_word, 2, 1, 20) and actual[
        "c" * 100_000
    ][2:] == (2, 0, None)
    assert actual["Écriture"] == (None, "Écriture", 2, 1, None)
    assert group_spelling_variants(explode_words(docs.limit(0))).collect() == []


def test_spelling_groups_match_brute_force_on_sample_data(spark, small_dir):
    tokens = [
        token
        for text in read_pandas(small_dir, "documents").text
        for token in brute_force.extract_alphabetic_tokens(text)
    ]
    assert rows_of(
        queries.spelling_variants(spark, small_dir)
    ) == brute_force.spelling_groups(tokens)
