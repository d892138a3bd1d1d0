"""Test list ranking and the conversation prefix trie against plain Python references. All turns here are synthetic."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from creditloom.llm import queries
from creditloom.llm.list_ranking import prefix_sums
from creditloom.llm.prefix_trie import build_prefix_trie
from tests.helpers import read_pandas, rows_of
from tests.llm import brute_force
from tests.llm.corpora import make_random_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_prefix_sums_follow_linked_lists_across_partitions(table):
    elements = random.Random(0).sample(range(-(10**6), 10**6), 90)
    lists = [elements[:70], elements[70:89], elements[89:]]
    links = [
        (element, previous, 1, element)
        for chain in lists
        for previous, element in zip([None, *chain], chain)
    ]
    links_df = table(
        links, "element long, previous long, rank long, total long"
    ).repartition(3, "element")
    expected = [
        row for chain in lists for row in zip(chain, range(1, 99), accumulate(chain))
    ]
    assert rows_of(prefix_sums(links_df, ["rank", "total"])) == sorted(expected)


def test_wide_deep_and_skewed_trie_matches_brute_force(table, many_partitions):
    rng = random.Random(0)
    turns = [("user", "a b"), ("user", "c"), ("bot", "a b"), ("use", "ra b"), ("", "")]
    turn_lists = [rng.choices(turns, k=rng.randint(0, 4)) for _ in range(200)]
    turn_lists += (
        [turns[:2]] * 150
        + [[("user", make_random_text(3, seed))] for seed in range(100)]
        + [turns * 60, turns * 50]
    )
    conversations = dict(
        zip(rng.sample(range(-(2**40), 2**40), len(turn_lists)), turn_lists)
    )
    rows = [
        (conv_id, 7 * index, *turn)
        for conv_id, conv_turns in conversations.items()
        for index, turn in enumerate(conv_turns)
    ]
    trie = build_prefix_trie(
        table(rows, TURNS_SCHEMA).repartition(5),
        table(zip(conversations), "conv_id long"),
    )
    expected = brute_force.compute_trie_nodes(conversations)
    assert rows_of(queries.build_trie_report(trie)) == expected
    assert trie.nodes.where("depth = 0").first().n_nodes == len(expected)


def test_edge_case_turns_are_ordered_deterministically(table):
    long_text = make_random_text(100_000, 0)
    rows = [
        *[(1, 5, "user", long_text), (1, None, None, None)],
        *[(2, 0, "", ""), (2, 1, "user", long_text), (2, 1, "user", long_text)],
        *[
            (3, 0, "a", "x"),
            (3, 0, "b", "y"),
            (4, 0, "b", "y"),
            (4, 0, "a", "x"),
            (None, 0, "user", "lost"),
        ],
    ]
    conflicting_columns = dict.fromkeys(
        ["depth", "path", "content", "turns", "node", "salt"], F.lit("own")
    )
    empty_turn = ("", "")
    long_turn = ("user", long_text)
    tied_turns = [("a", "x"), ("b", "y")]
    expected = brute_force.compute_trie_nodes(
        {
            1: [empty_turn, long_turn],
            2: [empty_turn, long_turn, long_turn],
            3: tied_turns,
            4: tied_turns,
        }
    )
    assert (
        rows_of(
            queries.build_trie_report(
                build_prefix_trie(
                    table(rows, TURNS_SCHEMA).withColumns(conflicting_columns)
                )
            )
        )
        == expected
    )


def test_empty_input_produces_no_nodes(table):
    assert (
        queries.build_trie_report(build_prefix_trie(table([], TURNS_SCHEMA))).collect()
        == []
    )


def test_trie_matches_brute_force_on_sample_data(spark, medium_dir):
    grouped_turns = (
        read_pandas(medium_dir, "conversations").sort_values("turn").groupby("conv_id")
    )
    conversations = {
        conv_id: list(zip(conv_turns.role, conv_turns.text))
        for conv_id, conv_turns in grouped_turns
    }
    assert rows_of(
        queries.conversation_prefixes(spark, medium_dir)
    ) == brute_force.compute_trie_nodes(conversations)
