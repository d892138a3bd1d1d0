"""Repeated lines, repeated passages and near copies against brute force, on corpora made up to be full of them."""

import hashlib
import random
from unittest.mock import Mock

import pytest

import corpus_pipeline
from creditloom.llm import (
    batches,
    chosen_paths,
    components,
    jaccard_join,
    line_dedup,
    queries,
    substring_dedup,
)
from creditloom.llm.components import connected_components
from creditloom.llm.jaccard_join import (
    find_near_duplicates_in_versions,
    similarity_classes,
    remove_near_duplicates,
)
from creditloom.llm.line_dedup import without_repeated_runs
from creditloom.llm.substring_dedup import (
    find_repeated_passages,
    without_repeated_passages,
)
from tests.helpers import rows_of
from tests.llm import brute_force
from tests.llm.brute_force import split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, make_random_text


def assign_random_ids(texts: list) -> dict:
    return dict(zip(random.Random(0).sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize("run_lines", [1, 3, 5])
def test_line_dedup_matches_brute_force(corpus, many_partitions, run_lines):
    rng = random.Random(run_lines)
    lines = ["a", " a\r", "b", "c", "d e", "f", "", "  "]
    synthetic_texts = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 30))) for _ in range(150)
    ]
    texts = assign_random_ids([*EDGE_CASE_TEXTS, "x\n" * 9, *synthetic_texts])
    actual = rows_of(
        without_repeated_runs(corpus(texts), run_lines).select("doc_id", "text")
    )
    assert dict(actual) == brute_force.remove_duplicate_line_spans(texts, run_lines)


def test_detects_duplicate_span_whose_lines_first_appear_separately(corpus):
    texts = ["a\n1\nb\n2\nc", "a\nb\nc", "top\na\n\nb\nc\nbottom"]
    expected = [(0, texts[0], []), (1, texts[1], []), (2, "top\nbottom", [1, 2, 3, 4])]
    assert rows_of(without_repeated_runs(corpus(texts), run_lines=3)) == expected


def test_extends_sparse_fingerprint_matches_to_full_span(corpus, monkeypatch):
    monkeypatch.setattr(
        line_dedup,
        "_shorter_repeats",
        shorter_repeats_spy := Mock(wraps=line_dedup._shorter_repeats),
    )
    shared_span = make_random_text(60, 0).replace(" ", "\n")
    deduplicated_df = without_repeated_runs(
        corpus([f"alone\nfirst\n{shared_span}", f"top\n{shared_span}\nbottom\nalone"])
    )
    lines_df, span_lines_df = shorter_repeats_spy.call_args.args
    assert (
        line_dedup.select_fingerprints(lines_df, line_dedup.WINDOW_LINES)
        .filter("doc_id = 1")
        .count()
        < 30
    )
    assert (
        rows_of(span_lines_df) == [(1, list(range(1, 61)))]
        and rows_of(deduplicated_df)[1][1] == "top\nbottom"
    )


@pytest.mark.parametrize(
    "line",
    ["Menu", make_random_text(9, 100), make_random_text(60, 100)],
    ids=["one word", "nine words", "a passage"],
)
def test_keeps_shared_line_only_in_first_document(corpus, many_partitions, line):
    texts = [f"top {doc_id}\n{line}\nbottom {doc_id}" for doc_id in range(60)]
    expected = [
        (doc_id, f"top {doc_id}\nbottom {doc_id}", [1]) for doc_id in range(1, 60)
    ]
    assert rows_of(without_repeated_runs(corpus(texts))) == [
        (0, texts[0], []),
        *expected,
    ]


def test_line_dedup_stage_drops_duplicate_one_and_two_line_documents(
    spark, small_dir, corpus
):
    texts = [
        make_random_text(60, 0),
        f"{make_random_text(200, 1)}\n\n{make_random_text(200, 2)}",
    ]
    assert rows_of(
        corpus_pipeline.deduplicate_lines(spark, corpus(texts * 2), small_dir)
    ) == list(enumerate(texts))


def test_removes_blank_lines_only_between_deleted_lines(corpus):
    texts = ["a\n\nb", "a\n\n \nb", "top\n\na\n\nb\n\nnew\n\na\n"]
    expected = [
        (0, texts[0], []),
        (1, "", [0, 1, 2, 3]),
        (2, "top\n\n\nnew\n\n", [2, 3, 4, 8]),
    ]
    assert rows_of(without_repeated_runs(corpus(texts), close_gaps=True)) == expected


def test_line_dedup_matches_brute_force_on_sample_data(spark, medium_dir, sample_texts):
    actual = rows_of(
        queries.deduplicated_lines(spark, medium_dir).select("doc_id", "text")
    )
    assert (
        dict(actual)
        == brute_force.remove_duplicate_line_spans(sample_texts, 1, close_gaps=True)
        != sample_texts
    )


@pytest.mark.parametrize("width, vocabulary", [(1, 4000), (6, 4), (20, 2)])
def test_passage_dedup_matches_brute_force(
    corpus, many_partitions, monkeypatch, width, vocabulary
):
    monkeypatch.setattr(substring_dedup, "BLOCK_WINDOWS", 7)
    monkeypatch.setattr(batches, "SLICE_BYTES", 4_000)
    shared_passage = make_random_text(60, 0)
    synthetic_texts = [
        f"{make_random_text(seed, seed, vocabulary)}\n{replace_random_words(shared_passage, seed % 3, seed)}"
        for seed in range(120)
    ]
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, "z " * (width + 1), "y x " * 90, *synthetic_texts]
    )
    expected = brute_force.remove_duplicate_word_spans(texts, width)
    for row in without_repeated_passages(corpus(texts), width).collect():
        assert split_words(row.text) == expected.pop(row.doc_id)
        assert (
            row.n_words
            == len(split_words(texts[row.doc_id]))
            == len(split_words(row.text)) + row.n_removed
        )
    assert not expected


def test_window_spanning_two_factors_maps_to_its_own_source(corpus):
    docs = corpus(["a b c d", "c d e f", "new\ta b c d e f  end\n"])
    assert rows_of(find_repeated_passages(docs, 3)) == [
        (2, 1, 5, 0, 0),
        (2, 3, 7, 1, 0),
    ]
    assert rows_of(without_repeated_passages(docs, 3))[2][1] == "new\tend\n"
    assert (
        rows_of(without_repeated_passages(docs, 3, keep_layout=False))[2][1]
        == "new end"
    )


def test_factors_align_to_word_boundaries(corpus):
    docs = corpus(["x a b c dd e", "xx a b c d e", "a b c d e", "b c d e"])
    assert rows_of(find_repeated_passages(docs, 3))[0] == (1, 1, 4, 0, 1)


def test_passage_dedup_matches_brute_force_on_sample_data(
    spark, medium_dir, sample_texts
):
    retained_words = brute_force.remove_duplicate_word_spans(sample_texts, 20)
    word_counts = {
        doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()
    }
    assert rows_of(queries.deduplicated_passages(spark, medium_dir)) == [
        (
            doc_id,
            n_words,
            n_words - len(retained_words[doc_id]),
            hashlib.sha256(" ".join(retained_words[doc_id]).encode()).hexdigest(),
        )
        for doc_id, n_words in word_counts.items()
    ]


def test_near_duplicate_clusters_match_brute_force_on_sample_data(
    spark, medium_dir, sample_texts
):
    assert rows_of(
        queries.near_copy_classes(spark, medium_dir)
    ) == brute_force.cluster_near_duplicates(sample_texts)


def test_finds_all_edges_with_dense_clusters_chains_and_shared_passages(
    corpus, many_partitions, monkeypatch
):
    monkeypatch.setattr(chosen_paths, "SMALL_BUCKET", 6)
    monkeypatch.setattr(chosen_paths, "FIRST_SPLITS", 2)
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", 32)
    monkeypatch.setattr(jaccard_join, "_MATRIX_COLUMNS", 100)
    dense_cluster = [
        replace_random_words(make_random_text(150, 1), seed % 4, seed)
        for seed in range(200)
    ]
    chain = [
        " ".join(make_random_text(900, 2).split()[start : start + 100])
        for start in range(0, 800, 8)
    ]
    shared_passage_texts = [
        f"{make_random_text(60, 3)} {make_random_text(50, seed)}"
        for seed in range(10, 160)
    ]
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *dense_cluster,
            *chain,
            *shared_passage_texts,
        ]
    )
    assert rows_of(
        similarity_classes(corpus(texts))
    ) == brute_force.cluster_near_duplicates(texts)


def test_dense_cluster_core_keeps_edges_without_pairwise_comparison(
    corpus, many_partitions, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", 16)
    monkeypatch.setattr(jaccard_join, "CROWD_TILES", 2)
    monkeypatch.setattr(
        jaccard_join, "_compared", comparison_spy := Mock(wraps=jaccard_join._compared)
    )
    tight_cluster = [f"{make_random_text(200, 4)} ending{i}" for i in range(100)]
    loose_cluster = [
        replace_random_words(make_random_text(150, 1), seed % 5, seed)
        for seed in range(150)
    ]
    chain = [
        " ".join(make_random_text(900, 2).split()[start : start + 100])
        for start in range(0, 800, 8)
    ]
    pair = [make_random_text(100, 5), make_random_text(99, 5)]
    texts = assign_random_ids(
        [*tight_cluster, *loose_cluster, *loose_cluster[:20], *chain, *pair]
    )
    assert rows_of(
        similarity_classes(corpus(texts))
    ) == brute_force.cluster_near_duplicates(texts)
    compared_shingle_counts = {
        texts[row.doc_id]: len(row.shingles) // 8
        for row in comparison_spy.call_args.args[0].collect()
    }
    assert compared_shingle_counts.keys() >= set(
        pair
    ) and compared_shingle_counts.keys().isdisjoint(tight_cluster)
    assert (
        max(compared_shingle_counts.get(text, 0) for text in loose_cluster) == 2 * 4 * 5
    ), "only what four edits take away and add"


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_meets_target_recall_at_similarity_threshold(corpus, recall):
    """Sharing 16 of 20 shingles is exactly the 80% Jaccard threshold; sharing 15 falls below it."""
    pairs = [
        (make_random_text(24, seed), make_random_text(20 if seed < 1000 else 19, seed))
        for seed in range(1200)
    ]
    actual = rows_of(
        similarity_classes(
            corpus([text for pair in pairs for text in pair]), recall=recall
        )
    )
    assert sum(n_links for _, _, n_links in actual[:2000]) >= 2000 * recall
    assert not any(n_links for _, _, n_links in actual[2000:])


def test_candidate_pair_from_multiple_paths_is_compared_once(corpus, monkeypatch):
    monkeypatch.setattr(
        chosen_paths,
        "computed_rows",
        comparison_spy := Mock(wraps=chosen_paths.computed_rows),
    )
    texts = [
        make_random_text(n_words, seed) for seed in range(30) for n_words in (200, 199)
    ]
    assert rows_of(similarity_classes(corpus(texts))) == [
        (doc_id, doc_id // 2 * 2, 1) for doc_id in range(60)
    ]
    assert comparison_spy.call_args.args[0].count() == 30


def test_keeps_lowest_doc_id_per_cluster(corpus):
    text = make_random_text(200, 0)
    deduplicated_df = remove_near_duplicates(
        corpus(
            {
                9: text,
                4: replace_random_words(text, 1, 0),
                7: text,
                8: replace_random_words(text, 40, 0),
            }
        )
    )
    assert [row[0] for row in rows_of(deduplicated_df)] == [4, 8]


def test_flags_near_duplicates_of_earlier_documents_within_any_version(table):
    text_a, text_b, text_c = (make_random_text(200, seed) for seed in range(3))
    before = [
        (-5, text_a),
        (3, replace_random_words(text_a, 1, 0)),
        (7, text_c),
        (7, text_c),
        (None, text_c),
        (9, None),
        (2**62 + 1, text_a),
    ]
    after = [
        (-5, "short"),
        (3, "what was left"),
        (8, text_c),
        (9, ""),
        (10, ""),
        (2**62, text_b),
        (2**62 + 1, text_b),
    ]
    conflicting_columns = ["0 AS owner", "0 AS version", "0 AS class_id"]
    versions = [
        table(rows, "doc_id long, text string").selectExpr("*", *conflicting_columns)
        for rows in (before, after)
    ]
    assert rows_of(find_near_duplicates_in_versions(versions)) == [
        (3,),
        (2**62 + 1,),
    ], "8 equals 7 only across versions"


def test_connected_components_resolves_long_paths_across_tasks(table, monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 100)
    nodes = random.Random(0).sample(range(10**6), 600)
    paths = [nodes[:500], nodes[500:]]
    edges = table(
        [pair for path in paths for pair in zip(path, path[1:])], "node long, peer long"
    )
    assert rows_of(connected_components(edges)) == sorted(
        (node, min(path)) for path in paths for node in path
    )
