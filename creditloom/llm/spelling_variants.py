"""Group rare spellings under frequent words at edit distance one.

Neighbours are the word pairs that :mod:`~creditloom.llm.automata` accepts when it composes the vocabulary's minimal
acceptor with a one-edit transducer and the acceptor again. A large vocabulary does not fit in a single task, so the
automaton is given many initial states, and Spark partitions the words by initial state.

An initial state represents a word length and a window of positions in which two words first differ. Such words match
before and after the window, so they share a ``frame`` (prefix plus suffix), and the automaton only needs to read the
``core`` in between. Windows are bisected until every partition is small and its cores are short. Each pair belongs to
exactly one partition, however many words share a prefix or suffix. Pairs are aggregated locally and never shuffled.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.automata import Acceptor, find_one_edit_pairs, to_code_point_matrix
from creditloom.llm.batches import Columns, computed_rows
from creditloom.llm.documents import sanitize_text
from creditloom.llm.shuffles import materialize
from creditloom.operators.joins import join_lookup_table

# ASCII letters and the upper quarter of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_WORD_LENGTH = 7
# These limits do not affect results. A single-position window is never bisected; the alphabet bounds its partition size.
PARTITION_WORDS, WINDOW_PLACES = 20_000, 16

_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTITION_KEYS = ["length", "start", "end", "frame"]
_NEIGHBOURHOOD_SCHEMA = (
    "word string, n long, n_near long, best_word string, best_n long"
)


def explode_words(
    docs: DataFrame, min_letters: int = MIN_WORD_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each maximal run of at least ``min_letters`` letters, lowercasing only A-Z.

    Null and empty texts produce no rows. Every input row is processed, regardless of its id.
    """
    matches = F.regexp_extract_all(
        sanitize_text(), F.lit(f"[{letters}]{{{min_letters},}}"), 0
    )
    raw_word = F.col("run")
    is_ascii = F.octet_length(raw_word) == F.length(raw_word)
    word = F.when(is_ascii, F.lower(raw_word)).otherwise(
        F.translate(raw_word, _UPPERCASE_LETTERS, _UPPERCASE_LETTERS.lower())
    )
    return docs.select("doc_id", F.explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_letters: int = MIN_WORD_LENGTH,
    min_count: int = 2,
    dominance: float = 10,
) -> DataFrame:
    """Return one row per distinct non-null ``word`` with at least ``min_letters`` code points and ``min_count`` occurrences.

    ``n`` is the word's frequency, and ``n_near`` counts its neighbours: words that differ by one inserted, deleted or
    substituted code point. The most frequent neighbour, with ties broken by code point order, is its canonical ``form``
    if it occurs at least ``dominance`` times as often; ``form_n`` is that neighbour's frequency. Otherwise both are
    null. Following ``form`` transitively gives the ``root``, which identifies the group. Word length is unbounded, and
    empty input gives empty output.
    """
    if dominance <= 1:
        raise ValueError("A form must be more frequent than its variants.")
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(
        counts.filter((F.col("n") >= min_count) & (F.length("word") >= min_letters)),
        "vocabulary",
    )
    best_neighbour = F.when(
        F.col("n_near") > 0, F.struct((-F.col("best_n")).alias("rarity"), "best_word")
    )
    neighbour_stats = (
        vocabulary.unionByName(
            _find_neighbours(vocabulary, min_letters), allowMissingColumns=True
        )
        .groupBy("word", "n")
        .agg(
            F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
            F.min(best_neighbour).alias("best"),
        )
    )
    form = F.when(-F.col("best.rarity") >= dominance * F.col("n"), F.col("best"))
    forms_df = materialize(
        neighbour_stats.withColumns(
            {"form": form["best_word"], "form_n": -form["rarity"]}
        ).drop("best"),
        "forms",
    )
    roots_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return roots_df.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _find_neighbours(vocabulary: DataFrame, min_letters: int) -> DataFrame:
    """Return each word's neighbour count and most frequent neighbour, for each partition in which it has any."""
    # Pairs are keyed by the shorter word's length, so each word is emitted under both its length and its length - 1.
    length = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    candidates = vocabulary.select("word", "n", length).filter(
        F.col("length") >= min_letters
    )
    candidates = candidates.withColumns({"start": F.lit(0), "end": F.col("length") + 1})
    neighbour_dfs = []
    while candidates is not None:
        ready_df, candidates = _split_by_partition_size(_bisect_windows(candidates))
        core = F.expr("substr(word, start + 1, length(word) - length(frame))").alias(
            "core"
        )
        grouped_df = ready_df.groupBy(_PARTITION_KEYS).agg(
            F.sort_array(F.collect_list(F.struct(core, "word", "n"))).alias("words")
        )
        multi_word_df = grouped_df.filter(F.size("words") > 1).select(
            "length", F.expr("end - start AS places"), "words"
        )
        neighbour_dfs.append(
            materialize(
                computed_rows(
                    multi_word_df, _count_near_duplicate_words, _NEIGHBOURHOOD_SCHEMA
                ),
                "near-words",
            )
        )
    return reduce(DataFrame.union, neighbour_dfs)


def _bisect_windows(candidates: DataFrame) -> DataFrame:
    """Emit each candidate once per half of its window, with the prefix and suffix around that half as its ``frame``."""
    midpoint_expr = "int((start + end) DIV 2)"
    halves_expr = f"inline(array(struct(start, {midpoint_expr} AS end), struct({midpoint_expr} AS start, end)))"
    frame = F.expr("left(word, start) || right(word, length - end)")
    return candidates.selectExpr("word", "n", "length", halves_expr).withColumn(
        "frame", frame
    )


def _split_by_partition_size(
    candidates: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Split candidates into those in partitions ready to search and those that need further bisection (None if none do).

    An oversized partition whose words all match within the window is dropped, since no pair can first differ there.
    Partitions are counted by a hash of their keys, so the table of oversized ones stays small even for very long words.
    """
    window_size = F.expr("end - start").alias("places")
    keyed_df = candidates.select(
        "*", F.xxhash64(*_PARTITION_KEYS).alias("key"), window_size
    )
    window_hash = F.expr("xxhash64(substr(word, start + 1, places))")
    aggregates = F.count("*").alias("size"), (
        F.min(window_hash) < F.max(window_hash)
    ).alias("varies")
    is_large = f"places > {WINDOW_PLACES} OR (places > 1 AND size > {PARTITION_WORDS})"
    large_partitions = materialize(
        keyed_df.groupBy("key", "places")
        .agg(*aggregates)
        .filter(is_large)
        .drop("size"),
        "large-partitions",
    )
    flagged_df = join_lookup_table(
        keyed_df, large_partitions, ["key", "places"], spread_by="word"
    )
    remaining_df = (
        None
        if large_partitions.filter("varies").isEmpty()
        else materialize(flagged_df.filter("varies"), "large-members")
    )
    return flagged_df.filter("varies IS NULL"), remaining_df


def _count_near_duplicate_words(partitions: pa.RecordBatch) -> Columns:
    """Run one automaton with an initial state per partition, and aggregate the pairs that belong to each partition."""
    cores, words, counts = partitions["words"].flatten().flatten()
    sizes = partitions["words"].value_lengths().to_numpy()
    lengths, window_sizes = (
        partitions[name].to_numpy().repeat(sizes) for name in ("length", "places")
    )
    code_points = to_code_point_matrix(cores)
    left, right = find_one_edit_pairs(Acceptor.of(code_points, sizes.cumsum() - sizes))

    window_chars = code_points * (
        np.arange(code_points.shape[1]) < window_sizes[:, None]
    )
    window_ids = (window_chars != np.roll(window_chars, 1, axis=0)).any(axis=1).cumsum()
    in_partition = (pc.utf8_length(words).to_numpy() == lengths)[right] & (
        window_ids[left] != window_ids[right]
    )
    word_indices = np.concatenate([left[in_partition], right[in_partition]])
    neighbour_indices = np.concatenate([right[in_partition], left[in_partition]])

    frequency_order = pc.sort_indices(
        pa.table({"n": counts, "word": words}),
        [("n", "descending"), ("word", "ascending")],
    )
    n_near = np.bincount(word_indices, minlength=len(words))
    best_rank = np.full(len(words), len(words))
    np.minimum.at(
        best_rank, word_indices, frequency_order.to_numpy().argsort()[neighbour_indices]
    )
    matched_indices = np.flatnonzero(n_near)
    best_indices = frequency_order.take(best_rank[matched_indices])
    word_columns = {
        "word": words.take(matched_indices),
        "n": counts.take(matched_indices),
        "n_near": n_near[matched_indices],
    }
    return word_columns | {
        "best_word": words.take(best_indices),
        "best_n": counts.take(best_indices),
    }


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form by pointer jumping, which doubles the distance on each iteration."""
    links = forms_df.filter("form IS NOT NULL").select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined_df = materialize(
            links.join(links.toDF("root", "further"), "root", "left"), "roots"
        )
        links = joined_df.select("word", F.coalesce("further", "root").alias("root"))
        if joined_df.filter("further IS NOT NULL").isEmpty():
            return links
