"""Lexicon and regex labeling functions for toxicity, and feature extraction for the classifier.

The built-in labeling functions cover English. Additional lexicons, in any language, are learned from labeled documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creditloom.functions.matrices import to_arrays
from creditloom.llm.batches import (
    Columns,
    to_object_array,
    computed_rows,
    parent_indices,
    flatten_lists,
)
from creditloom.llm.shuffles import materialize
from creditloom.llm.words import HASH_BASE, TextChunks

# Built-in lexicons of insults and profanity.
INSULTS = (
    "clown clowns coward cretin disgusting dumb fool fools idiot idiotic idiots imbecile jerk liar loser losers "
    "moron morons pathetic scum stupid trash ugly useless vermin worthless"
).split()
PROFANITY = "asshole assholes bastard bastards bitch bullshit crap fuck fucked fucker fucking prick shit shitty".split()
# RE2 patterns for abuse that single-word lookups cannot detect.
PATTERNS = {
    "name calling": rf"(?i)\byou(?:'re| are)?(?: such| so)?(?: an?)? (?:{'|'.join(INSULTS + PROFANITY)})\b",
    "threat": r"(?i)\b(?:kill|hurt|beat|shoot|strangle) you(?:rself)?\b|\b(?:hope you|go) die\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody likes you|i hate you)\b",
    "masked word": r"\b[A-Za-z]{1,3}[*$#]{1,4}(?:k|ck|t|ch|ing|ed|er|hole)\b",
    "shouting": r"[A-Z]{2,}(?: [A-Z]{2,}){2,}!",
}
# Minimum hits per word for a built-in lexicon or a pattern to vote.
MIN_RATE = 0.001

STEM_LETTERS = (4, 5, 6, 7)
N_LEARNED_LEXICONS = 6
WORD_SLOTS = 64
# A term is learned if both its toxic-to-clean frequency ratio and its G-statistic reach these thresholds. A neutral
# term reaches this G-statistic by chance about once in 10,000 times.
_MIN_RATE_RATIO, _MIN_EVIDENCE = 5, 15


@dataclass(frozen=True)
class LexiconLabeler:
    """A lexicon of lowercase ``words`` and prefix ``stems`` that votes at ``min_rate`` or more hits per word."""

    words: Sequence[str]
    stems: Sequence[str] = ()
    min_rate: float = MIN_RATE


@dataclass(frozen=True)
class LabelingFunctions:
    """Named lexicons and patterns, each of which votes toxic or abstains.

    An additional labeling function, listed first, pools the hits of all lexicons. It votes clean if the hits per word
    are below ``pooled_rate``, and otherwise votes toxic if there are at least two hits.
    """

    lexicons: Mapping[str, LexiconLabeler] = field(
        default_factory=lambda: {
            "insults": LexiconLabeler(INSULTS),
            "profanity": LexiconLabeler(PROFANITY),
        }
    )
    patterns: Mapping[str, str] = field(default_factory=lambda: PATTERNS)
    pooled_rate: float = MIN_RATE

    @property
    def names(self) -> list[str]:
        """The labeling function names, in vote column order."""
        return ["all lexicons", *self.lexicons, *self.patterns]

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in the column order returned by :meth:`describe`."""
        metrics = [
            f"{metric} of {name}"
            for metric in ("hits", "density")
            for name in self.names
        ]
        return [
            *metrics,
            "length",
            "any hit",
            "several hits",
            *(f"word slot {slot}" for slot in range(WORD_SLOTS)),
        ]

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vote and feature matrices, with one row per text. Matched words are encoded by feature hashing."""
        vocabulary, word_ids, n_words = _words(texts)
        lexicon_masks = self._listed(vocabulary)
        is_hit = lexicon_masks[0][word_ids]
        hit_rows = parent_indices(n_words)[is_hit]
        hit_word_ids = word_ids[is_hit]
        lexicon_hits = [
            np.bincount(hit_rows, mask[hit_word_ids], len(texts))
            for mask in lexicon_masks
        ]
        pattern_hits = [
            pc.count_substring_regex(texts, pattern).to_numpy()
            for pattern in self.patterns.values()
        ]
        hits = np.column_stack(lexicon_hits + pattern_hits)

        rates = [
            self.pooled_rate,
            *(lex.min_rate for lex in self.lexicons.values()),
            *[MIN_RATE] * len(self.patterns),
        ]
        min_hits = np.maximum(np.outer(n_words, rates), 1)
        votes = (hits >= min_hits).astype(np.int8)
        votes[:, 0] = np.where(votes[:, 0], hits[:, 0] > 1, -1)

        unique_ids, inverse = np.unique(hit_word_ids, return_inverse=True)
        flat_indices = (
            hit_rows * WORD_SLOTS
            + (_hashes(vocabulary.take(unique_ids)) % WORD_SLOTS).astype(int)[inverse]
        )
        slots = np.bincount(flat_indices, minlength=len(texts) * WORD_SLOTS).reshape(
            len(texts), WORD_SLOTS
        )
        log_counts = np.log1p(np.column_stack([hits, hits / min_hits, n_words]))
        return votes, np.hstack(
            [log_counts, hits[:, :1] > [0, 1], slots / np.maximum(hits[:, :1], 1)],
            dtype=np.float32,
        )

    def _listed(self, vocabulary: pa.StringArray) -> np.ndarray:
        """Return membership masks over the vocabulary: first for the union of all lexicons, then for each lexicon."""
        prefixes = [
            pc.utf8_slice_codeunits(vocabulary, 0, n_letters)
            for n_letters in STEM_LETTERS
        ]

        def match_lexicon(lexicon: LexiconLabeler) -> np.ndarray:
            lookups = [
                (vocabulary, lexicon.words),
                *((prefix, lexicon.stems) for prefix in prefixes if lexicon.stems),
            ]
            return np.any(
                [
                    np.asarray(pc.is_in(keys, pa.array(terms, pa.string())))
                    for keys, terms in lookups
                ],
                axis=0,
            )

        masks = np.array([match_lexicon(lexicon) for lexicon in self.lexicons.values()])
        return np.vstack([masks.any(axis=0), masks])


def learn_labeling_functions(
    labeled_df: DataFrame,
    max_terms: int,
    built_in: LabelingFunctions = LabelingFunctions(),
) -> LabelingFunctions:
    """Extend ``built_in`` with lexicons of toxic terms learned from ``text`` and boolean ``is_toxic`` columns.

    All rows are counted. Whole words are tested first, then the stems of words too rare to be significant alone. The
    top ``max_terms`` of each kind by G-statistic are assigned round-robin to lexicons of roughly equal weight.
    """
    occurrences_df = computed_rows(
        labeled_df, _count_word_occurrences, "term string, context long, n_clean long"
    )
    counts_df = occurrences_df.groupBy("term").agg(
        F.count_distinct("context").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
    )
    counts_df = materialize(counts_df, "toxicity-tallies")
    total_toxic, total_clean = counts_df.agg(F.sum("n_toxic"), F.sum("n_clean")).first()
    if not (total_toxic and total_clean):
        return built_in

    g_statistic = _evidence(total_toxic / (total_toxic + total_clean))
    is_overrepresented = (
        F.col("n_toxic") / total_toxic
        >= _MIN_RATE_RATIO * F.col("n_clean") / total_clean
    )
    is_significant = is_overrepresented & (g_statistic >= _MIN_EVIDENCE)
    stems = F.array_compact(
        F.array(
            *(
                F.when(F.length("term") >= n, F.left("term", F.lit(n)))
                for n in STEM_LETTERS
            )
        )
    )
    stems_df = (
        counts_df.filter(~is_significant)
        .withColumn("term", F.explode(stems))
        .groupBy("term")
        .sum()
        .toDF(*counts_df.columns)
    )

    def collect_top_terms(candidates_df: DataFrame, is_stem: bool) -> list[Row]:
        top_df = (
            candidates_df.filter(is_significant)
            .orderBy(g_statistic.desc(), "term")
            .limit(max_terms)
        )
        return top_df.withColumn("is_stem", F.lit(is_stem)).collect()

    def build_lexicon(rows: Sequence[Row]) -> LexiconLabeler:
        # The threshold is the logarithmic mean of the two rates, where a hit count is equally likely in either class.
        toxic_rate = sum(row.n_toxic for row in rows) / total_toxic
        clean_rate = min(
            (sum(row.n_clean for row in rows) + 1) / total_clean,
            toxic_rate / _MIN_RATE_RATIO,
        )
        words, prefixes = (
            [row.term for row in rows if row.is_stem == is_stem]
            for is_stem in (False, True)
        )
        return LexiconLabeler(
            words, prefixes, (toxic_rate - clean_rate) / np.log(toxic_rate / clean_rate)
        )

    terms = collect_top_terms(counts_df, False) + collect_top_terms(stems_df, True)
    groups = filter(
        None,
        (terms[offset::N_LEARNED_LEXICONS] for offset in range(N_LEARNED_LEXICONS)),
    )
    learned = {
        f"learned {i}": build_lexicon(group) for i, group in enumerate(groups, start=1)
    }
    return (
        LabelingFunctions(
            {**built_in.lexicons, **learned},
            built_in.patterns,
            build_lexicon(terms).min_rate,
        )
        if terms
        else built_in
    )


def _evidence(toxic_share: float) -> Column:
    """Return a term's G-statistic under the null hypothesis that ``toxic_share`` of its occurrences are toxic."""
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    classes = [(n_toxic, toxic_share), (n_clean, 1 - toxic_share)]
    return 2 * sum(
        F.when(n > 0, n * F.log(n / (n_toxic + n_clean) / share)).otherwise(0)
        for n, share in classes
    )


def _count_word_occurrences(rows: pa.RecordBatch) -> Columns:
    """Return each word's count in clean texts, and a ``context`` hash for each occurrence in a toxic text.

    Counting distinct contexts prevents duplicates of one toxic text from making all of its words look toxic.
    """
    vocabulary, word_ids, n_words = _words(rows["text"])
    is_toxic = np.asarray(rows["is_toxic"]).repeat(n_words)
    n_clean = np.bincount(word_ids[~is_toxic], minlength=len(vocabulary))
    clean_ids = np.flatnonzero(n_clean)
    toxic_ids = word_ids[is_toxic]
    text_indices = parent_indices(n_words)[is_toxic]
    hashes = _hashes(vocabulary.take(toxic_ids))
    prev_hashes, next_hashes = np.zeros((2, len(toxic_ids)), np.uint64)
    prev_hashes[1:], next_hashes[:-1] = (
        h * (text_indices[1:] == text_indices[:-1]) for h in (hashes[:-1], hashes[1:])
    )
    contexts = pa.array((prev_hashes * HASH_BASE + next_hashes).view(np.int64))
    return {
        "term": vocabulary.take(np.concatenate([clean_ids, toxic_ids])),
        "context": pa.concat_arrays([pa.nulls(len(clean_ids), pa.int64()), contexts]),
        "n_clean": np.concatenate([n_clean[clean_ids], np.zeros(len(toxic_ids), int)]),
    }


def _words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Split texts into lowercase letter runs. Return the vocabulary, flattened word ids and word count per text."""
    chunks = TextChunks.of(texts, at_punctuation=True)
    runs = pc.split_pattern_regex(pc.utf8_lower(chunks.distinct), r"[^\pL\pM]+")
    is_nonempty = pc.binary_length(runs.flatten()).to_numpy() > 0
    encoded = runs.flatten().filter(is_nonempty).dictionary_encode()
    words_per_chunk = np.bincount(
        runs.value_parent_indices().to_numpy()[is_nonempty], minlength=len(runs)
    )
    word_ids, offsets = flatten_lists(
        chunks.assemble(to_arrays(encoded.indices.to_numpy(), words_per_chunk))
    )
    return encoded.dictionary, word_ids, np.diff(offsets)


def _hashes(words: pa.StringArray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_object_array(words.cast(pa.binary()))),
        np.uint64,
    )
