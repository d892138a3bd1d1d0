"""Benchmark decontamination: find the documents that contain benchmark items.

Each item's question and answer are indexed separately with BM25 weights. Every passage of every document is used as a
query and retrieves each part that reaches the minimum score a contaminated passage could have. Candidates are then
verified: enough of the question or answer must appear verbatim within a span determined by the item's length.
Retrieval is therefore only an optimization, and no result depends on other items. Case and punctuation are ignored.

The index is sent to the executors, so the search does not shuffle any text. A large benchmark is sharded into several
indexes of bounded size, with one pass over the documents per shard.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.matrices import to_arrays
from creditloom.llm.batches import (
    Columns,
    computed_rows,
    parent_indices,
    index_in_sorted,
    sorted_unique,
    flatten_lists,
    with_batch_columns,
)
from creditloom.llm.block_max_wand import InvertedIndex
from creditloom.llm.documents import (
    deduplicate_by_id,
    select_id_and_text,
    sanitize_text,
    join_doc_results,
)
from creditloom.llm.leak_rule import ContaminationCriteria
from creditloom.llm.shuffles import materialize, with_group_stats
from creditloom.llm.words import TextChunks, hash_strings, hash_windows
from creditloom.sources.tables import local_table

# Standard BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75

_LEAK_FIELDS = ("doc_id", "item_id", "score", "question_overlap", "answer_overlap")
_LEAK_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
_EPSILON = 1e-9


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into an ``answer`` (the last sentence or line) and a ``question`` (the rest).

    A single-sentence item becomes a question with an empty answer.
    """
    text = sanitize_text()
    question = F.coalesce(
        F.nullif(
            F.regexp_extract(text, r"(?s)^.*(?:[.?!]\s|\n)(?=\s*\S)", 0), F.lit("")
        ),
        text,
    )
    return benchmark.select(
        "item_id",
        question.alias("question"),
        F.substr(text, F.length(question) + 1).alias("answer"),
    )


def with_contamination(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Add a ``leaks`` column listing the items found in each document, with the score and overlaps of the best span.

    The best span covers the most words of the item, with ties going to the earliest. Its score is the fraction of the
    item's BM25 weight that it covers.

    ``items`` has the columns ``item_id``, ``question`` and ``answer``. Null texts are treated as empty, duplicate
    items count once, and an item with no words matches nothing. A part with no words has a null overlap. Documents
    with a null id are dropped and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs)
    leaks_agg = F.array_sort(F.collect_list(F.struct(*_LEAK_FIELDS[1:]))).alias("leaks")
    annotated = join_doc_results(
        docs,
        _find_contamination(docs, items, criteria).groupBy("doc_id").agg(leaks_agg),
    )
    return annotated.withColumn("leaks", F.coalesce("leaks", F.array()))


def remove_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return the documents in which :func:`with_contamination` finds no items, keeping all columns."""
    docs = deduplicate_by_id(docs)
    return docs.join(
        _find_contamination(docs, items, criteria)
        .select("doc_id")
        .hint("shuffle_hash"),
        "doc_id",
        "left_anti",
    )


def _find_contamination(
    docs: DataFrame, items: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    items = materialize(
        _tokenize_items(items).filter(F.size("words") > 0), "benchmark-items"
    )
    n_items, n_words = items.agg(F.count("*"), F.sum(F.size("words"))).first()
    results = [local_table(docs.sparkSession, [], _LEAK_SCHEMA)]
    if n_items:
        weighted = materialize(
            items.join(_weights(items, n_items, n_words / n_items), "item"),
            "benchmark-weights",
        )
        n_shards = -(-n_words // criteria.index_words)
        for shard_id in range(n_shards):
            shard = weighted.filter(
                F.pmod("item", F.lit(n_shards)) == shard_id
            ).toArrow()
            if shard.num_rows:
                searcher = _ContaminationSearcher(shard.sort_by("item"), criteria)
                results.append(
                    materialize(
                        computed_rows(
                            select_id_and_text(docs), searcher.leaks, _LEAK_SCHEMA
                        ),
                        "leaks",
                    )
                )
    return reduce(DataFrame.union, results)


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return each distinct item with a hash key ``item``, its hashed ``words`` and its question's word count."""

    def tokenize(batch: pa.RecordBatch) -> Columns:
        return {part: _hash_terms(batch[part]) for part in ("question", "answer")}

    parts = [sanitize_text(part).alias(part) for part in ("question", "answer")]
    distinct = items.select(F.col("item_id").cast("long"), *parts).distinct()
    tokenized = with_batch_columns(
        distinct,
        tokenize,
        ["question", "answer"],
        "question array<long>, answer array<long>",
    )
    return tokenized.select(
        F.xxhash64("item_id", F.size("question"), "question", "answer").alias("item"),
        "item_id",
        F.concat("question", "answer").alias("words"),
        F.size("question").alias("n_question"),
    ).dropDuplicates(["item"])


def _hash_terms(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase alphanumeric tokens and hash them."""
    tokens = pc.split_pattern_regex(
        pc.utf8_lower(pc.replace_substring(texts, "ß", "ss")), r"[^\pL\pM\pN]+"
    )
    hashes, offsets = flatten_lists(hash_strings(tokens))
    return to_arrays(hashes.view(np.int64), np.diff(offsets))


def _weights(items: DataFrame, n_items: int, mean_length: float) -> DataFrame:
    """Compute each item's ``postings``: its distinct terms with their BM25 weights, normalized to sum to 1."""
    occurrences = items.select(
        "item", F.size("words").alias("length"), F.explode("words").alias("term")
    )
    term_counts = with_group_stats(
        occurrences.groupBy("item", "length", "term").count(), "term", F.col("item")
    )
    doc_freq = F.col("group_total")
    term_freq = F.col("count")
    idf = F.log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = (
        idf
        * term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * F.col("length") / mean_length))
    )
    normalized = term_counts.select(
        "item",
        "term",
        (weight / F.sum(weight).over(Window.partitionBy("item"))).alias("weight"),
    )
    return normalized.groupBy("item").agg(
        F.collect_list(F.struct("term", "weight")).alias("postings")
    )


class _ContaminationSearcher:
    """Searches documents for one shard of benchmark items, using an inverted index and the items' words.

    Passages are sliding windows two strides long, starting at every stride. No item's span exceeds a stride, so every
    span fits entirely in some passage. Index entry ``2 * item`` is an item's question and ``2 * item + 1`` its answer.
    """

    def __init__(self, items: pa.Table, criteria: ContaminationCriteria) -> None:
        self._test = criteria
        self._item_ids = items["item_id"].to_pylist()
        self._n_question = items["n_question"].to_numpy()
        postings = items["postings"].combine_chunks()
        hashes, weights = (field.to_numpy() for field in postings.flatten().flatten())
        self._vocabulary, terms = np.unique(hashes, return_inverse=True)
        words, self._word_starts = flatten_lists(items["words"].combine_chunks())
        self._words = np.searchsorted(self._vocabulary, words)
        self._stride = (
            criteria.span(np.diff(self._word_starts).max()) + criteria.gram_words
        )

        item_indices = parent_indices(np.diff(self._word_starts))
        keys = (
            postings.value_parent_indices().to_numpy() * len(self._vocabulary) + terms
        )
        order = keys.argsort()
        self._weights = weights[order][
            index_in_sorted(
                keys[order], item_indices * len(self._vocabulary) + self._words
            )
        ]
        is_answer = (
            np.arange(len(words)) - self._word_starts[item_indices]
            >= self._n_question[item_indices]
        )
        entries = 2 * item_indices + is_answer

        # A short part only triggers a match if the whole item matches, so skip it when the other part is longer.
        sizes = np.bincount(entries, minlength=2 * len(items)).reshape(-1, 2)
        is_indexed = (
            (sizes >= criteria.gram_words) | (sizes == sizes.max(axis=1, keepdims=True))
        ).ravel()[entries]
        entries, words = entries[is_indexed], self._words[is_indexed]
        self._index = self._indexed(entries, words, self._weights[is_indexed])
        widths = np.minimum(sizes, criteria.gram_words).ravel()[entries]
        self._grams = {
            width: _distinct_ngram_hashes(words, entries, widths == width, width)
            for width in np.unique(widths)
        }

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        """Return one row per document and benchmark item found in it."""
        chunks = TextChunks.of(batch["text"], at_punctuation=True)
        hashes, offsets = flatten_lists(_hash_terms(chunks.distinct))
        chunk_term_ids = to_arrays(
            index_in_sorted(self._vocabulary, hashes).astype(np.int32), np.diff(offsets)
        )
        terms, offsets = flatten_lists(chunks.assemble(chunk_term_ids))

        best_coverage = {}
        for row, passage, item in self._retrieve(terms, offsets):
            parts = np.split(
                self._words[slice(*self._word_starts[item : item + 2])],
                [self._n_question[item]],
            )
            covered = self._test.leaked_words(
                [part.tolist() for part in parts], passage.tolist()
            )
            if covered.sum() > np.sum(best_coverage.get((row, item), 0)):
                best_coverage[row, item] = covered
        doc_ids = batch["doc_id"].to_numpy()
        leaks = [
            (doc_ids[row], self._item_ids[item], *self._evidence(item, mask))
            for (row, item), mask in best_coverage.items()
        ]
        return {
            name: [leak[i] for leak in leaks] for i, name in enumerate(_LEAK_FIELDS)
        }

    def _indexed(
        self, entries: np.ndarray, words: np.ndarray, weights: np.ndarray
    ) -> InvertedIndex:
        """Build the inverted index, scaling weights so that any passage contaminated by an entry scores at least 1.

        A term's weight is split evenly across its occurrences. The lower bound on a match's score is the total weight
        of the lowest-weighted ``min_overlap`` fraction of the entry's occurrences.
        """
        keys = entries * len(self._vocabulary) + words
        _, first_indices, posting_ids, term_freqs = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        word_weights = weights / term_freqs[posting_ids]
        sizes = np.bincount(entries)
        n_required = np.maximum(np.ceil(self._test.min_overlap * sizes - _EPSILON), 1)
        is_required = (
            np.arange(len(entries)) < (sizes.cumsum() - sizes + n_required)[entries]
        )
        min_scores = np.bincount(
            entries, word_weights[np.lexsort((word_weights, entries))] * is_required
        )
        return InvertedIndex(
            words[first_indices],
            entries[first_indices],
            weights[first_indices] / min_scores[entries[first_indices]],
        )

    def _retrieve(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield ``(row, passage terms, item)`` for every hit, in text order. Out-of-vocabulary terms have id -1."""
        lengths = np.diff(offsets)
        n_passages = np.maximum(-(-lengths // self._stride) - 1, 1)
        first_passage = n_passages.cumsum() - n_passages
        positions = self._in_shared_grams(terms)
        row = parent_indices(lengths)[positions]
        stride_index = (positions - offsets[row]) // self._stride
        passage_ids = (
            first_passage[row] + np.clip(stride_index - lag, 0, n_passages[row] - 1)
            for lag in (0, 1)
        )
        pairs = sorted_unique(
            np.concatenate(
                [
                    passage * self._index.n_terms + terms[positions]
                    for passage in passage_ids
                ]
            )
        )

        passage_to_row = parent_indices(n_passages)
        hits = self._index.search(*np.divmod(pairs, self._index.n_terms), 1 - _EPSILON)
        for passage, item in sorted(
            {(passage, entry // 2) for passage, entry, _ in hits}
        ):
            row = passage_to_row[passage]
            start = offsets[row] + (passage - first_passage[row]) * self._stride
            yield row, terms[
                start : min(start + 2 * self._stride, offsets[row + 1])
            ], item

    def _in_shared_grams(self, terms: np.ndarray) -> np.ndarray:
        """Return the positions of terms within a benchmark n-gram. Only these terms can cover an item's words."""
        positions = []
        for width, ngrams in self._grams.items():
            is_shared = pc.is_in(
                hash_windows(to_arrays(terms.astype(np.uint64)[None]), width).flatten(),
                ngrams,
            )
            positions.append(
                np.add.outer(
                    np.flatnonzero(np.asarray(is_shared)), np.arange(width)
                ).ravel()
            )
        return sorted_unique(np.concatenate(positions))

    def _evidence(self, item: int, covered: np.ndarray) -> list[float | None]:
        """Return the fraction of the item's weight on covered terms, followed by the covered fraction of each part."""
        item_slice = slice(*self._word_starts[item : item + 2])
        _, first_indices = np.unique(
            self._words[item_slice][covered], return_index=True
        )
        overlaps = (
            part.mean() if part.size else None
            for part in np.split(covered, [self._n_question[item]])
        )
        return [self._weights[item_slice][covered][first_indices].sum(), *overlaps]


def _distinct_ngram_hashes(
    words: np.ndarray, entries: np.ndarray, mask: np.ndarray, width: int
) -> pa.Array:
    """Return the distinct n-gram hashes of the words selected by ``mask``. N-grams never cross entry boundaries."""
    parts = to_arrays(words[mask].astype(np.uint64), np.bincount(entries[mask]))
    return hash_windows(parts, width).flatten().unique()
