"""The two views of a document that the quality classifier learns from: what it says, and what kind of page it is."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.matrices import to_arrays
from creditloom.llm.batches import (
    Columns,
    to_object_array,
    parent_indices,
    index_in_sorted,
    sorted_unique,
    flatten_lists,
    with_batch_columns,
)
from creditloom.llm.documents import sanitize_text
from creditloom.llm.shuffles import materialize
from creditloom.llm.words import TextChunks, hash_strings

VIEWS = ("text", "page")
# The categorical page columns, and the number of hash buckets used to one-hot encode each.
CATEGORY_HASH_BUCKETS = {"source": 32, "lang": 8}

_STEM_LENGTH = 5
# A term that is independent of the label reaches this G-statistic with a probability of about 1e-5.
_MIN_G_STATISTIC = 20
_TERM_HASH_BUCKETS = 16


@dataclass(frozen=True)
class Vocabulary:
    """The sorted hashes of the terms counted by the text view, and the feature column index of each."""

    terms: np.ndarray
    columns: np.ndarray
    n_columns: int


def select_informative_terms(
    labelled: DataFrame, labels: Sequence[str], terms_per_label: int
) -> Vocabulary:
    """Build a vocabulary of all terms whose presence is associated with a label, according to the G-test.

    Each label's top ``terms_per_label`` terms get dedicated columns. The rest are hashed into ``_TERM_HASH_BUCKETS``
    columns for the label and value they predict most strongly, so terms that share a column never cancel out.
    """

    def extract_terms(batch: pa.RecordBatch) -> Columns:
        chunks = TextChunks.of(batch["text"])
        return {"terms": chunks.assemble(_hash_terms(chunks.distinct))}

    label_aggs = [
        F.struct(F.count(label).alias("n"), F.sum(label).alias("yes")).alias(label)
        for label in labels
    ]
    tokenized = with_batch_columns(
        labelled, extract_terms, ["text"], "terms array<long>"
    )
    doc_terms = tokenized.select(
        *labels, F.explode(F.array_distinct("terms")).alias("term")
    )
    term_counts = materialize(
        doc_terms.groupBy("term").agg(*label_aggs), "term-tallies"
    )
    totals = labelled.agg(*label_aggs).first()

    top_terms, scored_terms = set(), []
    for label_index, label in enumerate(labels):
        n, n_pos = F.col(label)["n"], F.col(label)["yes"]
        total_n = F.lit(totals[label].n)
        total_pos = F.lit(totals[label].yes or 0.0)
        g_statistic = 2 * (
            _log_likelihood(n_pos, n)
            + _log_likelihood(total_pos - n_pos, total_n - n)
            - _log_likelihood(total_pos, total_n)
        )
        significant = term_counts.filter((n > 0) & (g_statistic >= _MIN_G_STATISTIC))
        rows = significant.select(
            "term",
            g_statistic.alias("evidence"),
            (n_pos * total_n > total_pos * n).alias("is_for"),
        ).collect()
        top_terms.update(
            row.term
            for row in sorted(rows, key=lambda row: (-row.evidence, row.term))[
                :terms_per_label
            ]
        )
        scored_terms += [
            (row.evidence, row.term, 2 * label_index + row.is_for) for row in rows
        ]

    # A term's highest G-statistic sorts last, so it determines the term's group.
    groups = {term: group for _, term, group in sorted(scored_terms)}
    buckets = {
        term: (
            (-1, term)
            if term in top_terms
            else (groups[term], term % _TERM_HASH_BUCKETS)
        )
        for term in sorted(groups)
    }
    columns = {
        bucket: column for column, bucket in enumerate(sorted(set(buckets.values())))
    }
    return Vocabulary(
        np.fromiter(buckets, np.int64),
        np.fromiter(map(columns.get, buckets.values()), int),
        len(columns),
    )


def view_input_columns(docs: DataFrame) -> list[Column]:
    """Return the input columns for :func:`compute_views`. A missing categorical column is treated as null."""
    existing_columns = {column.lower() for column in docs.columns}
    categories = {
        name: F.col(name) if name in existing_columns else F.lit(None)
        for name in CATEGORY_HASH_BUCKETS
    }
    buckets = [
        F.pmod(F.xxhash64(categories[name]), F.lit(size)).alias(name)
        for name, size in CATEGORY_HASH_BUCKETS.items()
    ]
    return [sanitize_text().alias("text"), *buckets]


def compute_views(
    batch: pa.RecordBatch, vocabulary: Vocabulary
) -> dict[str, np.ndarray]:
    """Return a feature matrix for each view, with one row per document."""
    return {
        "text": _compute_text_view(batch["text"], vocabulary),
        "page": _compute_page_view(batch),
    }


def _compute_text_view(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Compute text features: term counts per vocabulary column, word count and word repetition ratios."""
    chunks = TextChunks.of(texts)
    terms, offsets = flatten_lists(_hash_terms(chunks.distinct))
    vocab_indices = index_in_sorted(vocabulary.terms, terms)
    in_vocab = np.flatnonzero(vocab_indices >= 0)
    columns = vocabulary.columns[vocab_indices[in_vocab]]
    n_columns = vocabulary.n_columns
    columns, offsets = flatten_lists(
        chunks.assemble(to_arrays(columns, np.diff(np.searchsorted(in_vocab, offsets))))
    )
    flat_indices = parent_indices(np.diff(offsets)) * n_columns + columns
    counts = np.bincount(flat_indices, minlength=len(texts) * n_columns).reshape(
        len(texts), n_columns
    )

    n_words = np.diff(chunks.offsets)
    word_keys = parent_indices(n_words) << 32 | chunks.indices.to_numpy()
    n_distinct = np.bincount(sorted_unique(word_keys) >> 32, minlength=len(texts))
    n_adjacent_repeats = np.bincount(
        word_keys[1:][word_keys[1:] == word_keys[:-1]] >> 32, minlength=len(texts)
    )
    ratios = (
        np.column_stack([n_distinct, n_adjacent_repeats])
        / np.maximum(n_words, 1)[:, None]
    )
    return np.column_stack([np.log1p(counts), np.log1p(n_words), ratios]).astype(
        np.float32
    )


def _compute_page_view(batch: pa.RecordBatch) -> np.ndarray:
    """Compute page features: source, language, size, layout and compression ratio. No lexical features are used."""
    texts, codec = batch["text"], pa.Codec("zstd", 1)
    n_chars = pc.utf8_length(texts).to_numpy() + 1
    n_bytes = pc.binary_length(texts).to_numpy() + 1
    n_lines, n_spaces = (
        pc.count_substring(texts, separator).to_numpy() + 1 for separator in "\n "
    )
    compressed_sizes = np.array(
        [codec.compress(text).size for text in to_object_array(texts.cast(pa.binary()))]
    )
    layout = np.log(
        [
            n_chars,
            n_lines,
            n_chars / n_spaces,
            n_bytes / n_chars,
            compressed_sizes / n_bytes,
        ]
    ).T
    one_hot_categories = (
        np.eye(size)[batch[name].to_numpy()]
        for name, size in CATEGORY_HASH_BUCKETS.items()
    )
    return np.column_stack([layout, layout**2, *one_hot_categories]).astype(np.float32)


def _hash_terms(chunks: pa.StringArray) -> pa.ListArray:
    """Hash three terms per chunk: its lowercased letters, their stem, and its word shape, such as ``Aa:,``."""
    letters = pc.utf8_lower(pc.replace_substring_regex(chunks, r"\PL+", ""))
    stem = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(letters, 0, _STEM_LENGTH), "", "-"
    )
    non_letters = pc.replace_substring_regex(chunks, r"[\pL\s]+", "")
    case = pc.if_else(
        pc.utf8_is_lower(chunks),
        "a:",
        pc.if_else(pc.utf8_is_upper(chunks), "A:", "Aa:"),
    )
    variants = [letters, stem, pc.binary_join_element_wise(case, non_letters, "")]
    interleaved = pa.concat_arrays(variants).take(
        np.arange(len(variants) * len(chunks)).reshape(len(variants), -1).T.ravel()
    )
    term_lists = pa.ListArray.from_arrays(
        np.arange(len(chunks) + 1, dtype=np.int32) * len(variants), interleaved
    )
    hashes, offsets = flatten_lists(hash_strings(term_lists))
    return to_arrays(hashes.view(np.int64), np.diff(offsets))


def _log_likelihood(n_pos: Column, n: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``n_pos`` positives in ``n`` trials at the observed rate."""
    return sum(
        F.when(count > 0, count * F.log(F.try_divide(count, n))).otherwise(0)
        for count in (n_pos, n - n_pos)
    )
