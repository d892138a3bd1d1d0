"""Remove passages that occurred earlier in the corpus, using relative Lempel-Ziv parsing (Kuruppu et al., 2010).

1. Each window of words is anchored by its minimizer, the minimum hash of its shorter n-grams. A window whose anchor is
   unique in the corpus is neither a duplicate nor a source. The remaining windows are split into bounded-length blocks.
2. An inverted index of the blocks' windows maps each block to the earlier blocks that serve as its references.
3. Each block is greedily factorised against its references and its own prefix. Factors at least one window long are
   the repeated passages.

Hashes only select which blocks are compared. Every factor is verified by comparing the words themselves.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.batches import (
    Columns,
    to_object_array,
    computed_rows,
    parent_indices,
    ranges,
    flatten_lists,
    with_batch_columns,
)
from creditloom.llm.documents import (
    deduplicate_by_id,
    select_id_and_text,
    sanitize_text,
    join_doc_results,
)
from creditloom.llm.shuffles import materialize
from creditloom.llm.words import HASH_BASE, hash_windows, hash_words

BLOCK_WINDOWS = 512

_FACTOR_FIELDS = ("doc_id", "start", "end", "source_doc_id", "source_start")
_WORD_WITH_WHITESPACE = re.compile(rb"\s*\S+\s*")


def without_repeated_passages(
    docs: DataFrame, min_words: int = 20, keep_layout: bool = True
) -> DataFrame:
    """Remove from ``text`` every word in a window of ``min_words`` words that also occurs earlier.

    Words are removed with their trailing whitespace. If ``keep_layout`` is false, the remaining words are joined by
    single spaces. ``n_words`` is the original word count, ``n_removed`` the number of words removed, and ``passages``
    lists the document's matches from :func:`find_repeated_passages`.

    Documents are kept even if all their text is removed, and null text becomes an empty string. Rows with a null id
    are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs)
    passages = F.array_sort(F.collect_list(F.struct(*_FACTOR_FIELDS[1:]))).alias(
        "passages"
    )
    annotated_df = join_doc_results(
        docs,
        _compute_factors(select_id_and_text(docs), min_words)
        .groupBy("doc_id")
        .agg(passages),
    )
    annotated_df = annotated_df.withColumn(
        "passages", F.coalesce("passages", F.array())
    )
    input_cols = [sanitize_text().cast("binary").alias("text"), "passages"]
    remove_passages = partial(_remove_passages, keep_layout=keep_layout)
    return with_batch_columns(
        annotated_df,
        remove_passages,
        input_cols,
        "text string, n_words long, n_removed long",
    )


def find_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Return passages of at least ``min_words`` words that also occur earlier, with their sources. They may overlap.

    Earlier means in a document with a smaller id, or at a smaller ``start`` in the same document. Positions are
    zero-based word offsets, and ``end`` is exclusive.
    """
    return _compute_factors(select_id_and_text(deduplicate_by_id(docs)), min_words)


def _compute_factors(texts: DataFrame, width: int) -> DataFrame:
    if width < 1:
        raise ValueError("A passage has at least one word.")
    blocks = materialize(_blocks(texts, width), "passage-blocks")
    # A block has at most one reference per window, and is the reference of at most one block per window.
    references_df = _find_reference_blocks(blocks, width).join(
        blocks, ["doc_id", "start"]
    )
    sorted_blocks = F.array_sort(
        F.collect_list(
            F.struct("doc_id", "start", F.col("text").cast("binary").alias("text"))
        )
    )
    grouped_df = (
        references_df.groupBy("target")
        .agg(sorted_blocks.alias("blocks"))
        .select("blocks")
    )
    schema = ", ".join(f"{field} long" for field in _FACTOR_FIELDS)
    return materialize(
        computed_rows(grouped_df, partial(_factorise_rows, width=width), schema),
        "passage-factors",
    )


def _blocks(texts: DataFrame, width: int) -> DataFrame:
    """Return the ``doc_id``, ``start`` and ``text`` of the blocks in which every window may have a duplicate."""
    anchor_runs = computed_rows(
        texts,
        partial(_find_anchor_runs, width=width),
        "anchor long, doc_id long, start int, count int",
    )
    anchor_counts = anchor_runs.groupBy("anchor").agg(
        F.count("*").alias("uses"),
        *(F.min(name).alias(name) for name in ("doc_id", "start", "count")),
    )
    unique_runs = (
        anchor_counts.filter("uses = 1")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "count")).alias("unique"))
    )
    annotated_df = join_doc_results(texts, unique_runs).select(
        "doc_id",
        F.col("text").cast("binary"),
        F.coalesce("unique", F.array()).alias("unique"),
    )
    return computed_rows(
        annotated_df,
        partial(_split_into_blocks, width=width),
        "doc_id long, start long, text string",
    )


def _find_anchor_runs(rows: pa.RecordBatch, width: int) -> Columns:
    """Return the runs of consecutive windows that select the same n-gram as their anchor."""
    ngram_size = max(1, 2 * width // 5)
    ngram_hashes, offsets = flatten_lists(
        hash_windows(hash_words(rows["text"]), ngram_size)
    )
    ngrams_per_window = width - ngram_size + 1
    min_hashes = ngram_hashes[
        : max(len(ngram_hashes) - ngrams_per_window + 1, 0)
    ].copy()
    anchor_offsets = np.zeros(len(min_hashes), np.int32)
    for shift in range(1, ngrams_per_window):
        shifted_hashes = ngram_hashes[shift : shift + len(min_hashes)]
        anchor_offsets[shifted_hashes < min_hashes] = shift
        np.minimum(min_hashes, shifted_hashes, out=min_hashes)

    window_starts = ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - ngrams_per_window + 1, 0)
    )
    run_starts = np.flatnonzero(
        np.diff(window_starts + anchor_offsets[window_starts], prepend=-1)
    )
    first_windows = window_starts[run_starts]
    row_indices = np.searchsorted(offsets, first_windows, "right") - 1
    return {
        "anchor": min_hashes[first_windows].view(np.int64),
        "doc_id": rows["doc_id"].take(row_indices),
        "start": first_windows - offsets[row_indices],
        "count": np.diff(run_starts, append=len(window_starts)),
    }


def _split_into_blocks(rows: pa.RecordBatch, width: int) -> Columns:
    """Split the windows outside the ``unique`` runs into blocks. Adjacent blocks share words but no windows."""
    blocks = {"doc_id": [], "start": [], "text": []}
    for doc_id, text, unique_runs in zip(
        rows["doc_id"].to_pylist(), to_object_array(rows["text"]), rows["unique"]
    ):
        words = text.split()
        is_candidate = np.ones(max(len(words) - width + 1, 0), bool)
        is_candidate[
            ranges(*(field.to_numpy() for field in unique_runs.values.flatten()))
        ] = False
        for run_start, run_end in (
            np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        ):
            for start in range(run_start, run_end, BLOCK_WINDOWS):
                blocks["doc_id"].append(doc_id)
                blocks["start"].append(start)
                blocks["text"].append(
                    b" ".join(
                        words[start : min(start + BLOCK_WINDOWS, run_end) + width - 1]
                    )
                )
    return blocks


def _find_reference_blocks(blocks: DataFrame, width: int) -> DataFrame:
    """Map each ``target`` block with a repeat to itself and, for each window, to the latest earlier block containing it."""
    index_df = computed_rows(
        blocks, partial(_index, width=width), "key long, doc_id long, start long"
    )
    key_window = Window.partitionBy("key").orderBy("doc_id", "start")
    previous_block = F.struct(
        *(F.lag(name).over(key_window).alias(name) for name in ("doc_id", "start"))
    )
    links_df = index_df.select(
        F.struct("doc_id", "start").alias("target"), previous_block.alias("previous")
    )
    repeats_df = links_df.filter("previous.doc_id IS NOT NULL")
    return repeats_df.select(
        "target", F.inline(F.array("previous", "target"))
    ).distinct()


def _index(rows: pa.RecordBatch, width: int) -> Columns:
    """Build inverted index entries such that each block is compared with the previous block under the same key.

    To limit skew, a batch emits only the first block containing a window under that window's hash, so a passage in a
    third of all documents adds one row per batch. Each later block is emitted with its predecessor under a key
    specific to that pair.
    """
    rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    hashes, offsets = flatten_lists(hash_windows(hash_words(rows["text"]), width))
    hash_order = hashes.argsort(kind="stable")
    hashes = hashes[hash_order]
    block_indices = parent_indices(np.diff(offsets))[hash_order]
    duplicate_indices = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    earlier_blocks, later_blocks = np.divmod(
        np.unique(
            block_indices[duplicate_indices - 1] * len(rows)
            + block_indices[duplicate_indices]
        ),
        len(rows),
    )

    block_keys = rows["doc_id"].to_numpy().view(np.uint64) * HASH_BASE + rows[
        "start"
    ].to_numpy().view(np.uint64)
    pair_keys = (
        block_keys[earlier_blocks] * HASH_BASE * HASH_BASE + block_keys[later_blocks]
    ) * HASH_BASE
    keys = np.concatenate([np.delete(hashes, duplicate_indices), pair_keys, pair_keys])
    entry_blocks = np.concatenate(
        [np.delete(block_indices, duplicate_indices), earlier_blocks, later_blocks]
    )
    # Keep each block's rows adjacent so they compress well in the shuffle.
    block_order = entry_blocks.argsort(kind="stable")
    postings = rows.select(["doc_id", "start"]).take(entry_blocks[block_order])
    return {
        "key": keys[block_order].view(np.int64),
        "doc_id": postings["doc_id"],
        "start": postings["start"],
    }


def _factorise_rows(rows: pa.RecordBatch, width: int) -> Columns:
    """Return the factors of the last block in each row's ``blocks`` list."""
    doc_ids, starts, texts = (
        to_object_array(field).tolist() for field in rows["blocks"].flatten().flatten()
    )
    factors = []
    for list_start, list_end in pairwise(
        [0, *rows["blocks"].value_lengths().to_numpy().cumsum().tolist()]
    ):
        for offset, length, source_block, source_offset in _factorise(
            texts[list_start:list_end], width
        ):
            start = starts[list_end - 1] + offset
            source_index = list_start + source_block
            factors.append(
                (
                    doc_ids[list_end - 1],
                    start,
                    start + length,
                    doc_ids[source_index],
                    starts[source_index] + source_offset,
                )
            )
    return dict(
        zip(
            _FACTOR_FIELDS,
            np.array(factors, np.int64).reshape(-1, len(_FACTOR_FIELDS)).T,
        )
    )


def _factorise(
    blocks: Sequence[bytes], width: int
) -> Iterator[tuple[int, int, int, int]]:
    """Greedily parse the last block, yielding (start, length, source block, source start) per factor of ``width`` or more words.

    Every word in the dictionary is surrounded by spaces, so a byte match from one space to another matches whole
    words. Blocks are separated by newlines, so no match crosses a block boundary.

    A window that spans the end of a factor may match a different source, so parsing resumes at the first such
    window rather than at the end of the factor.
    """
    dictionary = b" " + b" \n ".join(blocks) + b" "
    data = np.frombuffer(dictionary, np.uint8)
    target_start = dictionary.rfind(b"\n") + 1
    space_offsets = (
        target_start + np.flatnonzero(data[target_start:] == ord(" "))
    ).tolist()
    word_index = 0
    while word_index + width < len(space_offsets):
        window_start = space_offsets[word_index]
        length = width
        match_start = dictionary.find(
            dictionary[window_start : space_offsets[word_index + width] + 1]
        )
        if match_start < window_start:
            is_mismatch = np.append(
                data[window_start:] != data[match_start : match_start - window_start],
                True,
            )
            length = (
                bisect_left(space_offsets, window_start + int(is_mismatch.argmax()))
                - 1
                - word_index
            )
            block_start = dictionary.rfind(b"\n", 0, match_start) + 1
            yield word_index, length, dictionary.count(
                b"\n", 0, block_start
            ), dictionary.count(b" ", block_start, match_start)
        word_index += length - width + 1


def _remove_passages(rows: pa.RecordBatch, keep_layout: bool) -> Columns:
    result = {"text": [], "n_words": [], "n_removed": []}
    for text, passages in zip(
        to_object_array(rows["text"]), rows["passages"].to_pylist()
    ):
        words = text.split()
        keep_mask = np.ones(len(words), bool)
        for passage in passages:
            keep_mask[passage["start"] : passage["end"]] = False
        if not keep_layout:
            text = b" ".join(
                compress(words, keep_mask.tobytes()) if passages else words
            )
        elif passages:
            text = b"".join(
                compress(_WORD_WITH_WHITESPACE.findall(text), keep_mask.tobytes())
            )
        result["text"].append(text)
        result["n_words"].append(len(words))
        result["n_removed"].append(len(words) - np.count_nonzero(keep_mask))
    return result
