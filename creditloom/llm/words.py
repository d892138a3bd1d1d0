"""Split a batch of texts into words, so that expensive operations run once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from creditloom.functions.matrices import to_arrays
from creditloom.llm.batches import to_object_array, ranges, flatten_lists, utf8_bytes

# Punctuation that is optionally split off the end of a word. Excludes characters used in special tokens.
PUNCTUATION = '.,;:!?)"*&%$#'
# Base for polynomial hashes: the odd integer closest to 2^64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK_CACHE_BYTES = 48 * 2**20


@dataclass(frozen=True)
class TextChunks:
    """Texts split losslessly before each space that follows a visible character. A chunk is roughly one word.

    ``indices`` holds the positions in ``distinct`` in text order, and ``offsets`` marks each text's start in it.
    """

    distinct: pa.StringArray
    indices: pa.Int32Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, at_punctuation: bool = False) -> Self:
        """Split the texts into chunks.

        With ``at_punctuation``, also split before line breaks and between an ASCII letter and ``PUNCTUATION``.
        """
        data, text_starts = utf8_bytes(texts)
        lag1, lag2, lag3 = (np.roll(data, shift) for shift in (1, 2, 3))
        # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
        follows_visible = (
            (lag1 > ord(" ")) & (lag2 != 0xC2) & ((lag3 < 0xE1) | (lag3 > 0xE3))
        )
        is_boundary = follows_visible & (data == ord(" "))
        if at_punctuation:
            is_boundary |= follows_visible & (data == ord("\n"))
            punct_idx = np.flatnonzero(
                np.isin(np.arange(256), list(PUNCTUATION.encode()))[data]
            )
            prev_lower = lag1[punct_idx] | 0x20
            is_boundary[punct_idx] = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
        is_boundary = np.append(is_boundary, True)
        is_boundary[text_starts] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        encoded = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        ).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices, np.searchsorted(bounds, text_starts)
        )

    def assemble(self, lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct chunk, concatenate the lists of each text's chunks in order."""
        in_order = lists.take(self.indices)
        return pa.ListArray.from_arrays(
            in_order.offsets.take(self.offsets), in_order.values
        )


class ChunkCache:
    """A cache of per-chunk results that each Python worker reuses across batches and tasks.

    Each worker fills its own copy of an empty broadcast variable, up to ``CHUNK_CACHE_BYTES``. Frequent words appear
    early, so a full cache never evicts entries. Losing the cache only affects performance.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._per_worker = spark.sparkContext.broadcast([])

    def apply(
        self, func: Callable[[pa.StringArray], pa.Array], chunks: pa.StringArray
    ) -> pa.Array:
        """Return ``func(chunks)`` for distinct chunks, passing only the cache misses to ``func``."""
        pages: list[pa.RecordBatch] = self._per_worker.value
        cached_chunks = pa.chunked_array([page["chunk"] for page in pages], pa.string())
        positions = pc.index_in(cached_chunks, chunks)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(chunks)), hits)
        page = pa.record_batch(
            {"chunk": chunks.take(misses), "result": func(chunks.take(misses))}
        )

        cached = pa.Table.from_batches(pages, page.schema)
        if cached.nbytes < CHUNK_CACHE_BYTES:
            pages.append(page)
        results = pa.concat_arrays(
            [*cached["result"].filter(positions.is_valid()).chunks, page["result"]]
        )
        return results.take(np.concatenate([hits, misses]).argsort())


def hash_words(texts: pa.Array) -> pa.ListArray:
    """Return the 64-bit hashes of the words in each text."""
    chunks = TextChunks.of(texts)
    return chunks.assemble(hash_strings(pc.ascii_split_whitespace(chunks.distinct)))


def hash_strings(strings: pa.ListArray) -> pa.ListArray:
    """Convert lists of strings to lists of 64-bit hashes, dropping empty strings."""
    values = strings.flatten().cast(pa.binary())
    is_nonempty = pc.binary_length(values).to_numpy() > 0
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_object_array(values.filter(is_nonempty))),
        np.uint64,
    )
    return to_arrays(
        hashes,
        np.bincount(
            strings.value_parent_indices().to_numpy()[is_nonempty],
            minlength=len(strings),
        ),
    )


def hash_windows(word_hashes: pa.ListArray, width: int) -> pa.ListArray:
    """Return one hash per n-gram of ``width`` consecutive words, for each list of word hashes."""
    values, offsets = flatten_lists(word_hashes)
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    hashes = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes += values[shift : shift + len(hashes)]
        hashes *= HASH_BASE
    return to_arrays(hashes[ranges(offsets[:-1], counts)], counts)
