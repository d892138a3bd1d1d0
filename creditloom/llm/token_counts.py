"""Count byte-level BPE tokens without producing the tokens themselves.

Every merge replaces two symbols with one, so a word's token count is its byte count minus its merge count. Merges are
found with a heap of adjacent pairs over a linked list of symbols, in ``O(n log n)`` time for a word of ``n`` bytes.
"""

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from creditloom.llm.batches import Columns, to_object_array, with_batch_columns
from creditloom.llm.documents import sanitize_text
from creditloom.llm.words import PUNCTUATION, TextChunks, ChunkCache

MergeRanks = Mapping[tuple[str, str], int]


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for the full text of each document, without a shuffle.

    The tokenizer is a ``tokenizers`` JSON file. No BOS or EOS token is added, and a special token that appears in
    the text counts as one token. Null and empty texts have zero tokens, and duplicate rows are each counted.
    """
    ranks, special_tokens = _read_tokenizer(tokenizer_path)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    special_token_pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    alphabet = _build_byte_alphabet()
    cache = ChunkCache(docs.sparkSession)

    def count_tokens_per_chunk(chunks: pa.StringArray) -> pa.Int32Array:
        ranks = broadcast_ranks.value
        pre_tokenizer = ByteLevel(add_prefix_space=False)

        def count_tokens(chunk: str) -> int:
            if chunk.removeprefix(" ").isalpha():
                return count_bpe_tokens(
                    chunk.encode().decode("latin-1").translate(alphabet), ranks
                )
            parts = special_token_pattern.split(chunk)
            words = (
                word
                for part in parts
                for word, _ in pre_tokenizer.pre_tokenize_str(part)
            )
            return len(parts) - 1 + sum(count_bpe_tokens(word, ranks) for word in words)

        return pa.array(
            np.fromiter(map(count_tokens, to_object_array(chunks)), np.int32)
        )

    def count_tokens_per_doc(batch: pa.RecordBatch) -> Columns:
        chunks = TextChunks.of(batch["text"], at_punctuation=True)
        counts = cache.apply(count_tokens_per_chunk, chunks.distinct).to_numpy()
        cumulative_counts = np.append(0, counts[chunks.indices.to_numpy()].cumsum())
        return {"n_tokens": np.diff(cumulative_counts[chunks.offsets])}

    byte_counts_df = docs.withColumn(
        "n_bytes", F.octet_length(sanitize_text()).cast("long")
    )
    return with_batch_columns(
        byte_counts_df,
        count_tokens_per_doc,
        [sanitize_text().alias("text")],
        "n_tokens long",
    )


def count_bpe_tokens(word: str, ranks: MergeRanks) -> int:
    """Count the symbols left after repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    get_rank = ranks.get
    # The trailing None is a sentinel for both ends of the list, since index -1 wraps around to it.
    symbols = [*word, None]
    next_indices = list(range(1, len(symbols)))
    prev_indices = list(range(-1, len(word)))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        predecessor = prev_indices[left]
        successor = next_indices[right]
        next_indices[left], prev_indices[successor] = successor, left
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return len(word) - n_merges


def _read_tokenizer(path: str) -> tuple[MergeRanks, list[str]]:
    """Read the merge ranks and special tokens from a tokenizer file, rejecting anything but plain byte-level BPE."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_features = [
        model["type"] != "BPE",
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True),
        config["normalizer"],
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(
            token["content"].isalpha()
            or set(token["content"]) & set(PUNCTUATION + " \n")
            for token in added_tokens
        ),
    ]
    if any(unsupported_features):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {tuple(pair): rank for rank, pair in enumerate(pairs)}, [
        token["content"] for token in added_tokens
    ]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused code point from U+0100."""
    placeholder_chars = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(placeholder_chars)
        for char in map(chr, range(0x100))
    ]
