"""Encode whole texts, or large batches of individual words, to token ids with the ``tokenizers`` library.

The overhead of a call is comparable to encoding one word, so words are batched and their ids are split afterwards.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from creditloom.functions.matrices import to_arrays
from creditloom.llm.batches import to_object_array, flatten_lists

_SEPARATOR = "\x00"
_CHUNKS_PER_CALL = 256
_LATIN_WORD = r"^[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


@dataclass(frozen=True)
class WordEncoder:
    """A tokenizer, a copy of it with the separator added as a token, and a mask of the end-of-word token ids."""

    plain: Tokenizer
    separating: Tokenizer
    ends_word: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a tokenizer without truncation or padding. End-of-word tokens are used only if it drops whitespace."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        separator_tokenizer = Tokenizer.from_str(tokenizer.to_str())
        separator_tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])

        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        bare_ids, whitespace_ids = _encode(["a", " \n a"], tokenizer).to_pylist()
        if suffix and bare_ids == whitespace_ids:
            ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        return cls(tokenizer, separator_tokenizer, ends_word)

    @property
    def greatest_id(self) -> int:
        """The maximum token id in the vocabulary."""
        return len(self.ends_word) - 1

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, using one tokenizer call per text."""
        return _encode(to_object_array(texts), self.plain)

    def encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each short text, batching many texts per tokenizer call."""
        is_word = (
            pc.match_substring_regex(chunks, _LATIN_WORD).to_numpy(zero_copy_only=False)
            & self.ends_word.any()
        )
        word_idx = np.flatnonzero(is_word)
        other_idx = np.flatnonzero(~is_word)
        ids = pa.concat_arrays(
            [
                self._by_word_ends(chunks.take(word_idx)),
                self._by_separators(chunks.take(other_idx)),
            ]
        )
        return ids.take(np.concatenate([word_idx, other_idx]).argsort())

    def _by_word_ends(self, words: pa.StringArray) -> pa.ListArray:
        """Encode space-joined words and split the ids at end-of-word tokens, of which each word needs exactly one.

        This is faster than using separators because the library normalizes each call's text in a single pass.
        """
        ids = _encode_joined(words, " ", self.plain)
        ends = np.flatnonzero(self.ends_word[ids])
        return (
            to_arrays(ids, np.diff(ends, prepend=-1))
            if len(ends) == len(words)
            else self._by_separators(words)
        )

    def _by_separators(self, chunks: pa.StringArray) -> pa.ListArray:
        if pc.any(pc.match_substring(chunks, _SEPARATOR)).as_py():
            return self.encode_texts(chunks)
        ids = _encode_joined(chunks, _SEPARATOR, self.separating)
        is_separator = ids == self.separating.token_to_id(_SEPARATOR)
        return to_arrays(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )


def _encode(texts: Iterable[str], tokenizer: Tokenizer) -> pa.ListArray:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    return pa.array(
        [np.array(encoding.ids, np.uint32) for encoding in encodings],
        pa.list_(pa.uint32()),
    )


def _encode_joined(
    chunks: pa.StringArray, delimiter: str, tokenizer: Tokenizer
) -> np.ndarray:
    """Encode the chunks with ``delimiter`` appended to each, and return the token ids as one flat array."""
    texts = to_object_array(chunks)
    batches = (
        delimiter.join([*texts[i : i + _CHUNKS_PER_CALL], ""])
        for i in range(0, len(texts), _CHUNKS_PER_CALL)
    )
    return flatten_lists(_encode(batches, tokenizer))[0]
