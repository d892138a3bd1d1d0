"""An array-backed SentencePiece vocabulary for vectorized lookups of substrings and piece pairs."""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from creditloom.llm.batches import index_in_sorted
from creditloom.llm.words import HASH_BASE

# The symbol that represents a space in a SentencePiece vocabulary.
SPACE_MARK = "\u2581"
_HASH_FILTER_SHIFT = np.uint64(44)


class PieceTable:
    """The pieces of a unigram or BPE model, indexed by id, with ``SPACE_MARK`` replaced by a literal space.

    Out-of-vocabulary strings map to the unknown piece, which has length 1 and a score of negative infinity.
    """

    def __init__(self, model: SentencePieceProcessor) -> None:
        vocab_size = model.get_piece_size()
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_to_id = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(vocab_size)
            if not any(check(piece_id) for check in special_checks)
        }
        if any(
            " " in piece.lstrip(" ") or not set(piece) <= piece_to_id.keys()
            for piece in piece_to_id
        ):
            raise ValueError(
                "Each piece must lie within one word and be made of characters that are pieces."
            )

        self.unknown = model.unk_id()
        self.is_bpe = _is_bpe(model)
        self.adds_space = model.normalize("a") != "a"
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.has_bytes = self.unknown not in self.byte_ids
        self.surfaces = self._surfaces(
            piece_to_id, vocab_size, model.decode([self.unknown])
        )
        self._letter_pairs = np.unique(
            _hashes([a + b for piece in piece_to_id for a, b in pairwise(piece)])
        )

        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in piece_to_id.items()
        }
        if self.is_bpe:
            histories = {piece: _merge_history(piece, scores) for piece in piece_to_id}
            piece_to_id = {
                piece: piece_id
                for piece, piece_id in piece_to_id.items()
                if len(histories[piece]) == len(piece)
            }
            steps = [step for piece in piece_to_id for step in histories[piece]]
            self._first_symbol = np.array(
                [piece_to_id[first] for first, _, _ in steps], np.int32
            )
            self._last_symbol = np.array(
                [piece_to_id[last] for _, last, _ in steps], np.int32
            )
            self._next_merge = np.array([score for _, _, score in steps])

        valid_ids = np.array(list(piece_to_id.values()), np.int32)
        self.scores = np.full(vocab_size, -np.inf)
        self.lengths = np.ones(vocab_size, np.int32)
        self._hashes = np.zeros(vocab_size, np.uint64)
        self._history_start = np.zeros(vocab_size, np.int32)
        self.scores[valid_ids] = [scores[piece] for piece in piece_to_id]
        self.lengths[valid_ids] = [len(piece) for piece in piece_to_id]
        self._hashes[valid_ids] = _hashes(list(piece_to_id))
        self._history_start[valid_ids] = (
            self.lengths[valid_ids].cumsum() - self.lengths[valid_ids]
        )
        self._shifts = HASH_BASE ** self.lengths.astype(np.uint64)

        sorted_ids = valid_ids[self._hashes[valid_ids].argsort()]
        self._keys, self._id_of_key = self._hashes[sorted_ids], np.append(
            sorted_ids, self.unknown
        )
        self._sieve = np.zeros(2 ** (64 - int(_HASH_FILTER_SHIFT)), bool)
        self._sieve[self._keys >> _HASH_FILTER_SHIFT] = True

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Look up piece ids by hash. A prefilter on the high bits skips the binary search for most misses."""
        piece_ids = np.full(hashes.shape, self.unknown, np.int32)
        is_candidate = self._sieve[hashes >> _HASH_FILTER_SHIFT]
        piece_ids[is_candidate] = self._id_of_key[
            index_in_sorted(self._keys, hashes[is_candidate])
        ]
        return piece_ids

    def can_span(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair of code points, whether any piece contains them as adjacent characters."""
        return (
            index_in_sorted(
                self._letter_pairs,
                extend_hashes(extend_hashes(np.uint64(0), left), right),
            )
            >= 0
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair of BPE pieces, whether encoding their concatenation yields exactly those two pieces.

        The two merge histories are replayed together, highest score first, with ties going to the left. A pair fails
        if the symbols adjacent to the boundary would merge before either side's next step.
        """
        pairs, inverse = np.unique(
            left.astype(np.int64) * len(self.scores) + right, return_inverse=True
        )
        left_step, right_step = (
            self._history_start[piece_ids]
            for piece_ids in np.divmod(pairs, len(self.scores))
        )
        is_separate = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        while pending.size:
            last = self._last_symbol[left_step]
            first = self._first_symbol[right_step]
            boundary_score = self.scores[
                self.probe(
                    self._hashes[last] * self._shifts[first] + self._hashes[first]
                )
            ]
            left_score = self._next_merge[left_step]
            right_score = self._next_merge[right_step]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_separate[pending[is_merged]] = False
            is_active = ~is_merged & np.isfinite(np.maximum(left_score, right_score))
            pending = pending[is_active]
            left_step = (left_step + (left_score >= right_score))[is_active]
            right_step = (right_step + (left_score < right_score))[is_active]
        return is_separate[inverse]

    def _surfaces(
        self, piece_to_id: Mapping[str, int], vocab_size: int, unknown_text: str
    ) -> pa.BinaryArray:
        """Return the decoded bytes for each piece id."""
        surfaces = {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        surfaces |= {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        surfaces[self.unknown] = unknown_text.encode()
        return pa.array([surfaces.get(piece_id, b"") for piece_id in range(vocab_size)])


def extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one code point. The empty string hashes to 0."""
    return (hashes + code_points + np.uint64(1)) * HASH_BASE


def _hashes(strings: Sequence[str]) -> np.ndarray:
    lengths = np.array([len(string) for string in strings], int)
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    starts = lengths.cumsum() - lengths
    hashes = np.zeros(len(strings), np.uint64)
    for offset in range(lengths.max(initial=0)):
        is_active = lengths > offset
        hashes[is_active] = extend_hashes(
            hashes[is_active], code_points[starts[is_active] + offset]
        )
    return hashes


def _merge_history(
    piece: str, scores: Mapping[str, float]
) -> list[tuple[str, str, float]]:
    """Return the first symbol, last symbol and next merge score at each step of applying BPE merges to a piece.

    A piece that is reachable by merging has as many steps as characters.
    """
    symbols, history = list(piece), []
    while True:
        merge_scores = [scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
        best_score = max(merge_scores, default=-math.inf)
        history.append((symbols[0], symbols[-1], best_score))
        if best_score == -math.inf:
            return history
        index = merge_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """Detect a BPE model. SentencePiece does not expose the model type, but only unigram supports n-best encoding."""
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True
    return False
