"""SentencePiece encoding with a batched Viterbi search, and the matching decoder.

The search is vectorised over all distinct words of the same length. At each character, the hashes of the substrings
ending there are looked up in the sorted piece keys, and a single argmax gives the backpointers. A very long word has
too few others to batch with, so its lookups are vectorised over positions instead.

For a unigram model the best path is the one with the highest sum of scores. The scores of a BPE model are merge
priorities, so maximising their sum does not reproduce the training objective. However, a piece sequence is a valid BPE
encoding if and only if each adjacent pair is. The search therefore masks all other transitions, which leaves a single
path with the same ids as the ``sentencepiece`` library produces.
"""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from creditloom.functions.matrices import to_arrays
from creditloom.llm.batches import (
    Columns,
    to_object_array,
    utf8_bytes,
    with_batch_columns,
)
from creditloom.llm.documents import sanitize_text
from creditloom.llm.piece_table import SPACE_MARK, PieceTable, extend_hashes
from creditloom.llm.words import TextChunks

_NO_PIECE = -1
_MAX_LATTICE_CHARS = 2**18
# Words longer than _LONG_WORD plus twice the batch size are processed individually, in blocks of _BLOCK_LETTERS.
_BLOCK_LETTERS, _LONG_WORD = 2**13, 32


def with_piece_ids(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``piece_ids`` for the full text, and ``is_lossless``: whether the ids decode to exactly the original text.

    Encoding is lossy where the model normalises the text or lacks a character, and ``▁`` decodes to a space. No BOS
    or EOS id is added, and user-defined symbols get no special handling. Null and empty texts have no ids, and
    duplicate rows are each encoded. Runs in time linear in the text length, with or without spaces, and does not shuffle.
    """
    model = SentencePieceProcessor(model_file=model_path)
    table = PieceTable(model)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        normalised = (
            broadcast_model.value.normalize(text).replace(SPACE_MARK, " ")
            for text in to_object_array(batch["text"])
        )
        chunks = TextChunks.of(pa.array(normalised, pa.string()))
        piece_ids = chunks.assemble(_encode_chunks(chunks.distinct, table))
        return {
            "piece_ids": piece_ids,
            "is_lossless": pc.equal(_decode(piece_ids, table), batch["text"]),
        }

    return with_batch_columns(
        docs,
        encode_batch,
        [sanitize_text().alias("text")],
        "piece_ids array<int>, is_lossless boolean",
    )


def with_decoded_text(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``text`` column decoded from ``piece_ids``.

    A null list and control ids decode to the empty string. Null and out-of-vocabulary ids decode to the
    unknown piece, and byte pieces that are not valid UTF-8 decode to the replacement character.
    """
    table = PieceTable(SentencePieceProcessor(model_file=model_path))

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {"text": _decode(batch["piece_ids"], table)}

    return with_batch_columns(encoded_df, decode_batch, ["piece_ids"], "text string")


def _encode_chunks(chunks: pa.StringArray, table: PieceTable) -> pa.ListArray:
    """Encode each chunk as piece ids, first splitting wherever no piece can span so text without spaces stays cheap."""
    data, chunk_byte_offsets = utf8_bytes(chunks)
    char_byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    chunk_char_offsets = np.searchsorted(char_byte_offsets, chunk_byte_offsets)

    is_word_start = np.ones(len(code_points) + 1, bool)
    is_word_start[1:-1] = ~table.can_span(code_points[:-1], code_points[1:])
    is_word_start[chunk_char_offsets] = True
    pieces = _segment(code_points, np.flatnonzero(is_word_start), table)

    is_unknown = pieces == table.unknown
    ids = np.full(len(data), _NO_PIECE, np.int32)
    ids[char_byte_offsets[:-1]] = pieces
    if table.has_bytes:
        is_byte_fallback = is_unknown.repeat(np.diff(char_byte_offsets))
        ids[is_byte_fallback] = table.byte_ids[data[is_byte_fallback]]
    else:
        repeated_unknowns = np.setdiff1d(
            np.flatnonzero(is_unknown[:-1] & is_unknown[1:]) + 1, chunk_char_offsets
        )
        ids[char_byte_offsets[repeated_unknowns]] = _NO_PIECE
    piece_positions = np.flatnonzero(ids != _NO_PIECE)
    return to_arrays(
        ids[piece_positions],
        np.diff(np.searchsorted(piece_positions, chunk_byte_offsets)),
    )


def _segment(
    code_points: np.ndarray, word_starts: np.ndarray, table: PieceTable
) -> np.ndarray:
    """Segment concatenated words and return the id of the piece ending at each character, or ``_NO_PIECE``."""
    pieces = np.empty(len(code_points), np.int32)
    lengths = np.diff(word_starts)
    for length in np.unique(lengths):
        starts = word_starts[:-1][lengths == length]
        batch_size = max(1, _MAX_LATTICE_CHARS // length)
        for batch_start in range(0, len(starts), batch_size):
            char_indices = starts[
                batch_start : batch_start + batch_size, None
            ] + np.arange(length)
            if length > _LONG_WORD + 2 * len(char_indices):
                backpointers = np.array(
                    [
                        _compute_word_backpointers(word, table)
                        for word in code_points[char_indices]
                    ],
                    np.int32,
                )
            else:
                backpointers = _compute_backpointers(code_points[char_indices], table)
            pieces[char_indices] = _backtrack(backpointers, table)
    return pieces


def _compute_backpointers(words: np.ndarray, table: PieceTable) -> np.ndarray:
    """Return the last piece on the best path to each position, for words of equal length, one per row."""
    n_words, length = words.shape
    rows = np.arange(n_words)
    max_piece_length = table.lengths.max()
    best_scores = np.zeros((n_words, length + 1))
    backpointers = np.zeros((n_words, length + 1), np.int32)
    hashes = np.zeros((n_words, min(length, max_piece_length) + 1), np.uint64)
    for end in range(1, length + 1):
        # Column j holds the hash of the j-character substring ending at this position.
        width = min(end, max_piece_length)
        hashes[:, 1 : width + 1] = extend_hashes(
            hashes[:, :width], words[:, end - 1, None]
        )
        pieces = table.probe(hashes[:, 1 : width + 1])
        starts = end - 1 - np.arange(width)
        path_scores = best_scores[:, starts] + table.scores[pieces]
        if table.is_bpe:
            row, column = np.nonzero(np.isfinite(path_scores) & (starts > 0))
            is_incompatible = ~table.stay_apart(
                backpointers[row, starts[column]], pieces[row, column]
            )
            path_scores[row[is_incompatible], column[is_incompatible]] = -np.inf
        best_columns = path_scores.argmax(axis=1)
        best_scores[:, end], backpointers[:, end] = (
            path_scores[rows, best_columns],
            pieces[rows, best_columns],
        )
    return backpointers


def _compute_word_backpointers(word: np.ndarray, table: PieceTable) -> array:
    """Single-word version of :func:`_compute_backpointers`. Only the maximisation runs character by character."""
    max_piece_length = int(table.lengths.max())
    best_scores = array("d", [0.0]) + array("d", [-np.inf]) * len(word)
    backpointers = array("i", [_NO_PIECE]) * (len(word) + 1)
    for block_start in range(0, len(word), _BLOCK_LETTERS):
        # Look back far enough to cover a piece that ends in this block and the piece before it.
        offset = max(block_start - 2 * max_piece_length, 0)
        pieces_by_end, pieces_by_start = _build_lattice(
            word[offset : block_start + _BLOCK_LETTERS], max_piece_length, table
        )
        incompatible_pairs = (
            _find_incompatible_pairs(pieces_by_end, pieces_by_start, table)
            if table.is_bpe
            else set()
        )
        ends, columns = np.nonzero(
            (pieces_by_end != table.unknown)
            & (np.arange(len(pieces_by_end)) > block_start - offset)[:, None]
        )
        pieces = pieces_by_end[ends, columns]
        arcs = (
            offset + ends - columns - 1,
            offset + ends,
            pieces,
            table.scores[pieces],
        )
        for start, end, piece, score in zip(*(field.tolist() for field in arcs)):
            if (
                best_scores[start] + score > best_scores[end]
                and (backpointers[start], piece) not in incompatible_pairs
            ):
                best_scores[end], backpointers[end] = best_scores[start] + score, piece
    return backpointers


def _build_lattice(
    code_points: np.ndarray, max_piece_length: int, table: PieceTable
) -> np.ndarray:
    """Return the pieces that end at each position and those that start there, with one column per piece length."""
    lattice = np.full((2, len(code_points) + 1, max_piece_length), table.unknown)
    hashes = np.zeros(len(code_points), np.uint64)
    for column in range(min(max_piece_length, len(code_points))):
        hashes = extend_hashes(
            hashes[: len(code_points) - column], code_points[column:]
        )
        lattice[0, column + 1 :, column] = lattice[1, : len(hashes), column] = (
            table.probe(hashes)
        )
    return lattice


def _find_incompatible_pairs(
    pieces_by_end: np.ndarray, pieces_by_start: np.ndarray, table: PieceTable
) -> set[tuple[int, int]]:
    """Return the piece pairs that are adjacent in the lattice but cannot be adjacent in a BPE encoding."""
    left, right = np.hsplit(
        np.unique(np.hstack([pieces_by_end, pieces_by_start]), axis=0), 2
    )
    position, left_column, right_column = np.nonzero(
        (left != table.unknown)[:, :, None] & (right != table.unknown)[:, None]
    )
    left = left[position, left_column]
    right = right[position, right_column]
    is_incompatible = ~table.stay_apart(left, right)
    return set(zip(left[is_incompatible].tolist(), right[is_incompatible].tolist()))


def _backtrack(backpointers: np.ndarray, table: PieceTable) -> np.ndarray:
    pieces = np.full_like(backpointers, _NO_PIECE)
    rows = np.arange(len(pieces))
    ends = np.full(len(pieces), pieces.shape[1] - 1)
    while rows.size:
        pieces[rows, ends] = current_pieces = backpointers[rows, ends]
        ends = ends - table.lengths[current_pieces]
        rows, ends = rows[ends > 0], ends[ends > 0]
    return pieces[:, 1:]


def _decode(piece_ids: pa.ListArray, table: PieceTable) -> pa.StringArray:
    ids = piece_ids.flatten().fill_null(table.unknown).to_numpy()
    surfaces = table.surfaces.take(
        np.where((ids >= 0) & (ids < len(table.surfaces)), ids, table.unknown)
    )
    offsets = np.append(0, piece_ids.value_lengths().fill_null(0)).cumsum(
        dtype=np.int32
    )
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces), b"")
    dummy_prefix = b" " if table.adds_space else b""
    return pa.array(
        [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in to_object_array(joined)
        ],
        pa.string(),
    )
