"""Array-backed minimal acceptors (DFAs) for word lists, and their composition with a single-edit transducer.

The transducer has two states. It copies letters in the first, moves to the second on an insertion or substitution,
and then resumes copying. Composed with an acceptor on each side, it accepts exactly the word pairs at edit distance 1.
A deletion is an insertion with the two words swapped. The composed automaton is never materialized: its paths are
expanded from all initial states at once, and those with no valid transition are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.batches import (
    parent_indices,
    index_in_sorted,
    ranges,
    sorted_unique,
    utf8_bytes,
)

# The end-of-word symbol, and the single final state it leads to.
END, FINAL = 0, 0
_CODE_POINT_BITS = 21


class Paths(NamedTuple):
    """A batch of acceptor paths: each path's current ``state`` and the index of the first ``word`` with its prefix."""

    state: np.ndarray
    word: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the paths at the given indices."""
        return Paths(self.state[indices], self.word[indices])


@dataclass(frozen=True)
class Acceptor:
    """The minimal deterministic acceptor for several word lists, with an ``initial`` path for each list.

    Arcs are sorted by ``key``, which packs the source state and letter. States are shared between words, so a word is
    identified by its index instead: the sum of the ``skipped`` word counts of the arcs along its path.
    """

    initial: Paths
    first_arc: np.ndarray
    key: np.ndarray
    letter: np.ndarray
    target: np.ndarray
    skipped: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, list_starts: np.ndarray) -> Self:
        """Build an acceptor from the output of :func:`to_code_point_matrix`.

        ``list_starts`` holds the first row of each word list. Each list must be sorted ascending and deduplicated.
        """
        n_words, width = words.shape
        differs = np.vstack(
            [
                np.isin(np.arange(n_words), list_starts),
                (words != np.roll(words, 1, axis=0)).T,
            ]
        )
        # A word adds new trie nodes from the depth at which it first differs from the previous word.
        has_diverged = np.logical_or.accumulate(differs)
        is_within_word = np.arange(width)[:, None] <= np.count_nonzero(words, axis=1)
        is_node = has_diverged[:-1] & is_within_word
        node = is_node.cumsum(dtype=np.int32).reshape(is_node.shape) - 1

        depth, word = np.nonzero(has_diverged[1:] & is_within_word)
        source = node[depth, word]
        letter = words[word, depth]
        target = np.where(
            letter == END, -1, node[np.minimum(depth + 1, width - 1), word]
        )
        skipped = word - np.nonzero(is_node)[1][source]

        state = _minimize_trie(source, letter, target)
        key, arcs = np.unique(
            state[source] << _CODE_POINT_BITS | letter, return_index=True
        )
        first_arc = np.searchsorted(key, np.arange(state.max() + 2) << _CODE_POINT_BITS)
        initial = Paths(state[: len(list_starts)], list_starts)
        return cls(
            initial, first_arc, key, letter[arcs], state[target[arcs]], skipped[arcs]
        )

    def arcs_from(self, paths: Paths) -> tuple[np.ndarray, np.ndarray]:
        """Return the path index and arc index of every outgoing arc of the given paths."""
        n_arcs = self.first_arc[paths.state + 1] - self.first_arc[paths.state]
        return parent_indices(n_arcs), ranges(self.first_arc[paths.state], n_arcs)

    def arcs_for(self, paths: Paths, letters: np.ndarray) -> np.ndarray:
        """Return each path's outgoing arc for the corresponding letter, or -1 if there is none."""
        return index_in_sorted(self.key, paths.state << _CODE_POINT_BITS | letters)

    def follow(self, paths: Paths, arcs: np.ndarray) -> Paths:
        """Advance each path along the corresponding arc."""
        return Paths(self.target[arcs], paths.word + self.skipped[arcs])


def to_code_point_matrix(words: pa.StringArray) -> np.ndarray:
    """Encode each word as a row of code points offset by one, padded with at least one ``END``."""
    lengths = pc.utf8_length(words).to_numpy()
    letters = np.full((len(words), lengths.max() + 1), END, np.int32)
    code_points = np.frombuffer(
        utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.int32
    )
    letters[np.arange(letters.shape[1]) < lengths[:, None]] = code_points + 1
    return letters


def find_one_edit_pairs(acceptor: Acceptor) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct index pairs of words in the same list at edit distance 1. The second word is never longer."""
    pairs = [np.empty(0, np.int64)]
    unedited = acceptor.initial
    while unedited.state.size:
        # Before the edit both acceptors have read the same prefix, so a single path represents both.
        path_indices, arcs = acceptor.arcs_from(unedited)
        path_indices, arcs = (
            array[acceptor.letter[arcs] != END] for array in (path_indices, arcs)
        )
        next_paths = acceptor.follow(unedited.take(path_indices), arcs)
        for edited in _expand_edits(unedited, path_indices, next_paths):
            pairs.extend(_match_suffixes(acceptor, *edited))
        unedited = next_paths
    # Deduplicate, since inserting a letter next to an identical one yields the same pair on several paths.
    return np.divmod(sorted_unique(np.concatenate(pairs)), 2**32)


def _expand_edits(
    unedited: Paths, path_indices: np.ndarray, next_paths: Paths
) -> Iterator[tuple[Paths, Paths]]:
    """Yield both sides' paths after an insertion (only one reads a letter) or a substitution (their letters differ)."""
    yield next_paths, unedited.take(path_indices)
    left_indices = np.arange(len(path_indices))
    for offset in count(1):
        left_indices = left_indices[left_indices + offset < len(path_indices)]
        left_indices = left_indices[
            path_indices[left_indices] == path_indices[left_indices + offset]
        ]
        if not left_indices.size:
            return
        yield next_paths.take(left_indices), next_paths.take(left_indices + offset)


def _match_suffixes(
    acceptor: Acceptor, left: Paths, right: Paths
) -> Iterator[np.ndarray]:
    """Yield the word pairs that both sides reach by reading the same suffix, each packed into one integer."""
    while left.state.size:
        path_indices, left_arcs = acceptor.arcs_from(left)
        right_arcs = acceptor.arcs_for(
            right.take(path_indices), acceptor.letter[left_arcs]
        )
        path_indices, left_arcs, right_arcs = (
            array[right_arcs >= 0] for array in (path_indices, left_arcs, right_arcs)
        )
        left = acceptor.follow(left.take(path_indices), left_arcs)
        right = acceptor.follow(right.take(path_indices), right_arcs)
        yield (left.word << 32 | right.word)[left.state == FINAL]


def _minimize_trie(
    source: np.ndarray, letter: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the minimized state of each trie node, followed by the final state.

    Nodes with the same set of suffixes share a state (Revuz, 1992). They are processed bottom-up, once all their
    children have a state, at which point identical outgoing arcs imply identical suffixes.
    """
    n_arcs = np.bincount(source)
    state = np.append(np.full(len(n_arcs), -1), FINAL)
    first_arc = n_arcs.cumsum() - n_arcs
    while (
        ready := np.flatnonzero(
            (state[:-1] < 0) & (np.minimum.reduceat(state[target], first_arc) >= 0)
        )
    ).size:
        arcs = ranges(first_arc[ready], n_arcs[ready])
        outgoing = state[target[arcs]] << _CODE_POINT_BITS | letter[arcs]
        offsets = outgoing.itemsize * np.append(0, n_arcs[ready].cumsum())
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(outgoing)]
        signatures = pa.Array.from_buffers(
            pa.large_binary(), len(ready), buffers
        ).dictionary_encode()
        state[ready] = state.max() + 1 + signatures.indices.to_numpy()
    return state
