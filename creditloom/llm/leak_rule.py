"""Criteria for deciding whether a passage is contaminated by a benchmark item."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ContaminationCriteria:
    """N-gram overlap thresholds for flagging a benchmark item as leaked.

    Each part (question or answer) is split into n-grams of ``gram_words`` words; a shorter part is a single n-gram. A
    document span covers a word of the item if an n-gram containing that word starts within the span. The span length
    is twice the item's word count plus ``slack_words``.

    An item of any length is flagged if a single span covers all of it. It is also flagged if a span covers at least
    ``min_words`` of its words, including a ``min_overlap`` fraction of a part with at least ``gram_words`` words.

    ``index_words`` is the number of benchmark words per index shard and does not affect the results.
    """

    gram_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 10
    slack_words: int = 16
    index_words: int = 1_000_000

    def span(self, n_words: int) -> int:
        """Return the span length, in word positions, for an item of ``n_words`` words."""
        return 2 * n_words + self.slack_words

    def leaked_words(
        self, parts: Sequence[list[int]], passage: list[int]
    ) -> np.ndarray:
        """Return a mask of the item's words covered by the qualifying span with most coverage (earliest on ties)."""
        sizes = np.array([len(part) for part in parts if part])
        starts = sizes.cumsum() - sizes
        matches = self._matches(parts, passage)
        cover_counts = np.zeros(sizes.sum(), int)
        best_mask = np.zeros(sizes.sum(), bool)
        window_end = 0
        for start_pos, start_words in matches:
            prev_end = window_end
            while window_end < len(matches) and matches[window_end][
                0
            ] < start_pos + self.span(len(cover_counts)):
                cover_counts[matches[window_end][1]] += 1
                window_end += 1
            if (
                window_end > prev_end
                and np.count_nonzero(cover_counts) > best_mask.sum()
            ):
                n_covered = np.add.reduceat(cover_counts > 0, starts)
                meets_overlap = (sizes >= self.gram_words) & (
                    n_covered / sizes >= self.min_overlap
                )
                if cover_counts.all() or (
                    n_covered.sum() >= self.min_words and meets_overlap.any()
                ):
                    best_mask = cover_counts > 0
            cover_counts[start_words] -= 1
        return best_mask

    def _matches(
        self, parts: Sequence[list[int]], passage: list[int]
    ) -> list[tuple[int, list[int]]]:
        """Return ``(passage position, covered item word indices)`` for each n-gram match, sorted by position."""
        ngram_to_words, offset = defaultdict(list), 0
        for part in parts:
            for start, ngram in enumerate(
                _grams(part, min(self.gram_words, len(part))), start=offset
            ):
                ngram_to_words[ngram] += range(start, start + len(ngram))
            offset += len(part)
        passage_ngrams = (
            pair
            for width in set(map(len, ngram_to_words))
            for pair in enumerate(_grams(passage, width))
        )
        return sorted(
            (pos, ngram_to_words[ngram])
            for pos, ngram in passage_ngrams
            if ngram in ngram_to_words
        )


def _grams(words: list[int], width: int) -> zip:
    return zip(*(words[offset:] for offset in range(width)))
