"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011), vectorized over queries."""

import numpy as np

from creditloom.llm.batches import ranges

BLOCK_SIZE = 8
# Maximum number of (query, term, block) combinations processed per batch.
_WORKING_SET = 2**21


class InvertedIndex:
    """Posting lists with a positive weight for each (term, item) pair. Term and item ids are zero-based.

    Items are grouped into blocks of ``BLOCK_SIZE``. A segment is the part of a posting list within one block, and
    the index stores the maximum weight of each segment.
    """

    def __init__(
        self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray
    ) -> None:
        self.n_terms = int(terms.max()) + 1
        self.n_items = int(items.max()) + 1
        self._n_blocks = -(-self.n_items // BLOCK_SIZE)
        order = np.lexsort((items, terms))
        terms = terms[order].astype(np.int64)
        self._items = items[order]
        self._weights = weights[order]
        self._keys = terms * self.n_items + self._items

        segment_starts = np.flatnonzero(
            np.diff(terms * self._n_blocks + self._items // BLOCK_SIZE, prepend=-1)
        )
        self._segment_start = np.append(segment_starts, len(terms))
        self._segment_block = self._items[segment_starts] // BLOCK_SIZE
        self._segment_max = np.maximum.reduceat(self._weights, segment_starts)
        self._term_segments = np.searchsorted(
            terms[segment_starts], np.arange(self.n_terms + 1)
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return each (query, item, score) where the item's weights for the query terms sum to at least ``threshold``.

        ``queries`` and ``terms`` are parallel arrays of each query's distinct terms, sorted ascending by query.
        """
        n_segments = np.diff(self._term_segments)[terms]
        batch_ids = (
            np.bincount(queries, n_segments) + self._n_blocks
        ).cumsum() // _WORKING_SET
        split_points = np.searchsorted(queries, np.flatnonzero(np.diff(batch_ids)) + 1)
        hits = []
        for batch_queries, batch_terms, counts in zip(
            *(np.split(array, split_points) for array in (queries, terms, n_segments))
        ):
            if not batch_queries.size:
                continue
            # A search is one (query, block) pair. Most are pruned because their segment maxima sum below the threshold.
            segments, first_query = ranges(
                self._term_segments[batch_terms], counts
            ), int(batch_queries[0])
            search_ids = (
                np.repeat((batch_queries - first_query) * self._n_blocks, counts)
                + self._segment_block[segments]
            )
            is_candidate = (
                np.bincount(search_ids, self._segment_max[segments]) >= threshold
            )[search_ids]
            batch_hits = self._wand(
                search_ids[is_candidate], segments[is_candidate], threshold
            )
            hits += [
                (first_query + search_id // self._n_blocks, item, score)
                for search_id, item, score in batch_hits
            ]
        return hits

    def _wand(
        self, search_ids: np.ndarray, segments: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Run WAND with one cursor per segment, advancing all searches in lockstep."""
        hits, cursors = [], self._segment_start[segments]
        while cursors.size:
            order = np.argsort(
                search_ids * BLOCK_SIZE + self._items[cursors] % BLOCK_SIZE
            )
            search_ids, segments, cursors = (
                search_ids[order],
                segments[order],
                cursors[order],
            )
            search_starts = np.flatnonzero(np.diff(search_ids, prepend=-1))
            sizes = np.diff(search_starts, append=len(search_ids))

            # The pivot is the first item at which the cursors' cumulative upper bound reaches the threshold.
            upper_bounds = self._segment_max[segments]
            cumulative_bounds = upper_bounds.cumsum()
            cumulative_bounds -= (cumulative_bounds - upper_bounds)[
                search_starts
            ].repeat(sizes)
            items = self._items[cursors]
            pivots = np.minimum.reduceat(
                np.where(cumulative_bounds >= threshold - 1e-6, items, self.n_items),
                search_starts,
            )

            seek_keys = (
                self._keys[cursors] - items + np.maximum(items, pivots.repeat(sizes))
            )
            cursors = np.searchsorted(self._keys, seek_keys)
            segment_ends = self._segment_start[segments + 1]
            at_pivot = (cursors < segment_ends) & (
                self._items.take(cursors, mode="clip") == pivots.repeat(sizes)
            )
            scores = np.add.reduceat(
                self._weights.take(cursors, mode="clip") * at_pivot, search_starts
            )
            hits += zip(
                *(
                    column[scores >= threshold].tolist()
                    for column in (search_ids[search_starts], pivots, scores)
                )
            )

            cursors += at_pivot
            search_ids, segments, cursors = (
                column[cursors < segment_ends]
                for column in (search_ids, segments, cursors)
            )
        return hits
