"""An inverted index with block-max WAND retrieval (Ding and Suel, 2011), vectorized across queries."""

import numpy as np

from wardbook.llm.arrays import lengths_to_offsets, ranges, run_offsets

# Minimum score for an item to be retrieved. Impacts are integers, so sums and their upper bounds are exact.
THRESHOLD = 2**16


class BlockMaxIndex:
    """Posting lists sorted by item and split into blocks, each storing its last item and maximum impact.

    All lists are stored in one array, keyed by ``term * span + item``. Each list ends with a sentinel greater than
    any item, so a cursor is an index into that array and seeking is a binary search.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ):
        self.terms, term_ids = np.unique(terms, return_inverse=True)
        self._beyond = int(items.max(initial=0)) + 1
        self._span = self._beyond + 1
        keys = np.append(
            term_ids * self._span + items,
            np.arange(len(self.terms)) * self._span + self._beyond,
        )
        order = np.argsort(keys)
        self._keys, self._items = keys[order], keys[order] % self._span
        self._impacts = np.append(impacts, np.zeros(len(self.terms), np.int64))[order]

        lengths = np.bincount(term_ids) + 1
        self._list_starts = lengths_to_offsets(lengths)[:-1]
        self._list_maxima = np.maximum.reduceat(self._impacts, self._list_starts)
        block_starts = np.flatnonzero(
            ranges(np.zeros_like(lengths), lengths) % block_size == 0
        )
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._block_ends = np.maximum.reduceat(self._keys, block_starts)

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ID, item and score of every query-item pair that scores at least ``THRESHOLD``.

        The arguments are parallel arrays of distinct (query ID, index into ``self.terms``) pairs. Each pair gets a
        cursor, and each loop iteration runs one step of the algorithm for all active queries.
        """
        results = [np.zeros((3, 0), np.int64)]
        cursors = self._list_starts[terms]
        while len(query_ids):
            order = np.argsort(
                query_ids * self._span + self._items[cursors], kind="stable"
            )
            query_ids = query_ids[order]
            terms = terms[order]
            cursors = cursors[order]
            pivots = self._pivots(query_ids, terms, self._items[cursors])
            is_active = (pivots < self._beyond) & (self._items[cursors] < self._beyond)
            query_ids = query_ids[is_active]
            terms = terms[is_active]
            cursors = cursors[is_active]
            pivots = pivots[is_active]

            items = self._items[cursors]
            offsets = run_offsets(query_ids)
            query_starts = offsets[:-1]
            up_to_pivot = items <= pivots
            blocks = np.searchsorted(self._block_ends, terms * self._span + pivots)
            is_candidate = (
                np.add.reduceat(self._block_maxima[blocks] * up_to_pivot, query_starts)
                >= THRESHOLD
            )
            is_aligned = is_candidate & (items[query_starts] == pivots[query_starts])
            scores = np.add.reduceat(self._impacts[cursors] * up_to_pivot, query_starts)
            results.append(
                np.stack([query_ids[query_starts], pivots[query_starts], scores])[
                    :, is_aligned & (scores >= THRESHOLD)
                ]
            )

            # If the block-max bound is below the threshold, skip until a block ends or another list can contribute.
            next_boundary = np.where(
                up_to_pivot, self._block_ends[blocks] % self._span + 1, items
            )
            targets = np.where(
                is_candidate,
                pivots[query_starts] + is_aligned,
                np.minimum.reduceat(next_boundary, query_starts),
            )
            targets = np.repeat(np.minimum(targets, self._beyond), np.diff(offsets))
            cursors[up_to_pivot] = np.searchsorted(
                self._keys, (terms * self._span + targets)[up_to_pivot]
            )
        return tuple(np.concatenate(results, axis=1))

    def _pivots(
        self, query_ids: np.ndarray, terms: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Return each cursor's pivot: the first item at which its query's cumulative bound reaches the threshold."""
        offsets = run_offsets(query_ids)
        cumulative_bounds = lengths_to_offsets(self._list_maxima[terms])
        pivot_indices = (
            np.searchsorted(
                cumulative_bounds, cumulative_bounds[offsets[:-1]] + THRESHOLD
            )
            - 1
        )
        return np.repeat(
            np.where(
                pivot_indices < offsets[1:],
                items.take(pivot_indices, mode="clip"),
                self._beyond,
            ),
            np.diff(offsets),
        )
