"""Set similarity search using an R-tree over token count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of counts per bucket. The overlap of two
sets is at most the sum of the element-wise minima of their vectors. The same sum, taken against the upper corner of a
bounding box, is an upper bound on the overlap with every set in that box (Zhang, Li, Wang, Zhang, Xing and Yuan, 2017).
"""

from fractions import Fraction

import numpy as np

from wardbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    segment_sums,
)

_FAN_OUT = 16


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether Jaccard similarity is at least ``threshold``, using exact integer arithmetic.

    ``overlap`` is the intersection size and ``size_sum`` is the sum of the two set sizes.
    """
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def build_count_vectors(
    tokens: np.ndarray, lengths: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Build a matrix with one row per set, holding the count of its hashed ``tokens`` in each bucket."""
    flat_indices = lengths_to_segment_ids(lengths) * num_buckets + tokens % num_buckets
    return (
        np.bincount(flat_indices, minlength=len(lengths) * num_buckets)
        .reshape(-1, num_buckets)
        .astype(np.int32)
    )


class CountTree:
    """A bulk-loaded R-tree. Nodes store only what pruning needs: the box's upper corner and the minimum set size."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray):
        self._order = _bulk_load_order(
            np.column_stack([sizes, vectors]), np.arange(len(vectors))
        )
        self._levels = [(vectors[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > 1:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(corners), _FAN_OUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def candidates(
        self, query_vector: np.ndarray, query_size: int, threshold: Fraction
    ) -> np.ndarray:
        """Return the indices of the sets whose upper bound on similarity to the query meets ``threshold``."""
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            overlap_bounds = np.minimum(corners[nodes], query_vector).sum(axis=1)
            nodes = nodes[
                meets_jaccard_threshold(
                    overlap_bounds, query_size + min_sizes[nodes], threshold
                )
            ]
        return self._order[nodes]


def cluster_similar_sets(
    tokens: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
    num_buckets: int,
) -> np.ndarray:
    """Cluster sets connected by similarity or equal ``labels``, returning the lowest index in each set's cluster.

    ``sizes`` holds the full set sizes, while ``tokens`` and ``lengths`` cover only the tokens that another set may
    share. Candidate pairs from the tree are verified against their tokens unless they are already in the same
    cluster, so a cluster of near-duplicates needs about one verification per member.
    """
    vectors = build_count_vectors(tokens, lengths, num_buckets)
    tree = CountTree(vectors, sizes)
    vocabulary, tokens = np.unique(tokens, return_inverse=True)
    offsets = lengths_to_offsets(lengths)
    in_query = np.zeros(len(vocabulary), bool)
    _, first_indices, label_ids = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_indices[label_ids]

    # Skip the largest cluster: any pair that could merge two clusters has at least one member outside it.
    for query in np.flatnonzero(roots != np.bincount(roots).argmax()):
        candidates = tree.candidates(vectors[query], sizes[query], threshold)
        query_tokens = tokens[offsets[query] : offsets[query + 1]]
        if len(candidates := candidates[roots[candidates] != roots[query]]):
            in_query[query_tokens] = True
            hits = in_query[tokens[ranges(offsets[candidates], lengths[candidates])]]
            in_query[query_tokens] = False
            overlaps = segment_sums(hits, lengths_to_offsets(lengths[candidates]))
            roots_to_merge = roots[
                np.append(
                    candidates[
                        meets_jaccard_threshold(
                            overlaps, sizes[query] + sizes[candidates], threshold
                        )
                    ],
                    query,
                )
            ]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for top-down bulk loading: sort on the widest dimension and split at a full-subtree boundary."""
    if len(indices) <= _FAN_OUT:
        return indices
    indices = indices[
        np.argsort(
            points[indices, np.ptp(points[indices], axis=0).argmax()], kind="stable"
        )
    ]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _bulk_load_order(points, indices[:split]),
            _bulk_load_order(points, indices[split:]),
        ]
    )
