"""Array-backed Burkhard-Keller trees over 64-bit fingerprints, with vectorized batch search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from canvass.llm.texts import sizes_to_offsets, offsets_to_segment_ids

_NUM_DISTANCES = 65
_MAX_FRONTIER_SIZE = 1 << 16


@dataclass(frozen=True)
class BKForest:
    """One BK-tree per bucket of distinct fingerprints, bucketed by ``fingerprint & mask``.

    ``values`` holds the nodes sorted by bucket, and each bucket's first node is its root. Edges are
    sorted by ``65 * parent + distance``, so the children within a distance range are contiguous.
    """

    mask: int
    values: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, mask: int) -> BKForest:
        """Build the forest from distinct fingerprints, one level at a time across all trees."""
        values = fingerprints[np.lexsort((fingerprints, fingerprints & mask))]
        parents = np.searchsorted(values & mask, values & mask)
        pending = np.flatnonzero(parents != np.arange(len(values)))
        parents = parents[pending]
        edges, children = [pending[:0]], [pending[:0]]
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + hamming_distance(
                values[pending], values[parents]
            )
            new_edges, first_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_idx])
            parents = pending[first_idx][inverse_idx]
            still_pending = parents != pending
            pending = pending[still_pending]
            parents = parents[still_pending]
        order = np.argsort(np.concatenate(edges))
        return cls(
            mask, values, np.concatenate(edges)[order], np.concatenate(children)[order]
        )

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, node indices) for same-bucket pairs within ``radius``.

        For a query at distance ``d`` from a node, the triangle inequality prunes all edges outside
        ``d - radius`` to ``d + radius``.
        """
        buckets = self.values & self.mask
        query_idx = np.flatnonzero(np.isin(queries & self.mask, buckets))
        stack = [(query_idx, np.searchsorted(buckets, queries[query_idx] & self.mask))]
        while stack:
            query_idx, nodes = stack.pop()
            distances = hamming_distance(queries[query_idx], self.values[nodes])
            yield query_idx[distances <= radius], nodes[distances <= radius]
            starts = np.searchsorted(
                self.edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            )
            ends = np.searchsorted(
                self.edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES),
            )
            offsets = sizes_to_offsets(ends - starts)
            segment_ids = offsets_to_segment_ids(offsets)
            query_idx, nodes = (
                query_idx[segment_ids],
                self.children[
                    np.arange(offsets[-1]) + (starts - offsets[:-1])[segment_ids]
                ],
            )
            stack += [
                (
                    query_idx[i : i + _MAX_FRONTIER_SIZE],
                    nodes[i : i + _MAX_FRONTIER_SIZE],
                )
                for i in range(0, len(nodes), _MAX_FRONTIER_SIZE)
            ]


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between two arrays of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
