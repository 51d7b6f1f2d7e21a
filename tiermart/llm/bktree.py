"""Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, built and searched breadth-first."""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np

from tiermart.llm.strings import expand_ranges

# An edge key is parent index * _NUM_DISTANCES + Hamming distance (0 to 64).
_NUM_DISTANCES = 65
# No query visits a node twice, so the batch size bounds the (query, node) pairs held in memory.
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class Forest:
    """One BK-tree per cell. A node has at most one child at each Hamming distance.

    Nodes are sorted by cell, and the first node of a cell is its root. `edges` is sorted, so a
    node's children within a range of distances are contiguous in `children`.
    """

    cells: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        sort_order = np.lexsort([fingerprints, cells])
        cells = cells[sort_order]
        fingerprints = fingerprints[sort_order]
        nodes = np.arange(len(cells))
        parents = np.searchsorted(cells, cells)
        edge_to = np.full(len(cells), -1)
        while (is_pending := nodes != parents).any():
            nodes = nodes[is_pending]
            parents = parents[is_pending]
            edge_keys = parents * _NUM_DISTANCES + hamming_distance(
                fingerprints[nodes], fingerprints[parents]
            )
            # The first node with each edge key becomes the child; the rest go into its subtree.
            edges, first_indices, inverse_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edge_to[nodes[first_indices]] = edges
            parents = nodes[first_indices][inverse_indices]
        children = np.argsort(edge_to)
        return cls(cells, fingerprints, edge_to[children], children)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        return cls(*np.frombuffer(data, np.int64).reshape(4, -1))

    def to_bytes(self) -> bytes:
        return np.array(astuple(self), np.int64).tobytes()

    def search(
        self, cells: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, node indices) for matches in the same cell within `radius`.

        By the triangle inequality, a subtree can only contain a match if its edge distance differs
        from the query's distance to the parent by at most `radius`.
        """
        roots = np.searchsorted(self.cells, cells)
        searchable_queries = np.flatnonzero(np.isin(cells, self.cells))
        for start in range(0, len(searchable_queries), _QUERY_BATCH_SIZE):
            queries = searchable_queries[start : start + _QUERY_BATCH_SIZE]
            nodes = roots[queries]
            while len(queries):
                distances = hamming_distance(
                    fingerprints[queries], self.fingerprints[nodes]
                )
                if (is_match := distances <= radius).any():
                    yield queries[is_match], nodes[is_match]
                min_edge_keys = nodes * _NUM_DISTANCES + np.maximum(
                    distances - radius, 0
                )
                max_edge_keys = nodes * _NUM_DISTANCES + np.minimum(
                    distances + radius, _NUM_DISTANCES - 1
                )
                edge_starts = np.searchsorted(self.edges, min_edge_keys)
                counts = (
                    np.searchsorted(self.edges, max_edge_keys, "right") - edge_starts
                )
                queries = np.repeat(queries, counts)
                nodes = self.children[expand_ranges(edge_starts, counts)]


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between two arrays of 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
