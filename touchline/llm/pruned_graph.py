"""Build and search the robust-pruned graph for one shard (Subramanya et al., "DiskANN", 2019).

Searches are batched, so every step is one vectorized operation. Nodes are the rows of a matrix of
unit vectors, and the node count is the "no node" sentinel that pads the fixed-width adjacency lists.
"""

from __future__ import annotations

import numpy as np

from touchline.llm.batches import find_run_starts

SEARCH_BATCH_SIZE = 256
N_ENTRY_POINTS = 16


class PrunedGraph:
    """A directed graph of unit vectors (``units``) with adjacency lists (``edges``) and entry points (``entries``)."""

    def __init__(
        self, unit_vectors: np.ndarray, edges: np.ndarray, entry_points: np.ndarray
    ) -> None:
        self.no_node = len(unit_vectors)
        self.units = np.vstack([unit_vectors, np.zeros_like(unit_vectors[:1])])
        self.edges = np.vstack([edges, np.full_like(edges[:1], self.no_node)])
        self.entries = entry_points

    @classmethod
    def build(
        cls, unit_vectors: np.ndarray, degree: int, beam_width: int, alpha: float
    ) -> PrunedGraph:
        """Build the graph by inserting nodes in a seeded random order, in batches that start small and double.

        An adjacency list may grow to 1.5 times ``degree`` before it is pruned again.
        Unreachable nodes are added as entry points, so a search can find every node.
        """
        n_nodes = len(unit_vectors)
        order = np.random.default_rng(0).permutation(n_nodes)
        graph = cls(
            unit_vectors,
            np.full((n_nodes, degree + degree // 2), n_nodes, np.int32),
            order[:1],
        )
        n_inserted = 1
        while n_inserted < n_nodes:
            nodes = order[n_inserted : n_inserted + min(n_inserted, SEARCH_BATCH_SIZE)]
            _, visited = graph.search(unit_vectors[nodes], beam_width)
            graph._prune(nodes, visited, degree, alpha)
            graph._add_reverse_edges(nodes, degree, alpha)
            n_inserted += len(nodes)
            graph.entries = order[: min(n_inserted, N_ENTRY_POINTS)]
        overflow_nodes = np.flatnonzero((graph.edges != n_nodes).sum(axis=1) > degree)
        graph._prune(overflow_nodes, graph.edges[overflow_nodes], degree, alpha)
        return cls(
            unit_vectors,
            graph.edges[:-1, :degree],
            np.concatenate([graph.entries, graph._unreachable()]),
        )

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search for each query and return the nearest nodes found (unordered) and all expanded nodes."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), self.no_node + 1), bool)
        seen[:, self.no_node] = True
        beam = np.full((len(queries), beam_width), self.no_node, np.int32)
        distances = np.full(beam.shape, np.inf, np.float32)
        is_open = np.zeros(beam.shape, bool)
        candidates = np.tile(self.entries.astype(np.int32), (len(queries), 1))
        visited = []
        while True:
            is_new = ~seen[rows, candidates]
            seen[rows, candidates] = True
            new_distances = np.where(
                is_new,
                1 - (self.units[candidates] @ queries[:, :, None])[:, :, 0],
                np.inf,
            )
            distances = np.hstack([distances, new_distances])
            nearest = (
                np.argpartition(distances, beam_width - 1, axis=1)[:, :beam_width]
                + rows * distances.shape[1]
            )
            beam = np.hstack([beam, candidates]).take(nearest)
            is_open = np.hstack([is_open, is_new]).take(nearest)
            distances = distances.take(nearest)
            if not is_open.any():
                return np.where(np.isfinite(distances), beam, self.no_node), np.hstack(
                    visited
                )
            next_index = np.where(is_open, distances, np.inf).argmin(axis=1)[:, None]
            visited.append(
                np.where(
                    is_open[rows, next_index], beam[rows, next_index], self.no_node
                )
            )
            is_open[rows, next_index] = False
            candidates = self.edges[visited[-1][:, 0]]

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Connect each node to its nearest candidates that are not occluded by an already selected neighbour.

        A neighbour occludes the candidates that are closer to it than to the node. Once all candidates
        are occluded, the rule is relaxed so that it only occludes those that are ``alpha`` times closer.
        """
        for start in range(0, len(nodes), SEARCH_BATCH_SIZE):
            batch_nodes = nodes[start : start + SEARCH_BATCH_SIZE]
            batch_candidates = candidates[start : start + SEARCH_BATCH_SIZE]
            rows = np.arange(len(batch_nodes))
            vectors = self.units[batch_candidates]
            # For unit vectors, cosine distance is half the squared Euclidean distance, and at most 2.
            distances = np.maximum(
                1 - (vectors @ self.units[batch_nodes][:, :, None])[:, :, 0], 0
            )
            pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1)
            dist_to_selected = np.where(
                batch_candidates == self.no_node, -1, np.inf
            ).astype(np.float32)
            self.edges[batch_nodes] = self.no_node
            for slot in range(degree):
                is_eligible = dist_to_selected * alpha**2 > distances
                best = np.where(
                    is_eligible,
                    distances + np.float32(4) * (dist_to_selected <= distances),
                    np.inf,
                ).argmin(axis=1)
                self.edges[batch_nodes, slot] = np.where(
                    is_eligible[rows, best], batch_candidates[rows, best], self.no_node
                )
                np.minimum(
                    dist_to_selected,
                    pairwise_distances[rows, best],
                    out=dist_to_selected,
                )
                dist_to_selected[rows, best] = -1

    def _add_reverse_edges(self, nodes: np.ndarray, degree: int, alpha: float) -> None:
        """Add edges from the new nodes' neighbours back to them, and prune adjacency lists that overflow."""
        capacity = self.edges.shape[1]
        targets = self.edges[nodes].ravel()
        order = np.argsort(targets, kind="stable")[
            : np.count_nonzero(targets != self.no_node)
        ]
        targets = targets[order]
        sources = nodes[order // capacity]
        run_starts = find_run_starts(targets)
        run_offsets = np.arange(len(targets)) - np.repeat(
            run_starts, np.diff(run_starts, append=len(targets))
        )
        batch_ids, slots = np.divmod(run_offsets, degree // 2)
        for batch_id in np.unique(batch_ids):
            batch_targets, rows = np.unique(
                targets[batch_ids == batch_id], return_inverse=True
            )
            reverse_edges = np.full(
                (len(batch_targets), degree // 2), self.no_node, np.int32
            )
            reverse_edges[rows, slots[batch_ids == batch_id]] = sources[
                batch_ids == batch_id
            ]
            merged = np.sort(
                np.hstack([self.edges[batch_targets], reverse_edges]), axis=1
            )
            self.edges[batch_targets] = merged[:, :capacity]
            has_overflow = merged[:, capacity] != self.no_node
            self._prune(
                batch_targets[has_overflow], merged[has_overflow], degree, alpha
            )

    def _unreachable(self) -> np.ndarray:
        is_reached = np.arange(self.no_node + 1) == self.no_node
        frontier = self.entries
        while len(frontier):
            is_reached[frontier] = True
            neighbours = self.edges[frontier].ravel()
            frontier = np.unique(neighbours[~is_reached[neighbours]])
        return np.flatnonzero(~is_reached)
