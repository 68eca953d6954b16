"""Block-max inverted index for exact top-k dot product search over sparse vectors (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from touchline.llm.batches import counts_to_offsets, concat_ranges, find_run_starts

BLOCK_SIZE = 64
# Dot products are rounded to this precision so that ties do not depend on summation order.
DECIMAL_PLACES = 12


class BlockMaxIndex:
    """Inverted index that splits each posting list into blocks of vectors and stores each block's maximum weight.

    The block maxima of the query terms give an upper bound on the score of any vector in a block. Blocks
    are scored in descending order of that bound, and those that cannot reach the current top k are pruned.
    A *cell* is a (term, block) pair. Only non-empty cells are stored, so the index size is linear in the postings.
    """

    def __init__(
        self, n_terms: int, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> None:
        """Index non-empty vectors in CSR format: vector ``i``'s terms and positive weights start at ``offsets[i]``."""
        n_vectors = len(offsets) - 1
        vector_ids = np.repeat(np.arange(n_vectors), np.diff(offsets))
        # Cluster vectors by their highest-weighted term, which keeps the upper bounds of other blocks low.
        top_postings = np.lexsort((-weights, vector_ids))[offsets[:-1]]
        self._vector_at = np.lexsort((-weights[top_postings], terms[top_postings]))
        positions = np.argsort(self._vector_at)[vector_ids]
        self._n_blocks = -(-n_vectors // BLOCK_SIZE)
        cells = terms.astype(np.int64) * self._n_blocks + positions // BLOCK_SIZE
        order = np.argsort(cells, kind="stable")
        self._lanes = (positions[order] % BLOCK_SIZE).astype(np.uint8)
        self._weights = weights[order]
        starts = find_run_starts(cells[order])
        self._cells = cells[order[starts]]
        self._starts = np.append(starts, len(cells))
        self._maxima = np.maximum.reduceat(self._weights, starts)
        self._first_cells = np.searchsorted(
            self._cells, np.arange(n_terms + 1) * self._n_blocks
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and dot products of the top ``k`` vectors that share a term with the query.

        Ties are broken by the lower index.
        """
        n_cells = self._first_cells[terms + 1] - self._first_cells[terms]
        cell_idx = concat_ranges(self._first_cells[terms], n_cells)
        bounds = np.bincount(
            self._cells[cell_idx] % self._n_blocks,
            self._maxima[cell_idx] * np.repeat(weights, n_cells),
        )
        pending = np.argsort(-bounds)[: np.count_nonzero(bounds)]
        vector_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 8
        while len(pending):
            batch_ids, batch_scores = self._read_blocks(
                terms, weights, pending[:batch_size]
            )
            vector_ids = np.concatenate([vector_ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            threshold = np.partition(scores, -k)[-k] if len(scores) >= k else 0
            vector_ids = vector_ids[scores >= threshold]
            scores = scores[scores >= threshold]
            pending = pending[batch_size:]
            pending = pending[bounds[pending] >= threshold - 10.0**-DECIMAL_PLACES]
            batch_size = 4 * batch_size
        top_k = np.lexsort((vector_ids, -scores))[:k]
        return vector_ids[top_k], scores[top_k]

    def _read_blocks(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = blocks[:, None] + terms.astype(np.int64) * self._n_blocks
        starts, ends = self._starts[np.searchsorted(self._cells, [cells, cells + 1])]
        counts = ends - starts
        postings = concat_ranges(starts.ravel(), counts.ravel())
        slots = (
            np.repeat(np.arange(len(blocks)) * BLOCK_SIZE, counts.sum(axis=1))
            + self._lanes[postings]
        )
        scores = np.bincount(
            slots,
            self._weights[postings]
            * np.repeat(np.tile(weights, len(blocks)), counts.ravel()),
        )
        hits = np.flatnonzero(scores)
        return self._vector_at[
            blocks[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE
        ], scores[hits].round(DECIMAL_PLACES)
