"""Pivots for permutation-based indexing, where a vector's signature lists its nearest pivots by distance."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from touchline.llm.vectors import units

N_SIGNATURE_PIVOTS = 16
# Pivots with a higher cosine similarity than this would swap ranks in a signature under tiny perturbations.
MAX_PIVOT_COSINE = 0.9
# The strictest index thresholds allowed, regardless of calibration results.
LEAST_POSTED, MOST_SHARED = 5, 7
N_TRIALS = 2000
MAX_VALUES_PER_BATCH = 1 << 20


class PivotModel(NamedTuple):
    """Unit-length pivots (``points``) and the signature overlap thresholds for near-duplicate vectors.

    Near-duplicates are expected to share two of their first ``n_posted`` pivots, and at least ``min_shared`` overall.
    """

    points: np.ndarray
    n_posted: int = LEAST_POSTED
    min_shared: int = MOST_SHARED

    @classmethod
    def fit(cls, sample: np.ndarray, n_pivots: int, threshold: float) -> PivotModel:
        """Select pivots from the head of a sample of unit vectors, and calibrate overlap thresholds on its tail.

        A random direction replaces any vector that is missing or too similar to an earlier one, so a
        near-duplicate cluster yields a single pivot, which is then moved to the cluster's centroid. Each
        calibration trial pairs a vector with a synthetic one at a cosine similarity of exactly
        ``threshold``, and the overlap thresholds are relaxed until every pair passes.
        """
        rng = np.random.default_rng(0)
        points = units(rng.standard_normal((n_pivots, sample.shape[1])))
        seed_indices = np.flatnonzero(
            _max_cosine_to_preceding(sample[:n_pivots]) < MAX_PIVOT_COSINE
        )
        batch_size = max(1, MAX_VALUES_PER_BATCH // max(1, len(sample)))
        for batch_indices in np.split(
            seed_indices, range(batch_size, len(seed_indices), batch_size)
        ):
            is_neighbour = sample[batch_indices] @ sample.T >= min(threshold, 1 - 1e-3)
            points[batch_indices] = units(is_neighbour.astype(np.float32) @ sample)
        if not len(sample) or sample.shape[1] == 1:
            return cls(points)

        trial_vectors = np.resize(sample[::-1], (N_TRIALS, sample.shape[1]))
        # Perturb the trial vectors along directions in which the sample itself varies.
        directions = (
            np.roll(trial_vectors, 1, axis=0)
            - trial_vectors
            + 1e-3 * rng.standard_normal(trial_vectors.shape)
        )
        directions = units(
            directions
            - trial_vectors * (directions * trial_vectors).sum(axis=1, keepdims=True)
        )
        signatures, perturbed_signatures = map(
            cls(points).describe,
            (
                trial_vectors,
                threshold * trial_vectors + np.sqrt(1 - threshold**2) * directions,
            ),
        )
        is_match = signatures[:, :, None] == perturbed_signatures[:, None, :]
        valid_prefix_lengths = (
            n
            for n in range(LEAST_POSTED, N_SIGNATURE_PIVOTS)
            if is_match[:, :n, :n].sum(axis=(1, 2)).min() >= 2
        )
        return cls(
            points,
            next(valid_prefix_lengths, N_SIGNATURE_PIVOTS),
            min(MOST_SHARED, int(is_match.sum(axis=(1, 2)).min()) - 1),
        )

    def describe(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, nearest first. Shorter vectors are treated as zero-padded."""
        signatures = np.empty((len(vectors), N_SIGNATURE_PIVOTS), np.int32)
        batch_size = max(1, MAX_VALUES_PER_BATCH // len(self.points))
        for start in range(0, len(vectors), batch_size):
            distances = (
                -vectors[start : start + batch_size]
                @ self.points[:, : vectors.shape[1]].T
            )
            nearest_pivots = np.argpartition(distances, N_SIGNATURE_PIVOTS - 1, axis=1)[
                :, :N_SIGNATURE_PIVOTS
            ]
            order = np.argsort(
                np.take_along_axis(distances, nearest_pivots, axis=1), axis=1
            )
            signatures[start : start + batch_size] = np.take_along_axis(
                nearest_pivots, order, axis=1
            )
        return signatures


def _max_cosine_to_preceding(points: np.ndarray) -> np.ndarray:
    """Return each point's maximum cosine similarity to any preceding point, floored at 0."""
    max_cosines = np.zeros(len(points))
    batch_size = max(1, MAX_VALUES_PER_BATCH // max(1, len(points)))
    for start in range(0, len(points), batch_size):
        end = start + batch_size
        max_cosines[start:end] = np.tril(
            points[start:end] @ points[:end].T, start - 1
        ).max(axis=1)
    return max_cosines
