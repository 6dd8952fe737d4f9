"""Euclidean locality-sensitive hashing (LSH) of unit vectors.

Each hash is ``floor((a . v + b) / width)`` for a Gaussian (2-stable) projection ``a`` and a
uniform offset ``b``. Each table combines several hashes into a bucket id (Datar et al.,
"Locality-Sensitive Hashing Scheme Based on p-Stable Distributions", 2004).
"""

from __future__ import annotations

import math

import numpy as np

SKETCH_BITS = 128

# Bucket width, as a multiple of the maximum distance between matching vectors.
_BUCKET_WIDTH = 4.0

# Target number of unrelated vectors in a vector's bucket. Comparing is far cheaper than shuffling.
_TARGET_FALSE_COLLISIONS = 64
_MIN_HASHES = 4

# Sketches of matching vectors may differ by this many standard deviations more than expected.
_SKETCH_MARGIN = 4.5


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two vectors ``distance`` apart collide under a single hash."""
    ratio = width / distance
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))
    return math.erf(ratio / math.sqrt(2)) - correction


class LSHTables:
    """LSH tables sized so two vectors at ``min_cosine`` share a bucket with probability ``recall``.

    Larger datasets get more hashes per table to keep buckets small, and more tables to maintain
    recall. The projections are derived from the seed, so they are never sent to executors.
    """

    def __init__(self, num_vectors: int, min_cosine: float, recall: float, seed: int):
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")
        self.seed = seed
        self.min_cosine = min_cosine
        max_distance = math.sqrt(2 - 2 * min_cosine)
        self.width = _BUCKET_WIDTH * max_distance
        collision_decay = -math.log(collision_probability(math.sqrt(2), self.width))
        self.hashes = max(
            _MIN_HASHES,
            round(
                math.log(max(num_vectors, 1) / _TARGET_FALSE_COLLISIONS)
                / collision_decay
            ),
        )
        recall_per_table = (
            collision_probability(max_distance, self.width) ** self.hashes
        )
        self.count = math.ceil(math.log1p(-recall) / math.log1p(-recall_per_table))

        bit_flip_prob = math.acos(min_cosine) / math.pi
        margin = _SKETCH_MARGIN * math.sqrt(
            bit_flip_prob * (1 - bit_flip_prob) / SKETCH_BITS
        )
        self.min_sketch_product = SKETCH_BITS * (1 - 2 * (bit_flip_prob + margin)) - 2
        self._drawn: dict[int, tuple[np.ndarray, ...]] = {}

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each unit vector (row) in each table (column)."""
        projections, offsets, multipliers, _ = self._draw(unit_vectors.shape[1])
        hash_values = np.floor(
            (_quantize(unit_vectors) @ projections + offsets) / self.width
        ).astype(np.int64)
        return (
            hash_values.reshape(len(unit_vectors), self.count, self.hashes)
            @ multipliers
        )

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sign bits for ``SKETCH_BITS`` random hyperplanes, packed as bytes."""
        *_, hyperplanes = self._draw(unit_vectors.shape[1])
        return np.packbits(unit_vectors @ hyperplanes > 0, axis=1)

    def _draw(self, dimension: int) -> tuple[np.ndarray, ...]:
        if dimension not in self._drawn:
            rng = np.random.default_rng([self.seed, dimension])
            self._drawn[dimension] = (
                _quantize(rng.standard_normal((dimension, self.count * self.hashes))),
                rng.uniform(0, self.width, self.count * self.hashes),
                rng.integers(1, 2**48, self.hashes),
                rng.standard_normal((dimension, SKETCH_BITS)),
            )
        return self._drawn[dimension]


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to fixed point, so dot products are exact and all tasks compute the same buckets."""
    return np.round(values * 2**20) / 2**20
