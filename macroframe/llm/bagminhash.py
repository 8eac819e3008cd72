"""BagMinHash (Ertl 2018): signatures whose per-slot collision probability is the weighted Jaccard similarity.

A shingle of weight w covers levels 1 to w, and each level generates a unit-rate Poisson process whose points are
assigned to random slots. Each slot keeps its earliest point. Two bags collide in a slot exactly when the earliest point
of their union comes from a shared level, which happens with probability sum(min weight) / sum(max weight).

Levels are not simulated individually. They are the leaves of a binary hierarchy over the ranges (0, 1], (1, 2], (2, 4],
(4, 8] and so on. Each range runs one process at its combined rate, and random bits assign each point to a level.
A process stops once its time exceeds every slot's minimum, so a shingle costs O(log w) regardless of signature length.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from macroframe.llm.batches import repeat_indices, counts_to_offsets
from macroframe.llm.words import GOLDEN_GAMMA, Words, fold, mix64

MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class Bag:
    """Multiset of a text's shingles: the sorted distinct hashes, their counts and the total count."""

    shingles: np.ndarray
    weights: np.ndarray
    size: int

    def similarity(self, other: "Bag") -> float:
        """Return the exact weighted Jaccard similarity, or 0 if either bag is empty."""
        if not (self.size and other.size):
            return 0.0
        indices = np.minimum(
            np.searchsorted(other.shingles, self.shingles), len(other.shingles) - 1
        )
        overlap = np.minimum(self.weights, other.weights[indices])[
            other.shingles[indices] == self.shingles
        ].sum()
        return overlap / (self.size + other.size - overlap)


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> list[Bag]:
    """Build a bag of word shingles per text. A text with 1 to ``shingle_size`` words yields a single shingle."""
    words = Words.of(fold(texts))
    is_start = (words.remaining() >= shingle_size) | (words.place == 0)
    shingles = words.grams(shingle_size)[is_start]
    offsets = counts_to_offsets(
        np.bincount(words.owner[is_start], minlength=len(texts))
    ).tolist()
    return [
        Bag(*np.unique(shingles[start:end], return_counts=True), end - start)
        for start, end in pairwise(offsets)
    ]


def pairwise_similarities(bags: list[Bag]) -> np.ndarray:
    """Compute ``Bag.similarity`` for a few non-empty bags via an incidence matrix product. The diagonal is invalid."""
    sizes = np.array([bag.size for bag in bags])
    shingle_idx, level = repeat_indices(np.concatenate([bag.weights for bag in bags]))
    level_keys = np.concatenate([bag.shingles for bag in bags])[
        shingle_idx
    ] + level.astype(np.uint64)
    _, column, counts = np.unique(level_keys, return_inverse=True, return_counts=True)
    is_shared = counts[column] > 1
    bag_idx = np.repeat(np.arange(len(bags)), sizes)[is_shared]
    column = (np.cumsum(counts > 1) - 1)[column[is_shared]]

    overlap = np.zeros((len(bags), len(bags)))
    block_ids, column = np.divmod(column, MATRIX_CELLS // len(bags))
    for block_id in np.unique(block_ids):
        incidence = np.zeros((len(bags), column.max() + 1), np.float32)
        incidence[bag_idx[block_ids == block_id], column[block_ids == block_id]] = 1
        overlap += incidence @ incidence.T
    return overlap / (np.add.outer(sizes, sizes) - overlap)


def compute_signatures(bags: list[Bag], slots: int) -> np.ndarray:
    """Return one signature row per bag, containing a 16-bit hash of each slot's earliest point."""
    weights = np.concatenate([bag.weights for bag in bags])
    shingle_idx, range_idx = repeat_indices(np.frexp(weights - 1)[1] + 1)
    range_start = (1 << range_idx) >> 1
    rate = np.maximum(range_start, 1)
    limit = weights[shingle_idx] - range_start
    seed = mix64(
        np.concatenate([bag.shingles for bag in bags])[shingle_idx]
        + range_idx.astype(np.uint64)
    )
    bag_idx = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])[
        shingle_idx
    ]

    minima = np.full((len(bags), slots), np.inf)
    elapsed, num_drawn = np.zeros(len(seed)), 0
    while len(seed):
        # Few processes stay active for many points, so draw a larger batch on each iteration.
        steps = np.arange(
            num_drawn + 1, num_drawn + 2 + num_drawn // 2, dtype=np.uint64
        )[:, None]
        draws = mix64(seed + steps * GOLDEN_GAMMA)
        times = (
            elapsed
            - np.log(((draws >> 11).view(np.int64) + 1) * 2.0**-53).cumsum(axis=0)
            / rate
        )
        random_bits = (mix64(draws) >> 1).view(np.int64)
        slot = (random_bits >> 32) * slots >> 31
        level = random_bits & (rate - 1)
        np.minimum.at(
            minima.ravel(),
            (bag_idx * slots + slot).ravel(),
            np.where(level < limit, times, np.inf).ravel(),
        )

        alive = np.flatnonzero(times[-1] < minima.max(axis=1)[bag_idx])
        seed = seed[alive]
        rate = rate[alive]
        limit = limit[alive]
        bag_idx = bag_idx[alive]
        elapsed = times[-1, alive]
        num_drawn += len(steps)

    # Cast to float32 to discard the logarithm's low-order bits, which can differ between CPUs.
    return mix64(minima.astype(np.float32).view(np.uint32).astype(np.uint64)).astype(
        "<u2"
    )
