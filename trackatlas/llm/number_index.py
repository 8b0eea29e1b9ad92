"""Vectorized lookup of integer keys in a static hash index, fast enough for an inner loop."""

from collections.abc import Sequence

import numpy as np

from trackatlas.llm.words import GOLDEN_RATIO_64

# The table has about 2**SPARE_BITS slots per key, so most lookups need only one probe.
SPARE_BITS = 2


class IntegerHashIndex:
    """An open-addressing hash table of distinct, non-negative integer keys."""

    def __init__(self, keys: Sequence[int]):
        self._bits = len(keys).bit_length() + SPARE_BITS
        self._numbers = np.array([*keys, -1], np.int64)
        slots = [-1] * ((1 << self._bits) + len(keys))
        for index, slot in enumerate(self._first_slots(self._numbers[:-1]).tolist()):
            slots[slots.index(-1, slot)] = index
        self._slots = np.array(slots, np.int32)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * GOLDEN_RATIO_64 >> 64 - self._bits).view(
            np.int64
        )

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the original list, or -1 if it is missing."""
        slots = self._first_slots(keys)
        indices = self._slots[slots]
        collisions = np.flatnonzero((indices >= 0) & (self._numbers[indices] != keys))
        while len(collisions):
            slots[collisions] += 1
            candidates = indices[collisions] = self._slots[slots[collisions]]
            collisions = collisions[
                (candidates >= 0) & (self._numbers[candidates] != keys[collisions])
            ]
        return indices
