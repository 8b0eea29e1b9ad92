"""Check which pairs of adjacent pieces a SentencePiece BPE model leaves unmerged.

BPE repeatedly merges the adjacent pair that forms the highest-priority piece, leftmost first. A
sequence of pieces is a BPE encoding if and only if every adjacent pair is the encoding of its own
text. This depends only on the two pieces, so a lattice search can check it one arc at a time.
"""

from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np

from trackatlas.llm import ragged
from trackatlas.llm.number_index import IntegerHashIndex

# Sentinel priority for a pair that cannot be merged.
NO_MERGE_PRIORITY = -np.inf

# Number of pairs cached per task. The size is prime so that all slots are used.
PAIR_CACHE_SIZE = 1_048_573


def _iter_merge_stages(
    text: str, priorities: Mapping[str, float]
) -> Iterator[tuple[str, str, float]]:
    """Yield the first symbol, last symbol and next merge priority at each BPE stage of ``text``."""
    symbols = list(text)
    while True:
        pair_priorities = [
            priorities.get(left + right, NO_MERGE_PRIORITY)
            for left, right in pairwise(symbols)
        ]
        max_priority = max(pair_priorities, default=NO_MERGE_PRIORITY)
        yield symbols[0], symbols[-1], max_priority
        if max_priority == NO_MERGE_PRIORITY:
            return
        index = pair_priorities.index(max_priority)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class MergeOrder:
    """Precomputed merge stages for each piece. ``ids`` maps each text piece to its id.

    Any other id up to ``len(priorities)``, such as a fallback byte, is never merged with anything.
    """

    def __init__(self, ids: Mapping[str, int], priorities: np.ndarray):
        sentinel_id = len(priorities)
        self._base = len(priorities) + 1
        priority_by_text = dict(zip(ids, priorities[list(ids.values())].tolist()))
        stages = [
            [(piece_id, piece_id, NO_MERGE_PRIORITY)] for piece_id in range(self._base)
        ]
        priority_by_pair = {}
        for text, piece_id in ids.items():
            stages[piece_id] = [
                (ids.get(first, sentinel_id), ids.get(last, sentinel_id), priority)
                for first, last, priority in _iter_merge_stages(text, priority_by_text)
            ]
            for left, right in (
                (text[:split], text[split:]) for split in range(1, len(text))
            ):
                if left in ids and right in ids:
                    priority_by_pair[ids[left] * self._base + ids[right]] = (
                        priority_by_text[text]
                    )
        self._offsets = ragged.sizes_to_offsets(
            [len(piece_stages) for piece_stages in stages]
        )
        columns = zip(*(stage for piece_stages in stages for stage in piece_stages))
        self._firsts, self._lasts, self._next_priority = map(np.array, columns)
        self._is_formed = self._firsts[self._offsets[1:] - 1] == np.arange(self._base)
        self._joins = IntegerHashIndex(list(priority_by_pair))
        self._join_priority = np.array([*priority_by_pair.values(), NO_MERGE_PRIORITY])

    @cached_property
    def _memory(self) -> np.ndarray:
        """Direct-mapped cache of pair results, each stored as ``2 * pair_key + result``."""
        return np.full(PAIR_CACHE_SIZE, -1, np.int64)

    def leaves_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as the same two pieces."""
        pair_keys = left.astype(np.int64) * self._base + right
        entries = self._memory[pair_keys % PAIR_CACHE_SIZE]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = 2 * pair_keys[misses] + self._replay(
                left[misses], right[misses]
            )
            self._memory[pair_keys[misses] % PAIR_CACHE_SIZE] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority and check that no merge crosses their boundary."""
        is_unmerged = self._is_formed[left] & self._is_formed[right]
        active = np.flatnonzero(is_unmerged)
        left_stage = self._offsets[left[active]]
        right_stage = self._offsets[right[active]]
        while len(active):
            boundary_keys = (
                self._lasts[left_stage] * self._base + self._firsts[right_stage]
            )
            boundary_priority = self._join_priority[self._joins.places(boundary_keys)]
            left_priority = self._next_priority[left_stage]
            right_priority = self._next_priority[right_stage]
            crosses_boundary = (boundary_priority > left_priority) & (
                boundary_priority >= right_priority
            )
            is_unmerged[active[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_priority, right_priority) > NO_MERGE_PRIORITY
            )
            left_stage = left_stage + (left_priority >= right_priority)
            right_stage = right_stage + (left_priority < right_priority)
            active = active[is_active]
            left_stage = left_stage[is_active]
            right_stage = right_stage[is_active]
        return is_unmerged
