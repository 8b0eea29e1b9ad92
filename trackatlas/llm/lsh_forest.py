"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over sets of word shingles.

Each tree labels a set with eight one-byte MinHash digits. The sorted labels form an implicit prefix
trie: each node is a contiguous range, and scanning outward from a leaf visits the other leaves in
order of decreasing common prefix length.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trackatlas.llm import ragged
from trackatlas.llm.words import GOLDEN_RATIO_64, mix64, hash_sequences, split_words

DIGITS = 8

# Shingles are hashed in blocks that fit in the CPU cache.
BLOCK_SHINGLES = 1 << 16


class LSHForest(NamedTuple):
    """Shingling and MinHash parameters, and the target recall for pairs at the threshold."""

    shingle_words: int
    trees: int
    threshold: float
    recall: float

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text offsets. A text shorter than a shingle counts as one."""
        words = split_words(texts)
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        starts = ragged.concat_ranges(words.offsets[:-1], counts)
        ends = starts + np.repeat(np.minimum(lengths, self.shingle_words), counts)
        return hash_sequences(words.names(), starts, ends), ragged.sizes_to_offsets(
            counts
        )

    def labels(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return each set's label per tree, first digit most significant. Empty sets have none."""
        seeds = np.arange(1, self.trees * DIGITS + 1, dtype=np.uint64)
        multipliers = mix64(seeds * GOLDEN_RATIO_64).astype(np.uint32) | 1
        bounds = np.unique(offsets)
        minhashes = np.empty((len(multipliers), len(bounds) - 1), np.uint32)
        for set_slice in ragged.split_by_size(np.diff(bounds), BLOCK_SHINGLES):
            block = (
                shingles[bounds[set_slice.start] : bounds[set_slice.stop]].astype(
                    np.uint32
                )
                | 1
            )
            starts = bounds[set_slice] - bounds[set_slice.start]
            hashes = np.empty_like(block)
            for multiplier, row in zip(multipliers, minhashes):
                np.minimum.reduceat(
                    np.multiply(block, multiplier, out=hashes),
                    starts,
                    out=row[set_slice],
                )
        labels = (
            mix64(minhashes.astype(np.uint64)).T.astype(np.uint8).ravel().view(np.int64)
        )
        return ragged.to_list_array(
            labels, ragged.sizes_to_offsets((np.diff(offsets) > 0) * self.trees)
        )


def recall_at(depths: Sequence[int], similarity: float) -> float:
    """Return the probability that two sets of this similarity share a prefix in at least one tree."""
    return 1 - math.prod(1 - similarity**depth for depth in depths)


def choose_prefix_lengths(
    pair_counts: Sequence[float], threshold: float, recall: float
) -> list[int]:
    """Choose each tree's prefix length to reach ``recall`` for pairs at the threshold.

    All trees start at full depth and are shortened one level at a time. Within a level, trees with
    the fewest candidate pairs go first, so the most expensive trees can keep a longer prefix.
    """
    depths = [DIGITS] * len(pair_counts)
    while recall_at(depths, threshold) < recall:
        tree = min(
            range(len(depths)), key=lambda tree: (-depths[tree], pair_counts[tree])
        )
        if depths[tree] == 1:
            raise ValueError(f"{len(depths)} trees cannot reach a recall of {recall}")
        depths[tree] -= 1
    return depths


def min_matching_digits(num_digits: int, threshold: float, max_miss_rate: float) -> int:
    """Return the number of matching signature digits to require of a candidate pair.

    A pair at the threshold has fewer matches with probability at most ``max_miss_rate``.
    """
    cumulative_prob = 0.0
    for matches in range(num_digits):
        cumulative_prob += (
            math.comb(num_digits, matches)
            * threshold**matches
            * (1 - threshold) ** (num_digits - matches)
        )
        if cumulative_prob > max_miss_rate:
            return matches
    return num_digits


def walk_tries(
    node_ids: np.ndarray,
    home_ids: np.ndarray,
    signatures: np.ndarray,
    min_matches: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidates among leaves sorted by label, as distinct (leaf index, group id) assignments.

    ``node_ids`` gives each leaf's trie node at the chosen prefix length, and ``home_ids`` its
    default candidate group. Leaves in the same node are compared at increasing distances. Two
    leaves whose full signatures match in enough digits are a candidate pair, and both are assigned
    to the smaller of their ``home_ids``; the pair itself is never stored.

    A negative home id marks a clique representative. ``min_matches`` gives the matching digits
    required for a pair with zero, one and two representatives.
    """
    digits = signatures.view(np.uint8)
    is_representative = (home_ids < 0).astype(int)
    unique_home_ids, home_ids = np.unique(home_ids, return_inverse=True)
    in_home_group = np.zeros(len(node_ids), bool)
    cross_group_keys = set()
    node_ends = np.searchsorted(node_ids, node_ids, "right")
    leaves, distance = np.arange(len(node_ids)), 1
    while len(leaves := leaves[leaves + distance < node_ends[leaves]]):
        neighbours = leaves + distance
        needs_check = ~(in_home_group[leaves] & in_home_group[neighbours]) | (
            home_ids[leaves] != home_ids[neighbours]
        )
        left = leaves[needs_check]
        right = neighbours[needs_check]
        matches = np.bitwise_count((digits[left] == digits[right]).view(np.uint64)).sum(
            axis=1
        )
        is_candidate = (
            matches >= min_matches[is_representative[left] + is_representative[right]]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        group_ids = np.minimum(home_ids[left], home_ids[right])
        for side in (left, right):
            is_home = home_ids[side] == group_ids
            in_home_group[side[is_home]] = True
            cross_group_keys.update(
                (side * len(node_ids) + group_ids)[~is_home].tolist()
            )
        distance += 1
    cross_group_leaves, cross_group_ids = np.divmod(
        np.fromiter(cross_group_keys, np.int64), len(node_ids)
    )
    home_leaves = np.flatnonzero(in_home_group)
    return (
        np.append(home_leaves, cross_group_leaves),
        unique_home_ids[np.append(home_ids[home_leaves], cross_group_ids)],
    )
