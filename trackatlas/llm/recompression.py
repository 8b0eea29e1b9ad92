"""Recompression: each round replaces runs of symbols, and then pairs, with new symbols.

A symbol is identified by a hash of what it replaces, and in each round one bit of that hash
classifies it as a left or right symbol. Every task therefore builds part of the same corpus-wide
grammar without sharing a dictionary.

Identical passages are parsed identically except near their ends. To make "near" precise, each
symbol tracks its *reach*: the span of context words read to form it. A symbol whose reach lies
within a window is *interior* to that window, and is formed in every occurrence of the window
regardless of the surrounding text.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from trackatlas.llm import ragged
from trackatlas.llm.words import GOLDEN_RATIO_64, mix64, hash_sequences

# Number of windows parsed per block. Interior symbols do not depend on block boundaries.
BLOCK_WINDOWS = 1 << 15

# A symbol hash and the start offset of its reach within a window.
ANCHOR = np.dtype([("symbol", "u8"), ("offset", "i8")])


class Level(NamedTuple):
    """A sequence of symbols. Symbol ``i`` covers the words ``borders[i]`` to ``borders[i + 1]``."""

    names: np.ndarray
    borders: np.ndarray
    reach_start: np.ndarray
    reach_end: np.ndarray
    is_new: np.ndarray


def _compress_runs(level: Level, words: np.ndarray) -> Level:
    """Replace each maximal run of a repeated symbol with a new symbol."""
    starts = level.borders[:-1]
    ends = level.borders[1:]
    # One word beyond a symbol is usually enough to show that its neighbour differs. Otherwise, the
    # reach must be extended to cover the neighbour's entire reach.
    reach_start = np.minimum(level.reach_start, starts - 1)
    reach_end = np.maximum(level.reach_end, ends + 1)
    matches_next = np.flatnonzero(np.diff(words[starts]) == 0)
    matches_previous = np.flatnonzero(np.diff(words[ends - 1]) == 0) + 1
    for indices, neighbours in (
        (matches_next, matches_next + 1),
        (matches_previous, matches_previous - 1),
    ):
        reach_start[indices] = np.minimum(
            reach_start[indices], level.reach_start[neighbours]
        )
        reach_end[indices] = np.maximum(reach_end[indices], level.reach_end[neighbours])

    run_offsets = ragged.run_offsets(ragged.run_start_mask(level.names))
    run_starts = run_offsets[:-1]
    run_lengths = np.diff(run_offsets)
    hashes = level.names[run_starts]
    is_new = run_lengths > 1
    hashes[is_new] = mix64(hashes[is_new] + run_lengths[is_new].astype(np.uint64))
    return Level(
        hashes,
        level.borders[run_offsets],
        np.minimum.reduceat(reach_start, run_starts),
        np.maximum.reduceat(reach_end, run_starts),
        is_new,
    )


def _compress_pairs(level: Level, round_number: int) -> Level:
    """Replace each adjacent left-right pair of symbols with a new symbol."""
    is_left = level.names & np.uint64(1 << round_number) != 0
    is_pair_end = np.append(False, is_left[:-1] & ~is_left[1:])
    group_offsets = ragged.run_offsets(~is_pair_end)
    group_starts = group_offsets[:-1]
    is_new = np.diff(group_offsets) == 2
    # Paired or not, a left symbol depends on the next symbol, and a right symbol on the previous.
    neighbours = (group_starts + 2 * is_left[group_starts] - 1).clip(
        0, len(is_left) - 1
    )
    hashes = level.names[group_starts]
    pairs = np.flatnonzero(is_new)
    hashes[pairs] = mix64(
        hashes[pairs] * GOLDEN_RATIO_64 + level.names[neighbours[pairs]]
    )
    return Level(
        hashes,
        level.borders[group_offsets],
        np.minimum(level.reach_start[group_starts], level.reach_start[neighbours]),
        np.maximum(level.reach_end[group_starts], level.reach_end[neighbours]),
        is_new,
    )


def recompress(words: np.ndarray, rounds: int) -> Iterator[Level]:
    """Compress word hashes, yielding two levels per round. A round shortens them by about 25%."""
    boundaries = np.arange(len(words) + 1)
    level = Level(
        words, boundaries, boundaries[:-1], boundaries[1:], np.ones(len(words), bool)
    )
    for round_number in range(rounds):
        yield (level := _compress_runs(level, words))
        yield (level := _compress_pairs(level, round_number))


def _block_anchors(words: np.ndarray, window: int) -> np.ndarray:
    # The first and last symbols lack a neighbour. Padding both ends keeps them out of every window.
    padded = np.pad(words, 1)
    candidates = []
    for level in recompress(padded, rounds=1 + int(math.log(window, 4 / 3))):
        eligible = np.flatnonzero(
            level.is_new & (level.reach_end - level.reach_start <= window)
        )
        sizes = level.borders[eligible + 1] - level.borders[eligible]
        candidates.append(
            (
                level.names[eligible],
                sizes,
                level.reach_start[eligible],
                level.reach_end[eligible],
            )
        )
    hashes, sizes, reach_start, reach_end = map(np.concatenate, zip(*candidates))

    # The ideal reach is a third of a window: long enough to be rare, and short enough to be shared
    # by many windows. Ties are broken by size, round and position, identically in every occurrence.
    reach = reach_end - reach_start
    window_counts = window - reach + 1
    scores = np.minimum(reach, window // 3) * window + window_counts
    rank_keys = (scores * (window + 1) + sizes) << 32 | np.arange(len(hashes))
    hashes = hashes ^ hash_sequences(
        padded, reach_start.clip(0), reach_end.clip(0, len(padded))
    )
    best_by_end = np.zeros(len(padded) + window + 1, np.int64)
    np.maximum.at(
        best_by_end,
        ragged.concat_ranges(reach_end, window_counts),
        np.repeat(rank_keys, window_counts),
    )
    best_keys = best_by_end[window + 1 : len(padded)]
    anchors = np.empty(len(best_keys), ANCHOR)
    anchors["symbol"], anchors["offset"] = words[: len(best_keys)], 0
    starts = np.flatnonzero(best_keys)
    selected = best_keys[starts] & 0xFFFFFFFF
    anchors["symbol"][starts] = hashes[selected]
    anchors["offset"][starts] = reach_start[selected] - 1 - starts
    return anchors


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Return each sliding window's *anchor*: an interior symbol, or its first word if it has none.

    The anchor hash also covers the words in the symbol's reach, which filters out spurious matches.
    Identical windows always have identical anchors, and adjacent windows usually share the same
    anchor occurrence.
    """
    starts = range(0, len(words) - window + 1, BLOCK_WINDOWS)
    blocks = (words[start : start + BLOCK_WINDOWS + window - 1] for start in starts)
    return np.concatenate(
        [np.empty(0, ANCHOR), *(_block_anchors(block, window) for block in blocks)]
    )
