"""Vectorized word tokenization and 64-bit hashing of words and word sequences."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trackatlas.llm import ragged

# A word is a run of characters other than ASCII whitespace (space, tab through carriage return).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator. All are odd.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MULTIPLIERS[1]
    return values ^ (values >> 31)


class Words(NamedTuple):
    """Words as byte spans of ``data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def names(self) -> np.ndarray:
        """Return a hash of each word's bytes that is stable across tasks."""
        sizes = self.ends - self.starts
        if not len(sizes):
            return np.empty(0, np.uint64)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=1)
        chunk_offsets = ragged.sizes_to_offsets((sizes + 7) >> 3)
        word_indices = ragged.parent_indices(chunk_offsets)
        byte_offsets = 8 * (np.arange(len(word_indices)) - chunk_offsets[word_indices])
        remaining = (sizes[word_indices] - byte_offsets).astype(np.uint64)
        chunks = uint64_windows[self.starts[word_indices] + byte_offsets] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return mix64(
            np.add.reduceat(
                mix64(chunks + remaining * GOLDEN_RATIO_64), chunk_offsets[:-1]
            )
        )

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return (
            ragged.to_binary_array(self.data, boundaries)
            .take(2 * indices)
            .view(pa.string())
        )


def split_words(texts: pa.Array) -> Words:
    """Split each text into words matching ``WORD_PATTERN``. Null texts yield no words."""
    data, offsets = ragged.flatten_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_sequences(
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base: np.uint64 = GOLDEN_RATIO_64,
) -> np.ndarray:
    """Compute a polynomial hash of each short sequence ``hashes[start:end]``.

    ``base`` must be odd. Different bases give different hash functions.
    """
    powers = np.cumprod(np.full(len(hashes) + 1, base))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=prefix_sums[1:])
    inverse_powers = powers[::-1] * np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
