"""Deobfuscate leetspeak, spaced-out letters and repeated characters with a noisy-channel model.

Each observed character has a few candidate *readings*: a letter, a word break or a deletion, each
with a channel cost. These form a lattice, and the Viterbi algorithm finds the minimum-cost path
under the channel costs and a character language model trained on the corpus's alphabetic words.
"""

import string
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackatlas.llm import ragged
from trackatlas.llm.corpus import sanitized_text, text_slices

# Maps digits, symbols, and Cyrillic or Greek homoglyphs to the Latin letters they may represent.
LOOKALIKES = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
    },
    **{
        "9": "g",
        "@": "a",
        "$": "s",
        "!": "il",
        "|": "il",
        "+": "t",
        "€": "e",
        "*": "aeiou",
    },
    **{
        "а": "a",
        "е": "e",
        "о": "o",
        "р": "p",
        "с": "c",
        "у": "y",
        "х": "x",
        "ѕ": "s",
        "і": "i",
    },
    **{"α": "a", "ι": "i", "ο": "o"},
}

# Channel costs in nats for substituting a look-alike, deleting a separator inside a word, and
# collapsing a doubled letter. Runs of three or more characters collapse to one or two at no cost.
LOOKALIKE_COST = 2.0
SEPARATOR_COST = 1.0
DOUBLING_COST = 4.0

# Cost of decoding a digit among letters as a word break.
STRAY_DIGIT_COST = 6.0

# The language model's alphabet is a word break, the letters a to z, and "any other letter".
ORDER, SYMBOLS = 5, 28
CONTEXTS = SYMBOLS ** (ORDER - 1)

# Number of most frequent contexts modelled at full order. The rest back off by one symbol.
FULL_CONTEXTS = 50_000

# Characters per lane (an independently decoded segment of a token) and per decoding pass.
LANE_CHARACTERS, PASS_CHARACTERS = 64, 1 << 16

_ONCE, _DOUBLED, _STRETCHED = range(3)


class CharacterModel(NamedTuple):
    """A character n-gram model. A symbol's cost in nats is ``costs[rows[context], symbol]``."""

    rows: np.ndarray
    costs: np.ndarray


class Lattice(NamedTuple):
    """Candidate readings for each character type ``t``, at ``offsets[t]:offsets[t + 1]``.

    A reading is the code point of a letter or a space, or 0 for a deletion.
    """

    offsets: np.ndarray
    points: np.ndarray
    costs: np.ndarray


def _is_letter(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _to_symbols(code_points: np.ndarray) -> np.ndarray:
    return np.clip(code_points - (ord("a") - 1), 0, SYMBOLS - 1)


def candidate_readings(
    character: str, repetition: int = _ONCE
) -> list[tuple[int, float]]:
    """Return the ``(code point, cost)`` candidates for a character, most literal first."""
    is_letter = _is_letter(character)
    readings = [
        (ord(character if is_letter else " "), STRAY_DIGIT_COST * character.isdigit())
    ]
    readings += [
        (ord(letter), LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")
    ]
    if repetition != _ONCE:
        readings.append(
            (0, DOUBLING_COST * (repetition == _DOUBLED and character.isalnum()))
        )
    elif not (is_letter or character.isdigit() or character == "\n"):
        readings += [(0, SEPARATOR_COST)] * (
            character == "*" or character not in LOOKALIKES
        )
    return readings


def _normalize_tokens(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of the tokens in lower-case NFKC, each newline-terminated."""
    lines = (
        ragged.flatten_bytes(pc.binary_join_element_wise(tokens, "\n", ""))[0]
        .tobytes()
        .decode()
    )
    code_points, _ = ragged.to_code_points(
        [unicodedata.normalize("NFKC", lines).lower()]
    )
    return code_points, np.append(0, np.flatnonzero(code_points == ord("\n")) + 1)


def _count_ngrams(texts: pa.Array) -> pa.Table:
    """Count n-grams in alphabetic words. Each ``gram`` encodes a context and its next symbol."""
    tokens, counts = pc.value_counts(
        pc.ascii_split_whitespace(texts).flatten()
    ).flatten()
    words = pc.ascii_trim(tokens, string.punctuation)
    is_alpha = pc.utf8_is_alpha(words)
    code_points, offsets = _normalize_tokens(words.filter(is_alpha))
    symbols = _to_symbols(code_points)
    sizes = np.diff(offsets)
    positions = ragged.concat_ranges(np.zeros_like(sizes), sizes)
    ngrams = sum(
        np.roll(symbols, lag) * (positions >= lag) * SYMBOLS**lag
        for lag in range(ORDER)
    )
    return pa.table(
        {"gram": ngrams, "count": np.repeat(counts.filter(is_alpha).to_numpy(), sizes)}
    )


def _interpolate(counts: np.ndarray, backoff_probs: np.ndarray) -> np.ndarray:
    """Compute Witten-Bell probabilities from n-gram counts and lower-order probabilities."""
    totals = counts.sum(axis=-1, keepdims=True)
    # In a very large corpus, the standard backoff weight gives unseen words near-zero probability.
    backoff_weight = np.maximum(
        (counts > 0).sum(axis=-1, keepdims=True) + 1, totals / 100
    )
    return (counts + backoff_weight * backoff_probs) / (totals + backoff_weight)


def _build_smoothed_model(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    backoff_probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER):
        ngram_counts = np.bincount(ngrams % SYMBOLS**order, counts, SYMBOLS**order)
        backoff_probs = _interpolate(
            ngram_counts.reshape([SYMBOLS] * order), backoff_probs
        )
    backoff_probs = backoff_probs.reshape(-1, SYMBOLS)

    contexts, symbols = np.divmod(ngrams, SYMBOLS)
    totals = np.bincount(contexts, counts)
    top_contexts = np.argsort(-totals, kind="stable")[
        : min(np.count_nonzero(totals), FULL_CONTEXTS)
    ]
    rows = np.arange(CONTEXTS, dtype=np.int32) % len(backoff_probs)
    num_rows = len(backoff_probs) + len(top_contexts)
    rows[top_contexts] = np.arange(len(backoff_probs), num_rows)
    ngram_counts = np.bincount(
        rows[contexts] * SYMBOLS + symbols, counts, num_rows * SYMBOLS
    )
    full_order_probs = _interpolate(
        ngram_counts.reshape(num_rows, SYMBOLS)[len(backoff_probs) :],
        backoff_probs[top_contexts % len(backoff_probs)],
    )
    costs = -np.log(np.concatenate([backoff_probs, full_order_probs]), dtype=np.float32)
    costs[rows[0], 0] = 0
    return CharacterModel(rows, costs)


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character n-gram model on the alphabetic words of the corpus.

    The alphabet size bounds the number of counts collected to the driver.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = _count_ngrams(pa.array([], pa.string()))
        for batch in text_slices(batches):
            combined = pa.concat_tables([totals, _count_ngrams(batch["text"])])
            summed = combined.group_by("gram", use_threads=False).aggregate(
                [("count", "sum")]
            )
            totals = summed.rename_columns(totals.column_names)
        yield from totals.to_batches()

    counts = docs.select(sanitized_text()).mapInArrow(
        count_partition_ngrams, "gram int, count bigint"
    )
    ngrams, totals = counts.groupBy("gram").agg(F.sum("count")).toArrow().columns
    return _build_smoothed_model(ngrams.to_numpy(), totals.to_numpy())


def viterbi(
    char_types: np.ndarray,
    is_lane_end: np.ndarray,
    lattice: Lattice,
    model: CharacterModel,
):
    """Return each character's reading on the minimum-cost path, decoding all lanes in lockstep."""
    positions = np.flatnonzero(np.roll(is_lane_end, 1))
    contexts = np.zeros_like(positions)
    costs = np.zeros(len(positions))
    paths = np.zeros_like(positions)
    arc_counts = np.diff(lattice.offsets)
    symbols = _to_symbols(lattice.points)
    steps = []
    while len(positions):
        char_type = char_types[positions]
        arcs = ragged.concat_ranges(lattice.offsets[char_type], arc_counts[char_type])
        parents = np.repeat(np.arange(len(positions)), arc_counts[char_type])
        positions = positions[parents]
        contexts = contexts[parents]
        paths = paths[parents]
        emits_symbol = lattice.points[arcs] > 0
        symbol = symbols[arcs]
        model_costs = emits_symbol * model.costs[model.rows[contexts], symbol]
        costs = costs[parents] + lattice.costs[arcs] + model_costs
        next_contexts = (contexts * SYMBOLS + symbol) % CONTEXTS * (symbol > 0)
        contexts = np.where(emits_symbol, next_contexts, contexts)

        # Keep the minimum-cost path per context, and only the best overall at the end of a lane.
        states = positions * CONTEXTS + contexts * ~is_lane_end[positions]
        order = np.lexsort([costs, states])
        best = order[ragged.run_start_mask(states[order])]
        steps.append(np.array([positions[best], arcs[best], paths[best]], np.int32))
        paths = np.flatnonzero(~is_lane_end[positions[best]])
        positions = positions[best[paths]] + 1
        contexts = contexts[best[paths]]
        costs = costs[best[paths]]

    decoded = np.empty(len(char_types), np.int32)
    for positions, arcs, backpointers in reversed(steps):
        paths = np.append(paths, np.flatnonzero(is_lane_end[positions]))
        decoded[positions[paths]] = lattice.points[arcs[paths]]
        paths = backpointers[paths]
    return decoded


def _decode(tokens: pa.Array, model: CharacterModel) -> pa.Array:
    """Decode each token into words. Viterbi runs only on ambiguous tokens containing a letter."""
    code_points, _ = _normalize_tokens(tokens)
    run_positions = ragged.positions_in_runs(
        ragged.run_start_mask(code_points) | (code_points == ord("\n"))
    )
    repetition = np.where(np.roll(run_positions, -1) == 2, _STRETCHED, run_positions)
    char_types, unique_codes = pd.factorize(
        (code_points * 3 + repetition)[run_positions < 2]
    )
    candidates = [
        candidate_readings(chr(code // 3), code % 3) for code in unique_codes.tolist()
    ]
    arc_counts = np.array([len(readings) for readings in candidates])
    arcs = zip(*(reading for readings in candidates for reading in readings))
    lattice = Lattice(ragged.sizes_to_offsets(arc_counts), *map(np.array, arcs))
    decoded = lattice.points[lattice.offsets[:-1]].astype(np.int32)[char_types]

    ends = np.flatnonzero(code_points[run_positions < 2] == ord("\n"))
    sizes = np.diff(ends, prepend=-1)
    starts = ends + 1 - sizes
    has_letter = np.logical_or.reduceat(decoded != ord(" "), starts)
    is_ambiguous = has_letter & np.logical_or.reduceat(
        (arc_counts > 1)[char_types], starts
    )
    starts = starts[is_ambiguous]
    sizes = sizes[is_ambiguous]
    for span in ragged.split_by_size(sizes, PASS_CHARACTERS):
        positions = ragged.concat_ranges(starts[span], sizes[span])
        is_lane_end = (
            ragged.concat_ranges(1 - sizes[span], sizes[span]) % LANE_CHARACTERS == 0
        )
        decoded[positions] = viterbi(char_types[positions], is_lane_end, lattice, model)
    decoded[ends] = ord("\n")
    lines = pc.split_pattern(
        pa.array([decoded[decoded > 0].tobytes().decode("utf-32-le")]), "\n"
    )
    return lines.flatten()[:-1]


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize on whitespace, keeping runs of three or more single characters as one token."""
    split = pc.ascii_split_whitespace(texts)
    pieces = split.flatten()
    offsets = split.offsets.to_numpy()
    is_single_char = (
        pc.utf8_length(pc.ascii_trim(pieces, string.punctuation)).to_numpy() <= 1
    )
    continues_run = np.zeros(len(pieces) + 1, bool)
    continues_run[1:-1] = is_single_char[:-1] & is_single_char[1:]
    continues_run[offsets] = False
    boundaries = np.flatnonzero(
        ~(continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1)))
    )
    return pc.binary_join(
        ragged.to_list_array(pieces, boundaries), " "
    ), np.searchsorted(boundaries, offsets)


def restore(texts: pa.Array, model: CharacterModel) -> pa.ListArray:
    """Deobfuscate each text into its most likely lower-case words. Texts must not be null."""
    tokens, offsets = _tokens(texts.cast(pa.string()))
    encoded = tokens.dictionary_encode()
    decoded = _decode(encoded.dictionary, model).take(encoded.indices)
    split = pc.ascii_split_whitespace(
        pc.binary_join(ragged.to_list_array(decoded, offsets), " ")
    )
    non_empty = np.flatnonzero(pc.binary_length(split.flatten()).to_numpy())
    return ragged.to_list_array(
        split.flatten().take(non_empty),
        np.searchsorted(non_empty, split.offsets.to_numpy()),
    )
