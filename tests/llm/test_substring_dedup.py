"""Tests for substring deduplication against a brute-force sliding window search."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from trackatlas.llm import recompression, substring_dedup
from trackatlas.llm.substring_dedup import remove_repeated_passages
from trackatlas.llm.words import mix64, split_words


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def precedence_key(row: tuple) -> tuple:
        text_hash = np.uint64(xxhash.xxh64_intdigest((row[1] or "").encode(), seed=42))
        return row[0] is None, row[0] or 0, text_hash.view(np.int64)

    seen, results = set(), {}
    for row in sorted(set(rows), key=precedence_key):
        words = split_on_whitespace(row[1])
        removed_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_mask[start : start + window] = [True] * window
            seen.add(passage)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "words": len(run)} for run in runs]
        deduped_text = " ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        results[row] = (row[0], deduped_text, len(words), sum(removed_mask), spans)
    return [results[row] for row in rows]


def hash_tokens(tokens: list[int]) -> np.ndarray:
    return mix64(np.array(tokens, np.uint64) + 1)


small_alphabet_lists = st.lists(st.integers(0, 3), max_size=40)


@settings(max_examples=300, deadline=None)
@given(small_alphabet_lists, small_alphabet_lists.filter(len), small_alphabet_lists)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    anchors = recompression.window_anchors(
        hash_tokens(prefix + window + suffix), len(window)
    )
    assert [anchors[len(prefix)]] == list(
        recompression.window_anchors(hash_tokens(window), len(window))
    )


def test_anchors_are_sparse_and_independent_of_block_boundaries(monkeypatch):
    word_hashes = hash_tokens(np.random.default_rng(0).integers(0, 500, 5000))
    anchors = recompression.window_anchors(word_hashes, 20)
    monkeypatch.setattr(recompression, "BLOCK_WINDOWS", 37)
    assert np.array_equal(recompression.window_anchors(word_hashes, 20), anchors)
    assert len(set(anchors["symbol"])) < len(anchors) / 6


def test_words_map_one_to_one_to_hashes():
    texts = [
        *EDGE_CASE_TEXTS,
        "a a\x00 \x00a abcdefgh abcdefghi abcdefgh12345678 12345678abcdefgh",
    ]
    words = [word for text in texts for word in split_on_whitespace(text)]
    word_hashes = split_words(pa.array(texts)).names()
    assert (
        len(set(zip(words, word_hashes, strict=True)))
        == len(set(words))
        == len(set(word_hashes))
    )


@pytest.mark.parametrize("window", [1, 5, 20])
def test_dedup_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows = make_edge_case_rows()
    passages = [
        generate_text(seed, size) for seed, size in enumerate((19, 20, 21, 39, 60, 300))
    ]
    rows += [
        (-size, f"{generate_text(-size, size)} " * (2 + 20 // size))
        for size in range(1, 22)
    ]
    for i in range(120):
        parts = [
            generate_text(rng.random(), rng.randrange(30), rng.choice((2, 3, 999)))
            for _ in "abc"
        ]
        parts += rng.choices(passages, k=2)
        rows.append((rng.randrange(10**6), "\n".join(rng.sample(parts, 1 + i % 5))))
    assert_rows_equal(
        remove_repeated_passages(corpus(spark, rows), window),
        brute_force_substring_dedup(rows, window),
    )


def test_frequent_symbol_emits_only_two_unresolved_records():
    spans = np.zeros(10_000, substring_dedup.SPAN_DTYPE)
    spans["precedence"], spans["content"] = np.arange(10_000), np.arange(10_000) % 100
    resolved, unresolved = substring_dedup._resolve_spans(spans)
    assert (len(resolved), len(unresolved)) == (10_000, 2)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_dedup_handles_empty_and_null_input(spark, rows):
    assert_rows_equal(
        remove_repeated_passages(corpus(spark, rows)),
        brute_force_substring_dedup(rows, 20),
    )
