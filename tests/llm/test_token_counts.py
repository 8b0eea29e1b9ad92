"""Tests for token counting against the Hugging Face tokenizers library."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal
from tests.llm.samples import corpus, make_edge_case_rows
from trackatlas.llm import queries, ragged, transducer
from trackatlas.llm.corpus import tokenizer_path
from trackatlas.llm.token_counts import DEFAULT_TOKENIZER, count_tokens

FRAGMENTS = (
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\u2028",
        "'",
        "'s",
        "'ll",
        "'re",
        "l",
        "r",
        "e",
    ),
    *(
        "<|endoftext|>",
        "<|endof",
        "<",
        "|>",
        "the",
        "ing",
        "A",
        "0",
        "12",
        "½",
        "!",
        "...",
        "=",
    ),
    *("é", "漢", "🙂", "\u0301", "\x00"),
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def machine():
    return transducer.Transducer(
        Path(tokenizer_path(DEFAULT_TOKENIZER)).read_text("utf-8")
    )


def reference_token_counts(tokenizer, rows: list[tuple]) -> list[tuple]:
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, len((text or "").encode()), len(encoding))
        for (doc_id, text), encoding in zip(rows, encodings)
    ]


def count_with_transducer(machine, texts: list[str]) -> list[int]:
    data, offsets = ragged.flatten_bytes(pa.array(texts, pa.string()))
    states, counts = machine.run(
        data, offsets[:-1], np.diff(offsets), np.zeros(len(texts), int)
    )
    return (counts + machine.step(states, transducer.END)[1]).tolist()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map("".join)
)
def test_counts_match_reference_for_arbitrary_text(library, machine, text):
    assert count_with_transducer(machine, [text]) == [len(library.encode(text))]


def test_concatenated_token_counts_match_before_and_after_cache_reset(
    library, machine, monkeypatch
):
    rng = random.Random(0)
    texts = [
        library.decode(rng.choices(range(50_256), k=4)).replace(" ", "")
        for _ in range(2000)
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=8)) for _ in range(5000)]
    expected = [len(encoding) for encoding in library.encode_batch(texts)]
    assert count_with_transducer(machine, texts) == expected
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 0)
    machine.limit_memory()
    assert (
        len(machine.states) == 1
        and count_with_transducer(machine, texts[:100]) == expected[:100]
    )


@pytest.mark.parametrize("chunk_bytes", [61, 1 << 14])
def test_counts_are_independent_of_chunk_boundaries(spark, library, chunk_bytes):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=size)) for size in (10, 100, 1000, 20_000)
    ]
    texts += [
        "b" + fragment * 17_000 for fragment in ("=", " ", "\n", "漢", "ab", "7", "'s")
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(), (3, texts[3])]
    counts_df = count_tokens(corpus(spark, rows), chunk_bytes=chunk_bytes)
    assert_rows_equal(counts_df, reference_token_counts(library, rows))


def test_counts_match_reference_for_sample_documents(
    spark, data_dir, documents, library
):
    expected = reference_token_counts(
        library, [(row["doc_id"], row["text"]) for row in documents]
    )
    assert_rows_equal(
        queries.document_tokens(spark, data_dir),
        [(*row, row[2] > 1024) for row in expected],
        "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    )


def test_empty_corpus_returns_no_rows(spark):
    assert_rows_equal(count_tokens(corpus(spark, [])), [])


def test_rejects_unsupported_tokenizer(library):
    lowercase_config = json.loads(library.to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="byte-level BPE"):
        transducer.Transducer(json.dumps(lowercase_config))
