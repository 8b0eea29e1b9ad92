"""Tests for n-best segmentation against brute-force enumeration and SentencePiece encodings."""

import random
import struct
from itertools import groupby

import pyarrow as pa
import pytest
import sentencepiece

from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.llm.samples import corpus, make_edge_case_rows
from trackatlas.llm import piece_lattice, queries
from trackatlas.llm.corpus import tokenizer_path
from trackatlas.llm.piece_lattice import DEPARTURE_COST, log_probabilities
from trackatlas.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode,
    encode,
    explode_segmentations,
)

SHORT_TEXTS = (
    "a",
    "the the",
    "Hello,  you",
    "née 42\nok",
    " 漢🦩 in",
    "aaaaaa",
    "to be or",
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def unigram_path(library, tmp_path_factory) -> str:
    """Write the same vocabulary as a unigram model, for which SentencePiece has n-best search."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    fields = []
    type_checks = {2: library.is_unknown, 3: library.is_control, 6: library.is_byte}
    for piece_id, score in enumerate(log_probabilities(library)):
        piece_type = next(
            (type_id for type_id, check in type_checks.items() if check(piece_id)), 1
        )
        score_and_type = struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type)
        fields.append(
            encode_field(
                1,
                encode_field(1, library.id_to_piece(piece_id).encode())
                + score_and_type,
            )
        )
    byte_fallback_spec = encode_field(2, b"\x98\x02\x01")
    keep_whitespace_spec = encode_field(3, b"\x20\x00")
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(b"".join([*fields, byte_fallback_spec, keep_whitespace_spec]))
    return str(path)


def enumerate_segmentations(library, text: str) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = [
        (length, [library.piece_to_id(text[:length])])
        for length in range(1, len(text) + 1)
    ]
    if prefixes[0][1] == [library.unk_id()]:
        prefixes[0] = (
            1,
            [library.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()],
        )
    known_prefixes = [
        (length, ids) for length, ids in prefixes if ids != [library.unk_id()]
    ]
    return [
        ids + rest
        for length, ids in known_prefixes
        for rest in enumerate_segmentations(library, text[length:])
    ]


def count_encoding_mismatches(library, ids: list[int]) -> int:
    """Count non-byte pieces that differ from SentencePiece's last piece for the same text prefix."""
    prefixes = (
        ids[: end + 1]
        for end, piece_id in enumerate(ids)
        if not library.is_byte(piece_id)
    )
    return sum(
        (library.encode(library.decode(prefix)) or prefix)[-1] != prefix[-1]
        for prefix in prefixes
    )


def collect_segmentations_by_text(spark, texts, **encode_kwargs) -> list[list[tuple]]:
    rows = sorted(
        collect_rows(
            explode_segmentations(
                encode(corpus(spark, enumerate(texts)), **encode_kwargs)
            )
        )
    )
    return [
        [row[2:] for row in group] for _, group in groupby(rows, lambda row: row[0])
    ]


@pytest.mark.parametrize("n_best", [1, 2, 12])
def test_n_best_segmentations_match_brute_force(spark, library, n_best):
    log_probs = log_probabilities(library)

    def score_path(ids: list[int]) -> float:
        return log_probs[ids].sum() - DEPARTURE_COST * count_encoding_mismatches(
            library, ids
        )

    results = collect_segmentations_by_text(spark, SHORT_TEXTS, n_best=n_best)
    for text, segmentations in zip(SHORT_TEXTS, results, strict=True):
        paths = enumerate_segmentations(library, library.normalize(text))
        expected_scores = sorted(map(score_path, paths), reverse=True)[:n_best]
        assert [score for score, _ in segmentations] == pytest.approx(
            expected_scores, abs=1e-4
        )
        assert [score_path(ids) for _, ids in segmentations] == pytest.approx(
            expected_scores, abs=1e-4
        )
        assert len({tuple(ids) for _, ids in segmentations if ids in paths}) == len(
            expected_scores
        )


def test_bpe_token_ids_match_sentencepiece(spark, library, documents):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ]
    alphabets = (pieces, "ab", " \t\n", " -=.", "the ", "ое н", "é漢🦩 a")
    random_texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in range(200)
    ]
    char_runs = [f"a{char * size}b" for char in " -=*x" for size in range(70)]
    texts = (
        random_texts
        + char_runs
        + [text for _, text in make_edge_case_rows()]
        + [row["text"] for row in documents]
    )
    encoded_df = encode(corpus(spark, enumerate(texts))).select("doc_id", "ids")
    assert dict(collect_rows(encoded_df)) == {
        doc_id: library.encode(text or "") for doc_id, text in enumerate(texts)
    }


def test_segmentations_are_independent_of_lockstep_threshold(monkeypatch):
    codec, results = PieceCodec(None), []
    for lockstep_bytes in (0, 3, 1000):
        monkeypatch.setattr(piece_lattice, "LOCKSTEP_BYTES", lockstep_bytes)
        ids, scores, alternatives = codec.encode(
            pa.array([*SHORT_TEXTS, "ab" * 300, "ое" * 200]), 4
        )
        results.append((ids.to_pylist(), scores.tolist(), alternatives))
    assert results[0] == results[1] == results[2]


def test_unigram_n_best_scores_match_sentencepiece(spark, unigram_path, documents):
    unigram = sentencepiece.SentencePieceProcessor(model_file=unigram_path)
    texts = [row["text"] for row in documents if len(row["text"]) < 300]
    results = collect_segmentations_by_text(
        spark, texts, model_path=unigram_path, n_best=5
    )
    for text, segmentations in zip(texts, results, strict=True):
        expected = [
            sum(map(unigram.get_score, ids))
            for ids in unigram.nbest_encode_as_ids(text, 5)
        ]
        actual = [sum(map(unigram.get_score, ids)) for _, ids in segmentations]
        assert actual == pytest.approx(expected, abs=2e-3)


def test_edge_case_rows_round_trip(spark, library):
    rows = [
        *make_edge_case_rows(),
        (1, "▁a ▁▁b\U0010fffd\U0010fffc▁\U0010fffc"),
        (2, "<s> <0x41> <unk>"),
    ]
    encoded_df = encode(corpus(spark, rows))
    assert_rows_equal(
        decode(encoded_df).select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    decoded_texts = [
        library.decode(ids) for (ids,) in collect_rows(encoded_df.select("ids"))
    ]
    assert sorted(decoded_texts) == sorted(text or "" for _, text in rows)


def test_sample_documents_round_trip(spark, data_dir, documents, library):
    result_df = queries.piece_encodings(spark, data_dir).where(
        "round_trip AND n_tokens = size(ids)"
    )
    texts = {
        doc_id: library.decode(ids)
        for doc_id, ids in collect_rows(result_df.select("doc_id", "ids"))
    }
    assert texts == {row["doc_id"]: row["text"] for row in documents}


def test_decode_handles_sentencepiece_ids_and_invalid_ids(spark, library):
    cases = [(library.encode(text, add_bos=True), text) for text in SHORT_TEXTS]
    cases += [(None, ""), ([], ""), ([library.piece_to_id("<0xFF>")], "\ufffd")]
    cases += [
        ([library.piece_to_id("a"), invalid_id], "a ⁇ ")
        for invalid_id in (None, -1, 32_000)
    ]
    assert_rows_equal(
        decode(create_df(spark, "ids array<int>", [(ids,) for ids, _ in cases])), cases
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encode_handles_empty_and_null_input(spark, rows):
    assert_rows_equal(
        encode(corpus(spark, rows)),
        [(doc_id, [], 0, 0.0, [], True) for doc_id, _ in rows],
    )
