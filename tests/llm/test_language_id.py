"""Test rank-order n-gram profiles against a reference implementation and for holdout accuracy."""

import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.samples import corpus, make_edge_case_rows
from trackatlas.llm import language_id, queries
from trackatlas.llm.language_id import identify_languages, fit_profiles


def reference_ngram_counts(text: str | None) -> Counter:
    normalized = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text or ""
    )
    padded_words = [f" {word} " for word in "".join(normalized).split()]
    ngrams = (
        w[i : i + n]
        for w in padded_words
        for n in (1, 2, 3)
        for i in range(len(w) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def build_profile(text: str | None, size: int) -> dict[str, int]:
    counts = reference_ngram_counts(text)
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def predict_language(text: str | None, profiles: dict[str, dict]) -> tuple[str, float]:
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    doc_ranks = build_profile(text, 30)
    distance, lang = min(
        (
            sum(
                abs(lang_ranks[ngram] - doc_ranks[ngram]) if ngram in lang_ranks else 50
                for ngram in doc_ranks
            ),
            lang,
        )
        for lang, lang_ranks in profiles.items()
    )
    return lang, 1 - distance / (50 * len(doc_ranks))


def test_profiles_and_distances_match_reference(spark, documents):
    rows = [(row["doc_id"], row["text"], row["lang"]) for row in documents[:60]]
    rows += [
        (doc_id, text, "odd" if doc_id else None)
        for doc_id, text in make_edge_case_rows()[:11]
    ]
    rows += [(None, "zzz", "twin-b"), (-1, "zzz", "twin-a")]
    rows += [(-2, "\u0301", None), (-3, "7", "none")]
    languages = {lang for *_, lang in rows if lang}
    texts = {
        lang: " ".join(t or "" for _, t, doc_lang in rows if doc_lang == lang)
        for lang in languages
    }
    profiles = {
        lang: profile
        for lang, text in texts.items()
        if (profile := build_profile(text, 50))
    }
    docs = corpus(spark, rows)
    profiles_df = fit_profiles(docs, size=50)
    assert_rows_equal(
        profiles_df,
        [
            (lang, ranks[ngram], ngram)
            for lang, ranks in profiles.items()
            for ngram in ranks
        ],
    )
    expected = [(doc_id, *predict_language(text, profiles)) for doc_id, text, _ in rows]
    assert_rows_equal(identify_languages(docs, profiles_df, document_size=30), expected)


def test_count_ngrams_handles_text_spanning_multiple_blocks(monkeypatch, documents):
    monkeypatch.setattr(language_id, "BLOCK_CHARACTERS", 97)
    result = language_id.count_ngrams(pa.array([documents[0]["text"]]), np.array([0]))
    assert dict(
        zip(result.spell(result.grams), result.counts)
    ) == reference_ngram_counts(documents[0]["text"])


def test_accuracy_on_held_out_documents(spark, data_dir, documents):
    true_langs = {row["doc_id"]: row["lang"] for row in documents}
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    rows = collect_rows(queries.document_languages(spark, data_dir), schema)
    assert len(rows) == len(true_langs) and all(0 <= score <= 1 for *_, score in rows)
    assert (
        np.mean(
            [
                lang == true_langs[doc_id]
                for doc_id, held_out, lang, _ in rows
                if held_out
            ]
        )
        > 0.97
    )


def test_handles_blank_or_empty_training_and_inference_data(spark):
    text_df = corpus(spark, [(1, "words", "en")])
    blank_df = corpus(spark, [(2, None, "en")])
    assert_rows_equal(
        identify_languages(text_df, fit_profiles(blank_df)), [(1, "und", 0.0)]
    )
    assert_rows_equal(
        identify_languages(blank_df, fit_profiles(text_df)), [(2, "und", 0.0)]
    )
    assert_rows_equal(
        identify_languages(corpus(spark, []), fit_profiles(corpus(spark, []))), []
    )
