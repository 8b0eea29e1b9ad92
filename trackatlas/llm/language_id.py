"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of a language or document by descending frequency, with
ties broken by code point. A document is assigned the language whose profile has the smallest
out-of-place distance to its own. N-grams have one to three characters and are taken from
individual lower-cased words, padded with a space on each side.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from trackatlas.llm import ragged
from trackatlas.llm.corpus import map_texts, sanitized_text

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 400

# Profiles are sent to every task, so larger profile tables are rejected.
MAX_PROFILE_ROWS = 1_000_000

# Number of characters processed per block, regardless of text length.
BLOCK_CHARACTERS = 1 << 19

_SPACE = 1


class NgramCounts(NamedTuple):
    """N-gram counts per group of texts, sorted by group and then by n-gram.

    Each n-gram is encoded as an integer whose digits index ``alphabet``, right-padded with zeros.
    """

    alphabet: list[str]
    groups: np.ndarray
    grams: np.ndarray
    counts: np.ndarray

    def spell(self, grams: np.ndarray) -> np.ndarray:
        """Decode integer-encoded n-grams to strings."""
        digits = np.unravel_index(grams, [len(self.alphabet)] * MAX_NGRAM_LENGTH)
        return np.array(self.alphabet, object)[np.array(digits)].sum(axis=0)


def _normalize_character(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _block_keys(
    symbols: np.ndarray, group_ids: np.ndarray, base: int
) -> Iterator[np.ndarray]:
    """Yield packed (group, n-gram) integer keys for the n-grams that start in a block."""
    first, second, third = (
        symbols[offset : offset + len(group_ids)] for offset in range(MAX_NGRAM_LENGTH)
    )
    unigrams = (group_ids * base + first) * base * base
    bigrams = unigrams + second * base
    yield unigrams[first != _SPACE]
    yield bigrams[(first != _SPACE) | (second != _SPACE)]
    yield (bigrams + third)[second != _SPACE]


def count_ngrams(texts: pa.Array, group_ids: np.ndarray) -> NgramCounts:
    """Count the n-grams in the full texts, aggregated by each text's group id."""
    code_points, offsets = ragged.to_code_points(
        [f" {text}  " for text in texts.to_pylist()]
    )
    symbol_lookup = np.zeros(code_points.max() + 1, np.int64)
    symbol_lookup[code_points] = 1
    unique_points = np.flatnonzero(symbol_lookup)
    letters, letter_ids = np.unique(
        [_normalize_character(chr(point)) for point in unique_points],
        return_inverse=True,
    )
    symbol_lookup[unique_points] = letter_ids + 1
    base = len(letters) + 1

    keys, counts = [], []
    for start in range(0, len(code_points) - 2, BLOCK_CHARACTERS):
        stop = min(start + BLOCK_CHARACTERS, len(code_points) - 2)
        block_group_ids = np.repeat(
            group_ids.astype(np.int64), np.diff(offsets.clip(start, stop))
        )
        for ngram_keys in _block_keys(
            symbol_lookup[code_points[start : stop + 2]], block_group_ids, base
        ):
            unique_keys, key_counts = np.unique(ngram_keys, return_counts=True)
            keys.append(unique_keys)
            counts.append(key_counts)
    order = np.argsort(keys := np.concatenate(keys), kind="stable")
    run_starts = np.flatnonzero(ragged.run_start_mask(keys := keys[order]))
    totals = np.add.reduceat(np.concatenate(counts)[order], run_starts)
    return NgramCounts(
        ["", *letters.tolist()],
        *np.divmod(keys[run_starts], base**MAX_NGRAM_LENGTH),
        totals,
    )


def fit_profiles(docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE) -> DataFrame:
    """Build each language's profile from all its texts, as rows of ``lang``, ``rank`` and ``gram``.

    Ranks are zero-based. Rows without a language or without letters are ignored; duplicate rows
    are all counted. Counts are pre-aggregated within tasks to avoid skew from a dominant language.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        languages = batch["lang"].dictionary_encode()
        ngrams = count_ngrams(batch["text"], languages.indices.to_numpy())
        return [
            languages.dictionary.take(ngrams.groups),
            ngrams.spell(ngrams.grams),
            ngrams.counts,
        ]

    labelled_docs = docs.where("lang IS NOT NULL").select("lang", sanitized_text())
    partial_counts = map_texts(
        labelled_docs, count_batch, "lang string, gram string, count bigint"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(desc("count"), "gram")
    )
    top_ngrams = totals.withColumn("place", row_number).where(col("place") <= size)
    return top_ngrams.selectExpr("lang", "place - 1 AS rank", "gram")


def _document_profiles(
    ngrams: NgramCounts, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, rank and n-gram for each document's top ``size`` n-grams."""
    max_count = ngrams.counts.max(initial=0)
    order = np.argsort(
        ngrams.groups * max_count + (max_count - ngrams.counts), kind="stable"
    )
    ranks = ragged.positions_in_runs(ragged.run_start_mask(ngrams.groups))
    return (
        ngrams.groups[ranks < size],
        ranks[ranks < size],
        ngrams.grams[order[ranks < size]],
    )


def identify_languages(
    docs: DataFrame, profiles: DataFrame, document_size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Predict each row's language from its text, returning ``doc_id``, ``lang_pred`` and ``score``.

    An n-gram's out-of-place distance is the difference between its document and language ranks, or
    the length of the longest profile if the language lacks it. The score is 1 minus the total
    distance as a fraction of the maximum possible. Ties are broken by language name. Null texts and
    texts without letters get ``und`` with score 0, as do all texts if there are no profiles. Other
    columns are ignored.
    """
    profile_table = (
        profiles.select("lang", "rank", "gram").limit(MAX_PROFILE_ROWS + 1).toArrow()
    )
    if profile_table.num_rows > MAX_PROFILE_ROWS:
        raise ValueError(f"the profiles have more than {MAX_PROFILE_ROWS} rows")
    if not profile_table.num_rows:
        return docs.selectExpr(
            "bigint(doc_id)", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
        )
    profiles_pdf = profile_table.to_pandas()
    profile_lang_ids, languages = pd.factorize(profiles_pdf["lang"], sort=True)
    profile_gram_ids, vocabulary = pd.factorize(profiles_pdf["gram"])
    profile_ranks = profiles_pdf["rank"].to_numpy()
    rows_by_language = [
        np.flatnonzero(profile_lang_ids == lang_id) for lang_id in range(len(languages))
    ]
    missing_penalty = max(profile_ranks.max() + 1, document_size)

    def predict_batch(batch: pa.RecordBatch) -> list:
        ngrams = count_ngrams(batch["text"], np.arange(batch.num_rows))
        doc_indices, ranks, grams = _document_profiles(ngrams, document_size)
        gram_indices, unique_grams = pd.factorize(grams)
        grams = vocabulary.get_indexer(ngrams.spell(unique_grams))[gram_indices]
        distances = []
        for language_rows in rows_by_language:
            # The extra last element handles out-of-vocabulary n-grams, which have index -1.
            rank_lookup = np.full(len(vocabulary) + 1, 2 * missing_penalty)
            rank_lookup[profile_gram_ids[language_rows]] = profile_ranks[language_rows]
            out_of_place = np.minimum(
                np.abs(rank_lookup[grams] - ranks), missing_penalty
            )
            distances.append(np.bincount(doc_indices, out_of_place, batch.num_rows))
        max_distances = missing_penalty * np.bincount(
            doc_indices, minlength=batch.num_rows
        ).clip(1)
        is_letter = np.array([symbol.isalpha() for symbol in ngrams.alphabet])
        first_symbols = ngrams.grams // len(ngrams.alphabet) ** (MAX_NGRAM_LENGTH - 1)
        has_letter = (
            np.bincount(ngrams.groups, is_letter[first_symbols], batch.num_rows) > 0
        )
        predictions = languages.to_numpy()[np.argmin(distances, axis=0)]
        scores = np.where(has_letter, 1 - np.min(distances, axis=0) / max_distances, 0)
        return [
            batch["doc_id"],
            np.where(has_letter, predictions, UNDETERMINED),
            scores,
        ]

    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    return map_texts(
        texts, predict_batch, "doc_id bigint, lang_pred string, score double", 1 << 19
    )
