"""Toxicity scoring for documents, applied after deobfuscating spellings that evade filters."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    log,
    xxhash64,
)

from trackatlas.llm import ragged
from trackatlas.llm.corpus import map_texts, sanitized_text, text_spans, temp_directory
from trackatlas.llm.deobfuscation import CharacterModel, fit_character_model, restore
from trackatlas.llm.lexicon import TermHits, Lexicon, find_terms, fit_lexicon
from trackatlas.sources.tables import write_table

THRESHOLD = 0.3
MAX_EXAMPLES = 40_000
MAX_TERMS = 10_000

# Thresholds a candidate term must exceed: its lift (relative frequency in toxic versus clean
# examples) and its log-likelihood ratio against the counts expected by chance.
LEAST_LIFT, LEAST_SUPPORT = 3, 7


class ToxicityModel(NamedTuple):
    """A character model for deobfuscating text and a lexicon for scoring the resulting words."""

    characters: CharacterModel
    lexicon: Lexicon

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic. Nulls are scored as empty text."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for span in text_spans(texts):
                    yield pa.array(
                        self.lexicon.score(restore(texts[span], self.characters))
                    )

        return toxicity(sanitized_text())


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, char_model: CharacterModel, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled documents, one per id, and deobfuscate their ``text``."""
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        expr("max(int(toxic)) > 0 AS toxic")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id")).limit(limit)
    labelled = docs.selectExpr("bigint(doc_id) doc_id", "text").join(
        broadcast(sample), "doc_id"
    )
    texts = labelled.groupBy("doc_id", "toxic").agg(
        F.max(sanitized_text()).alias("text")
    )

    def deobfuscate_batch(batch: pa.RecordBatch) -> list:
        words = restore(batch["text"], char_model)
        return [
            batch["doc_id"],
            batch["toxic"],
            words.value_lengths(),
            pc.binary_join(words, " "),
        ]

    return map_texts(
        texts,
        deobfuscate_batch,
        "doc_id bigint, toxic boolean, length int, text string",
    )


def _select_toxic_terms(examples: DataFrame, limit: int) -> pa.Array:
    """Return up to ``limit`` terms associated with toxicity, ranked by log-likelihood ratio."""

    def count_terms(batch: pa.RecordBatch) -> list:
        terms, hits = find_terms(pc.ascii_split_whitespace(batch["text"]))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[hits.texts]
        counts_by_label = (hits.counts * is_toxic, hits.counts * ~is_toxic)
        return [
            terms,
            *(
                np.bincount(hits.terms, weights, len(terms))
                for weights in counts_by_label
            ),
        ]

    word_counts = dict(examples.groupBy("toxic").sum("length").collect())
    toxic_total, clean_total = (
        word_counts.get(label, 0) + 1 for label in (True, False)
    )
    partial_counts = map_texts(
        examples, count_terms, "term string, toxic bigint, clean bigint"
    )
    term_counts = partial_counts.groupBy("term").agg(
        expr("sum(toxic) toxic"), expr("sum(clean) clean")
    )
    candidates = term_counts.where(
        col("toxic") / toxic_total > LEAST_LIFT * col("clean") / clean_total
    )
    pooled_rate = (col("toxic") + col("clean")) / (toxic_total + clean_total)
    llr = sum(
        col(label) * log(greatest(label, lit(1)) / (pooled_rate * total))
        for label, total in (("toxic", toxic_total), ("clean", clean_total))
    )
    top_terms = candidates.where(llr > LEAST_SUPPORT).orderBy(-llr, "term").limit(limit)
    return pa.array([row.term for row in top_terms.collect()], pa.string())


def _fit(examples: DataFrame, terms: pa.Array) -> Lexicon:
    def match_terms(batch: pa.RecordBatch) -> list:
        hits = find_terms(pc.ascii_split_whitespace(batch["text"]), terms)[1]
        offsets = np.searchsorted(hits.texts, np.arange(batch.num_rows + 1))
        hit_arrays = [
            ragged.to_list_array(column, offsets)
            for column in (hits.terms, hits.counts)
        ]
        return [batch["doc_id"], batch["toxic"], batch["length"], *hit_arrays]

    schema = (
        "doc_id bigint, toxic boolean, length int, terms array<int>, counts array<int>"
    )
    matched = map_texts(examples, match_terms, schema).toArrow().sort_by("doc_id")
    term_ids, counts = (matched[name].combine_chunks() for name in ("terms", "counts"))
    columns = (
        term_ids.value_parent_indices(),
        term_ids.flatten(),
        counts.flatten(),
        matched["length"],
    )
    hits = TermHits(*(column.to_numpy() for column in columns))
    return fit_lexicon(terms, hits, matched["toxic"].to_numpy())


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit the character model on all texts and the lexicon on the ``toxic`` column of ``labels``.

    The lexicon uses at most ``max_examples`` labelled ids, sampled by hash, and ``max_terms``
    terms. Term occurrences are collected to the driver, not the example texts. Rows of ``labels``
    with a null ``doc_id`` or ``toxic`` are ignored. An id with multiple labels is toxic if any is
    true, and an id with multiple texts uses the last in code point order. If there are no toxic
    examples, all texts score low.
    """
    char_model = fit_character_model(docs)
    with temp_directory(docs.sparkSession, "examples") as temp_dir:
        examples = write_table(
            _sample_training_examples(docs, labels, char_model, max_examples),
            f"{temp_dir}/rows",
        )
        return ToxicityModel(
            char_model, _fit(examples, _select_toxic_terms(examples, max_terms))
        )


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the toxicity ``score`` of its full text, from 0 to 1.

    The score depends only on the text, so null ids and duplicate rows need no special handling.
    """
    return docs.select("doc_id", model.score().alias("score"))


def restore_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the deobfuscated ``text`` used for scoring."""

    def deobfuscate_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            pc.binary_join(restore(batch["text"], model.characters), " "),
        ]

    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    return map_texts(texts, deobfuscate_batch, "doc_id bigint, text string")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Requires no shuffle."""
    return docs.where(model.score() < threshold)
