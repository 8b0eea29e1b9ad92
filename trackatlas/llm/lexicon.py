"""A lexicon-based toxicity classifier, trained on a bounded set of examples.

A *term* is a whole word or a word prefix. The classifier is a noisy-OR model: each distinct word
that matches a term can independently cause a toxic label. Training distributes responsibility for
each toxic example across its terms, so words that only co-occur with toxic words get little weight.
A small logistic regression then calibrates the strength and density of a text's evidence into a
probability.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackatlas.llm import ragged

STEM_LENGTHS = (4, 5, 6, 7)

# More iterations concentrate the weight on fewer terms. Cross-validation picks one of these values.
EM_ITERATIONS = (4, 12, 40)
FOLDS = 5

# Smoothing pseudocount: the number of extra non-toxic occurrences assumed for every term.
NON_TOXIC_PRIOR = 1.0


class TermHits(NamedTuple):
    """Sparse counts of distinct matching words per (text, term), and each text's word count."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


class Lexicon(NamedTuple):
    """A fitted model: terms, their toxicity probabilities and the calibration weights."""

    terms: pa.Array
    chances: np.ndarray
    weights: np.ndarray

    def score(self, words: pa.ListArray) -> np.ndarray:
        """Return the probability that each list of words is toxic."""
        return _logistic(
            _noisy_or_features(find_terms(words, self.terms)[1], self.chances)
            @ self.weights
        )


def find_terms(
    words: pa.ListArray, terms: pa.Array | None = None
) -> tuple[pa.Array, TermHits]:
    """Return the terms (by default, all that occur) and their hits. Whole words end in a space."""
    encoded = words.flatten().dictionary_encode()
    whole_words = pc.binary_join_element_wise(encoded.dictionary, " ", "")
    word_forms = pa.concat_arrays(
        [
            whole_words,
            *(pc.utf8_slice_codeunits(whole_words, 0, n) for n in STEM_LENGTHS),
        ]
    )
    terms = word_forms.unique() if terms is None else terms
    term_ids = np.array(pc.index_in(word_forms, terms).fill_null(-1))
    term_ids = term_ids.reshape(1 + len(STEM_LENGTHS), len(whole_words))
    term_ids[1:][term_ids[1:] == term_ids[0]] = -1

    lengths = words.value_lengths().to_numpy()
    word_ids = encoded.indices.to_numpy()
    match_positions = np.flatnonzero((term_ids >= 0).any(axis=0)[word_ids])
    text_ids = np.searchsorted(np.cumsum(lengths), match_positions, "right")
    text_word_keys = np.sort(text_ids << 32 | word_ids[match_positions])
    text_ids, word_ids = np.divmod(
        text_word_keys[ragged.run_start_mask(text_word_keys)], 1 << 32
    )
    matched_terms = term_ids[:, word_ids]
    text_term_keys, counts = np.unique(
        (text_ids << 32 | matched_terms)[matched_terms >= 0], return_counts=True
    )
    return terms, TermHits(*np.divmod(text_term_keys, 1 << 32), counts, lengths)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_term_probabilities(
    hits: TermHits,
    is_toxic: np.ndarray,
    train_mask: np.ndarray,
    num_terms: int,
    iterations: int,
) -> np.ndarray:
    """Fit term probabilities by expectation-maximisation on the examples in ``train_mask``."""
    counts = hits.counts * train_mask[hits.texts]
    occurrences = np.bincount(hits.terms, counts, num_terms) + NON_TOXIC_PRIOR
    text_ids, term_ids, counts = (
        values[is_toxic[hits.texts]] for values in (hits.texts, hits.terms, counts)
    )
    term_probs = np.bincount(term_ids, counts, num_terms) / occurrences / 2
    leak_prob = 0.01
    for _ in range(iterations):
        non_toxic_probs = np.exp(
            np.bincount(
                text_ids, counts * np.log1p(-term_probs)[term_ids], len(is_toxic)
            )
        )
        inv_likelihood = 1 / (1 - (1 - leak_prob) * non_toxic_probs)
        term_probs = (
            term_probs
            * np.bincount(term_ids, counts * inv_likelihood[text_ids], num_terms)
            / occurrences
        )
        leak_prob = (leak_prob * inv_likelihood[is_toxic & train_mask].sum() + 0.5) / (
            train_mask.sum() + 1
        )
    return term_probs


def _noisy_or_features(hits: TermHits, term_probs: np.ndarray) -> np.ndarray:
    """Build the calibration features for each text.

    These are an intercept and three noisy-OR scores: over all hits, over all but the strongest hit,
    and normalised per 100 words.
    """
    strengths = -np.log1p(-term_probs)[hits.terms]
    num_texts = len(hits.lengths)
    total_strength = np.bincount(hits.texts, hits.counts * strengths, num_texts)
    max_strength = np.zeros(num_texts)
    np.maximum.at(max_strength, hits.texts, strengths)
    per_hundred_words = 100 * total_strength / (hits.lengths + 50)
    noisy_ors = 1 - np.exp(
        -np.array([total_strength, total_strength - max_strength, per_hundred_words])
    )
    return np.column_stack([np.ones(num_texts), *noisy_ors])


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, regularised toward prior weights that follow the noisy-OR score."""
    weights = prior = np.array([-4.0, 5.0, 1.0, 1.0])
    for _ in range(50):
        scores = _logistic(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (is_toxic - scores) + prior - weights
        )
        weights = weights + step / max(1, np.abs(step).max())
    return weights


def _cross_fit(
    hits: TermHits, is_toxic: np.ndarray, num_terms: int, iterations: int
) -> tuple[float, np.ndarray]:
    """Return the log loss and calibration weights computed from out-of-fold features."""
    folds = np.arange(len(is_toxic)) % FOLDS
    features = _noisy_or_features(hits, np.zeros(num_terms))
    for fold in range(FOLDS):
        term_probs = _fit_term_probabilities(
            hits, is_toxic, folds != fold, num_terms, iterations
        )
        features[folds == fold] = _noisy_or_features(hits, term_probs)[folds == fold]
    weights = _calibrate(features, is_toxic)
    return (
        np.logaddexp(0, features @ weights * np.where(is_toxic, -1, 1)).sum(),
        weights,
    )


def fit_lexicon(terms: pa.Array, hits: TermHits, is_toxic: np.ndarray) -> Lexicon:
    """Fit a lexicon to the term hits and toxicity labels of the training examples."""
    cv_results = {
        iterations: _cross_fit(hits, is_toxic, len(terms), iterations)
        for iterations in EM_ITERATIONS
    }
    iterations = min(cv_results, key=lambda iterations: cv_results[iterations][0])
    term_probs = _fit_term_probabilities(
        hits, is_toxic, np.ones_like(is_toxic), len(terms), iterations
    )
    return Lexicon(terms, term_probs, cv_results[iterations][1])
