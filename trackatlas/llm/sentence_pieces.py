"""Encode whole texts into their n-best SentencePiece segmentations, and decode ids to text.

A text is split into *segments*, mostly words, at token boundaries shared by every path. A lattice
is built for each segment the task has not cached. The n-best paths of a text can deviate from the
best path only in the n - 1 segments where deviating costs least, so the A-star search runs over
just those, and its results are stored as small edits of the best path. No shuffle is needed.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from trackatlas.llm import ragged
from trackatlas.llm.corpus import (
    arrow_schema,
    map_texts,
    sanitized_text,
    tokenizer_path,
)
from trackatlas.llm.piece_lattice import (
    SCORE_UNIT,
    SPACE_MARK,
    PieceLattice,
    Vocabulary,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# Batch sizes for encoding texts and for searching uncached segments, respectively.
SLICE_BYTES, LATTICE_BYTES = 2 << 20, 1 << 18

# Each task caches its segment search results and clears the cache when it exceeds this size.
CACHE_BYTES = 16 << 20

_ENCODED_SCHEMA = (
    "doc_id bigint, ids array<int>, n_tokens bigint, score double, alternatives array<struct<"
    "score: double, edits: array<struct<start: int, replaced: int, ids: array<int>>>>>, "
    "round_trip boolean"
)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    if len(values) <= k:
        return np.arange(len(values))
    return np.sort(values.argpartition(k)[:k])


class PieceCodec:
    """Encodes and decodes batches of texts with a SentencePiece model."""

    def __init__(self, model_path: str | None):
        model = Path(model_path or tokenizer_path(DEFAULT_MODEL)).read_bytes()
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._vocabulary = Vocabulary(self._processor)
        self._adds_space = self._processor.normalize("a") != "a"
        self._searched = self._search(pa.array([], pa.binary()))

    def _normalise(self, text: str) -> str:
        """Apply the model's normalization, using plain spaces and preserving literal U+2581."""
        if SPACE_MARK in text:
            sentinel = "\U0010fffd" + "\U0010fffc" * (text.count("\U0010fffc") + 1)
            return self._normalise(text.replace(SPACE_MARK, sentinel)).replace(
                sentinel, SPACE_MARK
            )
        return self._processor.normalize(text).replace(SPACE_MARK, " ")

    def _segments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        normalized = pa.array(
            [self._normalise(text) for text in texts.to_pylist()], pa.string()
        )
        data, offsets = ragged.flatten_bytes(normalized)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._vocabulary.is_joinable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return ragged.to_binary_array(
            data, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _search(self, segments: pa.Array) -> pa.RecordBatch:
        lattice = PieceLattice(self._vocabulary, segments)
        columns = [segments, lattice.best_paths(), lattice.scores, lattice.regrets]
        return pa.record_batch(columns, ["segment", "ids", "score", "regret"])

    def _best_paths(
        self, segments: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each segment's best-path ids, score and regret (score gap to the next-best path)."""
        cache = (
            self._searched
            if self._searched.nbytes <= CACHE_BYTES
            else self._searched[:0]
        )
        cache_indices = np.array(pc.index_in(segments, cache["segment"]).fill_null(-1))
        uncached = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = cache.num_rows + np.arange(len(uncached))
        spans = ragged.split_by_size(
            pc.binary_length(uncached).to_numpy(), LATTICE_BYTES
        )
        self._searched = pa.concat_batches(
            [cache, *(self._search(uncached[span]) for span in spans)]
        )
        _, ids, scores, regrets = self._searched.take(cache_indices).columns
        return ids, scores.to_numpy(), regrets.to_numpy()

    def encode(
        self, texts: pa.Array, n_best: int
    ) -> tuple[pa.ListArray, np.ndarray, list]:
        """Return each text's best-path ids and score, and the next-best paths as edits of it."""
        segments, offsets = self._segments(texts)
        paths, scores, regrets = self._best_paths(segments.dictionary)
        dict_indices = segments.indices.to_numpy()
        segment_paths, regrets = paths.take(dict_indices), regrets[dict_indices]
        token_offsets = segment_paths.offsets.to_numpy()
        best_scores = np.diff(ragged.sizes_to_offsets(scores[dict_indices])[offsets])

        candidates_by_text = [
            start + _smallest_k_indices(regrets[start:stop], n_best - 1)
            for start, stop in zip(offsets, offsets[1:])
        ]
        candidate_offsets = ragged.sizes_to_offsets(
            [len(group) for group in candidates_by_text]
        )
        candidates = np.concatenate(candidates_by_text)
        best_ids = segment_paths.take(candidates).to_pylist()
        starts = (
            token_offsets[candidates]
            - token_offsets[offsets][ragged.parent_indices(candidate_offsets)]
        ).tolist()
        lattice = PieceLattice(
            self._vocabulary, segments.dictionary.take(dict_indices[candidates])
        )

        def build_edits(path: dict[int, list[int]]) -> list[tuple]:
            changed = (i for i in path if path[i] != best_ids[i])
            return [(starts[i], len(best_ids[i]), path[i]) for i in changed]

        alternatives = []
        for best_score, ranked_paths in zip(
            best_scores.tolist(), lattice.n_best(candidate_offsets, n_best)
        ):
            scored = [
                ((best_score - loss) * SCORE_UNIT, build_edits(path))
                for loss, path in ranked_paths
            ]
            alternatives.append([entry for entry in scored if entry[1]][: n_best - 1])
        ids = ragged.to_list_array(segment_paths.values, token_offsets[offsets])
        return ids, best_scores * SCORE_UNIT, alternatives

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_in_vocab = (flat_ids >= 0) & (flat_ids < self._vocabulary.unused)
        valid_ids = np.where(is_in_vocab, flat_ids, self._processor.unk_id())
        surfaces = self._vocabulary.surfaces.take(valid_ids)
        offsets = ragged.sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        decoded = pc.binary_join(ragged.to_list_array(surfaces, offsets), b"")
        has_dummy_prefix = pc.and_(pc.starts_with(decoded, " "), self._adds_space)
        return pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(decoded, 0, 1, b""), decoded
        )


def encode(
    docs: DataFrame, model_path: str | None = None, n_best: int = 4
) -> DataFrame:
    """Return the ``n_best`` highest-scoring segmentations of each input row's whole text.

    ``ids``, ``n_tokens`` and ``score`` describe the best one. ``alternatives`` holds the others,
    best first; ``explode_segmentations`` expands them. ``round_trip`` is true if the ids decode to
    the exact input text, and can be false only for a model that normalizes. The best path matches
    the model's own encoding, for both unigram and BPE models, except that a literal U+2581 is
    encoded as bytes rather than treated as a space, and user-defined pieces get no precedence.

    The model must have byte fallback, and defaults to one under ``TOKENIZER_DIR``. A null or empty
    text has no ids and no alternatives. Ties are broken the same way for identical texts. Null ids
    and duplicate rows pass through, and other columns are ignored.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    codec = PieceCodec(model_path)
    alternatives_type = arrow_schema(_ENCODED_SCHEMA).field("alternatives").type

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids, scores, alternatives = codec.encode(batch["text"], n_best)
        round_trip = pc.equal(codec.decode(ids), batch["text"].cast(pa.binary()))
        n_tokens = ids.value_lengths()
        return [
            batch["doc_id"],
            ids,
            n_tokens,
            scores,
            pa.array(alternatives, alternatives_type),
            round_trip,
        ]

    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    return map_texts(texts, encode_batch, _ENCODED_SCHEMA, SLICE_BYTES)


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Return one row per ``encode`` path: ``doc_id``, 1-based ``rank``, ``score`` and ``ids``."""
    explode_sql = "posexplode(array_prepend(alternatives, struct(score, array() AS edits))) AS (at, path)"
    apply_edits_sql = """aggregate(reverse(path.edits), ids, (old, edit) -> concat(
        slice(old, 1, edit.start), edit.ids, slice(old, edit.start + edit.replaced + 1, size(old))
    )) AS ids"""
    exploded = encoded.selectExpr("doc_id", "ids", explode_sql)
    return exploded.selectExpr(
        "doc_id", "at + 1 AS rank", "path.score", apply_edits_sql
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    Null ``ids`` and control pieces decode to an empty string. Out-of-vocabulary ids are treated as
    the unknown token, and invalid UTF-8 bytes become U+FFFD.
    """
    codec = PieceCodec(model_path)

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        spans = ragged.split_by_size(
            ids.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES // 4
        )
        return pa.concat_arrays([codec.decode(ids[span]) for span in spans])

    return encoded.withColumn("text", make_valid_utf8(decode_ids("ids").cast("string")))
