"""Deduplicate passages that occur earlier in the corpus, using shared recompression symbols.

1. Recompression assigns every window an anchor symbol. Windows that share one occurrence of an
   anchor form a *span*, and only span records are shuffled, keyed by that symbol.
2. A span with a unique symbol contains no duplicates. A span identical to an earlier one is a
   duplicate in full, which resolves the interior of every long duplicate passage.
3. Spans that share a symbol but differ in content, as at the ends of a duplicate passage, are
   marked ``CONTESTED``. A second shuffle compares their windows individually.

Both shuffles use a map-side combine, so a batch emits at most two unresolved records per symbol,
however frequent it is. Sequences count as equal when 128 bits of their hashes match.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from trackatlas.llm import ragged
from trackatlas.llm.corpus import arrow_schema, map_texts, materialize, text_slices
from trackatlas.llm.recompression import window_anchors
from trackatlas.llm.words import MULTIPLIERS, hash_sequences, split_words
from trackatlas.session import get_task_count

OPEN, REPEATED, CONTESTED = range(3)

# A run of consecutive windows in one document, beginning at word offset ``start``.
SPAN_DTYPE = np.dtype(
    [
        ("symbol", "u8"),
        ("content", "u8"),
        ("text_hash", "i8"),
        ("precedence", "i8"),
        ("start", "i4"),
        ("windows", "i1"),
        ("verdict", "i1"),
    ]
)
MAX_WINDOWS_PER_SPAN = np.iinfo(SPAN_DTYPE["windows"]).max

# Symbols are hash-partitioned into one bucket per this much text. A task holds one bucket at a time.
BUCKET_TEXT_BYTES = 8 << 20

_DOCUMENT_KEY = ["precedence", "text_hash"]
_PACKED_SPANS_SCHEMA = "bucket int, stretches binary"
_MATCH_STATUS_SCHEMA = (
    "precedence bigint, text_hash bigint, start int, windows tinyint, verdict tinyint"
)
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, words: bigint>>"
)


def _build_span_records(
    docs: pa.RecordBatch, row_indices: np.ndarray, **fields
) -> np.ndarray:
    spans = np.zeros(len(row_indices), SPAN_DTYPE)
    for name, values in (
        fields | {key: docs[key].to_numpy()[row_indices] for key in _DOCUMENT_KEY}
    ).items():
        spans[name] = values
    return spans


def _flatten_spans(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, starting word offset and window count of every entry in ``spans``."""
    sizes = pc.list_value_length(docs["spans"]).fill_null(0).to_numpy()
    starts, window_counts = (
        field.to_numpy().astype(int) for field in docs["spans"].flatten().flatten()
    )
    return ragged.parent_indices(ragged.sizes_to_offsets(sizes)), starts, window_counts


def _build_anchored_spans(docs: pa.RecordBatch, window: int) -> np.ndarray:
    """Group all windows of the documents into spans by anchor occurrence."""
    words = split_words(docs["text"])
    word_hashes = words.names()
    windows_per_row = np.maximum(np.diff(words.offsets) - window + 1, 0)
    row_indices = ragged.parent_indices(ragged.sizes_to_offsets(windows_per_row))
    starts = ragged.concat_ranges(words.offsets[:-1], windows_per_row)
    anchors = window_anchors(word_hashes, window).take(starts)
    # Windows that share an anchor occurrence contain it at different offsets, so they are distinct.
    is_run_start = ragged.run_start_mask(anchors["symbol"], starts + anchors["offset"])
    run_positions = ragged.positions_in_runs(is_run_start)
    span_offsets = ragged.run_offsets(run_positions % MAX_WINDOWS_PER_SPAN == 0)
    first_windows = span_offsets[:-1]
    window_counts = np.diff(span_offsets)
    row_indices = row_indices[first_windows]
    starts = starts[first_windows]
    return _build_span_records(
        docs,
        row_indices,
        symbol=anchors["symbol"][first_windows],
        content=hash_sequences(
            word_hashes, starts, starts + window_counts + window - 1
        ),
        start=starts - words.offsets[row_indices],
        windows=window_counts,
    )


def _build_single_window_spans(docs: pa.RecordBatch, window: int) -> np.ndarray:
    """Build one span per window in the documents' ``spans``, with the window's hash as its symbol."""
    words = split_words(docs["text"])
    word_hashes = words.names()
    row_indices, starts, window_counts = _flatten_spans(docs)
    row_indices = np.repeat(row_indices, window_counts)
    starts = ragged.concat_ranges(starts, window_counts)
    flat_starts = words.offsets[row_indices] + starts
    symbol, content = (
        hash_sequences(word_hashes, flat_starts, flat_starts + window, base)
        for base in MULTIPLIERS
    )
    return _build_span_records(
        docs, row_indices, symbol=symbol, content=content, start=starts, windows=1
    )


def _resolve_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare ``OPEN`` spans with each other and return ``(classified, unresolved)``.

    ``unresolved`` holds the earliest copy of up to two distinct contents per symbol. That is enough
    to classify any further span, so it can be included in the input of another call.
    """
    order = np.argsort(spans["symbol"])
    is_run_start = ragged.run_start_mask(spans["symbol"][order])
    is_singleton = is_run_start & np.roll(is_run_start, -1)
    singletons, candidates = spans.take(order[is_singleton]), spans.take(
        order[~is_singleton]
    )

    sort_keys = ["symbol", "content", *_DOCUMENT_KEY, "start"]
    candidates = candidates.take(
        np.lexsort([candidates[key] for key in reversed(sort_keys)])
    )
    candidates = candidates[
        ragged.run_start_mask(*(candidates[key] for key in sort_keys))
    ]
    is_earliest = ragged.run_start_mask(candidates["symbol"], candidates["content"])
    earliest = candidates[is_earliest]
    duplicates = candidates[~is_earliest]
    is_run_start = ragged.run_start_mask(earliest["symbol"])
    contested = earliest[~(is_run_start & np.roll(is_run_start, -1))]
    duplicates["verdict"], contested["verdict"] = REPEATED, CONTESTED
    representatives = earliest[ragged.positions_in_runs(is_run_start) < 2]
    return np.concatenate([duplicates, contested]), np.concatenate(
        [singletons, representatives]
    )


def _pack_by_bucket(spans: np.ndarray, num_buckets: int) -> list:
    """Combine one batch on the map side and serialize it into one binary value per bucket."""
    classified, unresolved = _resolve_spans(spans)
    # Classified spans need no more comparisons, so bucket them by document to avoid hot-key skew.
    classified["symbol"] = classified["text_hash"] + classified["precedence"]
    spans = np.concatenate([classified, unresolved])
    bucket_ids = (spans["symbol"] % num_buckets).astype(np.int64)
    spans["symbol"][: len(classified)] = spans["content"][: len(classified)] = 0
    order = np.lexsort([spans["precedence"], bucket_ids])
    offsets = ragged.run_offsets(ragged.run_start_mask(bucket_ids[order]))
    packed = ragged.to_binary_array(
        spans.take(order).view(np.uint8), offsets * SPAN_DTYPE.itemsize
    )
    return [bucket_ids[order[offsets[:-1]]], packed]


def _resolve_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield one bucket's classified spans, compacting the unresolved buffer whenever it doubles."""
    buffer = [np.empty(0, SPAN_DTYPE)]
    for batch in batches:
        spans = ragged.flatten_bytes(batch["stretches"])[0].view(SPAN_DTYPE)
        is_unresolved = spans["verdict"] == OPEN
        yield spans.compress(~is_unresolved)
        buffer.append(spans.compress(is_unresolved))
        if sum(map(len, buffer)) > 2 * len(buffer[0]):
            classified, unresolved = _resolve_spans(np.concatenate(buffer))
            buffer = [unresolved]
            yield classified
    if len(buffer) > 1:
        yield _resolve_spans(np.concatenate(buffer))[0]


def _classify_spans(
    docs: DataFrame,
    build_spans: Callable[[pa.RecordBatch], np.ndarray],
    num_buckets: int,
) -> DataFrame:
    """Shuffle the spans of all documents by symbol, and return the duplicate and contested ones."""
    packed_schema = arrow_schema(_PACKED_SPANS_SCHEMA)
    status_schema = arrow_schema(_MATCH_STATUS_SCHEMA)

    def pack_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, BUCKET_TEXT_BYTES):
            spans = np.concatenate(
                [build_spans(sub_batch) for sub_batch in text_slices([batch])]
            )
            yield pa.record_batch(
                _pack_by_bucket(spans, num_buckets), schema=packed_schema
            )

    def classify_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for classified in _resolve_bucket(batches):
            columns = [classified[name].copy() for name in status_schema.names]
            yield pa.record_batch(columns, schema=status_schema)

    packed = docs.mapInArrow(pack_spans, _PACKED_SPANS_SCHEMA)
    partitioned = packed.repartitionById(get_task_count(docs.sparkSession), "bucket")
    return partitioned.groupBy("bucket").applyInArrow(
        classify_bucket, _MATCH_STATUS_SCHEMA
    )


def _spans_by_document(classified: DataFrame, status: int) -> DataFrame:
    grouped = classified.where(col("verdict") == status).groupBy(*_DOCUMENT_KEY)
    return grouped.agg(collect_set(struct("start", "windows")).alias("spans"))


def _remove_spans(docs: pa.RecordBatch, window: int) -> list:
    words = split_words(docs["text"])
    row_indices, starts, window_counts = _flatten_spans(docs)
    flat_starts = words.offsets[row_indices] + starts
    num_bins = len(words.starts) + 1
    start_counts = np.bincount(flat_starts, minlength=num_bins)
    end_counts = np.bincount(
        flat_starts + window_counts + window - 1, minlength=num_bins
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    retained = np.flatnonzero(~is_removed)
    removed = np.flatnonzero(is_removed)
    retained_words = ragged.to_list_array(
        words.strings(retained), np.searchsorted(retained, words.offsets)
    )
    removed_offsets = np.searchsorted(removed, words.offsets)
    row_indices = ragged.parent_indices(removed_offsets)
    span_offsets = ragged.run_offsets(
        ragged.run_start_mask(row_indices, removed - np.arange(len(removed)))
    )
    span_starts = (removed - words.offsets[row_indices])[span_offsets[:-1]]
    spans = pa.StructArray.from_arrays(
        [span_starts, np.diff(span_offsets)], ["start", "words"]
    )
    return [
        docs["doc_id"],
        pc.binary_join(retained_words, " "),
        np.diff(words.offsets),
        np.diff(removed_offsets),
        ragged.to_list_array(spans, np.searchsorted(span_offsets, removed_offsets)),
    ]


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Earlier means in a smaller ``doc_id``, or starting at a lower offset in the same document.
    Windows are compared on the original input. Each input row produces ``doc_id``, ``text`` (the
    retained words, joined by single spaces), ``n_words``, ``n_removed`` and ``removed``, the removed
    spans as 0-based word offsets and lengths.

    A null text has no words, and a text shorter than a window keeps all of its words. Null ids sort
    last. Rows with the same id and text count as one document and each gets its result; different
    texts with the same id are ordered by their ``xxhash64``. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    keyed = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        coalesce("doc_id", lit(2**63 - 1)).alias("precedence"),
        xxhash64("text").alias("text_hash"),
    )
    text_bytes = keyed.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_tasks = get_task_count(docs.sparkSession)
    num_buckets = max(4 * num_tasks, text_bytes // BUCKET_TEXT_BYTES)

    anchor_matches = _classify_spans(
        keyed, partial(_build_anchored_spans, window=window), num_buckets
    )
    anchor_matches = materialize(anchor_matches, "stretches")
    # Both joins below reuse this shuffle of the texts.
    partitioned = keyed.repartition(num_tasks, *_DOCUMENT_KEY)
    contested_docs = partitioned.join(
        _spans_by_document(anchor_matches, CONTESTED), _DOCUMENT_KEY
    )
    window_matches = _classify_spans(
        contested_docs, partial(_build_single_window_spans, window=window), num_buckets
    )
    duplicate_spans = _spans_by_document(
        anchor_matches.unionByName(window_matches), REPEATED
    )
    docs_with_spans = partitioned.join(duplicate_spans, _DOCUMENT_KEY, "left")
    return map_texts(
        docs_with_spans, partial(_remove_spans, window=window), _RESULT_SCHEMA
    )
