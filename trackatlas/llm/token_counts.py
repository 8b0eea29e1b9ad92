"""Count tokens exactly with a finite-state transducer, without materializing the tokens.

A text that fits in one chunk is counted without a shuffle. A longer one is split into chunks at
fixed byte offsets, which are distributed across tasks. Each chunk produces a *state map* from every
possible entry state of the transducer to its exit state and the number of tokens emitted.
A parallel prefix scan composes the state maps of each text.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, octet_length, xxhash64

from trackatlas.llm import ragged
from trackatlas.llm.corpus import (
    document_key,
    map_texts,
    sanitized_text,
    tokenizer_path,
)
from trackatlas.llm.transducer import END, Transducer
from trackatlas.sources.scratch import checkpoint_with_metrics

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

CHUNK_BYTES = 1 << 14

# A chunk's entry states are inferred from a lookbehind of about the chunk size divided by this.
LOOKBEHIND_DIVISOR = 32

# Runs are vectorized across a batch's chunks, so larger batches are faster. No per-byte state is kept.
SLICE_BYTES = 16 << 20

_STATE_MAP_SCHEMA = (
    "document struct<doc_id: bigint, digest: bigint>, copies bigint, n_bytes bigint, chunk bigint, "
    "is_last boolean, moves map<binary, struct<exit: binary, tokens: bigint>>"
)
_COMPOSE_TRANSITIONS_SQL = """IF(earlier IS NULL, moves, transform_values(earlier, (entry, move) -> struct(
    moves[move.exit].exit AS exit, move.tokens + moves[move.exit].tokens AS tokens
)))"""


def _count_unchunked(texts: DataFrame, transducer: Transducer) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> list:
        transducer.limit_memory()
        data, offsets = ragged.flatten_bytes(batch["text"])
        sizes = np.diff(offsets)
        states, counts = transducer.run(data, offsets[:-1], sizes, np.zeros_like(sizes))
        return [batch["doc_id"], sizes, counts + transducer.step(states, END)[1]]

    return map_texts(
        texts,
        count_batch,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
        SLICE_BYTES,
    )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split documents into deduplicated chunks, each with its lookbehind bytes in ``behind``."""
    lookbehind_sql = (
        f"least(chunk * {chunk_bytes}, {chunk_bytes // LOOKBEHIND_DIVISOR + 3})"
    )
    docs = texts.select(
        document_key(xxhash64("text")).alias("document"),
        expr("bigint(octet_length(text)) AS n_bytes"),
        expr("binary(text) AS bytes"),
    )
    exploded = docs.selectExpr(
        "*", f"explode(sequence(0L, (n_bytes - 1) div {chunk_bytes})) AS chunk"
    )
    chunks = exploded.selectExpr(
        "document",
        "n_bytes",
        "chunk",
        f"(chunk + 1) * {chunk_bytes} >= n_bytes AS is_last",
        f"substring(bytes, int(chunk * {chunk_bytes} - {lookbehind_sql} + 1), int({lookbehind_sql})) AS behind",
        f"substring(bytes, int(chunk * {chunk_bytes} + 1), {chunk_bytes}) AS text",
    )
    return chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))


def _build_state_maps(chunks: DataFrame, transducer: Transducer) -> DataFrame:
    def get_state_keys(states: np.ndarray) -> pa.Array:
        return pa.array([transducer.states[state].name() for state in states.tolist()])

    def compute_transitions(batch: pa.RecordBatch) -> list:
        transducer.limit_memory()
        candidates = [
            transducer.states_after(lookbehind)
            for lookbehind in batch["behind"].to_pylist()
        ]
        state_offsets = ragged.sizes_to_offsets([len(states) for states in candidates])
        entry_states = np.concatenate(candidates)
        row_indices, (data, offsets) = ragged.parent_indices(
            state_offsets
        ), ragged.flatten_bytes(batch["text"])
        exit_states, counts = transducer.run(
            data, offsets[row_indices], np.diff(offsets)[row_indices], entry_states
        )
        counts += (
            transducer.step(exit_states, END)[1]
            * batch["is_last"].to_numpy(zero_copy_only=False)[row_indices]
        )
        transitions = pa.StructArray.from_arrays(
            [get_state_keys(exit_states), counts], ["exit", "tokens"]
        )
        metadata_cols = batch.select(
            ["document", "copies", "n_bytes", "chunk", "is_last"]
        ).columns
        return [
            *metadata_cols,
            pa.MapArray.from_arrays(
                state_offsets.astype(np.int32),
                get_state_keys(entry_states),
                transitions,
            ),
        ]

    return map_texts(chunks, compute_transitions, _STATE_MAP_SCHEMA, SLICE_BYTES)


def _prefix_scan(state_maps: DataFrame) -> DataFrame:
    """Compose each chunk's ``moves`` with those of all earlier chunks, doubling the stride each step."""
    state_maps, metrics = checkpoint_with_metrics(state_maps, last=F.max("chunk"))
    chunk_window = Window.partitionBy("document").orderBy("chunk")
    for step in range((metrics["last"] or 0).bit_length()):
        state_maps = state_maps.withColumn(
            "earlier", lag("moves", 1 << step).over(chunk_window)
        )
        state_maps = state_maps.withColumn("moves", expr(_COMPOSE_TRANSITIONS_SQL))
    return state_maps


def _count(texts: DataFrame, transducer: Transducer, chunk_bytes: int) -> DataFrame:
    is_long = octet_length("text") > chunk_bytes
    scanned = _prefix_scan(
        _build_state_maps(
            _split_into_chunks(texts.where(is_long), chunk_bytes), transducer
        )
    )
    totals = scanned.where("is_last").selectExpr(
        "document", "copies", "n_bytes", "map_values(moves)[0].tokens AS n_tokens"
    )
    totals, metrics = checkpoint_with_metrics(
        totals, broken=expr("count_if(n_tokens IS NULL)")
    )
    per_row_counts = totals.where("n_tokens IS NOT NULL").selectExpr(
        "*", "explode(sequence(1, copies))"
    )
    counts = _count_unchunked(texts.where(~is_long), transducer).unionByName(
        per_row_counts.select("document.doc_id", "n_bytes", "n_tokens")
    )
    if not metrics["broken"]:
        return counts
    # The transducer buffered more input than the lookbehind covers, so a state map is missing an
    # entry state. Retry with larger chunks and lookbehinds; eventually the text fits in one chunk.
    keyed = texts.withColumn("document", document_key(xxhash64("text")))
    retry_texts = keyed.join(
        totals.where("n_tokens IS NULL"), "document", "left_semi"
    ).drop("document")
    return counts.unionByName(
        _count(retry_texts, transducer, chunk_bytes * LOOKBEHIND_DIVISOR)
    )


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    ``tokenizer`` is the path to a byte-level BPE file from the ``tokenizers`` library, by default one
    under ``TOKENIZER_DIR``. Counts match that library's, with no tokens added and no truncation; a
    special token in the text counts as one token. A null text counts as empty. Null ids and
    duplicate rows pass through, and other columns are ignored.
    """
    transducer = Transducer(
        Path(tokenizer or tokenizer_path(DEFAULT_TOKENIZER)).read_text("utf-8")
    )
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    return _count(texts, transducer, chunk_bytes)
