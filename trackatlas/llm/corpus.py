"""Shared helpers for corpus operators: document keys, scratch tables and size-bounded text batches.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. Both are nullable and neither
has to be unique, so a *document* is identified by the composite key of the two.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackatlas.llm.ragged import split_by_size
from trackatlas.sources.files import create_temporary_folder, temporary_folder
from trackatlas.sources.scratch import get_shared_folder
from trackatlas.sources.tables import quoted, write_table

# Bytes of text a task processes at a time. Bounds array sizes regardless of Spark's batch size.
SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
ROW_BYTES = 256

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the ``$TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def sanitized_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text_or_empty`` as lower-case hex."""
    return sha2(text_or_empty(), 256)


def document_key(digest: Column) -> Column:
    """Build a null-safe composite join key from ``doc_id`` and a text digest."""
    return struct(col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, chosen deterministically."""
    tiebreak_cols = [quoted(name) for name in df.columns if name not in (key, "text")]
    rank_col = unique_column_name(df, "place")
    window = Window.partitionBy(key).orderBy(to_json(struct(*tiebreak_cols)))
    return (
        df.withColumn(rank_col, row_number().over(window))
        .where(f"{rank_col} = 1")
        .drop(rank_col)
    )


def keep_documents(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per ``doc_id`` and ``text_sha256`` in ``selected_docs``."""
    key = unique_column_name(docs, "document")
    distinct_docs = deduplicate_by_key(
        docs.withColumn(key, document_key(text_digest())), key
    )
    selected_keys = selected_docs.select(document_key(col("text_sha256")).alias(key))
    return distinct_docs.join(selected_keys, key, "left_semi").drop(key)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a not-yet-created path in the shared folder, valid until the application exits."""
    return (
        f"{create_temporary_folder(spark, get_shared_folder(spark), purpose)}/{purpose}"
    )


def temp_directory(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Create a directory in the shared folder for large tables scoped to a ``with`` block."""
    return temporary_folder(spark, get_shared_folder(spark), purpose)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once and write it to a scratch table that survives executor loss."""
    return write_table(df, scratch_path(df.sparkSession, purpose))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB for the session, unless a limit is already set.

    Each batch has several off-heap copies, and the default size is 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def text_spans(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row ranges of about ``target_bytes`` of text each, without splitting any text."""
    return split_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, target_bytes
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices using the ``text_spans`` of its ``text`` column."""
    return (
        batch[span]
        for batch in batches
        for span in text_spans(batch["text"], target_bytes)
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    output_ddl: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``. It must return one array per output column."""
    schema = arrow_schema(output_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, target_bytes):
            yield pa.record_batch(list(func(batch)), schema=schema)

    return df.mapInArrow(process_batches, output_ddl)
