"""Small test corpora with edge-case rows. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names used internally by the operators that could collide with a caller's columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "KEY_",
        "part",
        "place",
        "document",
        "copies",
        "row",
        "size",
        "score",
        "count",
    ),
    *(
        "weight",
        "bucket",
        "leaf",
        "labels",
        "toxic",
        "text_sha256",
        "kept",
        "rank",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "1234 !!!",
    "nul\x00byte and\xa0hard\u2003spaces\x85here",
    "Ünïcödé 漢字かな 🙂🙂 İstanbul e\u0301",
    "x" * 70_000,
    "to be " * 9_000,
)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows() -> list[tuple]:
    """Build (doc_id, text) rows with nulls in both columns, duplicates and an id with two texts."""
    shared_text = generate_text(-1, 40)
    duplicate_id_rows = [
        (9100, shared_text),
        (9100, shared_text),
        (9101, generate_text(-2, 40)),
        (9101, generate_text(-3, 40)),
    ]
    null_id_rows = [
        (None, shared_text),
        (None, generate_text(-4, 40)),
        (None, None),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        *duplicate_id_rows,
        *null_id_rows,
        (-(2**63), "least"),
        (2**62, "large"),
    ]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``DOCS_SCHEMA`` DataFrame, null-padding short rows and adding conflicting columns."""
    padded_rows = [(*row, *[None] * (4 - len(row))) for row in rows]
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return spark.createDataFrame(padded_rows, DOCS_SCHEMA).select(
        "*", *extra_columns, expr("map(1, 2) AS meta")
    )
