"""Test the extendible hash index and its duplicate groups against a dictionary-based reference."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftleft, size, xxhash64

from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.samples import corpus, make_edge_case_rows, generate_text
from trackatlas.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
    read_entries,
    read_groups,
)

HOT_TEXT = generate_text(0, 30)
ROWS = [
    *(
        (doc_id, HOT_TEXT if doc_id % 3 == 0 else generate_text(doc_id % 400, 10))
        for doc_id in range(900)
    ),
    *make_edge_case_rows(),
    *[(1000, "Case"), (1001, "case"), (1002, "case ")],
]


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text, expected = defaultdict(list), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0))):
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        digest = sha256(text.encode()).hexdigest()
        expected += [
            (member_id, ids[0], len(ids), rank == 0, digest)
            for rank, member_id in enumerate(ids)
        ]
    return expected


def test_full_buckets_split_and_hot_keys_use_overflow_pages(spark, tmp_path):
    assert_rows_equal(
        find_exact_duplicates(corpus(spark, ROWS), str(tmp_path), 4000),
        reference_exact_dedup(ROWS),
    )

    directory_df = spark.read.parquet(f"{tmp_path}/directory")
    num_slots = directory_df.count()
    buckets = collect_rows(directory_df.groupBy("bucket", "depth").count())
    assert all(
        count << depth == num_slots and first_slot % count == 0
        for first_slot, depth, count in buckets
    )
    assert len({depth for _, depth, _ in buckets}) > 1

    entries_df = read_entries(spark, str(tmp_path))
    page_sizes_df = entries_df.groupBy("bucket", "page").agg(
        expr("sum(least(octet_length(text), 2000))")
    )
    assert max(row[2] for row in collect_rows(page_sizes_df)) <= 4000
    hot_page_counts = collect_rows(
        entries_df.where(col("text") == HOT_TEXT).select(size("doc_ids"))
    )
    assert len(hot_page_counts) > 5 and max(hot_page_counts) < (75,)


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(spark, tmp_path):
    two_bit_hash = shiftleft(xxhash64("text"), 62)
    build_index(corpus(spark, ROWS), str(tmp_path), 20_000, key=two_bit_hash)
    assert_rows_equal(read_groups(spark, str(tmp_path)), reference_exact_dedup(ROWS))
    assert read_entries(spark, str(tmp_path)).agg(F.max("link")).first()[0] > 20


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = corpus(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (doc_id, digest)
        for doc_id, _, _, is_canonical, digest in reference_exact_dedup(ROWS)
        if is_canonical
    ]
    assert_rows_equal(
        deduped_df.selectExpr("doc_id", "sha2(coalesce(text, ''), 256)"), expected
    )


def test_handles_empty_corpus(spark):
    assert_rows_equal(find_exact_duplicates(corpus(spark, [])), [])
