"""Tests for Hilbert curve indexing, shard balancing and file pruning."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.llm.samples import corpus, make_edge_case_rows
from trackatlas.llm import hilbert, queries
from trackatlas.llm.sharding import find_matching_shards, read_shards, write_shards


def assert_contiguous_positions(positions: list[tuple]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(positions):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    columns = "abcde"[:dimensions]
    cells = product(range(1 << bits), repeat=dimensions)
    grid_df = create_df(spark, ", ".join(f"{name} bigint" for name in columns), cells)
    index = hilbert.hilbert_index([col(name) for name in columns], bits)
    curve = np.array(sorted(collect_rows(grid_df.select(index, *columns))))
    assert curve[:, 0].tolist() == list(range(1 << bits * dimensions))
    assert (np.abs(np.diff(curve[:, 1:], axis=0)).sum(axis=1) == 1).all()


def test_sample_document_shards_are_balanced_by_bytes(spark, data_dir, documents):
    schema = (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    )
    rows = collect_rows(queries.hilbert_shards(spark, data_dir), schema)
    texts = [(row["doc_id"], row["text"].encode()) for row in documents]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_contiguous_positions([row[4:6] for row in rows])
    sizes = np.bincount([row[4] for row in rows], [row[1] for row in rows])
    assert len(sizes) == 40 and np.abs(sizes - sizes.mean()).max() <= max(
        row[1] for row in rows
    )


def test_edge_case_and_duplicate_rows_are_distributed_evenly(spark, tmp_path):
    rows = [(*row, None, None) for row in make_edge_case_rows()] + [
        (1, "same", "en", "hot")
    ] * 40
    docs_df = corpus(
        spark, rows + [(doc_id, "same", "en", "hot") for doc_id in range(41)]
    )
    sharded_df = write_shards(docs_df, f"{tmp_path}/first", shards=7, law="rows")
    positions = collect_rows(sharded_df.select("shard", "slot"))
    assert_contiguous_positions(positions)
    assert (
        sorted(Counter(shard for shard, _ in positions).values()) == [14] * 5 + [15] * 2
    )
    assert_rows_equal(
        sharded_df.drop("size", "shard", "slot"), collect_rows(docs_df.drop("size"))
    )
    rerun_df = write_shards(
        docs_df.repartition(3), f"{tmp_path}/again", shards=7, law="rows"
    )
    assert_rows_equal(rerun_df, collect_rows(sharded_df))


def test_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id doc_id", "'' text", "id % 64 x", "id div 64 y"
    )
    write_shards(grid_df, str(tmp_path), shards=16, dimensions=("x", "y"))
    for bounds, expected_count in (
        ({"x": (3, 9)}, 448),
        ({"y": (50, 50)}, 64),
        ({"x": (70, 80)}, 0),
    ):
        assert len(find_matching_shards(spark, str(tmp_path), bounds)) <= 4
        assert read_shards(spark, str(tmp_path), bounds).count() == expected_count


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    write_shards(corpus(spark, rows), str(tmp_path), shards=3)
    sharded_df = read_shards(spark, str(tmp_path), {}).select("size", "shard", "slot")
    assert_rows_equal(sharded_df, [(16, 1, 0)] * len(rows))
