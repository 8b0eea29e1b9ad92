"""Test correctness and partition balance when one hot key holds at least a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, lead, row_number, spark_partition_id

from tests import plain
from tests.helpers import assert_rows_equal, create_df, physical_plan, collect_rows
from tests.odd_rows import at
from trackatlas.operators.changes import overlay_versions
from trackatlas.operators.joins import lookup_join, salted_join
from trackatlas.operators.ordering import (
    assign_range_slices,
    with_adjacent_rows,
    with_running_total,
)


@pytest.fixture
def rows(spark):
    return spark.range(6000).selectExpr(
        "id", "IF(id % 5 > 0, 7, nullif(id % 40, 0)) AS key"
    )


@pytest.fixture
def facts(spark):
    return create_df(
        spark, "key bigint, fact string", [(7, "a"), (7, "b"), (5, "c"), (None, "d")]
    )


def _largest_group_fraction(df, group_col) -> float:
    sizes = [
        size
        for _, size in collect_rows(
            df.select(group_col.alias("part")).groupBy("part").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, facts, how):
    salted_df = salted_join(rows, facts, ["key"], how, rows_per_salt=100)
    assert_rows_equal(salted_df, collect_rows(rows.join(facts, "key", how)))


def test_salted_join_distributes_duplicate_rows_across_partitions(rows, facts):
    salted_df = salted_join(rows.drop("id"), facts, ["key"], rows_per_salt=50)
    assert _largest_group_fraction(salted_df, spark_partition_id()) < 0.4


def test_small_lookup_table_is_broadcast(rows, facts):
    assert "BroadcastHashJoin" in physical_plan(lookup_join(rows, facts, ["key"]))


def test_lookup_table_above_threshold_is_not_broadcast(rows, facts):
    joined_df = lookup_join(rows, facts, ["key"], fact_bytes="1e9")
    assert "SortMergeJoin [key" in physical_plan(joined_df)


def test_adjacent_rows_match_window_functions_across_empty_slices(rows):
    sliced_df = assign_range_slices(rows.dropna(), ["key", "id"]).checkpoint()
    assert _largest_group_fraction(sliced_df, col("slice")) < 0.4
    filtered_df = sliced_df.where("slice != 1")
    key_window = Window.partitionBy("key").orderBy("id")
    window_exprs = row_number(), lag("id"), lead("id")
    expected_df = filtered_df.select(
        "id", *(expr.over(key_window) for expr in window_exprs)
    )
    adjacent_df = with_adjacent_rows(filtered_df, "key", ["id"], ["id"], ["id"])
    actual_df = adjacent_df.selectExpr(
        "id", "position", "previous.id AS before", "next.id AS after"
    )
    assert_rows_equal(actual_df, collect_rows(expected_df))


def test_running_total_accumulates_across_slices(spark):
    totals_df = with_running_total(
        assign_range_slices(spark.range(1000), ["id"]), ["id"], "id"
    )
    assert_rows_equal(totals_df, [(n, n * (n + 1) // 2, 499_500) for n in range(1000)])


def test_overlay_handles_key_spanning_slices_with_nulls_and_duplicates(spark):
    pixel_payload = plain.payload([(0, 0)], level=6)
    versions = [("0-0-8", n, plain.payload([(0, 0), (n, 9)])) for n in range(40)]
    versions += [
        ("1-1-0", 1, pixel_payload),
        ("1-1-0", 2, None),
        ("2-2-0", None, pixel_payload),
    ]
    versions += [("3-3-0", 1, b""), (None, 1, pixel_payload), ("", 1, pixel_payload)]
    rows = [
        (key, "tile", "gps", load_id, at(1), payload)
        for key, load_id, payload in versions
    ]
    overlaid_df = overlay_versions(create_df(spark, "tile_store", rows * 2))
    expected = [("0-0-8", 40, 39), ("1-1-0", 1, 1), ("2-2-0", 1, 1)]
    assert_rows_equal(overlaid_df.select("row_key", "versions", "recovered"), expected)
    assert overlay_versions(create_df(spark, "tile_store", [])).isEmpty()
