"""Test the physical plans of the most data-intensive queries."""

import re

import pytest

from tests.helpers import physical_plan
from trackatlas.operators.blocks import distinct_pixels
from trackatlas.operators.changes import overlay_versions, sorted_versions
from trackatlas.operators.codec import compress_tiles
from trackatlas.operators.points import locate_points
from trackatlas.operators.pyramid import pyramid_tiles
from trackatlas.operators.similarity import compute_file_signatures
from trackatlas.queries.inputs import read_valid_points
from trackatlas.session import get_task_count
from trackatlas.sources.tables import read_table


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_pyramid_uses_three_shuffles_and_runs_python_last(spark, tables):
    pixels_df = distinct_pixels(locate_points(read_valid_points(spark, tables.folder)))
    plan = physical_plan(compress_tiles(pyramid_tiles(pixels_df)))
    downstream, upstream = plan.split("MapInArrow")
    assert (_count_shuffles(upstream), _count_shuffles(downstream)) == (3, 0)
    assert plan.count("RLIKE") == 1 and "ReadSchema: struct<line:string>" in plan
    assert "partial_bit_or" in plan.split("Exchange")[-1]


def test_latest_load_lookup_prunes_payload_column(run):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", physical_plan(run("group_parent_tiles"))
    )
    assert sorted("payload" in scan for scan in scans) == [False, True]


def test_coordinate_range_filter_is_pushed_down(run):
    pushed_filters = physical_plan(run("locate_points")).split("PushedFilters")[1]
    assert "GreaterThanOrEqual(lat_e7,-900000000)" in pushed_filters


@pytest.mark.parametrize(
    ("name", "shuffles"),
    dict(
        build_pyramid=2, despeckle_pixels=2, distance_to_tracks=2, smooth_density=3
    ).items(),
)
def test_pyramid_and_neighbourhood_operators_add_only_one_shuffle(run, name, shuffles):
    assert _count_shuffles(physical_plan(run(name))) == shuffles


def test_file_signatures_use_partial_aggregation_before_first_shuffle(spark, tables):
    plan = physical_plan(
        compute_file_signatures(read_valid_points(spark, tables.folder))
    )
    assert "partial_min" in plan.split("Exchange")[-1]


@pytest.mark.parametrize("name", ["approx_level_sizes", "approx_shade_breaks"])
def test_approximate_queries_avoid_cell_shuffles_and_python_udfs(run, name):
    plan = physical_plan(run(name))
    assert _count_shuffles(plan) == 3 and not re.search("Python|Arrow|Pandas", plan)
    assert name == "approx_level_sizes" or "bit_or" not in plan


def test_change_history_shuffles_payloads_once(spark, tables, run):
    versions_df = sorted_versions(read_table(spark, tables.folder, "tile_store"))
    assert _count_shuffles(physical_plan(versions_df)) == 1
    assert "payload" not in physical_plan(run("tile_change_history"))


def test_overlay_range_partitions_payloads_once_by_key_and_load(spark, tables):
    plan = physical_plan(
        overlay_versions(read_table(spark, tables.folder, "tile_store"))
    )
    payload_plan = plan.split("MapInArrow")[1].split("BroadcastExchange")[0]
    assert _count_shuffles(payload_plan) == 1
    partition_match = re.search(
        r"Exchange rangepartitioning\(row_key[^,]*, load_id[^,]*, (\d+)", payload_plan
    )
    assert int(partition_match[1]) == 2 * get_task_count(spark)
