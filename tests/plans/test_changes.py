"""Test the output and idempotency of jobs that modify a tile store."""

import pytest

from tests import plain
from tests.helpers import (
    assert_rows_equal,
    get_file_mtimes,
    create_df,
    physical_plan,
    collect_rows,
    read_stored_pixels,
)
from tests.odd_rows import at
from trackatlas import cli
from trackatlas.plans import exports, loads, upkeep
from trackatlas.sources.tile_table import TileTable, staging_table, tile_quarantine

ORIGIN = {(0, 0)}
DOT = {(600, 600)}
OTHER = {(7, 7)}

# Simulated corruption: not a valid zlib stream.
CORRUPT_PAYLOAD = b"broken"


@pytest.fixture
def history(spark):
    versions = [
        ("180-91-0", 1, OTHER),
        ("180-91-0", 2, ORIGIN | DOT),
        ("90-45-1", 2, {(0, 600), (300, 900)}),
        ("9-0-0", 2, DOT),
        ("1-1-5", 1, OTHER),
        ("1-1-5", 2, DOT),
        ("3-3-3", 1, OTHER),
    ]
    rows = [
        (key, "tile", "gps", n, at(n), plain.payload(pixels))
        for key, n, pixels in versions
    ]
    rows += [
        ("3-3-3", "tile", "gps", 2, at(2), CORRUPT_PAYLOAD),
        ("3_3", "tile", "gps", 2, at(2), CORRUPT_PAYLOAD),
    ]
    return create_df(spark, "tile_store", rows).checkpoint()


@pytest.fixture
def table(history, tmp_path):
    return loads.import_store(history, str(tmp_path / "table"))


def _get_last_commit_keys(table) -> set[str]:
    return {
        row.row_key
        for row in table.read().where(f"version = {table.version()}").collect()
    }


def test_publish_is_idempotent(spark, table, tmp_path):
    staged_rows = [
        ("180-91-0", 5, at(1), plain.payload(OTHER)),
        ("180-91-0", 6, at(9), CORRUPT_PAYLOAD),
    ]
    staged_rows += [("1-1-9", 6, at(9), plain.payload(DOT))]
    create_df(spark, "tile_staging", staged_rows * 2).write.parquet(
        str(tmp_path / "staged")
    )
    snapshots = []
    for _ in range(2):
        path_args = [
            f"--{name}={tmp_path / name}" for name in ("staged", "table", "quarantine")
        ]
        cli.main(["publish", *path_args], spark)
        snapshots.append(sorted(collect_rows(table.read().drop("version"))))
    assert (
        snapshots[0] == snapshots[1] and read_stored_pixels(table)[180, 91, 0] == OTHER
    )
    quarantine = tile_quarantine(spark, str(tmp_path / "quarantine"))
    reasons_df = quarantine.read().select("row_key", "reason")
    assert_rows_equal(reasons_df, [("180-91-0", "corrupt"), ("1-1-9", "bad_key")])


def test_merge_writes_only_tiles_with_new_pixels(spark, table):
    points_df = create_df(spark, "lat_e7 bigint, lon_e7 bigint", [(0, 0)])
    loads.merge_points(table, points_df)
    assert _get_last_commit_keys(table) == {
        f"{180 >> z}-{91 >> z}-{z}" for z in range(2, 9)
    }
    assert loads.merge_points(table, points_df).isEmpty()


def test_unaffected_tiles_are_filtered_before_any_shuffle(spark, table, history):
    table.upsert(history.where("row_key = '9-0-0'"))
    plan = physical_plan(
        loads.compute_changed_tiles(
            create_df(spark, "base_pixels", [(9, 0, 1, 1)]), table
        )
    )
    scan_stage = plan.split("FileScan")[0].split("Exchange")[-1]
    assert "BroadcastHashJoin" in scan_stage and "LeftSemi" in scan_stage


def test_finishing_stopped_loads_is_idempotent(spark, tmp_path):
    staging = staging_table(spark, str(tmp_path))
    rows = [
        ("0-0-0", 1, at(3), plain.payload(ORIGIN)),
        ("0-0-1", 1, at(4), CORRUPT_PAYLOAD),
    ]
    staging.upsert(
        create_df(
            spark, "tile_staging", [*rows, ("0-0-2", 1, at(4), plain.payload(DOT))]
        )
    )
    loads.finish_stopped_loads(staging)
    assert read_stored_pixels(staging) == {
        (0, 0, z): DOT if z == 2 else ORIGIN for z in range(9)
    }
    assert loads.finish_stopped_loads(staging).isEmpty()


def test_finishing_stopped_loads_skips_null_corrupt_and_duplicate_rows(spark, tmp_path):
    valid_payload = plain.payload(ORIGIN, level=6)
    rows = [(f"0-0-{z}", 1, at(3), valid_payload) for z in (0, 0, 1, 2, 3, 4)]
    rows += [
        (f"0-0-{z}", 1, at(4), payload)
        for z, payload in [(5, None), (6, b""), (7, CORRUPT_PAYLOAD)]
    ]
    rows += [(key, 1, at(4), valid_payload) for key in (None, "", "0-0-08")]
    rows += [
        ("0-0-0", 2, at(5), None),
        ("0-0-1", 2, at(5), valid_payload),
        ("0-0-0", None, None, valid_payload),
    ]
    staging = staging_table(spark, str(tmp_path))
    staging.upsert(create_df(spark, "tile_staging", rows))
    built_df = loads.finish_stopped_loads(staging)
    assert_rows_equal(
        built_df.select("load_id", "row_key", "staged_at", "lit", "raster_md5"),
        [(1, f"0-0-{z}", at(3), *plain.tile_stats(ORIGIN)) for z in range(5, 9)],
    )


def test_repair_rewrites_only_incorrect_tiles_and_is_idempotent(table):
    base_pixels = plain.to_world((180, 91, 0), ORIGIN | DOT) | plain.to_world(
        (9, 0, 0), DOT
    )
    upkeep.repair_pyramid(table)
    live_tiles = {
        address: pixels
        for address, pixels in read_stored_pixels(table).items()
        if pixels
    }
    assert live_tiles == plain.build_pyramid(base_pixels)
    assert _get_last_commit_keys(table).isdisjoint({"180-91-0", "9-0-0", "90-45-1"})
    assert_rows_equal(
        upkeep.repair_pyramid(table).select("outcome").distinct(), [("kept",)]
    )


def test_restored_version_becomes_current(table, history):
    upkeep.restore_damaged_tiles(table, history)
    assert (
        _get_last_commit_keys(table) == {"3-3-3"}
        and read_stored_pixels(table)[3, 3, 3] == OTHER
    )


def test_rollback_retains_history_before_cutoff(spark, history, tmp_path):
    upkeep.roll_back_store(history, at(2), str(tmp_path / "store"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "store")),
        collect_rows(history.where("load_id = 1")),
    )


def test_compaction_is_idempotent(spark, history, tmp_path):
    upkeep.compact_store(history, str(tmp_path / "once"))
    compacted_df = spark.read.parquet(str(tmp_path / "once"))
    assert collect_rows(compacted_df) == sorted(collect_rows(compacted_df))
    rerun_stats_df = upkeep.compact_store(compacted_df, str(tmp_path / "twice"))
    assert_rows_equal(
        rerun_stats_df.select("dropped_rows", "freed_bytes"), [(0, 0)] * 6
    )


def test_renumbering_reports_polar_tiles(spark, history, tmp_path):
    target_table = TileTable(spark, str(tmp_path / "moved"))
    polar_tiles_df = upkeep.renumber_rows(
        history, target_table, str(tmp_path / "poles")
    )
    assert_rows_equal(polar_tiles_df.select("row_key"), [("9-0-0",)])
    assert read_stored_pixels(target_table) == plain.build_pyramid(
        plain.to_world((180, 90, 0), ORIGIN | DOT)
    )


def test_erase_removes_private_pixels_and_reports_invalid_areas(
    spark, history, tmp_path
):
    rings = [[(0, 0), (-9000, 0), (0, 9000)], [(0, 0)]]
    areas_df = create_df(
        spark, "map_areas", [(i, None, "private", ring) for i, ring in enumerate(rings)]
    )
    target_table = TileTable(spark, str(tmp_path / "clean"))
    upkeep.erase_private_areas(
        history, areas_df, target_table, str(tmp_path / "unusable")
    )
    expected = {
        (180, 91, 0): DOT,
        (90, 45, 1): {(300, 900)},
        (9, 0, 0): DOT,
        (1, 1, 5): DOT,
    }
    assert read_stored_pixels(target_table) == expected
    assert_rows_equal(
        target_table.read().where("row_key = '9-0-0'").select("payload"),
        [(plain.payload(DOT),)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "unusable")).select("area_id"), [(1,)]
    )


def test_unpack_reports_skipped_current_tiles(spark, history, tmp_path):
    exports.unpack_store(history, str(tmp_path / "skipped"))
    skipped_df = spark.read.parquet(str(tmp_path / "skipped"))
    assert_rows_equal(skipped_df, [("3-3-3", 2, "corrupt"), ("3_3", 2, "bad_key")])


def test_export_removes_images_from_previous_export(spark, history, tmp_path):
    output_dir = tmp_path / "naïve images"
    root = exports.export_images(history, str(output_dir))
    assert exports.read_images(spark, str(output_dir)).count() == 4
    assert (
        exports.export_images(history.where("row_key = '9-0-0'"), str(output_dir))
        == root
    )
    assert list(map(str, get_file_mtimes(output_dir))) == [f"{root}/0/9/0.png"]
    assert_rows_equal(
        exports.read_images(spark, str(output_dir)).select("path", "lit"),
        [("0/9/0.png", 1)],
    )
    exports.export_images(history.where("false"), str(output_dir))
    assert (
        not get_file_mtimes(output_dir)
        and exports.read_images(spark, str(output_dir)).isEmpty()
    )


def test_imported_history_supports_restore_and_rollback(spark, history, tmp_path):
    history.write.parquet(str(tmp_path / "store"))
    table = TileTable(spark, str(tmp_path / "table"))
    cli.main(
        ["import", "--history", f"--store={tmp_path}/store", f"--table={table.path}"],
        spark,
    )
    assert_rows_equal(table.history(), collect_rows(history))
    cli.main(["restore", f"--table={table.path}"], spark)
    assert read_stored_pixels(table)[3, 3, 3] == OTHER
    cli.main(
        ["rollback", f"--cutoff={at(2).isoformat()}", f"--table={table.path}"], spark
    )
    assert read_stored_pixels(table) == dict.fromkeys(
        [(180, 91, 0), (1, 1, 5), (3, 3, 3)], OTHER
    )
