"""Test streaming crash recovery and the handling of late or out-of-order data."""

import random
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import plain
from tests.helpers import (
    assert_rows_equal,
    create_df,
    physical_plan,
    collect_rows,
    read_stored_pixels,
)
from tests.odd_rows import at
from trackatlas.functions.bits import BLOCKS_TYPE
from trackatlas.sources.commits import CommitLog
from trackatlas.sources.keyed_table import KeyedTable
from trackatlas.sources.tables import stream_table
from trackatlas.sources.text import stream_point_lines
from trackatlas.sources.tile_table import TileTable, tile_quarantine
from trackatlas.streaming import feed, tiles
from trackatlas.streaming.bursts import BurstTracker
from trackatlas.streaming.recent import SlidingWindowMap
from trackatlas.streaming.runner import STREAM_SETTINGS, Schedule

HERE = (5_000_000, 5_000_000)
NEARBY = (5_100_000, 5_100_000)
FAR = (-400_000_000, 1_500_000_000)


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends fixes to the input directory and returns a stream over it."""

    def append_fixes(*fixes):
        input_dir = str(tmp_path / "inbox")
        create_df(spark, "gps_feed", fixes).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        return stream_table(spark, input_dir, "gps_feed")

    return append_fixes


def _crash_after_first_commit(start_query) -> None:
    """Fail a stream after its first table commit, before Spark checkpoints the batch as complete."""
    original_write = CommitLog.write

    def write_and_crash(log, number, record):
        original_write(log, number, record)
        raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "write", write_and_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_query().awaitTermination()


def _expected_pyramid(*points) -> dict:
    return plain.build_pyramid(plain.place(*point).world for point in points)


def test_tile_updates_recover_from_crash_between_quarantine_and_tile_commits(
    spark, schedule, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "first.txt").write_text("lat,lon\n5000000,5000000\n")
    table = TileTable(spark, str(tmp_path / "table"))
    quarantine = tiles.line_quarantine(spark, str(tmp_path / "quarantine"))

    def start_query():
        lines_df = stream_point_lines(spark, str(input_dir), batch_bytes=1000)
        return tiles.start_tile_updates(lines_df, table, quarantine, schedule)

    _crash_after_first_commit(start_query)
    assert (quarantine.version(), table.version()) == (1, 0)
    start_query().awaitTermination()
    assert read_stored_pixels(table) == _expected_pyramid(HERE)
    assert_rows_equal(quarantine.read().select("line", "copies"), [("lat,lon", 1)])


def test_cell_tracking_recovers_from_crash_and_accepts_late_fixes(
    spark, deliver, schedule, tmp_path
):
    table = feed.cell_table(spark, str(tmp_path / "table"))
    stream = deliver((1, 1, None, at(5), *HERE))
    _crash_after_first_commit(lambda: feed.start_cell_tracking(stream, table, schedule))
    stream = deliver((2, 1, None, at(1), *HERE))
    feed.start_cell_tracking(stream, table, schedule).awaitTermination()
    assert_rows_equal(table.read(), [(5000, 5000, at(1), at(5), 2)])
    assert all(spark.conf.get(name, None) is None for name in STREAM_SETTINGS)


def test_discovery_keeps_earliest_fix_when_it_arrives_late(
    spark, deliver, schedule, tmp_path
):
    table = feed.discovery_table(spark, str(tmp_path / "table"))
    known_tiles_df = create_df(
        spark, f"z int, tile_x int, tile_y int, blocks {BLOCKS_TYPE}", []
    )
    for fix in [(1, 8, None, at(5), *HERE), (2, None, None, at(4), *HERE)]:
        feed.start_discovery(
            deliver(fix), known_tiles_df, table, schedule
        ).awaitTermination()
    assert_rows_equal(table.read().select("point_id", "device_id"), [(2, None)])


def test_fixes_are_counted_exactly_once_despite_crashes_and_duplicates(
    spark, deliver, schedule, tmp_path
):
    table = feed.activity_table(spark, str(tmp_path / "table"))
    quarantine = feed.untimely_fixes_table(spark, str(tmp_path / "aside"))
    now = at(5, 7199)
    first_batch = [
        (1, 8, now, now, *FAR),
        (2, 8, at(5, 3599), now, *HERE),
        (3, 8, at(1), now, *HERE),
    ]
    stream = deliver(*first_batch)
    start_query = partial(
        feed.start_activity_counts, stream, table, quarantine, schedule
    )
    for _ in range(2):
        _crash_after_first_commit(start_query)
    deliver(*first_batch, (4, 8, at(5, 3599), now, *NEARBY))
    start_query().awaitTermination()
    counts_df = table.read().select("hour_start", "fixes", "devices", "lit")
    assert_rows_equal(counts_df, [(at(5), 2, 1, 2), (at(5, 3600), 1, 1, 1)])
    assert_rows_equal(quarantine.read().select("point_id"), [(3,)])


def test_extending_open_burst_does_not_duplicate_request(
    spark, deliver, schedule, tmp_path
):
    tracker = BurstTracker(spark, str(tmp_path / "tables"))
    for seconds in ([0, 600], [600, 1200, 1801, 9000]):
        stream = deliver(
            *((second, 1, None, at(5, second), *HERE) for second in seconds)
        )
        tracker.start(stream, schedule).awaitTermination()
        tracker.request_open_bursts()
    requests_df = tracker.requests.read().select(
        "first_received_at", "fixes", "is_open"
    )
    assert_rows_equal(
        requests_df,
        [(at(5), 3, False), (at(5, 1801), 1, False), (at(5, 9000), 1, True)],
    )


def test_late_fix_merges_two_requested_bursts_despite_crashes(
    spark, deliver, schedule, tmp_path
):
    tracker = BurstTracker(spark, str(tmp_path / "tables"))
    stream = deliver(
        *((second, 1, None, at(5, second), *HERE) for second in (0, 1000, 9000))
    )
    tracker.start(stream, schedule).awaitTermination()
    assert tracker.requests.read().count() == 2
    deliver((500, 1, None, at(5, 500), *NEARBY), (0, 1, None, at(5), *HERE))
    for _ in range(2):
        _crash_after_first_commit(lambda: tracker.start(stream, schedule))
    tracker.start(stream, schedule).awaitTermination()
    tracker.request_open_bursts()
    requests_df = tracker.requests.read().drop("row_key", "version")
    merged_burst = (at(5), at(5, 1000), 3, 2, False)
    open_burst = (at(5, 9000), at(5, 9000), 1, 1, True)
    assert_rows_equal(requests_df, [merged_burst, open_burst])


def test_out_of_order_micro_batches_match_single_batch(spark, deliver, tmp_path):
    rng = random.Random(0)
    timestamps = [at(5, rng.randrange(30_000)) for _ in range(150)]
    fixes = [
        (n, n % 4, t, t, *rng.choice((HERE, NEARBY, FAR)))
        for n, t in enumerate(timestamps, -70)
    ]
    for batch_index in range(4):
        deliver(*fixes[batch_index::4], *rng.sample(fixes, 10))
    results = []
    for batch_bytes in (None, 1):
        folder = f"{tmp_path}/{batch_bytes}"
        stream = stream_table(spark, str(tmp_path / "inbox"), "gps_feed", batch_bytes)
        tracker = BurstTracker(spark, folder)
        counts_table = feed.activity_table(spark, f"{folder}/counts")
        quarantine = feed.untimely_fixes_table(spark, f"{folder}/aside")
        counts_query = feed.start_activity_counts(
            stream, counts_table, quarantine, Schedule(f"{folder}/one")
        )
        tracker.start(stream, Schedule(f"{folder}/other")).awaitTermination()
        tracker.request_open_bursts()
        counts_query.awaitTermination()
        output_dfs = (counts_table.read(), tracker.requests.read())
        results.append([sorted(collect_rows(df.drop("version"))) for df in output_dfs])
        assert [df.groupBy().sum("fixes").first()[0] for df in output_dfs] == [150, 150]
    assert counts_table.version() == 4 and results[0] == results[1]


def test_publishing_recovers_from_crash_and_looks_up_versions_without_payloads(
    spark, schedule, tmp_path
):
    table = tiles.published_table(spark, str(tmp_path / "table"))
    quarantine = tile_quarantine(spark, str(tmp_path / "aside"))
    input_dir = str(tmp_path / "inbox")

    def start_query():
        staging_df = stream_table(spark, input_dir, "tile_staging")
        return tiles.start_publishing(staging_df, table, quarantine, schedule)

    for load_id, keys in ((2, ["0-0-0", "no key"]), (1, ["0-0-0", "1-1-0"])):
        rows = [(key, load_id, at(load_id), plain.payload([(0, 0)])) for key in keys]
        create_df(spark, "tile_staging", rows).write.mode("append").parquet(input_dir)
        _crash_after_first_commit(start_query)
        start_query().awaitTermination()
    assert_rows_equal(
        table.read().select("row_key", "load_id"), [("0-0-0", 2), ("1-1-0", 1)]
    )
    assert_rows_equal(quarantine.read().select("row_key"), [("no key",)])
    plan = physical_plan(
        tiles.get_published_versions(
            table, create_df(spark, "row_key string", [("0-0-0",)])
        )
    )
    assert (
        "payload" not in plan
        and "LeftSemi" in plan.split("FileScan")[0].split("Exchange")[-1]
    )


def test_pixels_expire_in_untouched_tiles_despite_crashes(
    spark, deliver, schedule, tmp_path
):
    window_map = SlidingWindowMap(spark, str(tmp_path / "map"), timedelta(days=7))
    steps = [
        (
            [(1, 1, at(1), at(1), *HERE), (2, 1, at(3), at(3), *NEARBY)],
            _expected_pyramid(HERE, NEARBY),
        ),
        ([(3, 1, at(8), at(8), *FAR)], _expected_pyramid(NEARBY, FAR)),
        (
            [(4, 1, None, at(11), *HERE), (5, 1, at(2), at(2), *HERE)],
            _expected_pyramid(FAR),
        ),
    ]
    for fixes, expected in steps:
        stream = deliver(*fixes)
        _crash_after_first_commit(partial(window_map.start, stream, schedule))
        window_map.start(stream, schedule).awaitTermination()
        assert read_stored_pixels(window_map.tiles) == expected
    assert window_map.sightings.read().count() == 1


def test_small_batch_reads_only_sightings_near_expiring_pixels(
    spark, deliver, schedule, tmp_path, monkeypatch
):
    window_map = SlidingWindowMap(spark, str(tmp_path / "map"), timedelta(days=7))
    scanned_files = set()
    visits = [
        (at(1, 100), HERE),
        (at(1, 100), NEARBY),
        (at(2), NEARBY),
        (at(4), FAR),
        (at(8), FAR),
    ]
    fixes = [
        (point_id, 1, timestamp, timestamp, *coords)
        for point_id, (timestamp, coords) in enumerate(visits)
    ]
    window_map.start(deliver(*fixes), schedule).awaitTermination()

    def spy_read(**kwargs):
        df = KeyedTable.read(window_map.sightings, **kwargs)
        scanned_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(window_map.sightings, "read", spy_read)
    window_map.start(
        deliver((9, 1, at(8, 100), at(8, 100), *FAR)), schedule
    ).awaitTermination()
    assert (
        read_stored_pixels(window_map.tiles) == _expected_pyramid(NEARBY, FAR)
        and len(scanned_files) == 2
    )
