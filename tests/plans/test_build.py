from datetime import UTC, datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests import plain
from tests.helpers import (
    assert_rows_equal,
    get_file_mtimes,
    create_df,
    read_stored_pixels,
)
from trackatlas import cli
from trackatlas.plans.build import (
    InvalidLineError,
    build_level_by_level,
    build_tile_store,
)
from trackatlas.plans.upkeep import roll_back_table
from trackatlas.sources.text import read_point_lines, write_point_lines
from trackatlas.sources.tile_table import (
    TileTable,
    as_records,
    read_ranked_levels,
    write_levels,
)

POINTS = [
    (448378000, -5792000),
    (488566000, 23522000),
    (-338688000, 1512093000),
    (0, 0),
]
PYRAMID = plain.build_pyramid(plain.place(*point).world for point in POINTS)


@pytest.fixture
def job(spark, tmp_path):
    points_dir = tmp_path / "points"
    points_dir.mkdir()
    (points_dir / "good.txt").write_bytes(
        "".join(f"{lat},{lon}\r\n" for lat, lon in POINTS * 2).encode()
    )
    return SimpleNamespace(
        points=points_dir,
        paths=(str(points_dir), str(tmp_path / "staging")),
        table=TileTable(spark, str(tmp_path / "table")),
    )


def test_strict_build_fails_before_writing_output(job, tmp_path):
    (job.points / "bad.txt").write_text("1,2\nlat,lon\n")
    with pytest.raises(InvalidLineError, match="not a point: .*bad.txt.*lat,lon"):
        build_tile_store(job.table, *job.paths)
    assert list(tmp_path.iterdir()) == [job.points]


def test_lenient_build_quarantines_invalid_lines_and_can_be_rerun(spark, job, tmp_path):
    (job.points / "bad.txt").write_text("\n910000000,0\n\n")
    for _ in range(2):
        build_tile_store(job.table, *job.paths, str(tmp_path / "quarantine"))
        assert read_stored_pixels(job.table) == PYRAMID
    run_dir, _ = (tmp_path / "quarantine").iterdir()
    quarantine_df = spark.read.parquet(str(run_dir)).where(
        "source_file LIKE '%/bad.txt'"
    )
    expected = [("", "malformed", 2), ("910000000,0", "off_globe", 1)]
    assert_rows_equal(quarantine_df.drop("source_file"), expected)


LINE_WITH_BOM = "\ufeff450000000,50000000"


@pytest.mark.parametrize(
    "files",
    [
        [[LINE_WITH_BOM, LINE_WITH_BOM, "0,0"]],
        [["0,0", LINE_WITH_BOM, LINE_WITH_BOM]],
        [[LINE_WITH_BOM], ["0,0"], [LINE_WITH_BOM]],
    ],
)
def test_line_with_bom_is_invalid_at_any_position(spark, job, tmp_path, files):
    input_dir = str(tmp_path / "lines")
    quarantine_dir = str(tmp_path / "quarantine")
    for lines in files:
        write_point_lines(
            create_df(spark, "line string", zip(lines)).coalesce(1), input_dir, "append"
        )
    assert_rows_equal(
        read_point_lines(spark, input_dir).select("line"),
        [(LINE_WITH_BOM,), (LINE_WITH_BOM,), ("0,0",)],
    )
    build_tile_store(job.table, input_dir, job.paths[1], quarantine_dir)
    assert read_stored_pixels(job.table) == plain.build_pyramid(
        [plain.place(0, 0).world]
    )
    assert_rows_equal(
        spark.read.parquet(f"{quarantine_dir}/*").groupBy("line").sum("copies"),
        [(LINE_WITH_BOM, 2)],
    )


def test_second_build_can_be_rolled_back(job):
    build_tile_store(job.table, *job.paths)
    cutoff = datetime.now(UTC)
    (job.points / "good.txt").write_text("5000,5000\n-100000000,0\n")
    build_tile_store(job.table, *job.paths)
    assert read_stored_pixels(job.table) != PYRAMID
    roll_back_table(job.table, cutoff)
    assert read_stored_pixels(
        job.table
    ) == PYRAMID and job.table.history().count() == len(PYRAMID)


def test_cli_forwards_build_options(spark, job):
    path_args = [
        "--input",
        job.paths[0],
        "--staging",
        job.paths[1],
        "--table",
        job.table.path,
    ]
    cli.main(["build", *path_args, "--top-level", "1", "--qualifier", "draft"], spark)
    expected = [
        (plain.key(address), "tile", "draft") for address in PYRAMID if address[2] <= 1
    ]
    assert_rows_equal(
        job.table.read().select("row_key", "col_family", "qualifier"), expected
    )


def test_build_resumes_without_reading_input_or_stale_staging_files(job, tmp_path):
    assert build_level_by_level(job.table, *job.paths, stop_before_level=4) == [
        0,
        1,
        2,
        3,
    ]
    assert read_stored_pixels(job.table) == {
        address: PYRAMID[address] for address in PYRAMID if address[2] < 4
    }
    published_mtimes = get_file_mtimes(tmp_path / "table")
    stale_files = list((tmp_path / "staging").glob("*/z=4/*.parquet"))
    assert stale_files
    # Deliberately corrupt the staging and input files so the resumed build fails if it reads them.
    for path in [*stale_files, job.points / "good.txt"]:
        path.write_text("torn")

    assert build_level_by_level(job.table, *job.paths) == [4, 5, 6, 7, 8]
    assert read_stored_pixels(job.table) == PYRAMID
    final_mtimes = get_file_mtimes(tmp_path)
    assert published_mtimes.items() <= final_mtimes.items()

    assert build_level_by_level(job.table, *job.paths) == []
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_level_files_are_sorted_with_disjoint_key_ranges(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys = sorted(f"{x}-{y}-0" for x in range(1, 120) for y in (5, 46, 100))
    reversed_rows = [(0, key, b"") for key in reversed(keys)]
    tiles_df = create_df(
        session, "z int, row_key string, payload binary", reversed_rows
    )
    write_levels(as_records(tiles_df), str(tmp_path / "levels"))
    files = sorted((tmp_path / "levels" / "z=0").glob("*.parquet"))
    assert len(files) > 1
    assert [
        key for file in files for key in pq.read_table(file)["row_key"].to_pylist()
    ] == keys
    ranked_df = read_ranked_levels(spark, str(tmp_path / "levels"))
    assert_rows_equal(ranked_df.select("key_rank", "row_key"), enumerate(keys, start=1))
