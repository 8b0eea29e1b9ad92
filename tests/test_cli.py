"""Test the CLI end to end on a small map."""

from pathlib import Path

import pytest

from tests import plain
from tests.helpers import create_df, collect_rows, read_stored_pixels
from tests.odd_rows import at
from trackatlas import cli
from trackatlas.sources.tile_table import TileTable


@pytest.fixture
def command(spark, tmp_path):
    """Provide a CLI runner that sets each path option to the same-named folder in tmp_path."""
    session = spark.newSession()

    def run_command(args: str, *path_options: str) -> None:
        cli.main(
            [*args.split(), *(f"--{name}={tmp_path / name}" for name in path_options)],
            session,
        )

    return run_command


def test_import_repair_merge_watch_and_export(spark, command, tmp_path, capsys):
    store_rows = [("180-91-0", "tile", "gps", 1, at(1), plain.payload([(0, 0)]))]
    create_df(spark, "tile_store", store_rows).write.parquet(str(tmp_path / "store"))
    fixes = [(1, 1, at(2), at(2), 448378000, -5792000)]
    create_df(spark, "gps_feed", fixes).write.parquet(str(tmp_path / "feed"))
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "points.txt").write_text("-338688000,1512093000\n")

    command("import", "store", "table")
    command("repair", "table")
    command("merge", "feed", "table")
    command("watch", "inbox", "table", "quarantine", "progress")
    command("images", "table", "output")

    points = [(0, 0), (448378000, -5792000), (-338688000, 1512093000)]
    expected = plain.build_pyramid(plain.place(*point).world for point in points)
    assert read_stored_pixels(TileTable(spark, str(tmp_path / "table"))) == expected
    export_dir = Path(capsys.readouterr().out.splitlines()[-1])
    assert set(export_dir.rglob("*.*")) == {
        export_dir / f"{z}/{x}/{y}.png" for x, y, z in expected
    }


def test_query_command_writes_result_and_tiles(spark, command, tmp_path):
    lines_df = create_df(spark, "gps_lines", [(1, 1, "0,0")])
    lines_df.write.parquet(str(tmp_path / "data" / "gps_lines.parquet"))
    command("query web_mercator_tiles", "data", "output")
    [tiles_dir] = (tmp_path / "output").glob("mercator-*/table/zoom=0")
    assert spark.read.parquet(str(tmp_path / "output" / "result")).count() == 13
    assert collect_rows(
        spark.read.parquet(str(tiles_dir)).select("web_x", "web_y", "lit")
    ) == [(0, 0, 1)]
