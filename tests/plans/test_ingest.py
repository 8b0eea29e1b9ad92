from tests.helpers import assert_rows_equal, create_df
from trackatlas.operators.points import parse_points
from trackatlas.plans.ingest import ingest_lines
from trackatlas.sources.text import read_point_lines, write_points


def test_quarantine_preserves_line_position_and_full_text(spark, tmp_path):
    malformed_line = " not a point, " + "é" * 40_000
    lines_df = create_df(
        spark, "gps_lines", [(1, 1, "+01,-2,x"), (1, 5, malformed_line), (2, 1, "")]
    )
    points_df, quarantine_df = ingest_lines(lines_df, str(tmp_path / "lines"))
    assert_rows_equal(points_df, [(1, 1, 1, -2)])
    assert_rows_equal(
        quarantine_df, [(1, 5, malformed_line, "malformed"), (2, 1, "", "malformed")]
    )


def test_written_points_round_trip_through_strict_parsing(spark, tmp_path):
    points = [(0, 0), (0, 0), (-900_000_000, 1_800_000_000)]
    path = write_points(
        create_df(spark, "lat_e7 bigint, lon_e7 bigint", points), f"{tmp_path}/points"
    )
    parsed_df = parse_points(read_point_lines(spark, path), strict=True)
    assert_rows_equal(parsed_df.drop("source_file"), points)
