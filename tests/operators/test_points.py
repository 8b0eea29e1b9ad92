import pytest
from pyspark.errors import SparkRuntimeException

from tests.helpers import assert_rows_equal, create_df
from trackatlas.operators.points import validate_lines, parse_points

# The invalid lines are synthetic test data.
PARSE_CASES = [
    ("1,2", 1, 2, None),
    ("+1,-2", 1, -2, None),
    ("001,2,x", 1, 2, None),
    ("1,2,", 1, 2, None),
    ("-900000000,1800000000", -900000000, 1800000000, None),
    *(
        (line, None, None, "malformed")
        for line in (" 1,2", "1, 2", "1.5,2", "1", "1,", "", "a,b")
    ),
    ("9223372036854775808,0", None, None, "overflow"),
    ("-9223372036854775808,0", None, None, "off_globe"),
    ("910000000,0", None, None, "off_globe"),
]


def test_validation_reports_first_error_per_line(spark):
    assert_rows_equal(
        validate_lines(
            create_df(spark, "line string", [case[:1] for case in PARSE_CASES])
        ),
        PARSE_CASES,
    )


def test_lenient_parsing_keeps_only_valid_lines(spark):
    points_df = parse_points(
        create_df(spark, "line string", [case[:1] for case in PARSE_CASES])
    )
    assert_rows_equal(points_df, [case[1:3] for case in PARSE_CASES if case[3] is None])


@pytest.mark.parametrize("bad_line", ["lat,lon", "910000000,0"])
def test_strict_parsing_error_includes_invalid_line(spark, bad_line):
    lines_df = create_df(spark, "line string", [("1,2",), (bad_line,)])
    with pytest.raises(SparkRuntimeException, match=bad_line):
        parse_points(lines_df, strict=True).count()
