"""Classify raw lines as valid or invalid in a single pass over the text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackatlas.functions.grid import TILE_XY_COLUMNS
from trackatlas.operators.blocks import pack_pixels, unpack_blocks
from trackatlas.operators.points import validate_lines, locate_points
from trackatlas.sources.scratch import checkpoint


def split_pixels_and_invalid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct level-0 pixels of valid lines, and the invalid lines with their errors.

    Reading the text dominates the cost of a build, so one aggregation produces both. Duplicate
    invalid lines within a file become one row, with their count in ``copies``.
    """
    rejected = expr("IF(fault IS NULL, NULL, struct(source_file, line, fault))")
    located = locate_points(validate_lines(lines)).withColumn("rejected", rejected)
    aggregated = checkpoint(
        pack_pixels(located, [*TILE_XY_COLUMNS, "rejected"], expr("count(*) AS copies"))
    )
    pixels = unpack_blocks(
        aggregated.where("rejected IS NULL").drop("rejected", "copies")
    )
    return pixels, aggregated.where("rejected IS NOT NULL").select(
        "rejected.*", "copies"
    )


def validate_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return each file's line counts, first invalid line and acceptance status.

    Includes files that appear in ``lines`` but are not listed in ``files``.
    """
    # Valid lines collapse in a fixed-width hash aggregate first, so only invalid ones keep their text.
    line_counts = (
        validate_lines(lines)
        .groupBy("file_id", expr("IF(fault IS NULL, NULL, line) AS bad_line"))
        .agg(expr("count(*) AS copies"), expr("min(line_no) AS line_no"))
        .selectExpr("*", "IF(bad_line IS NULL, NULL, line_no) AS bad_line_no")
    )
    file_stats = line_counts.groupBy("file_id").agg(
        expr("sum(copies) AS total_lines"),
        expr("sum(IF(bad_line IS NULL, 0, copies)) AS bad_lines"),
        expr("min(bad_line_no) AS first_bad_line_no"),
        expr("min_by(bad_line, bad_line_no) AS first_bad_line"),
    )
    return files.join(file_stats, "file_id", "full").selectExpr(
        "file_id",
        "file_name",
        "coalesce(total_lines, 0) AS total_lines",
        "coalesce(bad_lines, 0) AS bad_lines",
        "first_bad_line_no",
        "first_bad_line",
        "first_bad_line_no IS NULL AS accepted",
    )
