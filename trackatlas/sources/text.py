"""Point file I/O: headerless UTF-8 text with one ``lat,lon`` point per line."""

from pyspark.sql import DataFrame, SparkSession

_LINE_COLUMNS = ("_metadata.file_path AS source_file", "value AS line")

# Readers strip a file's leading byte-order mark (BOM). If the first line itself starts with one,
# prepend an extra BOM so that the line round-trips unchanged.
_BOM_ESCAPED_LINE = r"""
    IF(monotonically_increasing_id() % (1L << 33) = 0 AND startswith(line, '\uFEFF'), '\uFEFF', '')
    || line
"""


def read_point_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into ``source_file`` and ``line`` columns."""
    return spark.read.text(path).selectExpr(*_LINE_COLUMNS)


def stream_point_lines(
    spark: SparkSession, input_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream lines from files in a directory, up to about ``batch_bytes`` per micro-batch."""
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.options(**options).text(input_dir).selectExpr(*_LINE_COLUMNS)
    )


def write_point_lines(lines: DataFrame, path: str, mode: str = "error") -> str:
    """Write the ``line`` column as point files that round-trip unchanged, and return ``path``.

    The directory must not already exist, unless ``mode`` is ``append``.
    """
    lines.selectExpr(_BOM_ESCAPED_LINE).write.mode(mode).option(
        "maxRecordsPerFile", 0
    ).text(path)
    return path


def write_points(points: DataFrame, path: str) -> str:
    """Write typed points as point files in a new directory, and return its path."""
    return write_point_lines(
        points.selectExpr("concat(lat_e7, ',', lon_e7) AS line"), path
    )
