"""Schemas and readers for the input tables, and a plain Parquet writer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "gps_lines": "file_id bigint, line_no bigint, line string",
    "gps_files": "file_id bigint, file_name string, arrived_at timestamp, withdrawn_at timestamp",
    "gps_feed": (
        "point_id bigint, device_id bigint, fixed_at timestamp, received_at timestamp, "
        "lat_e7 bigint, lon_e7 bigint"
    ),
    "fix_labels": "point_id bigint, is_noise boolean, holdout boolean",
    "base_pixels": "tile_x int, tile_y int, px int, py int",
    "tile_store": (
        "row_key string, col_family string, qualifier string, load_id bigint, "
        "loaded_at timestamp, payload binary"
    ),
    "tile_staging": "row_key string, load_id bigint, staged_at timestamp, payload binary",
    "map_views": (
        "view_id bigint, requested_at timestamp, z int, lat_e7 bigint, lon_e7 bigint, "
        "width int, height int"
    ),
    "map_areas": (
        "area_id bigint, area_name string, kind string, "
        "ring array<struct<lat_e7: bigint, lon_e7: bigint>>"
    ),
}


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the schema of the named input table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return read_with_schema(spark, f"{data_dir}/{table_name}.parquet", table_name)


def stream_table(
    spark: SparkSession, input_dir: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of the named input table.

    Each micro-batch reads all new files, or the oldest ones up to about ``batch_bytes``.
    """
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(input_dir)
    )


def quoted(column: str) -> str:
    """Quote a column name with backticks to escape dots and other special characters."""
    return f"`{column.replace('`', '``')}`"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*map(quoted, df.columns))
