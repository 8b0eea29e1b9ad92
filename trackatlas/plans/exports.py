"""Export the stored map as pixel rows, CSV coordinates and PNG images."""

import posixpath

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trackatlas.functions import raster
from trackatlas.functions.grid import (
    ADDRESS_COLUMNS,
    PIXEL_COLUMNS,
    PIXELS_PER_DEGREE,
    TILE_SIZE,
    latitude_at,
    longitude_at,
)
from trackatlas.functions.keys import is_tile_record, parse_key, tile_key
from trackatlas.functions.png import decode_png, encode_png
from trackatlas.operators.arrays import map_rows
from trackatlas.operators.blocks import explode_tile_pixels
from trackatlas.operators.codec import (
    decompress_tiles,
    decode_valid_tiles,
    repartition_evenly,
)
from trackatlas.operators.versions import (
    current_tiles,
    current_versions,
    rejection_reason,
)
from trackatlas.sources.files import (
    as_uri,
    create_folder,
    list_names,
    move_folder,
    generate_unique_name,
)
from trackatlas.sources.scratch import checkpoint
from trackatlas.sources.tables import write_table

IMAGE_ROOT = "tiles"


def unpack_store(history: DataFrame, skipped_path: str) -> DataFrame:
    """Return the lit pixels of live tiles, and write out invalid current tiles with a reason."""
    decoded = decompress_tiles(current_versions(history.where(is_tile_record())))
    validated = checkpoint(decoded.withColumn("reason", rejection_reason()))
    skipped = validated.where("reason IS NOT NULL").select(
        "row_key", "load_id", "reason"
    )
    write_table(skipped, skipped_path)
    return explode_tile_pixels(
        validated.where("reason IS NULL").withColumns(parse_key())
    )


def export_positions(history: DataFrame, path: str) -> DataFrame:
    """Write the centre of each lit level-0 pixel to CSV in degrees, and read the result back."""
    centre_x, centre_y = (
        expr(
            f"{PIXELS_PER_DEGREE} * tile_{axis} + least(p{axis} + 0.5D, {PIXELS_PER_DEGREE})"
        )
        for axis in "xy"
    )
    positions = explode_tile_pixels(
        decode_valid_tiles(current_tiles(history, level=0))
    ).select(
        *PIXEL_COLUMNS,
        latitude_at(centre_y).alias("lat"),
        longitude_at(centre_x).alias("lon"),
    )
    positions.write.csv(path, header=True)
    return history.sparkSession.read.csv(path, positions.schema, header=True)


def export_images(history: DataFrame, path: str, work_path: str | None = None) -> str:
    """Write each live tile to ``<path>/tiles/z/x/y.png``, and return ``<path>/tiles``.

    Images are staged under ``work_path`` (by default ``<path>.work`` on the same file system) and
    swapped in once complete, so ``path`` never contains stale or partial output. The previous
    export is kept under ``work_path`` for manual cleanup or rollback.
    """
    spark = history.sparkSession
    output_dir = f"{path}/{IMAGE_ROOT}"
    run_dir = (
        f"{work_path or path.rstrip('/') + '.work'}/{generate_unique_name('export')}"
    )
    create_folder(spark, f"{run_dir}/draft")
    staging_uri = as_uri(spark, f"{run_dir}/draft")

    def write_image(z, tile_x, tile_y, payload):
        _, image = raster.inflate(payload)
        if image is not None:
            content = encode_png(image.reshape(TILE_SIZE, TILE_SIZE))
            _write_file_atomically(
                f"{staging_uri}/{z}/{tile_x}/{tile_y}.png",
                content,
                generate_unique_name(staging_uri),
            )
        return (image is not None,)

    input_columns = [*ADDRESS_COLUMNS, "payload"]
    tiles = repartition_evenly(current_tiles(history).select(*input_columns))
    map_rows(tiles, write_image, input_columns, "written boolean").where(
        "written"
    ).count()
    if IMAGE_ROOT in list_names(spark, path):
        move_folder(spark, output_dir, f"{run_dir}/superseded")
    move_folder(spark, f"{run_dir}/draft", output_dir)
    return output_dir


def _write_file_atomically(uri: str, content: bytes, temp_uri: str) -> None:
    # Two attempts of a task may run concurrently, so each writes its own temp file and renames it.
    fs, target_path = FileSystem.from_uri(uri)
    _, temp_path = FileSystem.from_uri(temp_uri)
    fs.create_dir(posixpath.dirname(target_path))
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, target_path)


def _describe_image(content: bytes) -> tuple[int, int, int, str]:
    image = decode_png(content)
    height, width = image.shape
    return width, height, raster.count_lit(image), raster.md5(image)


def read_images(spark: SparkSession, path: str) -> DataFrame:
    """Decode each image in the current export and return its key, size, lit pixel count and MD5."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    image_files = reader.load(f"{path}/{IMAGE_ROOT}").selectExpr(
        "substring_index(path, '/', -3) AS path", "length AS png_bytes", "content"
    )
    output_schema = "width int, height int, lit bigint, raster_md5 string"
    image_stats = map_rows(
        repartition_evenly(image_files), _describe_image, ["content"], output_schema
    )
    z, tile_x, tile_y = (f"split(path, '[/.]')[{index}]" for index in range(3))
    return image_stats.withColumn("row_key", tile_key(z, tile_x, tile_y))
