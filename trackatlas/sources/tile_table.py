"""The tile store: a wide-column table of compressed tiles and its sorted staging directories."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit

from trackatlas.functions.keys import FAMILY, QUALIFIER, STORE_KEY_COLUMNS
from trackatlas.sources.keyed_table import KeyedTable
from trackatlas.sources.scratch import checkpoint
from trackatlas.sources.tables import SCHEMAS

_LEVEL_SCHEMA = (
    "row_key string, col_family string, qualifier string, payload binary, z int"
)


def as_records(
    tiles: DataFrame, family: str = FAMILY, qualifier: str = QUALIFIER
) -> DataFrame:
    """Convert tiles to wide-column records by adding ``col_family`` and ``qualifier``."""
    return tiles.withColumns({"col_family": lit(family), "qualifier": lit(qualifier)})


class TileTable(KeyedTable):
    """A table of tile payloads keyed by ``row_key``, ``col_family`` and ``qualifier``.

    Partitioned by the row key's level suffix; keys without one go to the ``other`` partition.
    """

    def __init__(self, spark: SparkSession, path: str):
        level = expr(r"IF(row_key RLIKE r'-[0-9]\z', right(row_key, 1), 'other')")
        super().__init__(
            spark, path, SCHEMAS["tile_store"], STORE_KEY_COLUMNS, part=level
        )

    def read_level(self, level: int) -> DataFrame:
        """Read the records of one level, pruning all other partitions."""
        records = self.read(pick_parts=lambda partition: partition == str(level))
        return records.where(col("row_key").endswith(f"-{level}"))

    def load(
        self, records: DataFrame, load_id: int | None = None, **upsert_kwargs
    ) -> None:
        """Upsert records as a new load. ``load_id`` defaults to the new commit version."""
        resolved_load_id = self.version() + 1 if load_id is None else load_id
        audit_columns = {
            "load_id": lit(resolved_load_id),
            "loaded_at": current_timestamp(),
        }
        self.upsert(records.withColumns(audit_columns), **upsert_kwargs)


def staging_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the staging table of unpublished tiles, with one row per load and row key."""
    return KeyedTable(spark, path, SCHEMAS["tile_staging"], ["load_id", "row_key"])


def tile_quarantine(spark: SparkSession, path: str) -> KeyedTable:
    """Return the quarantine table of rejected staging rows, each with its ``reason``."""
    schema = f"{SCHEMAS['tile_staging']}, reason string"
    return KeyedTable(spark, path, schema, ["load_id", "row_key"])


def sort_by_key(tiles: DataFrame) -> DataFrame:
    """Sort tiles by level, then lexicographically by row key (10-5-0 sorts before 2-5-0)."""
    return tiles.repartitionByRange("z", "row_key").sortWithinPartitions("z", "row_key")


def write_levels(records: DataFrame, path: str) -> None:
    """Write records partitioned by level ``z``, each level in total lexicographic key order.

    Reading the files in name order yields ascending keys, as a bulk loader expects.
    """
    # Range partitioning samples its input in an extra pass; checkpoint to avoid compressing twice.
    checkpointed = checkpoint(records.select("z", *STORE_KEY_COLUMNS, "payload"))
    sort_by_key(checkpointed).write.partitionBy("z").parquet(path)


def read_levels(spark: SparkSession, path: str) -> DataFrame:
    """Read records partitioned by level. A filter on ``z`` prunes the other partitions."""
    return spark.read.schema(_LEVEL_SCHEMA).parquet(path)


def read_ranked_levels(spark: SparkSession, path: str) -> DataFrame:
    """Read records with ``key_rank``, their position in a level by file name and row index."""
    records = read_levels(spark, path).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    running_count = F.sum("count").over(Window.partitionBy("z").orderBy("file_name"))
    row_counts = records.groupBy("z", "file_name").count()
    offsets = row_counts.select(
        "z", "file_name", (running_count - col("count")).alias("before")
    )
    ranked = records.join(offsets, ["z", "file_name"])
    return ranked.selectExpr(
        "z", *STORE_KEY_COLUMNS, "payload", "before + row_index + 1 AS key_rank"
    )
