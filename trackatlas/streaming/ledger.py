"""Deduplication state kept in a time-partitioned table instead of Spark's streaming state."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr

from trackatlas.functions.grid import TILE_XY_COLUMNS
from trackatlas.sources.keyed_table import KeyedTable
from trackatlas.sources.scratch import checkpoint_with_metrics

_DAY = "period div 86400"
_BITMAP_KEY = [*TILE_XY_COLUMNS, "period", "measure", "word"]


def period_start(time_column: str, seconds: int) -> Column:
    """Floor a timestamp to the start of its tumbling window, in epoch seconds."""
    return expr(f"floor(unix_seconds({time_column}) / {seconds}) * {seconds}")


class BitmapStateStore(KeyedTable):
    """Sets of integer IDs per level-0 tile, period and measure, stored as 64-bit bitmaps.

    A batch reads only the day partitions it touches, so late rows are deduplicated like any other
    and cost nothing until they arrive. Commit to this store last: a replayed batch must find the
    same IDs unseen until every other table has committed them.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "tile_x int, tile_y int, period bigint, measure string, word bigint, bits bigint"
        super().__init__(spark, path, schema, part=expr(_DAY))

    def unseen(
        self, df: DataFrame, period: Column, measures: Mapping[str, str]
    ) -> tuple[DataFrame, int | None]:
        """Return bitmaps of the IDs not yet in the store, and their earliest period, if any.

        ``measures`` maps each measure to a SQL expression for its integer ID; nulls are ignored.
        The ``news`` column is the number of unseen IDs in each bitmap.
        """
        stack_args = ", ".join(
            f"'{name}', {id_expr}" for name, id_expr in measures.items()
        )
        unpivot_expr = expr(
            f"stack({len(measures)}, {stack_args}) AS (measure, number)"
        )
        batch_bitmaps, metrics = checkpoint_with_metrics(
            df.select(*TILE_XY_COLUMNS, period.alias("period"), unpivot_expr)
            .where("number IS NOT NULL")
            .withColumn("word", expr("number >> 6"))
            .groupBy(*_BITMAP_KEY)
            .agg(expr("bit_or(1L << INT(number & 63)) AS bits")),
            days=expr(f"concat_ws(' ', collect_set(STRING({_DAY})))"),
            since=F.min("period"),
        )
        days = metrics["days"].split()
        stored_bitmaps = self.read(pick_parts=days.__contains__).where(
            col("period") >= metrics["since"]
        )
        seen_bitmaps = stored_bitmaps.groupBy(*_BITMAP_KEY).agg(
            expr("bit_or(bits) AS known")
        )
        unseen_bitmaps, metrics = checkpoint_with_metrics(
            batch_bitmaps.join(seen_bitmaps, _BITMAP_KEY, "left")
            .selectExpr(*_BITMAP_KEY, "bits & ~coalesce(known, 0) AS bits")
            .where("bits != 0"),
            since=F.min("period"),
        )
        return unseen_bitmaps.withColumn("news", bit_count("bits")), metrics["since"]
