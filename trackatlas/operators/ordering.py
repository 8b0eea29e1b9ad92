"""Window operations, such as lag and lead, for groups too large for one window partition.

Rows are range-partitioned into *slices* of roughly equal size, regardless of group skew. Windows
run within each slice, and one summary row per group and slice supplies the values needed across
slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from trackatlas.session import get_task_count
from trackatlas.sources.scratch import checkpoint


def assign_range_slices(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition by ``sort_columns`` and add ``slice``, the non-decreasing partition ID."""
    partitioned = df.repartitionByRange(get_task_count(df.sparkSession), *sort_columns)
    return partitioned.withColumn("slice", spark_partition_id())


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    """Give each slice its own partition. Hashing would give some tasks several and others none."""
    return df.repartitionById(get_task_count(df.sparkSession), "slice")


def with_adjacent_rows(
    sliced: DataFrame,
    group_column: str,
    sort_columns: Sequence[str],
    lag_columns: Sequence[str],
    lead_columns: Sequence[str],
) -> DataFrame:
    """Add a 1-based ``position`` and the structs ``previous`` and ``next`` within each group.

    The input must be sliced by ``group_column`` and ``sort_columns``, which must form a unique,
    non-null key. ``previous`` holds ``lag_columns`` and is null on a group's first row; ``next``
    holds ``lead_columns`` and is null on its last.
    """
    # Slice boundaries are sampled, so checkpoint to fix them before the rows are read twice.
    sliced = checkpoint(sliced)
    sort_key = struct(*sort_columns)
    lag_struct = struct(*lag_columns)
    lead_struct = struct(*lead_columns)
    group_window = Window.partitionBy(group_column).orderBy("slice")
    slice_window = Window.partitionBy(group_column, "slice").orderBy(*sort_columns)
    summaries = sliced.groupBy(group_column, "slice").agg(
        count("*").alias("size"),
        min_by(lead_struct, sort_key).alias("head"),
        max_by(lag_struct, sort_key).alias("tail"),
    )
    boundaries = summaries.select(
        group_column,
        "slice",
        (F.sum("size").over(group_window) - col("size")).alias("rows_before"),
        lag("tail").over(group_window).alias("row_before"),
        lead("head").over(group_window).alias("row_after"),
    )
    return (
        _repartition_by_slice(sliced)
        .join(_repartition_by_slice(boundaries), [group_column, "slice"])
        .select(
            *(name for name in sliced.columns if name != "slice"),
            (col("rows_before") + row_number().over(slice_window)).alias("position"),
            coalesce(lag(lag_struct).over(slice_window), "row_before").alias(
                "previous"
            ),
            coalesce(lead(lead_struct).over(slice_window), "row_after").alias("next"),
        )
    )


def with_group_totals(
    sliced: DataFrame, group_column: str, sort_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``value_column`` within each group.

    The input must be sliced by ``group_column`` and ``sort_columns``, which must form a unique,
    non-null key.
    """
    sliced = checkpoint(sliced)
    group_window = Window.partitionBy(group_column)
    slice_totals = sliced.groupBy(group_column, "slice").agg(
        F.sum(value_column).alias("own")
    )
    offsets = slice_totals.select(
        group_column,
        "slice",
        (F.sum("own").over(group_window.orderBy("slice")) - col("own")).alias(
            "running_total"
        ),
        F.sum("own").over(group_window).alias("group_total"),
    )
    slice_running_total = F.sum(value_column).over(
        Window.partitionBy(group_column, "slice").orderBy(*sort_columns)
    )
    joined = _repartition_by_slice(sliced).join(
        _repartition_by_slice(offsets), [group_column, "slice"]
    )
    return joined.withColumn(
        "running_total", col("running_total") + slice_running_total
    ).drop("slice")


def with_running_total(
    sliced: DataFrame, sort_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Add the inclusive ``running_total`` and ``grand_total`` of ``value_column`` over all rows."""
    sliced = checkpoint(sliced)
    slice_totals = dict(sliced.groupBy("slice").agg(F.sum(value_column)).collect())
    offsets = [0]
    for slice_id in range(max(slice_totals, default=0) + 1):
        offsets.append(offsets[-1] + slice_totals.get(slice_id, 0))
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[slice]")
    slice_window = Window.partitionBy("slice").orderBy(*sort_columns)
    totals = {
        "running_total": offset + F.sum(value_column).over(slice_window),
        "grand_total": lit(offsets[-1]).cast("bigint"),
    }
    return _repartition_by_slice(sliced).withColumns(totals).drop("slice")
