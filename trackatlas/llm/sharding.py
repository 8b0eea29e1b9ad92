"""Split a corpus into balanced shards, clustered by a Hilbert curve over its metadata.

Rows that are close on the curve are close in every dimension, so each shard has a small bounding
box and a reader can skip shards whose min/max bounds do not overlap its filter.

Shard boundaries are planned on a narrow projection. Texts are then shuffled once, into range
partitions of the curve that are independent of the shards, so many tasks can write a large shard.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    concat,
    count,
    crc32,
    expr,
    format_string,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    split,
    struct,
)
from pyspark.sql.types import StructType

from trackatlas.llm import hilbert
from trackatlas.llm.corpus import materialize, text_or_empty, unique_column_name
from trackatlas.operators.ordering import assign_range_slices, with_running_total
from trackatlas.session import get_task_count
from trackatlas.sources.files import read_json, write_json
from trackatlas.sources.tables import write_table

# Per-record overhead, in addition to the text.
RECORD_BYTES = 16

# SQL expression for the row weight that each balancing strategy spreads evenly across shards.
BALANCE_WEIGHTS = {"bytes": "size", "rows": "1L"}


def _sort_key(
    values: Sequence[Column], quantiles: Sequence[list], bits: int, tiebreaker: Column
) -> Column:
    """Build a fixed-width string sort key from the Hilbert index and a tiebreaker."""
    index = hilbert.hilbert_index(
        [hilbert.quantise(*pair) for pair in zip(values, quantiles)], bits
    )
    return concat(lpad(F.hex(index), 16, "0"), tiebreaker)


def _plan_slices(keys: DataFrame) -> list[Row]:
    """Split the curve into slices of equal byte size, about one per task, and return their stats."""
    totals = with_running_total(assign_range_slices(keys, ["key"]), ["key"], "size")
    slice_id = ceil(
        expr("running_total / grand_total") * get_task_count(keys.sparkSession)
    )
    aggregates = map(
        expr, ("min(key) AS first", "sum(amount) AS amount", "count(*) AS rows")
    )
    return sorted(totals.groupBy(slice_id).agg(*aggregates).collect())


def _assign_shards(
    df: DataFrame, key_col: str, weight: Column, slices: list[Row], shards: int
) -> DataFrame:
    """Replace ``key_col`` with ``shard`` (by cumulative weight midpoint) and global index ``slot``."""
    partition_col = unique_column_name(df, "part")
    boundaries = split(lit(",".join(stats.first for stats in slices[1:]) or "~"), ",")
    partition_id = hilbert.count_at_most(boundaries, len(slices), col(key_col))
    weight_offsets = [0, *accumulate(stats.amount for stats in slices)]
    row_offsets = [0, *accumulate(stats.rows for stats in slices)]
    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(key_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_weight = get(hilbert.long_array(weight_offsets), partition_col) + F.sum(
        weight
    ).over(running_window)
    twice_midpoint = (2 * cumulative_weight - weight).cast("decimal(20)")
    shard = call_function("div", twice_midpoint * shards, lit(2 * weight_offsets[-1]))
    row_index = (
        get(hilbert.long_array(row_offsets), partition_col)
        + row_number().over(running_window)
        - 1
    )
    partitioned = df.withColumn(partition_col, partition_id).repartitionById(
        max(len(slices), 1), partition_col
    )
    return partitioned.withColumns(
        {"shard": shard.cast("int"), "slot": row_index}
    ).drop(partition_col, key_col)


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    dimensions: Sequence[str] = ("source", "lang", "size"),
    law: str = "bytes",
    bits: int = 8,
) -> DataFrame:
    """Write the rows to ``<path>/rows/shard=<n>`` with a ``manifest``, and return the stored table.

    Rows keep their columns and gain ``size`` (UTF-8 bytes of the text plus 16), ``shard`` and
    ``slot``, a contiguous 0-based index in the shard; existing columns of these names are replaced.
    ``law`` is the balancing strategy: with ``bytes`` a shard is within one document of the mean
    size, and with ``rows`` counts differ by at most one. With too few rows some shards stay empty.

    A null text counts as empty, and a null dimension sorts first. Within a cell of the curve,
    identical texts are adjacent and ordered by ``doc_id``, but may cross a shard boundary. Duplicate
    rows each get a slot. The layout does not depend on the order or partitioning of the input.
    """
    if law not in BALANCE_WEIGHTS or shards < 1:
        raise ValueError(
            f"the law must be one of {sorted(BALANCE_WEIGHTS)}, and shards must be positive"
        )
    size = octet_length(text_or_empty()).cast("bigint") + RECORD_BYTES
    with_size = docs.withColumn("size", size)
    weight = expr(BALANCE_WEIGHTS[law])
    tiebreaker = format_string(
        "%08x%016x", crc32(text_or_empty()), col("doc_id").cast("bigint")
    )
    axes = {f"axis_{i}": col(name) for i, name in enumerate(dimensions)}
    aliased_cols = [
        column.alias(name)
        for name, column in {"tie": tiebreaker, "amount": weight, **axes}.items()
    ]
    projected = materialize(with_size.select("size", *aliased_cols), "dimensions")

    quantiles = [hilbert.quantiles(projected, axis, "amount", bits) for axis in axes]
    projected_key = _sort_key([col(axis) for axis in axes], quantiles, bits, col("tie"))
    keys = materialize(
        projected.select(projected_key.alias("key"), "size", "amount"), "curve"
    )
    slices = _plan_slices(keys)
    shard_plan = _assign_shards(keys, "key", col("amount"), slices, shards)
    shard_offsets = dict(shard_plan.groupBy("shard").agg(F.min("slot")).collect())
    offset = get(
        hilbert.long_array([shard_offsets.get(shard, 0) for shard in range(shards)]),
        "shard",
    )

    key_col = unique_column_name(with_size, "key")
    keyed = with_size.withColumn(
        key_col, _sort_key(list(axes.values()), quantiles, bits, tiebreaker)
    )
    sharded = _assign_shards(keyed, key_col, weight, slices, shards).withColumn(
        "slot", col("slot") - offset
    )
    stored = write_table(
        sharded.sortWithinPartitions("shard", "slot"), f"{path}/rows", ["shard"]
    )
    _write_manifest(stored, path, dimensions)
    return stored


def _write_manifest(stored: DataFrame, path: str, dimensions: Sequence[str]) -> None:
    """Write each shard's size and min/max stats. The schema is written last as a success marker."""
    stored.groupBy("shard").agg(
        count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        struct(*(F.min(name).alias(name) for name in dimensions)).alias("least"),
        struct(*(F.max(name).alias(name) for name in dimensions)).alias("greatest"),
    ).write.parquet(f"{path}/manifest")
    write_json(
        stored.sparkSession, f"{path}/schema.json", stored.schema.jsonValue(), path
    )


def find_matching_shards(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple]
) -> list[int]:
    """Return the shards that overlap ``bounds``, an inclusive ``(min, max)`` per filtered dimension."""
    manifest = spark.read.parquet(f"{path}/manifest")
    for name, (lower, upper) in bounds.items():
        overlaps = (col("least")[name] <= upper) & (col("greatest")[name] >= lower)
        manifest = manifest.where(overlaps)
    return sorted(row.shard for row in manifest.select("shard").collect())


def read_shards(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within ``bounds``, scanning only the shards from ``find_matching_shards``."""
    schema = StructType.fromJson(read_json(spark, f"{path}/schema.json"))
    df = spark.read.schema(schema).parquet(f"{path}/rows").to(schema)
    for name, (lower, upper) in bounds.items():
        df = df.where(col(name).between(lower, upper))
    return df.where(col("shard").isin(find_matching_shards(spark, path, bounds)))
