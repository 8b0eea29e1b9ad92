"""Resolve the record versions that successive loads have written to a tile store.

Versions are ordered by ``loaded_at``, then ``load_id``. Rows with the same store key and
``load_id`` are duplicates.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import batched, groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, when

from trackatlas.functions.grid import FIRST_EAST_COLUMN, FIRST_SOUTH_ROW
from trackatlas.functions.keys import (
    STORE_KEY_COLUMNS,
    is_tile_record,
    is_valid_key,
    parse_key,
    parent_key,
)
from trackatlas.operators.codec import IS_VALID_PAYLOAD, inspect_tiles
from trackatlas.sources.keyed_table import KeyedTable
from trackatlas.sources.scratch import checkpoint
from trackatlas.sources.tile_table import as_records

VERSION_ORDER = "struct(loaded_at, load_id)"

# Maximum number of key ranges a lookup pushes down to the scan. One map location needs nine.
MAX_KEY_RANGES = 24


def filter_map_tiles(records: DataFrame, level: int | None = None) -> DataFrame:
    """Filter to map tile records with a valid key, and add their address columns."""
    if level is not None:
        records = records.where(f"endswith(row_key, '-{level}')")
    return records.where(is_tile_record() & is_valid_key()).withColumns(parse_key())


def filter_by_tile_keys(records: DataFrame, tiles: DataFrame) -> DataFrame:
    """Filter records to the keys in ``tiles``, which must have at most one row per valid key."""
    return records.join(broadcast(tiles.select("row_key")), "row_key", "left_semi")


def in_key_ranges(keys: Iterable[str]) -> Column:
    """Build a predicate covering all ``keys``, with one range per tile column or batch of columns."""
    keys_by_column = [
        list(group)
        for _, group in groupby(sorted(keys), lambda key: key.partition("-")[0])
    ]
    batches = batched(keys_by_column, len(keys_by_column) // MAX_KEY_RANGES + 1)
    predicates = (
        col("row_key").between(batch[0][0], batch[-1][-1]) for batch in batches
    )
    return reduce(or_, predicates, lit(False))


def look_up_tiles(
    table: KeyedTable, tiles: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the table rows for the keys in ``tiles``, which must have at most one row per valid key.

    The scan prunes row groups outside the key ranges, and only the requested keys are merged.
    """
    keys = tiles.select("row_key").toArrow()
    range_filter = in_key_ranges(keys["row_key"].to_pylist())
    lookup_keys = table.spark.createDataFrame(keys)
    return table.read(
        pick_keys=lambda df: filter_by_tile_keys(df[range_filter], lookup_keys),
        columns=columns,
    )


def get_latest_rows(
    versions: DataFrame, keys: Sequence[str] = STORE_KEY_COLUMNS
) -> DataFrame:
    """Return the latest row per key. Partial aggregation shuffles only one row per key and task."""
    value_columns_sql = ", ".join(name for name in versions.columns if name not in keys)
    latest_row = expr(f"max_by(struct({value_columns_sql}), {VERSION_ORDER}) AS newest")
    return versions.groupBy(*keys).agg(latest_row).select(*keys, "newest.*")


def distinct_versions(store: DataFrame) -> DataFrame:
    """Deduplicate versions by store key and ``load_id``."""
    return store.dropDuplicates([*STORE_KEY_COLUMNS, "load_id"])


def with_latest_load(versions: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``newest_load``: each map tile's latest load id in ``store``, or null for other records."""
    latest_load_id = expr(f"max_by(load_id, {VERSION_ORDER}) AS newest_load")
    latest_loads = filter_map_tiles(
        store.groupBy(*STORE_KEY_COLUMNS).agg(latest_load_id)
    ).select(*STORE_KEY_COLUMNS, "newest_load")
    return versions.join(broadcast(latest_loads), list(STORE_KEY_COLUMNS), "left")


def current_versions(store: DataFrame) -> DataFrame:
    """Return the latest version for each store key.

    Old map tile versions account for nearly all of a store's size. The latest load of each tile is
    found without reading payloads, so old payloads are dropped before the shuffle.
    """
    annotated = with_latest_load(store, store)
    candidates = annotated.where("newest_load IS NULL OR newest_load = load_id")
    return get_latest_rows(candidates.drop("newest_load"))


def current_tiles(store: DataFrame, level: int | None = None) -> DataFrame:
    """Return the latest version of each map tile. Those with a valid payload are *live* tiles."""
    return filter_map_tiles(current_versions(store), level)


def get_latest_valid_tiles(
    store: DataFrame, decode_payloads: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the latest valid version of each map tile, omitting tiles that have none.

    ``decode_payloads`` is a codec operator that adds ``state``. Older versions are decoded only for
    keys whose latest version is corrupt.
    """
    latest_tiles = checkpoint(decode_payloads(current_tiles(store)))
    fallback_candidates = filter_by_tile_keys(
        filter_map_tiles(store), latest_tiles.where(f"NOT {IS_VALID_PAYLOAD}")
    )
    fallbacks = get_latest_rows(
        decode_payloads(distinct_versions(fallback_candidates)).where(IS_VALID_PAYLOAD)
    )
    return latest_tiles.where(IS_VALID_PAYLOAD).unionByName(fallbacks).drop("state")


def staged_as_versions(staging: DataFrame) -> DataFrame:
    """Convert staged tiles to the store schema, using ``staged_at`` as ``loaded_at``."""
    return as_records(staging.withColumnRenamed("staged_at", "loaded_at"))


def rejection_reason() -> Column:
    """Return a tile's rejection reason: ``bad_key``, its payload ``state``, or null if valid."""
    return when(~is_valid_key(), "bad_key").when(
        expr(f"NOT {IS_VALID_PAYLOAD}"), col("state")
    )


def validate_staged_tiles(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest valid staged row per key, and all rejected rows with their ``reason``."""
    versions = distinct_versions(staged_as_versions(staging))
    inspected = inspect_tiles(versions, digest=False, keep_payload=True)
    validated = inspected.withColumn("reason", rejection_reason())
    # Valid rows are deduplicated per key; each rejected row gets its own group so none is dropped.
    grouped = validated.selectExpr(
        "*", "IF(reason IS NULL, NULL, load_id) AS rejected_load"
    )
    deduplicated = checkpoint(
        get_latest_rows(grouped, [*STORE_KEY_COLUMNS, "rejected_load"])
    )
    rejected = deduplicated.where("reason IS NOT NULL").selectExpr(
        "row_key", "load_id", "loaded_at AS staged_at", "payload", "reason"
    )
    return deduplicated.where("reason IS NULL").select(*versions.columns), rejected


def describe_keys(records: DataFrame) -> DataFrame:
    """Return the distinct keys, with the address, parent and top-left corner of each valid one."""
    keys = (
        records.select("row_key").distinct().withColumn("well_formed", is_valid_key())
    )
    return keys.withColumns(parse_key("IF(well_formed, row_key, NULL)")).withColumns(
        {
            "parent_key": parent_key(),
            "west_deg": expr(f"(tile_x << z) - {FIRST_EAST_COLUMN}"),
            "north_deg": expr(f"{FIRST_SOUTH_ROW} - (tile_y << z)"),
        }
    )


def audit_versions(store: DataFrame) -> DataFrame:
    """Validate the key and payload of every version of every map tile record."""
    versions = store.where(is_tile_record())
    latest_loads = versions.groupBy("row_key").agg(
        expr(f"max_by(load_id, {VERSION_ORDER}) AS load_id")
    )
    payloads = versions.selectExpr(
        "row_key",
        "load_id",
        "payload",
        "CAST(coalesce(length(payload), 0) AS BIGINT) AS size",
    )
    inspected = inspect_tiles(payloads, digest=False).dropDuplicates(
        ["row_key", "load_id"]
    )
    annotated = inspected.join(
        latest_loads.withColumn("newest", lit(True)), ["row_key", "load_id"], "left"
    )
    return annotated.select(
        "row_key",
        "load_id",
        expr("newest IS NOT NULL AS is_current"),
        is_valid_key().alias("key_ok"),
        "state",
        col("size").alias("payload_bytes"),
        "lit",
    )
