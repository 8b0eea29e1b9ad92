"""Expressions for tile keys (unpadded ``x-y-z``) and for identifying tile records in the store.

The nine levels have 87,791 addresses in total. A table with one narrow row per valid key is
therefore small enough to broadcast, regardless of data volume.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from trackatlas.functions.grid import TOP_LEVEL, is_valid_tile

# The column family and qualifier under which the store holds map tiles.
FAMILY = "tile"
QUALIFIER = "gps"

STORE_KEY_COLUMNS = ("row_key", "col_family", "qualifier")

_NUMBER = "(?:0|[1-9][0-9]{0,2})"
_KEY_PATTERN = rf"\A{_NUMBER}-{_NUMBER}-[0-{TOP_LEVEL}]\z"


def tile_key(z: str = "z", tile_x: str = "tile_x", tile_y: str = "tile_y") -> Column:
    """Build the ``x-y-z`` key for a tile address."""
    return expr(f"concat({tile_x}, '-', {tile_y}, '-', {z})")


def parent_key() -> Column:
    """Return the parent key of the tile at ``z``, ``tile_x``, ``tile_y``; null at the top level."""
    return when(
        expr(f"z < {TOP_LEVEL}"), tile_key("z + 1", "tile_x >> 1", "tile_y >> 1")
    )


def _key_part_exprs(key: str) -> dict[str, str]:
    return {
        name: f"try_cast(substring_index(substring_index({key}, '-', {position}), '-', -1) AS INT)"
        for position, name in enumerate(("tile_x", "tile_y", "z"), start=1)
    }


def is_valid_key(key: str = "row_key") -> Column:
    """Check whether a key is well-formed and refers to a tile within the map bounds."""
    return when(
        col(key).rlike(_KEY_PATTERN), is_valid_tile(**_key_part_exprs(key))
    ).otherwise(False)


def parse_key(key: str = "row_key") -> dict[str, Column]:
    """Parse a well-formed key into ``tile_x``, ``tile_y`` and ``z`` columns."""
    return {name: expr(part) for name, part in _key_part_exprs(key).items()}


def is_tile_record() -> Column:
    """Check whether a store record has the column family and qualifier of a map tile."""
    return expr(f"col_family = '{FAMILY}' AND qualifier = '{QUALIFIER}'")
