"""Plain Python reference implementation of the map logic, sharing no code with the library."""

import hashlib
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from functools import cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

TILE_SIZE = 1201
NEIGHBOUR_OFFSETS = [
    (0, -1),
    (1, -1),
    (1, 0),
    (1, 1),
    (0, 1),
    (-1, 1),
    (-1, 0),
    (-1, -1),
]

Pixel = tuple[int, int]
Address = tuple[int, int, int]


def div(a: int, b: int) -> int:
    return abs(a) // b * (-1 if a < 0 else 1)


def is_valid_coordinate(lat: int | None, lon: int | None) -> bool:
    return (
        None not in (lat, lon) and abs(lat) <= 900_000_000 and abs(lon) <= 1_800_000_000
    )


def place(lat: int, lon: int, **extra_fields) -> SimpleNamespace:
    """Return a point with its cell, tile, pixel, world pixel and ground pixel coordinates."""
    lat_q, lon_q = div(lat, 1000), div(lon, 1000)
    x = max(0, 179 + div(lon_q, 10000)) if lon_q < 0 else 180 + div(lon_q, 10000)
    y = (90 if lat_q > 0 else 91) - div(lat_q, 10000)
    lon_frac, lat_frac = (
        np.float32(abs(q)) / np.float32(10000) % 1 for q in (lon_q, lat_q)
    )
    px = int((1 - lon_frac if lon_q < 0 else lon_frac) * np.float32(1200))
    py = int((1 - lat_frac if lat_q > 0 else lat_frac) * np.float32(1200))
    return SimpleNamespace(
        lat=lat,
        lon=lon,
        cell=(lat_q, lon_q),
        tile=(x, y),
        pixel=(px, py),
        world=(TILE_SIZE * x + px, TILE_SIZE * y + py),
        ground=(1200 * x + px, 1200 * y + py),
        **extra_fields,
    )


def key(address: Address) -> str:
    return "-".join(map(str, address))


def parse_row_key(row_key: str) -> Address | None:
    if not re.fullmatch("[0-9]+-[0-9]+-[0-8]", row_key):
        return None
    x, y, z = map(int, row_key.split("-"))
    return (
        (x, y, z)
        if key((x, y, z)) == row_key and x <= 360 >> z and y <= 181 >> z
        else None
    )


def to_world(address: Address, pixels: Iterable[Pixel]) -> set[Pixel]:
    return {
        (TILE_SIZE * address[0] + px, TILE_SIZE * address[1] + py) for px, py in pixels
    }


def to_tiles(world_pixels: Iterable[Pixel], z: int) -> dict[Address, set[Pixel]]:
    tiles = defaultdict(set)
    for gx, gy in world_pixels:
        tiles[gx // TILE_SIZE, gy // TILE_SIZE, z].add((gx % TILE_SIZE, gy % TILE_SIZE))
    return dict(tiles)


def world_pixels_at_level(tiles: dict[Address, set[Pixel]], z: int) -> set[Pixel]:
    return {
        p
        for address, pixels in tiles.items()
        if address[2] == z
        for p in to_world(address, pixels)
    }


def downsample(world_pixels: Iterable[Pixel]) -> set[Pixel]:
    return {(gx // 2, gy // 2) for gx, gy in world_pixels}


def build_pyramid(world_pixels: Iterable[Pixel]) -> dict[Address, set[Pixel]]:
    tiles, level_pixels = {}, set(world_pixels)
    for z in range(9):
        tiles |= to_tiles(level_pixels, z)
        level_pixels = downsample(level_pixels)
    return tiles


def raster(
    pixels: Iterable[Pixel], width: int = TILE_SIZE, height: int = TILE_SIZE
) -> bytearray:
    image = bytearray(width * height)
    for px, py in pixels:
        image[px + width * py] = 1
    return image


def md5(content: bytes | None) -> str | None:
    return None if content is None else hashlib.md5(content).hexdigest()


def tile_stats(pixels: set[Pixel] | None) -> tuple[int | None, str | None]:
    """Return a tile's ``(lit, raster_md5)``: (0, None) if blank, (None, None) if corrupt."""
    if pixels is None:
        return None, None
    return len(pixels), md5(raster(pixels)) if pixels else None


def summarize_tiles(tiles: dict[Address, set[Pixel]]) -> list[tuple]:
    return [
        (key(address), address[2], *tile_stats(pixels))
        for address, pixels in tiles.items()
    ]


def payload(pixels: Iterable[Pixel], level: int = 1) -> bytes:
    return zlib.compress(raster(pixels), level)


def decode_payload(content: bytes | None) -> tuple[str, set[Pixel] | None]:
    if not content:
        return "missing", None
    decompressor = zlib.decompressobj()
    try:
        image = np.frombuffer(decompressor.decompress(content), np.uint8)
    except zlib.error:
        return "corrupt", None
    if not decompressor.eof or decompressor.unused_data:
        return "corrupt", None
    if len(image) != TILE_SIZE * TILE_SIZE:
        return "wrong_size", None
    if (image > 1).any():
        return "bad_bytes", None
    pixels = {
        (i % TILE_SIZE, i // TILE_SIZE) for i in np.flatnonzero(image == 1).tolist()
    }
    return ("sound", pixels) if pixels else ("blank", None)


def group_by(items: Iterable, key_func) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key_func(item)].append(item)
    return dict(groups)


def connected_components(
    pixels: set[Pixel], offsets: list[Pixel] = NEIGHBOUR_OFFSETS
) -> dict[Pixel, set[Pixel]]:
    """Return the connected components, keyed by their first pixel in row-major order."""
    components, visited = {}, set()
    for root in sorted(pixels, key=lambda pixel: pixel[::-1]):
        stack = [] if root in visited else [root]
        while stack:
            x, y = pixel = stack.pop()
            if pixel in pixels and pixel not in visited:
                visited.add(pixel)
                components.setdefault(root, set()).add(pixel)
                stack += [(x + dx, y + dy) for dx, dy in offsets]
    return components


def neighbour_flags(pixel: Pixel, lit_pixels: set[Pixel]) -> list[bool]:
    return [
        (pixel[0] + dx, pixel[1] + dy) in lit_pixels for dx, dy in NEIGHBOUR_OFFSETS
    ]


def thin(pixels: set[Pixel]) -> set[Pixel]:
    def is_removable(pixel: Pixel, first_pass: bool) -> bool:
        neighbours = neighbour_flags(pixel, pixels)
        n, e, s, w = neighbours[::2]
        blocked = e and s and (n or w) if first_pass else n and w and (e or s)
        transitions = sum(neighbours[i] and not neighbours[i - 1] for i in range(8))
        return 2 <= sum(neighbours) <= 6 and transitions == 1 and not blocked

    while True:
        previous_count = len(pixels)
        for first_pass in (True, False):
            pixels = {pixel for pixel in pixels if not is_removable(pixel, first_pass)}
        if len(pixels) == previous_count:
            return pixels


def ring_contains(
    ring: list[tuple[int, int]], lat: np.ndarray, lon: np.ndarray
) -> np.ndarray:
    """Return a mask of the points on or inside the ring, using northward ray casting."""
    on_edge = np.zeros(len(lat), bool)
    inside = np.zeros(len(lat), bool)
    for start, end in zip(ring, ring[1:] + ring[:1]):
        (ya, xa), (yb, xb) = sorted([start, end], key=lambda vertex: vertex[1])
        candidates = np.flatnonzero((xa <= lon) & (lon <= xb))
        y = lat[candidates].astype(object)
        x = lon[candidates].astype(object)
        cross_product = (xb - xa) * (y - ya) - (yb - ya) * (x - xa)
        on_edge[candidates] |= (
            (cross_product == 0) & (min(ya, yb) <= y) & (y <= max(ya, yb))
        )
        inside[candidates] ^= (cross_product < 0) & (x < xb)
    return on_edge | inside


class ReferenceTables:
    """Input tables read from a data folder, and the reference results derived from them."""

    def __init__(self, folder: str):
        self.folder = folder

    def rows(self, table: str) -> list[SimpleNamespace]:
        records = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in records]

    def _on_globe(self, table: str, id_col: str) -> list[SimpleNamespace]:
        unique_rows = {getattr(row, id_col): row for row in self.rows(table)}.values()
        return [
            place(r.lat_e7, r.lon_e7, **vars(r))
            for r in unique_rows
            if is_valid_coordinate(r.lat_e7, r.lon_e7)
        ]

    def _opened(self, table: str, timestamp_col: str) -> list[SimpleNamespace]:
        """Return a table's distinct rows with parsed keys and decoded payloads, oldest first."""
        rows = list(
            {tuple(vars(row).values()): row for row in self.rows(table)}.values()
        )
        for row in rows:
            row.address, row.age = parse_row_key(row.row_key), (
                getattr(row, timestamp_col),
                row.load_id,
            )
            row.state, row.pixels = decode_payload(row.payload)
        return sorted(rows, key=lambda row: row.age)

    @cached_property
    def points(self) -> list[SimpleNamespace]:
        points = []
        for row in self.rows("gps_lines"):
            fields = row.line.split(",")[:2]
            if len(fields) == 2 and all(
                re.fullmatch("[+-]?[0-9]+", field) for field in fields
            ):
                if is_valid_coordinate(*map(int, fields)):
                    points.append(place(*map(int, fields), **vars(row)))
        return points

    @cached_property
    def built(self) -> dict[Address, set[Pixel]]:
        return build_pyramid(point.world for point in self.points)

    @cached_property
    def fixes(self) -> list[SimpleNamespace]:
        return self._on_globe("gps_feed", "point_id")

    @cached_property
    def views(self) -> list[SimpleNamespace]:
        valid_sizes = range(1, 4097)
        views = self._on_globe("map_views", "view_id")
        valid_views = [
            v
            for v in views
            if v.z in range(9) and v.width in valid_sizes and v.height in valid_sizes
        ]
        for view in valid_views:
            view.left = view.world[0] // 2**view.z - view.width // 2
            view.top = view.world[1] // 2**view.z - view.height // 2
        return valid_views

    @cached_property
    def areas(self) -> list[SimpleNamespace]:
        areas = self.rows("map_areas")
        for area in areas:
            area.ring = [
                tuple(c.values()) if c else (None, None) for c in area.ring or []
            ]
        return [
            a
            for a in areas
            if len(a.ring) >= 3 and all(is_valid_coordinate(*c) for c in a.ring)
        ]

    @cached_property
    def area_points(self) -> dict[int, list[SimpleNamespace]]:
        lat, lon = (
            np.array([(p.lat, p.lon) for p in self.points], np.int64).reshape(-1, 2).T
        )
        return {
            area.area_id: [
                self.points[i]
                for i in np.flatnonzero(ring_contains(area.ring, lat, lon))
            ]
            for area in self.areas
        }

    @cached_property
    def ground(self) -> set[Pixel]:
        return {
            (1200 * r.tile_x + r.px, 1200 * r.tile_y + r.py)
            for r in self.rows("base_pixels")
            if None not in vars(r).values()
            and (0 <= r.tile_x <= 360 and 0 <= r.tile_y <= 181)
            and (0 <= r.px <= 1200 and 0 <= r.py <= 1200)
        }

    @cached_property
    def slots(self) -> dict[tuple[str, str, str], list[SimpleNamespace]]:
        """Stored versions grouped by (row key, column family, qualifier), oldest first."""
        versions = self._opened("tile_store", "loaded_at")
        return group_by(
            versions, lambda row: (row.row_key, row.col_family, row.qualifier)
        )

    @cached_property
    def tile_versions(self) -> dict[Address, list[SimpleNamespace]]:
        return {
            versions[0].address: versions
            for slot, versions in self.slots.items()
            if slot[1:] == ("tile", "gps") and versions[0].address
        }

    @cached_property
    def live(self) -> dict[Address, set[Pixel]]:
        return {
            address: rows[-1].pixels
            for address, rows in self.tile_versions.items()
            if rows[-1].pixels
        }

    @cached_property
    def good_staged(self) -> list[SimpleNamespace]:
        return [
            r
            for r in self._opened("tile_staging", "staged_at")
            if r.address and r.pixels
        ]

    @cached_property
    def winners(self) -> dict[Address, SimpleNamespace]:
        return {row.address: row for row in self.good_staged}
