"""Edge-case test rows. All rows, including the invalid ones, are synthetic."""

import random
import zlib
from datetime import UTC, datetime, timedelta

from tests import plain

LARGE_ID = 9_000_000_000_000
EPOCH_TIMESTAMP = datetime(1970, 1, 1, tzinfo=UTC)


def at(day: int, seconds: float = 0) -> datetime:
    return datetime(2024, 3, day, tzinfo=UTC) + timedelta(seconds=seconds)


def make_invalid_payloads() -> list[tuple[str, bytes | None]]:
    valid = plain.payload([(1, 1)])
    oversized = zlib.compress(bytes(5 * 1201 * 1201), 1)
    return [
        ("missing", None),
        ("missing", b""),
        ("corrupt", valid[:-1]),
        ("corrupt", valid[: len(valid) // 2]),
        ("corrupt", b"\0" + valid[1:]),
        ("corrupt", valid[:-1] + bytes([valid[-1] ^ 1])),
        ("corrupt", valid + b"\0"),
        ("corrupt", valid + valid),
        ("corrupt", oversized[:-9]),
        ("corrupt", oversized + b"x"),
        ("wrong_size", oversized),
        ("wrong_size", zlib.compress(b"")),
        ("wrong_size", zlib.compress(plain.raster([(1, 1)]) + b"\0", 1)),
        ("bad_bytes", zlib.compress(b"\2" + plain.raster([(1, 1)])[1:], 1)),
        ("blank", plain.payload([])),
    ]


def gps_lines() -> list[tuple]:
    valid_lines = ["1,2", "+1,-2", "1,2,x", "1,2,", "-0,+0"]
    valid_lines += ["0" * 40 + "7000,5000", "1,2," + "é" * 9000]
    invalid_lines = [
        "",
        " 1,2",
        "1, 2",
        "1,2 ",
        "1.5,2",
        "1",
        "1,",
        "lat,lon",
        "−1,2",
        "١,٢",
        '"1","2"',
    ]
    invalid_lines += [
        "1,2\u2028",
        "1,2\x85",
        "1\t,2",
        "9223372036854775808,0",
        "0,-9223372036854775808",
    ]
    invalid_lines += ["900000001,0", "0,-1800000001", "99999999999999999999,x"]
    extremes = [
        (y * 10**7, x * 10**7) for y in (-90, 0, 45, 90) for x in (-180, -1, 0, 180)
    ]
    extremes += [
        (999, -999),
        (1000, -1000),
        (-5_000_000, 1_001_000_000),
        (3_000_000, 7_000_000),
    ]
    extremes += [
        (sign * lat, 5) for sign in (1, -1) for lat in (850_511_287, 850_511_288)
    ]
    area_border_points = [
        (lat, lon) for lat in range(-2000, 12001, 1000) for lon in (0, 4000, 10000)
    ]
    stationary_points = [(200_000_000, 200_000_000)] * 600
    stationary_points += [(200_001_000, 200_002_000), (200_001_000, 200_001_000)]
    track = [(100_000_000 + 900 * i, 9_000_000 + 1100 * i) for i in range(1500)]
    files = [
        valid_lines,
        invalid_lines,
        extremes,
        area_border_points,
        stationary_points,
    ]
    files += [track, track[::-1], track[:1290], track[:700]]
    files += [[(5, 5)], [(6, 6)], [(7, 7), (7, 7000)]]
    return [
        (
            LARGE_ID + file_index,
            3 * line_no,
            line if isinstance(line, str) else f"{line[0]},{line[1]}",
        )
        for file_index, lines in enumerate(files)
        for line_no, line in enumerate(lines)
    ]


def gps_files() -> list[tuple]:
    return [
        (LARGE_ID, " spaced naïve name ", at(2, -0.001), None),
        (LARGE_ID + 1, "broken", at(2), at(3)),
        (LARGE_ID + 2, "extremes", at(2), at(3)),
        (LARGE_ID + 5, "track", at(9), at(10)),
        (LARGE_ID + 6, "track again", at(4), at(10)),
        (LARGE_ID + 7, "track cut short", at(3), None),
        (LARGE_ID + 99, "no lines", at(5), None),
    ]


def gps_feed() -> list[tuple]:
    lat, lon = 305_000_000, 405_000_000
    noon = 12 * 3600
    fixes = [
        *(
            (LARGE_ID, at(5, t), at(5, t), lat, lon + 9000 * t)
            for t in (0, 600, 600, 1200, 1801)
        ),
        *(
            (LARGE_ID + 1, at(6, t), at(6, noon), lat, lon)
            for t in (noon + 1, noon, noon - 3600)
        ),
        (LARGE_ID + 1, at(6, noon - 3600.001), at(6, noon), lat, lon),
        *(
            (LARGE_ID + 2, at(7, t), at(7, 200), lat + d, lon - 2 * d)
            for t, d in ((0, 0), (60, 25000))
        ),
        *(
            (LARGE_ID + 2, at(7, t), at(7, 200), lat - 50000, lon + 8400 * t)
            for t in (120.5, 121, 141)
        ),
        *(
            (LARGE_ID + 3, EPOCH_TIMESTAMP, at(8, t), lat + 9000 * t, lon)
            for t in range(40)
        ),
        *(
            (LARGE_ID + 4, at(9, t), at(9, t), 0, (0, 1, -1)[t] * 1_800_000_000)
            for t in range(3)
        ),
        *(
            (device_id, at(28, 5), at(28, 9), -900_000_000, 0)
            for device_id in (None, 7, 8, 9)
        ),
        *((LARGE_ID + 5, at(22, t), at(28), -lat, lon + 90000 * t) for t in (-1, 0, 1)),
        (LARGE_ID + 5, None, at(29), lat, -lon),
        (LARGE_ID + 5, at(30), at(30), None, lon),
        (LARGE_ID + 5, at(30), at(30), 900_000_001, 0),
        (LARGE_ID + 5, at(30), at(30), 0, -(2**63)),
    ]
    rows = [(LARGE_ID + i, *fix) for i, fix in enumerate(fixes)]
    return rows + rows[:12]


def base_pixels() -> list[tuple]:
    rng = random.Random(1)
    tile_corner = 1200 * 100
    scatter = {
        (x, y) for x in range(-22, 22) for y in range(-22, 22) if rng.random() < 0.55
    }
    square = {
        (x, y) for x in range(200, 260) for y in range(-30, 30) if (x, y) != (230, 0)
    }
    road = {(x, 300 + x // 3) for x in range(-1500, 3000)}
    loop = {
        (x - 400, y)
        for x in range(-9, 10)
        for y in range(-9, 10)
        if abs(x) + abs(y) == 9
    }
    strip = {
        (x, y) for x in range(600) for y in range(-305, -300) if rng.random() < 0.75
    }
    strips = strip | {(y, x - 700) for x, y in strip}
    global_pixels = [
        (tile_corner + x, tile_corner + y)
        for x, y in sorted(scatter | square | road | loop | strips)
    ]
    rows = [(x // 1200, y // 1200, x % 1200, y % 1200) for x, y in global_pixels]
    rows += [(0, 0, 0, 0), (0, 0, 1, 1), (360, 181, 1200, 1200), (360, 181, 1199, 1200)]
    rows += [
        (7, 7, 1200, 1200),
        (8, 8, 0, 0),
        (7, 8, 1200, 0),
        (9, 9, 1200, 5),
        (10, 9, 1, 6),
    ]
    rows += [
        (None, 1, 1, 1),
        (1, 1, None, 1),
        (361, 1, 1, 1),
        (1, -1, 1, 1),
        (1, 1, 1, 1201),
    ]
    rows += [(2**31 - 1, 1, 1, 1), (1, 1, -(2**31), 1)]
    return rows + rows[:50]


def tile_store() -> list[tuple]:
    corners = [(0, 0), (1200, 0), (0, 1200), (1200, 1200)]
    block = [(x, y) for x in range(20) for y in range(20)]
    equidistant = [(594, 592), (606, 592), (610, 600), (650, 600)]
    tiles = [
        *(
            (key, LARGE_ID, at(2), plain.payload(corners))
            for key in ("0-0-0", "360-181-0", "180-90-0")
        ),
        ("180-91-0", LARGE_ID, at(2), plain.payload(block, level=0)),
        ("90-45-1", LARGE_ID, at(2), plain.payload([(0, 600)])),
        ("220-60-0", LARGE_ID, at(2), plain.payload(equidistant)),
        (
            "110-30-1",
            LARGE_ID,
            at(2),
            plain.payload(plain.downsample(equidistant), level=9),
        ),
        *(
            ("1-0-8", LARGE_ID - n, at(29), plain.payload(block[n : 3 * n]))
            for n in range(1, 20)
        ),
        ("5-5-1", LARGE_ID + 1, at(3), plain.payload(block)),
        ("5-5-1", LARGE_ID + 2, at(19), plain.payload(corners)),
        ("6-5-1", LARGE_ID + 2, at(20), plain.payload(corners)),
        ("30-30-0", LARGE_ID, at(2), plain.payload(block)),
    ]
    for i, (_, payload) in enumerate(make_invalid_payloads()):
        tiles.append((f"{30 + i // 3}-30-0", LARGE_ID + 10 + i, at(4), payload))
    invalid_keys = [
        "01-1-0",
        "1-1-9",
        "361-0-0",
        "2-0-8",
        "1-1-0\n",
        "+1-1-0",
        "",
        "١-1-0",
        "😀",
        "￮",
    ]
    tiles += [
        (key, LARGE_ID, at(2), plain.payload(corners))
        for key in [*invalid_keys, "9" * 30 + "-1-0"]
    ]
    rows = [(key, "tile", "gps", *version) for key, *version in tiles]
    rows += [("0-0-0", "tile", "GPS", LARGE_ID, at(9), plain.payload(block))]
    rows += [("0-0-0", "meta", "note", LARGE_ID + 2, at(9), None)]
    return rows + rows[:9]


def tile_staging() -> list[tuple]:
    rows = [
        ("0-0-0", LARGE_ID, at(2), plain.payload([(5, 5)])),
        ("1-0-0", LARGE_ID, at(3), plain.payload([(0, 5)])),
        ("0-0-1", LARGE_ID, at(2), b"made-up damage"),
        ("0-0-2", LARGE_ID, at(2), plain.payload([(9, 9)])),
        (
            "5-5-1",
            LARGE_ID + 1,
            at(1),
            plain.payload([(0, 0), (1200, 0), (0, 1200), (1200, 1200)], 9),
        ),
        ("5-5-1", LARGE_ID + 2, at(25), None),
        ("6-5-1", LARGE_ID + 3, at(20), plain.payload([(0, 0), (1, 1)])),
        ("6-5-1", LARGE_ID + 4, at(20), plain.payload([(0, 0), (2, 2)])),
        ("31-30-0", LARGE_ID + 4, at(1), plain.payload([(3, 3)])),
        ("1-1-9", LARGE_ID + 4, at(1), plain.payload([(3, 3)])),
    ]
    return rows + rows[:3]


def map_views() -> list[tuple]:
    views = [
        *((z, 0, 0, 4096, 4096) for z in (0, 8)),
        *((0, 0, 0, width, 3) for width in (1, 2, 2, 2, 0, 4097, 2**31 - 1, None)),
        (0, 900_000_000, -1_800_000_000, 2500, 2500),
        (0, -900_000_000, 1_800_000_000, 2401, 2403),
        (9, 0, 0, 5, 5),
        (None, 0, 0, 5, 5),
        (1, None, 0, 5, 5),
        (1, 0, 2**63 - 1, 5, -(2**31)),
    ]
    rows = [(LARGE_ID + i, at(9, i), *view) for i, view in enumerate(views)]
    return rows + rows[2:4]


def map_areas() -> list[tuple]:
    max_lat, max_lon = 900_000_000, 1_800_000_000
    rings = [
        ("region", [(0, 0), (0, 10000), (10000, 10000), (10000, 10000), (10000, 0)]),
        ("region", [(0, 0), (10000, 10000), (0, 10000), (10000, 0)]),
        (None, [(-max_lat, -max_lon), (max_lat, max_lon), (max_lat, -max_lon)]),
        ("district", [(4000, 0), (4000, 5000), (4000, 10000)]),
        ("district", [(5, 5), (5, 5), (5, 5)]),
        ("private", [(20_000, -20_000), (-80_000, 75_000), (0, 0)]),
        ("Private", [(max_lat, -max_lon), (-max_lat, max_lon), (0, 5)]),
        ("private", [(0, 0), (1, 1)]),
        ("private", [(0, 0), (1, 1), (max_lat + 1, 0)]),
        ("private", [(0, 0), (1, 1), (None, 5), (9, 0)]),
        ("region", [(0, 0), (1, 1), None, (9, 0)]),
        ("private", None),
        *(
            (kind, [(0, 0), (2**63 - 1, 0), (-(2**63), 1)])
            for kind in ("private", "region")
        ),
    ]
    return [(LARGE_ID + i, None, kind, ring) for i, (kind, ring) in enumerate(rings)]


ROW_FACTORIES = {
    "gps_lines": gps_lines,
    "gps_files": gps_files,
    "gps_feed": gps_feed,
    "fix_labels": lambda: [
        (LARGE_ID, None, False),
        (LARGE_ID + 1, True, True),
        (2 * LARGE_ID, True, False),
    ],
    "base_pixels": base_pixels,
    "tile_store": tile_store,
    "tile_staging": tile_staging,
    "map_views": map_views,
    "map_areas": map_areas,
}
