import hashlib
import tracemalloc
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import odd_rows, plain
from trackatlas.functions import raster
from trackatlas.functions.png import decode_png, encode_png

PIXEL_SETS = st.sets(st.tuples(st.integers(0, 1200), st.integers(0, 1200)), min_size=1)


@settings(deadline=None, max_examples=40, database=None)
@given(PIXEL_SETS)
def test_tile_round_trips_through_blocks(pixels):
    state, image = raster.inflate(plain.payload(pixels))
    reconstructed = raster.rasterize_tile(raster.to_blocks(image))
    assert plain.decode_payload(raster.deflate(reconstructed)) == (state, pixels)
    assert (
        raster.count_lit(reconstructed),
        raster.md5(reconstructed),
    ) == plain.tile_stats(pixels)


@pytest.mark.parametrize("size", [1, 16_383, 16_384, 16_385, 1201 * 1201, 4096 * 4096])
@pytest.mark.parametrize("lit", [0, 3, 50_000])
def test_deflate_produces_single_stream_at_any_sparsity(size, lit):
    image = np.zeros(size, np.uint8)
    image[np.random.default_rng(size).integers(0, size, lit)] = 200
    decompressor = zlib.decompressobj()
    assert decompressor.decompress(raster.deflate(image)) == image.tobytes()
    assert decompressor.eof and not decompressor.unused_data


def test_inflate_classifies_invalid_payloads():
    for state, payload in odd_rows.make_invalid_payloads():
        assert raster.inflate(payload) == (state, None)


def test_inflate_reports_truncated_payloads_as_corrupt():
    payload = plain.payload([(0, 0)], level=9)
    for length in [*range(1, len(payload), 37), *range(len(payload) - 8, len(payload))]:
        assert raster.inflate(payload[:length]) == ("corrupt", None)


class _CountingStream:
    """A zlib decompressor wrapper that records the output size of each call, in bytes."""

    def __init__(self, stream, sizes: list[int]):
        self._stream, self._sizes = stream, sizes

    def __getattr__(self, name):
        return getattr(self._stream, name)

    def decompress(self, *args):
        data = self._stream.decompress(*args)
        self._sizes.append(len(data))
        return data


def _assert_decompression_matches_zlib(payload: bytes) -> None:
    state, image = raster.inflate(payload)
    assert state == plain.decode_payload(payload)[0]
    assert (
        image.tobytes() == zlib.decompress(payload)
        if state == raster.STATE_VALID
        else image is None
    )


def test_inflate_skips_zero_runs_in_sparse_tile(monkeypatch):
    pixels = [(x, 600 + x // 10) for x in range(100)]
    sizes, real_decompressobj = [], zlib.decompressobj
    monkeypatch.setattr(
        zlib,
        "decompressobj",
        lambda *args: _CountingStream(real_decompressobj(*args), sizes),
    )
    state, image = raster.inflate(plain.payload(pixels, level=6))
    assert (state, image.tobytes()) == (raster.STATE_VALID, plain.raster(pixels))
    assert sum(sizes) < len(image) / 10


def test_inflate_peak_memory_is_near_raster_size_for_sparse_tile():
    payload = plain.payload([(600, 600)], level=6)
    tracemalloc.start()
    _, image = raster.inflate(payload)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.2 * len(image)


@settings(deadline=None, max_examples=100, database=None)
@given(
    pixels=PIXEL_SETS,
    level=st.integers(0, 9),
    window_bits=st.sampled_from([9, 15]),
    memory=st.integers(1, 9),
    strategy=st.integers(zlib.Z_DEFAULT_STRATEGY, zlib.Z_FIXED),
)
def test_inflate_matches_zlib_for_any_compression_settings(
    pixels, level, window_bits, memory, strategy
):
    image = plain.raster(pixels)
    compressor = zlib.compressobj(level, zlib.DEFLATED, window_bits, memory, strategy)
    _assert_decompression_matches_zlib(compressor.compress(image) + compressor.flush())
    _assert_decompression_matches_zlib(zlib.compress(image))
    _assert_decompression_matches_zlib(raster.deflate(np.frombuffer(image, np.uint8)))


@pytest.mark.parametrize("pattern", [[1], [2], [0, 1], [0, 0, 0, 1], [0] * 1024 + [1]])
@pytest.mark.parametrize("surplus", [-1032, -1, 0, 1, 1032, 5_000_000])
def test_inflate_matches_zlib_for_nonzero_runs_and_wrong_sizes(pattern, surplus):
    pixel_data = bytes(300_000) + bytes(pattern) * (100_000 // len(pattern))
    _assert_decompression_matches_zlib(
        zlib.compress(pixel_data.ljust(1201 * 1201 + surplus, b"\0"))
    )


def test_inflate_matches_zlib_for_corrupted_sparse_payloads():
    # Synthetic corruption: bit flips, deleted and inserted bytes, and truncation.
    payload = plain.payload([(0, 0), (5, 600), (1200, 1200)], level=6)
    for offset in [
        *range(30),
        *range(30, len(payload), 29),
        *range(len(payload) - 12, len(payload)),
    ]:
        head = payload[:offset]
        byte = payload[offset]
        tail = payload[offset + 1 :]
        for replacement in (
            [byte ^ (1 << offset % 8)],
            [],
            [byte, 0],
            [byte, *bytes(50)],
        ):
            _assert_decompression_matches_zlib(head + bytes(replacement) + tail)
        _assert_decompression_matches_zlib(head)
    _assert_decompression_matches_zlib(payload + payload)
    _assert_decompression_matches_zlib(plain.payload([], level=6))


def test_md5_caches_hash_state_of_zero_prefixes():
    zero_prefix_cache, size = {}, 1201 * 1201
    for nonzero_indices in [
        [],
        [0],
        [65_535],
        [65_536],
        [65_537, 900_000],
        [size - 1],
    ] * 2:
        image = np.zeros(size, np.uint8)
        image[nonzero_indices] = 1
        assert raster.md5(image, zero_prefix_cache) == hashlib.md5(image).hexdigest()
    assert sorted(zero_prefix_cache) == [0, 65_536, 22 * 65_536]


def test_deflate_checksum_skips_zero_runs_in_sparse_tile(monkeypatch):
    image = plain.raster([(600, 600)])
    sizes, real_adler32 = [], zlib.adler32

    def counting_adler32(data, *args):
        sizes.append(len(data))
        return real_adler32(data, *args)

    monkeypatch.setattr(zlib, "adler32", counting_adler32)
    assert zlib.decompress(raster.deflate(np.frombuffer(image, np.uint8))) == image
    assert sum(sizes) < len(image) / 10


def test_encode_png_writes_standard_byte_layout():
    png_bytes = encode_png(np.array([[1, 0, 0, 0, 0, 0, 0, 0, 1], [0] * 9], np.uint8))
    assert (
        png_bytes[:29]
        == b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR\0\0\0\x09\0\0\0\x02\x01\0\0\0\0"
    )
    assert zlib.decompress(png_bytes[41:-16]) == b"\0\x80\x80\0\0\0"
    assert png_bytes[-12:] == b"\0\0\0\0IEND\xaeB`\x82"


def test_decode_png_round_trips_and_rejects_truncated_input():
    image = np.random.default_rng(0).integers(0, 2, (13, 21), np.uint8)
    png_bytes = encode_png(image)
    assert np.array_equal(decode_png(png_bytes), image)
    for length in range(len(png_bytes)):
        with pytest.raises(ValueError):
            decode_png(png_bytes[:length])


def test_encoded_png_is_readable_by_java_imageio(spark):
    image = np.random.default_rng(1).integers(0, 2, (5, 11), np.uint8)
    jvm = spark._jvm
    decoded = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(encode_png(image))
    )
    colours = [[decoded.getRGB(x, y) & 0xFFFFFF for x in range(11)] for y in range(5)]
    assert np.array_equal(colours, image.astype(int) * 0xFFFFFF)
