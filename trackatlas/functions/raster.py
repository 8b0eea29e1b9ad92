"""Executor-side conversions between blocks, dense rasters and zlib payloads, one tile at a time.

A raster is a flat array with one byte per pixel, in row-major order from the top.
"""

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np

from trackatlas.functions.grid import RASTER_BYTES, TILE_SIZE

Blocks = tuple[np.ndarray, np.ndarray, np.ndarray]

STATE_VALID = "sound"

_BLOCKS_PER_SIDE = (TILE_SIZE + 7) // 8
_ZLIB_HEADER = zlib.compress(b"")[:2]
_STANDARD_ZLIB_HEADERS = tuple(zlib.compress(b"", level)[:2] for level in range(10))
_SPAN_BYTES = 16_384

# Larger payloads are too dense to be worth scanning for zero runs.
_MAX_SPARSE_BYTES = RASTER_BYTES // 100
# zlib encodes a long run of zero pixels as zero bytes, at its maximum compression ratio.
_PIXELS_PER_ZERO = 1032
# Four bytes in which the previous code may end, 32 that fill zlib's 32 kB window, then the rest.
_ZERO_RUN = re.compile(rb"\0\0\0\0(?P<window>\0{32})\0+")
# A run of this many zero pixels leaves an Adler-32 checksum unchanged.
_ADLER32_MODULUS = 65_521
# Zero prefixes are rounded down to a multiple of this many pixels, giving 23 possible lengths.
_ZERO_PREFIX_STEP = 65_536


def rasterize_blocks(
    left: np.ndarray, top: np.ndarray, bits: np.ndarray, width: int, height: int
):
    """Rasterize blocks positioned by their top-left pixels, clipping to the raster bounds."""
    flags = np.unpackbits(bits.astype("<i8").view(np.uint8), bitorder="little")
    block, bit = np.divmod(np.flatnonzero(flags.view(bool)), 64)
    x = left[block] + (bit & 7)
    y = top[block] + (bit >> 3)
    in_bounds = (x >= 0) & (x < width) & (y >= 0) & (y < height)
    raster = np.zeros(width * height, np.uint8)
    raster[(x + width * y)[in_bounds]] = 1
    return raster


def rasterize_tile(blocks: Blocks, size: int = TILE_SIZE) -> np.ndarray:
    """Convert a tile's blocks to a raster."""
    block_x, block_y, bits = blocks
    return rasterize_blocks(8 * block_x, 8 * block_y, bits, size, size)


def to_blocks(raster: np.ndarray) -> Blocks:
    """Convert a tile's raster to blocks, omitting empty ones."""
    rows = raster.view(bool).reshape(TILE_SIZE, TILE_SIZE)
    nonempty_rows = np.flatnonzero(rows.any(axis=1))
    row, x = np.divmod(np.flatnonzero(rows[nonempty_rows]), TILE_SIZE)
    y = nonempty_rows[row]
    bits = np.zeros(_BLOCKS_PER_SIDE * _BLOCKS_PER_SIDE, np.int64)
    np.add.at(
        bits, (x >> 3) + _BLOCKS_PER_SIDE * (y >> 3), 1 << ((x & 7) + 8 * (y & 7))
    )
    block_indices = np.flatnonzero(bits)
    return (
        block_indices % _BLOCKS_PER_SIDE,
        block_indices // _BLOCKS_PER_SIDE,
        bits[block_indices],
    )


def count_lit(raster: np.ndarray) -> int:
    """Count the non-zero pixels."""
    return int(np.count_nonzero(raster))


def md5(raster: np.ndarray, prefix_cache: dict | None = None) -> str:
    """Return the MD5 digest of a raster, which is independent of how it is compressed.

    Sparse rasters usually start with a long run of zeros. Share ``prefix_cache`` between calls to
    cache the hash state for each zero-prefix length and resume hashing from there.
    """
    if prefix_cache is None:
        return hashlib.md5(raster, usedforsecurity=False).hexdigest()
    first_lit = int(raster.view(bool).argmax())
    prefix_length = first_lit - first_lit % _ZERO_PREFIX_STEP
    if prefix_length not in prefix_cache:
        prefix_cache[prefix_length] = hashlib.md5(
            raster[:prefix_length], usedforsecurity=False
        )
    digest = prefix_cache[prefix_length].copy()
    digest.update(raster[prefix_length:])
    return digest.hexdigest()


def _extend_checksum_with_zeros(num_zeros: int, checksum: int) -> int:
    """Extend a running Adler-32 checksum with ``num_zeros`` zero bytes."""
    return zlib.adler32(bytes(num_zeros % _ADLER32_MODULUS), checksum)


def _deflate_chunk(data, flush_mode: int = zlib.Z_FULL_FLUSH) -> bytes:
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    return compressor.compress(data) + compressor.flush(flush_mode)


_DEFLATED_ZERO_CHUNKS = {
    spans: _deflate_chunk(bytes(spans * _SPAN_BYTES)) for spans in (32, 16, 8, 4, 2, 1)
}


def deflate(raster: np.ndarray) -> bytes:
    """Compress a raster into a single zlib stream at the default compression level.

    Rasters are usually mostly zeros. Flushed chunks can be concatenated, so zero runs use
    precompressed chunks and only non-empty spans go through the compressor. A sparse tile takes
    a seventh of the time of ``zlib.compress``, and the output is 10% larger.
    """
    aligned_length = len(raster) - len(raster) % _SPAN_BYTES
    nonempty_spans = raster[:aligned_length].reshape(-1, _SPAN_BYTES).max(axis=1) > 0
    chunks = [_ZLIB_HEADER]
    start = 0
    checksum = zlib.adler32(b"")
    for is_nonempty, run in groupby(nonempty_spans.tolist()):
        num_spans = len(list(run))
        end = start + num_spans * _SPAN_BYTES
        if is_nonempty:
            chunks.append(_deflate_chunk(raster[start:end]))
            checksum = zlib.adler32(raster[start:end], checksum)
        else:
            for size, chunk in _DEFLATED_ZERO_CHUNKS.items():
                copies, num_spans = divmod(num_spans, size)
                chunks.append(chunk * copies)
            checksum = _extend_checksum_with_zeros(end - start, checksum)
        start = end
    chunks.append(_deflate_chunk(raster[aligned_length:], zlib.Z_FINISH))
    return b"".join(chunks) + zlib.adler32(raster[aligned_length:], checksum).to_bytes(
        4, "big"
    )


def _inflate_runs(decompressor, body: bytes) -> Iterator[tuple[bytes, int]]:
    """Yield (decompressed pixels, number of zero pixels that follow) in stream order.

    Zero bytes that fill zlib's window with zero pixels at the maximum ratio must be one repeated
    code. Each further zero byte produces the same output and leaves zlib in the same state, so it
    is counted instead of decompressed. Any other zero bytes are decompressed normally.
    """
    start = 0
    for run in _ZERO_RUN.finditer(body):
        prefix = decompressor.decompress(
            body[start : run.start("window")], RASTER_BYTES + 1
        )
        window = decompressor.decompress(run["window"])
        if window == bytes(_PIXELS_PER_ZERO * len(run["window"])):
            yield prefix, _PIXELS_PER_ZERO * (run.end() - run.start("window"))
            start = run.end()
        else:
            yield prefix, 0
            yield window, 0
            start = run.end("window")
    yield decompressor.decompress(body[start:], RASTER_BYTES + 1), 0


def _inflate_sparse(payload: bytes) -> np.ndarray | None:
    """Decompress a sparse payload with a valid size and checksum; return ``None`` otherwise.

    This fast path avoids expanding zero runs byte by byte, which is nearly all of zlib's work on
    a sparse tile.
    """
    is_sparse = len(payload) <= _MAX_SPARSE_BYTES and _ZERO_RUN.search(payload)
    if not is_sparse or not payload.startswith(_STANDARD_ZLIB_HEADERS):
        return None
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    chunks, size, checksum = [], 0, zlib.adler32(b"")
    try:
        for pixels, num_zeros in _inflate_runs(
            decompressor, payload[len(_ZLIB_HEADER) :]
        ):
            chunks.append((size, pixels))
            size += len(pixels) + num_zeros
            if size > RASTER_BYTES:
                return None
            checksum = _extend_checksum_with_zeros(
                num_zeros, zlib.adler32(pixels, checksum)
            )
    except zlib.error:
        return None
    if size != RASTER_BYTES or decompressor.unused_data != checksum.to_bytes(4, "big"):
        return None
    raster = np.zeros(RASTER_BYTES, np.uint8)
    for start, pixels in chunks:
        raster[start : start + len(pixels)] = np.frombuffer(pixels, np.uint8)
    return raster


def inflate(payload: bytes | None) -> tuple[str, np.ndarray | None]:
    """Decompress and validate a tile payload, returning its state and, if ``sound``, its raster.

    The other states are ``missing``, ``corrupt``, ``wrong_size``, ``bad_bytes`` and ``blank``.
    Memory use is bounded regardless of the decompressed size.
    """
    if not payload:
        return "missing", None
    raster = _inflate_sparse(payload)
    if raster is None:
        decompressor = zlib.decompressobj()
        try:
            data = chunk = decompressor.decompress(payload, RASTER_BYTES + 1)
            while chunk and not decompressor.eof:
                chunk = decompressor.decompress(
                    decompressor.unconsumed_tail, RASTER_BYTES
                )
        except zlib.error:
            return "corrupt", None
        if not decompressor.eof or decompressor.unused_data:
            return "corrupt", None
        if len(data) != RASTER_BYTES:
            return "wrong_size", None
        raster = np.frombuffer(data, np.uint8)
    max_value = raster.max()
    if max_value != 1:
        return ("bad_bytes" if max_value else "blank"), None
    return STATE_VALID, raster
