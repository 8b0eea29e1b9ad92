"""Encode and decode black-and-white PNG images (one-bit greyscale, unfiltered rows)."""

import struct
import zlib

import numpy as np

# Fixed parts of the PNG format: the file signature and the layout of the header chunk, whose
# fields after the size are bit depth, colour type, compression, filter and interlace method.
_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_HEADER = ">IIBBBBB"
_ONE_BIT_GREYSCALE = (1, 0, 0, 0, 0)


def _encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(image: np.ndarray) -> bytes:
    """Encode a two-dimensional array as a PNG, with 1 as white and 0 as black."""
    height, width = image.shape
    rows = np.pad(np.packbits(image, axis=1), ((0, 0), (1, 0)))
    header = _encode_chunk(
        b"IHDR", struct.pack(_HEADER, width, height, *_ONE_BIT_GREYSCALE)
    )
    return (
        _SIGNATURE
        + header
        + _encode_chunk(b"IDAT", zlib.compress(rows))
        + _encode_chunk(b"IEND", b"")
    )


def decode_png(content: bytes) -> np.ndarray:
    """Decode a PNG written by ``encode_png``. Any other file raises ``ValueError``."""
    chunks, start = {}, len(_SIGNATURE)
    while start < len(content):
        end = start + 12 + int.from_bytes(content[start : start + 4], "big")
        chunk_type = content[start + 4 : start + 8]
        data = content[start + 8 : end - 4]
        if content[start:end] != _encode_chunk(chunk_type, data):
            raise ValueError("the PNG file is damaged or cut short")
        chunks[chunk_type], start = chunks.get(chunk_type, b"") + data, end
    if (
        not content.startswith(_SIGNATURE)
        or not {b"IHDR", b"IDAT", b"IEND"} <= chunks.keys()
    ):
        raise ValueError("not a complete PNG file")
    width, height, *format_fields = struct.unpack(_HEADER, chunks[b"IHDR"])
    rows = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(height, -1)
    if tuple(format_fields) != _ONE_BIT_GREYSCALE or rows[:, 0].any():
        raise ValueError("not an unfiltered one-bit greyscale PNG file")
    return np.unpackbits(rows[:, 1:], axis=1, count=width)
