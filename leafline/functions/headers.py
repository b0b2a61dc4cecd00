"""Extract dimensions, format and colour mode from PNG and JPEG headers without decoding pixels.

Binary columns are parsed with a Spark SQL expression; open files are parsed with a few small reads.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

Header = tuple[int, int, str, str]
HEADER_TYPE = pa.struct(
    [
        ("width", pa.int32()),
        ("height", pa.int32()),
        ("format", pa.string()),
        ("mode", pa.string()),
    ]
)

_MAX_DIMENSION = 2**31 - 1

# PNG: the signature plus the start of the IHDR chunk, the IEND chunk, and colour modes by colour type.
PNG_PREFIX = b"\x89PNG\r\n\x1a\n\x00\x00\x00\x0dIHDR"
PNG_HEADER_BYTES = 33
_PNG_IEND_CHUNK = b"\x00\x00\x00\x00IEND\xaeB`\x82"
_PNG_MODES = {0: "L", 2: "RGB", 3: "P", 4: "LA", 6: "RGBA"}

# JPEG: the signature, the markers the parser handles, and colour modes by component count.
_JPEG_SOI = b"\xff\xd8"
_SOF_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_STANDALONE_MARKERS = frozenset([0x01, *range(0xD0, 0xD8)])
_STOP_MARKERS = frozenset([0x00, 0xD8, 0xD9, 0xDA])
_JPEG_MODES = {1: "L", 3: "RGB", 4: "CMYK"}


def parse_image_header(column_name: str) -> Column:
    """Parse the named binary column into ``struct<width, height, format, mode>``, or null if it is unreadable."""
    png_sql = _header_struct_sql(
        "PNG", _number(16, 4), _number(20, 4), _number(25, 1), _PNG_MODES
    )
    jpeg_sql = _header_struct_sql(
        "JPEG",
        _number("7 - stop", 2),
        _number("5 - stop", 2),
        _number("9 - stop", 1),
        _JPEG_MODES,
    )
    # The accumulator is the next segment's offset, the negated frame header offset once found, or 0 on failure.
    length_sql = _number("at + 2", 2)
    step_sql = f"""CASE WHEN at <= 0 THEN at
        WHEN {_has_marker_sql([0xFF])} THEN at + 1
        WHEN {_has_marker_sql(_STANDALONE_MARKERS)} THEN at + 2
        WHEN substr(image, at + 1, 1) != X'FF' OR {_has_marker_sql(_STOP_MARKERS)} OR at + 4 > length(image) THEN 0
        WHEN {length_sql} NOT BETWEEN 2 AND length(image) - at - 2 THEN 0
        WHEN {_has_marker_sql(_SOF_MARKERS)} THEN if({length_sql} < 8, 0, -at)
        ELSE at + 2 + int({length_sql}) END"""
    # aggregate() cannot exit early, so the steps run in batches that are skipped once the scan has finished.
    # The last batch has one step per byte.
    scan_sql = f"""aggregate(array(8, 32, 1024, length(image)), 2,
        (start, steps) -> if(start <= 0, start, aggregate(array_repeat(0, steps), start, (at, unused) -> {step_sql})),
        stop -> if(stop = 0, NULL, {jpeg_sql}))"""
    header_sql = f"""CASE WHEN startswith(image, {_binary_literal_sql(_JPEG_SOI)}) THEN {scan_sql}
        WHEN startswith(image, {_binary_literal_sql(PNG_PREFIX)}) AND length(image) >= {PNG_HEADER_BYTES} THEN {png_sql} END"""
    valid_dimensions_sql = f"least(it.width, it.height) > 0 AND greatest(it.width, it.height) <= {_MAX_DIMENSION}"
    # Bind the bytes to a lambda variable so that they are read from the row once rather than at every reference.
    valid_headers_sql = f"filter(transform(array(`{column_name}`), image -> {header_sql}), it -> it.mode IS NOT NULL AND {valid_dimensions_sql})"
    return expr(
        f"CAST(get({valid_headers_sql}, 0) AS struct<width: int, height: int, format: string, mode: string>)"
    )


def _number(offset: int | str, size: int) -> str:
    return f"bigint(conv(hex(substr(image, {offset} + 1, {size})), 16, 10))"


def _header_struct_sql(
    image_format: str, width: str, height: str, mode_code: str, modes: Mapping[int, str]
) -> str:
    when_clauses = " ".join(
        f"WHEN {value} THEN '{name}'" for value, name in modes.items()
    )
    return f"struct({width} AS width, {height} AS height, '{image_format}' AS format, CASE {mode_code} {when_clauses} END AS mode)"


def _has_marker_sql(markers: Iterable[int]) -> str:
    return f"substr(image, at + 1, 2) IN ({', '.join(_binary_literal_sql(bytes([0xFF, marker])) for marker in sorted(markers))})"


def _binary_literal_sql(content: bytes) -> str:
    return f"X'{content.hex()}'"


def read_header(image: BinaryIO) -> Header | None:
    """Return the header of an open image, or ``None`` if unreadable. The format is detected from content only."""
    header_bytes = image.read(PNG_HEADER_BYTES)
    if header_bytes.startswith(PNG_PREFIX) and len(header_bytes) == PNG_HEADER_BYTES:
        width, height, colour_type = struct.unpack_from(
            ">IIxB", header_bytes, len(PNG_PREFIX)
        )
        image_format = "PNG"
        mode = _PNG_MODES.get(colour_type)
    elif header_bytes.startswith(_JPEG_SOI) and (
        frame_header := _read_jpeg_frame_header(image)
    ):
        height, width, components = struct.unpack_from(">xHHB", frame_header)
        image_format = "JPEG"
        mode = _JPEG_MODES.get(components)
    else:
        return None
    is_valid = (
        mode is not None
        and 0 < width <= _MAX_DIMENSION
        and 0 < height <= _MAX_DIMENSION
    )
    return (width, height, image_format, mode) if is_valid else None


def png_has_iend(image: BinaryIO) -> bool:
    """Return whether an open PNG has an IEND chunk. Chunks are scanned only if the file does not end with one."""
    file_size = image.seek(-len(_PNG_IEND_CHUNK), os.SEEK_END) + len(_PNG_IEND_CHUNK)
    if image.read() == _PNG_IEND_CHUNK:
        return True
    offset = PNG_HEADER_BYTES
    while offset + 8 <= file_size:
        image.seek(offset)
        length, chunk_type = struct.unpack(">I4s", image.read(8))
        if chunk_type == b"IEND":
            return True
        offset += length + 12
    return False


def _read_jpeg_frame_header(image: BinaryIO) -> bytes | None:
    """Find the frame header by following segment lengths; a byte search would match embedded thumbnails."""
    image.seek(len(_JPEG_SOI))
    while (byte := image.read(1)) == b"\xff":
        while byte == b"\xff":
            byte = image.read(1)
        if not byte or byte[0] in _STOP_MARKERS:
            return None
        if byte[0] in _STANDALONE_MARKERS:
            continue
        length = int.from_bytes(image.read(2)) - 2
        if length < 0 or len(segment := image.read(length)) < length:
            return None
        if byte[0] in _SOF_MARKERS:
            return segment if length >= 6 else None
    return None
