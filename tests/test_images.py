"""Tests for image header parsing. The corrupt images are synthetic test data."""

import io

import pytest

from leafline.functions.headers import parse_image_header, read_header
from tests.builders import make_df, values
from tests.images import (
    NOT_AN_IMAGE,
    corrupted_copies,
    jpeg_header,
    jpeg_segment,
    png_header,
)

HEADERS = {
    "grey png": (png_header(3, 2, 0), (3, 2, "PNG", "L")),
    "palette png": (png_header(3, 2, 3), (3, 2, "PNG", "P")),
    "grey png with alpha": (png_header(3, 2, 4), (3, 2, "PNG", "LA")),
    "widest png": (png_header(2**31 - 1, 2, 6), (2**31 - 1, 2, "PNG", "RGBA")),
    "too wide png": (png_header(2**31, 2), None),
    "unknown colour type": (png_header(3, 2, 5), None),
    "png without width": (png_header(0, 2), None),
    "cut png": (png_header(3, 2)[:32], None),
    "jpeg": (jpeg_header(12, 10), (12, 10, "JPEG", "RGB")),
    "progressive grey jpeg": (jpeg_header(12, 10, 1, 0xC2), (12, 10, "JPEG", "L")),
    "fill bytes": (
        jpeg_header(12, 10, 4, before=b"\xff\xff"),
        (12, 10, "JPEG", "CMYK"),
    ),
    "thumbnail": (
        jpeg_header(12, 10, before=jpeg_segment(0xE1, jpeg_header(2, 2))),
        (12, 10, "JPEG", "RGB"),
    ),
    "long preamble": (
        jpeg_header(12, 10, before=jpeg_segment(0xE2, bytes(60_000)) * 3),
        (12, 10, "JPEG", "RGB"),
    ),
    "many segments": (
        jpeg_header(12, 10, before=jpeg_segment(0xFE, b"") * 3000),
        (12, 10, "JPEG", "RGB"),
    ),
    "huffman table for a frame": (jpeg_header(12, 10, marker=0xC4), None),
    "scan before the frame": (
        jpeg_header(12, 10, before=jpeg_segment(0xDA, b"")),
        None,
    ),
    "two components": (jpeg_header(12, 10, 2), None),
    "cut jpeg": (jpeg_header(12, 10)[:-1], None),
    "text": (NOT_AN_IMAGE, None),
    "empty": (b"", None),
}


@pytest.mark.parametrize(("content", "header"), HEADERS.values(), ids=HEADERS)
def test_read_header(content, header):
    assert read_header(io.BytesIO(content)) == header


def test_parse_image_header_matches_read_header(spark):
    cases = [content for content, _ in HEADERS.values()]
    cases += corrupted_copies(
        [content for content in cases if 0 < len(content) < 100], 60
    )
    parsed = values(
        make_df(spark, "content binary", [(content,) for content in [*cases, None]]),
        parse_image_header("content"),
    )
    assert [header and tuple(header) for header in parsed] == [
        *(read_header(io.BytesIO(data)) for data in cases),
        None,
    ]
