"""Synthetic images and an ONNX model for tests."""

import random
import struct
import zlib

import numpy as np
from pyspark.sql import SparkSession

GREEN, BROWN = (40, 160, 60), (150, 90, 30)

# Invalid image content, for test files that are images by extension only.
NOT_AN_IMAGE = b"these are not pixels"


def png_chunk(kind: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + kind
        + data
        + struct.pack(">I", zlib.crc32(kind + data))
    )


def png_header(width: int, height: int, colour_type: int = 2, depth: int = 8) -> bytes:
    return b"\x89PNG\r\n\x1a\n" + png_chunk(
        b"IHDR", struct.pack(">IIBBxxx", width, height, depth, colour_type)
    )


def png_from_scanlines(width: int, scanlines: list[bytes]) -> bytes:
    """Build an RGB PNG from scanlines, each prefixed with its filter type."""
    return (
        png_header(width, len(scanlines))
        + png_chunk(b"IDAT", zlib.compress(b"".join(scanlines)))
        + png_chunk(b"IEND", b"")
    )


def png(colour=GREEN, width: int = 8, height: int = 6) -> bytes:
    return png_from_scanlines(width, [b"\x00" + bytes(colour) * width] * height)


def banded_png(
    size: int,
    top_row: bytes,
    bottom_row: bytes,
    colour_type: int,
    depth: int,
    palette: bytes = b"",
) -> bytes:
    """Build a square PNG with ``bottom_row`` in its bottom quarter and ``top_row`` elsewhere.

    Each band's scanline is compressed only once, so large images are cheap to generate.
    """
    blocks, checksum = [], zlib.adler32(b"")
    for scanline, count in (
        (b"\x00" + top_row, size - size // 4),
        (b"\x00" + bottom_row, size // 4),
    ):
        compressor = zlib.compressobj(wbits=-15)
        blocks.append(
            (compressor.compress(scanline) + compressor.flush(zlib.Z_FULL_FLUSH))
            * count
        )
        for _ in range(count):
            checksum = zlib.adler32(scanline, checksum)
    data = (
        b"\x78\x9c"
        + b"".join(blocks)
        + zlib.compress(b"", wbits=-15)
        + checksum.to_bytes(4)
    )
    chunks = (
        png_chunk(b"PLTE", palette) if palette else b"",
        png_chunk(b"IDAT", data),
        png_chunk(b"IEND", b""),
    )
    return png_header(size, size, colour_type, depth) + b"".join(chunks)


def corrupted_copies(images: list[bytes], count: int):
    """Yield ``count`` single-byte mutations and ``count`` truncated copies of each image."""
    rng = random.Random(4)
    for image in images:
        for _ in range(count):
            offset = rng.randrange(len(image))
            yield image[:offset] + bytes(
                [rng.choice([0, 1, 0xFF, rng.randrange(256)])]
            ) + image[offset + 1 :]
            yield image[:offset]


def jpeg_segment(marker: int, data: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(data) + 2) + data


def jpeg_header(
    width: int,
    height: int,
    components: int = 3,
    marker: int = 0xC0,
    before: bytes = b"",
) -> bytes:
    frame = (
        struct.pack(">BHHB", 8, height, width, components)
        + b"\x01\x11\x00" * components
    )
    return b"\xff\xd8" + before + jpeg_segment(marker, frame)


def flat_jpeg(blocks: list[tuple[int, ...]], transform: int, rows: int = 1) -> bytes:
    """Build a JPEG with identical rows of solid-colour blocks, separated by restart markers.

    Each entry in ``blocks`` gives one level per colour component.
    """

    def encode_block(levels: tuple[int, ...]) -> bytes:
        bits = ""
        for value in (level - 128 for level in levels):
            size = abs(value).bit_length()
            bits += (
                f"{size:04b}"
                + (f"{value % 2**size - (value < 0):0{size}b}" if size else "")
                + "0"
            )
        bits += "1" * (-len(bits) % 8)
        return int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\x00")

    components = range(len(blocks[0]))
    size = (8 * rows, 8 * len(blocks))
    segments = {
        0xEE: b"Adobe" + bytes(6) + bytes([transform]),
        0xDB: bytes([0] + [8] * 64),
        0xC0: struct.pack(">BHHB", 8, *size, len(components))
        + b"".join(bytes([n, 0x11, 0]) for n in components),
        0xC4: bytes(
            [0x00, 0, 0, 0, 12, *bytes(12), *range(12), 0x10, 1, *bytes(15), 0]
        ),
        0xDD: b"\x00\x01",
        0xDA: bytes(
            [len(components), *(byte for n in components for byte in (n, 0)), 0, 63, 0]
        ),
    }
    scan = b"".join(
        encode_block(levels) + bytes([0xFF, 0xD0 + index % 8])
        for index, levels in enumerate(blocks)
    )
    assert rows == 1 or len(blocks) % 8 == 0
    header = b"".join(jpeg_segment(*segment) for segment in segments.items())
    return b"\xff\xd8" + header + (scan * rows)[:-2] + b"\xff\xd9"


def gradient(width: int = 37, height: int = 29) -> np.ndarray:
    """Return an RGB gradient smooth enough to limit JPEG loss. The default dimensions are not block-aligned."""
    y, x = np.mgrid[:height, :width]
    return np.dstack([40 + 4 * x, 200 - 5 * y, 128 + 40 * np.sin((x + y) / 9)]).astype(
        np.uint8
    )


def encode_with_java(
    spark: SparkSession,
    pixels: np.ndarray,
    image_format: str,
    image_type: str = "3BYTE_BGR",
    progressive: bool = False,
) -> bytes:
    """Encode the pixels using Java's ImageIO writers."""
    jvm = spark._jvm
    image_io, height, width = jvm.javax.imageio.ImageIO, *pixels.shape[:2]
    source_png = png_from_scanlines(width, [b"\x00" + row.tobytes() for row in pixels])
    image_class = jvm.java.awt.image.BufferedImage
    image = image_class(width, height, getattr(image_class, f"TYPE_{image_type}"))
    colours = image_io.read(jvm.java.io.ByteArrayInputStream(source_png)).getRGB(
        0, 0, width, height, None, 0, width
    )
    image.setRGB(0, 0, width, height, colours, 0, width)

    writer = image_io.getImageWritersByFormatName(image_format).next()
    buffer = jvm.java.io.ByteArrayOutputStream()
    options = writer.getDefaultWriteParam()
    stream = image_io.createImageOutputStream(buffer)
    options.setProgressiveMode(int(progressive))
    writer.setOutput(stream)
    writer.write(None, jvm.javax.imageio.IIOImage(image, None, None), options)
    stream.close()
    return bytes(buffer.toByteArray())


def mean_colour_onnx_model() -> bytes:
    """Build an ONNX model from raw protobuf fields. Its three logits are the image's per-channel means."""

    def encode_field(field_number: int, value: int | bytes) -> bytes:
        if isinstance(value, int):
            return bytes([field_number << 3, value])
        return bytes([field_number << 3 | 2, len(value)]) + value

    def encode_tensor_info(name: bytes) -> bytes:
        return encode_field(1, name) + encode_field(
            2, encode_field(1, encode_field(1, 1))
        )

    node = (
        encode_field(1, b"image")
        + encode_field(2, b"logits")
        + encode_field(4, b"GlobalAveragePool")
    )
    graph = (
        encode_field(1, node)
        + encode_field(2, b"mean")
        + encode_field(11, encode_tensor_info(b"image"))
        + encode_field(12, encode_tensor_info(b"logits"))
    )
    return (
        encode_field(1, 8)
        + encode_field(7, graph)
        + encode_field(8, encode_field(2, 13))
    )
