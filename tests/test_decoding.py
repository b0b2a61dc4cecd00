"""Test strip-based image decoding. All images, including the corrupt ones, are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from leafline.functions import pixels
from leafline.functions.pixels import DecodedImage
from leafline.operators.validation import validate
from leafline.schemas import STORAGE_ENTRIES
from leafline.sources import decoding
from leafline.sources.storage import inspect_entries
from tests.builders import make_storage_entry, make_df, values
from tests.images import (
    BROWN,
    GREEN,
    NOT_AN_IMAGE,
    banded_png,
    corrupted_copies,
    encode_with_java,
    flat_jpeg,
    gradient,
    jpeg_header,
    jpeg_segment,
    png,
    png_chunk,
    png_header,
)

END = png_chunk(b"IEND", b"")


def collect_summaries(spark, contents, summarize, summary_type, tasks=2) -> list[tuple]:
    """Return a ``(summary, failure)`` tuple for each image, in input order."""
    entries_df = make_df(
        spark,
        STORAGE_ENTRIES,
        [
            make_storage_entry(f"_{n:04}.png", content)
            for n, content in enumerate(contents)
        ],
    )
    images_df = validate(inspect_entries(entries_df.repartition(tasks), content=True))
    summaries_df = decoding.with_pixel_summary(
        images_df, "summary", summarize, summary_type
    )
    return [
        row[1:] for row in sorted(values(summaries_df, "path", "summary", "failure"))
    ]


def decode_images(spark, contents) -> list[np.ndarray | None]:
    pixel_array_type = pa.list_(pa.list_(pa.list_(pa.int32())))
    results = collect_summaries(
        spark,
        contents,
        lambda image: np.concatenate(list(image.strips)).tolist(),
        pixel_array_type,
    )
    return [None if rows is None else np.array(rows) for rows, _ in results]


def totals(spark, contents, tasks=2) -> list[tuple]:
    return collect_summaries(
        spark, contents, pixels.colour_totals, pa.list_(pa.int64()), tasks
    )


@pytest.fixture(params=["whole", "in strips"])
def any_size(request, monkeypatch):
    """Run small images through both the default decoding path and the strip-based path for very large images."""
    if request.param == "in strips":
        monkeypatch.setattr(decoding, "_HELD_BYTES", 4)


@pytest.mark.usefixtures("any_size")
def test_lossless_images_decode_to_rgb_in_pixel_order(spark):
    variants = [
        (layout, interlaced)
        for layout in ("3BYTE_BGR", "4BYTE_ABGR")
        for interlaced in (False, True)
    ]
    *gradients, brown = decode_images(
        spark,
        [
            *(
                encode_with_java(spark, gradient(), "png", *variant)
                for variant in variants
            ),
            png(BROWN) + b"a trailer",
        ],
    )
    assert (
        all(np.array_equal(image, gradient()) for image in gradients)
        and (brown == BROWN).all()
    )


@pytest.mark.usefixtures("any_size")
def test_decodes_palette_and_greyscale_pngs_at_each_bit_depth(spark):
    contents, expected = [], []
    for depth in (1, 2, 4, 8):
        rng = np.random.default_rng(depth)
        levels = rng.integers(2**depth, size=(9, 11))
        palette = rng.integers(256, size=(2**depth, 3), dtype="u1")
        bits = np.unpackbits(levels.astype("u1")[..., None], axis=2)[
            ..., -depth:
        ].reshape(9, -1)
        data = (
            png_chunk(
                b"IDAT",
                zlib.compress(
                    b"".join(b"\x00" + np.packbits(row).tobytes() for row in bits)
                ),
            )
            + END
        )
        for transparency in (b"", png_chunk(b"tRNS", bytes(2))):
            contents.append(png_header(11, 9, 0, depth) + transparency + data)
            contents.append(
                png_header(11, 9, 3, depth)
                + png_chunk(b"PLTE", palette.tobytes())
                + transparency
                + data
            )
            expected += [
                np.dstack([levels * 255 // (2**depth - 1)] * 3),
                palette[levels],
            ]
    assert all(map(np.array_equal, decode_images(spark, contents), expected))


@pytest.mark.usefixtures("any_size")
def test_16_bit_pngs_decode_to_high_bytes(spark):
    samples = np.random.default_rng(0).integers(2**16, size=(5, 7, 4)).astype(">u2")

    def make_16_bit_png(colour_type, n_channels, extra_chunks=b""):
        data = zlib.compress(
            b"".join(b"\x00" + row.tobytes() for row in samples[..., :n_channels])
        )
        return (
            png_header(7, 5, colour_type, depth=16)
            + extra_chunks
            + png_chunk(b"IDAT", data)
            + END
        )

    transparency_chunk = png_chunk(b"tRNS", bytes(2))
    oversized_chunk = b"\x7f\xff\xff\xfftEXt"
    *grey_images, colour_image, corrupt_image = decode_images(
        spark,
        [
            make_16_bit_png(0, 1),
            make_16_bit_png(0, 1, transparency_chunk),
            make_16_bit_png(4, 2),
            make_16_bit_png(2, 3),
            make_16_bit_png(0, 1, oversized_chunk),
        ],
    )
    assert all(
        np.array_equal(image, (samples[..., :1] >> 8).repeat(3, axis=2))
        for image in grey_images
    )
    assert np.array_equal(colour_image, samples[..., :3] >> 8) and corrupt_image is None


@pytest.mark.usefixtures("any_size")
def test_decodes_all_scans_of_progressive_jpeg(spark):
    baseline, progressive = decode_images(
        spark,
        [
            encode_with_java(spark, gradient(), "jpeg", progressive=enabled)
            for enabled in (False, True)
        ],
    )
    assert (
        np.array_equal(baseline, progressive)
        and np.abs(baseline - gradient()).mean() < 3
    )


@pytest.mark.usefixtures("any_size")
def test_decodes_greyscale_and_cmyk_jpegs(spark):
    cmyk_jpeg = flat_jpeg(
        [(255, 255, 255, 255), (255, 0, 0, 255), (255, 255, 255, 0)], transform=0
    )
    decoded_grey, decoded_cmyk = decode_images(
        spark, [flat_jpeg([(40,), (200,)], transform=0), cmyk_jpeg]
    )
    assert decoded_grey[0, ::8].tolist() == [[40] * 3, [200] * 3]
    assert decoded_cmyk[0, ::8].tolist() == [[255, 255, 255], [255, 0, 0], [0, 0, 0]]


@pytest.mark.usefixtures("any_size")
def test_corrupt_image_fails_without_affecting_others(spark):
    originals = [
        encode_with_java(spark, gradient(), image_format, progressive=enabled)
        for image_format in ("png", "jpeg")
        for enabled in (False, True)
    ]
    truncated = [
        content.removesuffix(END).removesuffix(b"\xff\xd9") for content in originals
    ]
    undecodable = [
        *truncated,
        png_header(25_000, 25_000) + END,
        originals[2][:-40] + b"\xff\xd9",
    ]
    results = totals(
        spark,
        [
            content
            for corrupt in [*undecodable, *corrupted_copies(originals, 40)]
            for content in (corrupt, png())
        ],
    )
    assert all(
        failure.startswith(decoding.DECODE_ERROR_MESSAGE)
        for _, failure in results[: 2 * len(undecodable) : 2]
    )
    assert all(None in result for result in results)
    assert all(
        result == ([48 * level for level in GREEN], None) for result in results[1::2]
    )
    assert totals(spark, [NOT_AN_IMAGE]) == [(None, None)]


def test_totals_include_every_pixel_of_very_large_images(spark):
    def make_16_bit_row(colour):
        return bytes(level for level in (*colour, 255) for _ in range(2)) * 15_500

    contents = [
        banded_png(20_000, bytes(2_500), b"\xff" * 2_500, colour_type=0, depth=1),
        banded_png(
            15_500,
            make_16_bit_row(GREEN),
            make_16_bit_row(BROWN),
            colour_type=6,
            depth=16,
        ),
        flat_jpeg([(40,), (200,)] * 1_252, transform=0, rows=2_500),
    ]
    banded_totals = [
        15_500**2 // 4 * (3 * upper + lower)
        for upper, lower in zip(GREEN, BROWN, strict=True)
    ]
    expected = [[20_000**2 // 4 * 255] * 3, banded_totals, [20_032 * 20_000 * 120] * 3]
    assert totals(spark, contents, tasks=8) == [(sums, None) for sums in expected]


def test_exceeding_decoder_limits_is_a_per_file_error(spark):
    data = png_chunk(b"IDAT", zlib.compress(bytes(1000))) + END
    scan = jpeg_segment(0xDA, b"\x01\x01\x00\x00\x00\x00") + bytes(99)
    progressive_jpeg = jpeg_header(40_000, 40_000, marker=0xC2) + scan + b"\xff\xd9"
    results = totals(
        spark,
        [
            png_header(50_000, 50_000) + data,
            png_header(200_000_000, 1) + data,
            progressive_jpeg,
            png(),
        ],
        1,
    )
    reasons = [
        failure and failure.removeprefix(f"{decoding.DECODE_ERROR_MESSAGE}: ")
        for _, failure in results
    ]
    assert reasons == [
        "It has 2^31 pixels or more",
        "Java heap space",
        "Its scans would need over 4 GB",
        None,
    ]


def test_model_cannot_suppress_decode_errors_or_affect_next_image(spark):
    def faulty_model(image):
        if image.width == 1:
            raise KeyError("made up")
        try:
            return int(next(image.strips)[0, 0, 0])
        except Exception:
            return -1

    truncated_jpeg = flat_jpeg([(40,)] * 8, transform=0)[:-12]
    results = collect_summaries(
        spark,
        [png(width=1), png(BROWN, 1500, 1500), truncated_jpeg, png()],
        faulty_model,
        pa.int32(),
        tasks=1,
    )
    assert [summary for summary, _ in results] == [
        None,
        BROWN[0],
        None,
        GREEN[0],
    ] and results[0][1] == "'made up'"


def test_killed_decoder_is_restarted(spark, tmp_path):
    def kill_decoder_and_count_rows(image):
        """Kill the decoder on every attempt for the widest image, and only on the first attempt for the others."""
        marker_file = tmp_path / str(image.width)
        if image.width == 3 or not marker_file.exists():
            marker_file.touch()
            image.strips.gi_frame.f_locals["self"]._process.kill()
        return sum(map(len, image.strips))

    results = collect_summaries(
        spark,
        [png(width=width) for width in (1, 3, 2)],
        kill_decoder_and_count_rows,
        pa.int32(),
        tasks=1,
    )
    assert results == [
        (6, None),
        (None, f"{decoding.DECODE_ERROR_MESSAGE}: The decoder ended with status -9"),
        (6, None),
    ]


@pytest.mark.parametrize("rows_per_strip", [1, 2])
def test_resize_averages_when_downsampling_and_repeats_when_upsampling(rows_per_strip):
    def to_decoded_image(rows):
        strips = (
            rows[top : top + rows_per_strip]
            for top in range(0, len(rows), rows_per_strip)
        )
        return DecodedImage(rows.shape[1], len(rows), "PNG", "RGB", strips)

    image = np.arange(24, dtype=np.uint8).reshape(2, 4, 3)
    assert pixels.resize_image(to_decoded_image(image), 1, 2)[..., 0].tolist() == [
        [7.5, 13.5]
    ]
    assert np.array_equal(
        pixels.resize_image(to_decoded_image(image), 4, 8),
        image.repeat(2, axis=0).repeat(2, axis=1),
    )
    block_means = gradient(36, 27).reshape(9, 3, 6, 6, 3).mean(axis=(1, 3))
    assert np.array_equal(
        pixels.resize_image(to_decoded_image(gradient(36, 27)), 9, 6), block_means
    )
