"""Tests for column functions, using plain Python as the reference."""

import posixpath
import random
import re
from datetime import UTC, datetime
from pathlib import PurePosixPath

import pytest
from pyspark.sql.functions import col, struct

from leafline.functions import confidence, numbers, paths, text, times
from tests.builders import make_df, values


@pytest.fixture
def value(spark):
    return col("value")


@pytest.fixture
def apply(spark):
    return lambda column, dtype, inputs: values(
        make_df(spark, f"value {dtype}", [(item,) for item in inputs]), column
    )


def test_suffix_requires_interior_dot_in_filename(apply, value):
    expected = {
        "a/b.JPG": ("a", "b", ".JPG"),
        "b.tar.gz": ("", "b.tar", ".gz"),
        "a/.jpg": ("a", ".jpg", ""),
        "a/..jpg": ("a", ".", ".jpg"),
        "a/leaf.": ("a", "leaf.", ""),
        "a.jpg/leaf": ("a.jpg", "leaf", ""),
        "jpg": ("", "jpg", ""),
        "a/b/é %+.png\n": ("a/b", "é %+", ".png\n"),
    }
    parts = struct(paths.folder(value), paths.stem(value), paths.suffix(value))
    assert apply(parts, "string", expected) == list(expected.values())
    is_jpeg = [suffix.lower() == ".jpg" for *_, suffix in expected.values()]
    assert (
        apply(paths.has_extension(value, [".Jpg", ".png"]), "string", expected)
        == is_jpeg
    )


@pytest.mark.parametrize(
    ("parent", "depth"), [("in", 1), ("./in/", 1), ("in", 2), ("in/a", 1), ("", 1)]
)
def test_is_at_depth_matches_pathlib(apply, value, parent, depth):
    candidates = ["in", "in/a", "in/a/b", "in/a/b/c", "inbox/a", "In/a", "x/in/a"]
    ancestors = [PurePosixPath(path).parents for path in candidates]
    expected = [
        len(parents) >= depth and parents[depth - 1] == PurePosixPath(parent)
        for parents in ancestors
    ]
    assert (
        apply(paths.is_at_depth(value, parent, depth), "string", candidates) == expected
    )


def test_normalize_rejects_paths_outside_root(apply):
    rng = random.Random(1)
    segments = ["a", "b.c", ".", "..", "", "...", " ", "\\"]
    raw_paths = [
        "/".join(rng.choices(segments, k=rng.randint(1, 6))) for _ in range(500)
    ]

    def reference_normalize(path):
        normalized = posixpath.normpath(path)
        return (
            None
            if path.startswith("/") or normalized.split("/")[0] == ".."
            else "" if normalized == "." else normalized
        )

    assert apply(paths.normalize("value"), "string", [*raw_paths, None]) == [
        *map(reference_normalize, raw_paths),
        None,
    ]


def test_encode_path_segment_returns_unique_safe_filenames(apply, value):
    inputs = [
        "run_1",
        "",
        ".",
        "..",
        "_a",
        "a/b",
        "a%2Fb",
        "a b",
        "a+b",
        "*",
        "{x}",
        "é" * 300,
        "é" * 301,
    ]
    names = apply(paths.encode_path_segment(value), "string", inputs)
    assert names[0] == "run_1" and len(set(names)) == len(inputs)
    assert all(re.fullmatch(r"[^._][\w%+.-]{0,199}", name) for name in names)


def test_rounding_uses_exact_binary_value(apply, value):
    rng = random.Random(2)
    inputs = [tie / 100_000 for tie in range(5, 100_000, 10)] + [
        rng.uniform(-2, 2000) for _ in range(2000)
    ]
    inputs += [0.03125, -0.00001, -0.0, 1234567.5]
    assert apply(numbers.round_exact(value, 4), "double", inputs) == [
        round(number, 4) for number in inputs
    ]
    formatted = [f"{number * 100:.2f}%" for number in inputs]
    assert apply(numbers.format_percent(value), "double", [*inputs, None]) == [
        *formatted,
        None,
    ]


def test_confidence_bin_includes_lower_bound(apply, value):
    inputs = [thousandths / 1000 for thousandths in range(1001)]
    for num_bins in (7, 20, 100):
        expected = [
            max(
                bin_id
                for bin_id in range(1, num_bins + 1)
                if x >= (bin_id - 1) / num_bins
            )
            for x in inputs
        ]
        assert (
            apply(confidence.confidence_bin(value, num_bins), "double", inputs)
            == expected
        )


def test_normalize_label_trims_unicode_whitespace(apply, value):
    labels = ["\t Rust ", " leaf spot\r\n", "　\x85", "", None, "​scab"]
    assert apply(text.normalize_label(value), "string", labels) == [
        "rust",
        "leaf spot",
        None,
        None,
        None,
        "​scab",
    ]


def test_parse_iso_is_strict(apply, value):
    valid = [
        "2026-03-08T02:30:00",
        "2026-03-01T23:30:00.5-02:15",
        "2026-03-01T00:00:00-00:30",
    ]
    valid += ["2026-03-01T00:00:00.000001Z", "1969-12-31T23:59:59+18:00"]
    invalid = [
        None,
        "",
        "2026-02-30T00:00:00",
        "2026-03-01 00:00:00",
        "2026-03-01T24:00:00",
        "2026-03-01",
    ]
    invalid += [
        "2026-03-01T00:00:00+18:01",
        "2026-03-01T00:00:00.1234567",
        "2026-03-01T00:00:00Z\n",
    ]
    timestamps = map(datetime.fromisoformat, valid)
    expected = [
        ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts
        for ts in timestamps
    ]
    assert apply(times.parse_iso(value), "string", valid + invalid) == expected + [
        None
    ] * len(invalid)


def test_time_functions_ignore_session_timezone_dst_gap(apply, value):
    formatters = times.iso_text, times.iso_seconds, times.digit_stamp, times.run_prefix
    result_col = struct(
        *(fmt(value) for fmt in formatters),
        times.floor_time(value, 3600),
        times.ceil_time(value, 30),
    )
    assert apply(
        result_col, "timestamp_ntz", [datetime(2026, 3, 8, 2, 30, 0, 120000)]
    ) == [
        (
            "2026-03-08T02:30:00.120000+00:00",
            "2026-03-08T02:30:00+00:00",
            "20260308023000120000",
            "run_20260308T023000Z",
            datetime(2026, 3, 8, 2),
            datetime(2026, 3, 8, 2, 30, 30),
        )
    ]


def test_run_ids_are_unique():
    first = times.new_run_id()
    second = times.new_run_id()
    assert first != second and re.fullmatch(r"run_\d{8}T\d{6}Z_[0-9a-f]{8}", first)
