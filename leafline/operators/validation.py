"""Validate images before scoring, and extract and profile their metadata."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    lit,
    struct,
    try_element_at,
    when,
)

from leafline.functions import paths
from leafline.settings import DEFAULT_EXTENSIONS
from leafline.sources.filesystem import FILE

# Expected image format for each file extension.
SUFFIX_FORMATS = {".png": "PNG", ".jpg": "JPEG", ".jpeg": "JPEG"}


def not_found_error() -> Column:
    return concat_ws("", lit("Image file not found: "), "path")


def validate(
    images: DataFrame, extensions: Iterable[str] = DEFAULT_EXTENSIONS
) -> DataFrame:
    """Add ``validation_error`` with the message of the first failed check; null if all checks pass."""
    extension_error = concat(
        lit("Unsupported image extension: "), paths.extension("path")
    )
    error = (
        when(~col("kind").eqNullSafe(FILE), not_found_error())
        .when(~paths.has_extension("path", extensions), extension_error)
        .when(col("header").isNull(), concat(lit("Invalid image file: "), "path"))
    )
    return images.withColumn("validation_error", error)


def is_valid() -> Column:
    """Return whether a row passed ``validate``."""
    return col("validation_error").isNull()


def build_image_info() -> Column:
    """Build a struct of all the metadata available without decoding the image."""
    filename = paths.filename("path").alias("filename")
    suffix = paths.extension("path").alias("suffix")
    return struct("path", filename, suffix, "size_bytes", "header.*")


def get_image_metadata(
    images: DataFrame, extensions: Iterable[str] = DEFAULT_EXTENSIONS
) -> DataFrame:
    """Return the name, size, dimensions, format and colour mode of each valid image."""
    return (
        validate(images, extensions)
        .filter(is_valid())
        .select(build_image_info().alias("info"))
        .select("info.*")
    )


def profile_images(images: DataFrame) -> DataFrame:
    """Aggregate file, byte and pixel counts by extension, format and colour mode, and mark format mismatches."""
    pixels = col("header.width").cast("bigint") * col("header.height")
    expected_formats = create_map(
        *(lit(value) for pair in SUFFIX_FORMATS.items() for value in pair)
    )
    is_mismatch = try_element_at(expected_formats, "extension") != col("format")
    return (
        images.groupBy(
            paths.extension("path").alias("extension"), "header.format", "header.mode"
        )
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            count_if(col("size_bytes") == 0).alias("empty_files"),
            F.max(pixels).alias("max_pixels"),
            avg(pixels).alias("mean_pixels"),
        )
        .withColumn("suffix_mismatch", is_mismatch.eqNullSafe(True))
    )
