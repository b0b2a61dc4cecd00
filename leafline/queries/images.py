"""Queries that discover, validate and profile the files in image storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leafline.operators import discovery, validation
from leafline.queries.sql_parts import ENTRIES_CTE, WITH_IMAGES
from leafline.queries.workspace import load_table_storage
from leafline.schemas import FILES, PATH_MANIFEST, STORAGE_ENTRIES
from leafline.settings import DEFAULT_EXTENSIONS, Settings
from leafline.sources.storage import inspect_entries, is_image_file
from leafline.sources.tables import read_table, read_tables


def path_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each storage path into folder, filename, stem and suffix."""
    return discovery.split_paths(read_table(spark, data_dir, STORAGE_ENTRIES))


PATH_PARTS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT path, folder, filename, left(filename, length(filename) - length(suffix)) AS stem, suffix, extension
FROM entries"""


def select_input_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest entries whose normalized path points to a supported file."""
    return discovery.select_input_paths(
        *read_tables(spark, data_dir, PATH_MANIFEST, STORAGE_ENTRIES)
    )


SELECT_INPUT_PATHS_SQL = f"""
WITH RECURSIVE {ENTRIES_CTE},
walk(ordinal, kept, rest) AS (
    SELECT ordinal, []::VARCHAR[], list_filter(string_split(path, '/'), lambda part: part NOT IN ('', '.'))
    FROM path_manifest WHERE path NOT LIKE '/%'
    UNION ALL
    SELECT ordinal, if(rest[1] = '..', array_pop_back(kept), list_append(kept, rest[1])), rest[2:]
    FROM walk WHERE len(rest) > 0 AND (rest[1] <> '..' OR len(kept) > 0)
)
SELECT ordinal, path FROM walk JOIN entries ON path = array_to_string(kept, '/')
WHERE len(rest) = 0 AND supported"""


def unprocessed_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbox images whose path has not been attempted by a previous run."""
    inbox = (
        load_table_storage(spark, data_dir)
        .entries_in(Settings.inbox_dir)
        .filter(is_image_file(DEFAULT_EXTENSIONS))
    )
    unprocessed = discovery.filter_unattempted(
        inbox, read_table(spark, data_dir, FILES)
    )
    return unprocessed.select("path", "size_bytes", "modified_at")


UNPROCESSED_INBOX_FILES_SQL = f"""
WITH {ENTRIES_CTE}
SELECT path, size_bytes, modified_at FROM entries
WHERE supported AND folder = 'inbox' AND NOT EXISTS (FROM run_files WHERE original_path = path)"""


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each symbolic link and classify the outcome as image, unsupported, missing or loop."""
    return discovery.resolve_links(read_table(spark, data_dir, STORAGE_ENTRIES))


RESOLVE_LINKS_SQL = f"""
WITH RECURSIVE {ENTRIES_CTE},
walk(start, target, seen) AS (
    SELECT path, link_target, [path] FROM entries WHERE kind = 'link'
    UNION ALL
    SELECT start, link_target, list_append(seen, path) FROM walk JOIN entries ON path = target
    WHERE kind = 'link' AND NOT list_contains(seen, path)
)
SELECT start AS path,
    CASE WHEN kind = 'link' THEN 'loop' WHEN kind IS NULL THEN 'missing' WHEN supported THEN 'image'
        ELSE 'unsupported' END AS outcome,
    if(outcome = 'loop', NULL, target) AS final_path,
    if(outcome = 'loop', NULL, len(seen)) AS hops
FROM (FROM walk QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY start))
LEFT JOIN entries ON entries.path = target"""


def validate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each storage path for scoring, with an error message for invalid paths."""
    validated = validation.validate(
        inspect_entries(read_table(spark, data_dir, STORAGE_ENTRIES))
    )
    return validated.select(
        "path",
        validation.is_valid().alias("is_valid"),
        col("validation_error").alias("error"),
    )


VALIDATE_IMAGES_SQL = f"""{WITH_IMAGES}
SELECT path, supported AND format IS NOT NULL AS is_valid,
    CASE WHEN kind <> 'file' THEN 'Image file not found: ' || path
        WHEN NOT supported THEN 'Unsupported image extension: ' || extension
        WHEN format IS NULL THEN 'Invalid image file: ' || path END AS error
FROM entries LEFT JOIN headers USING (path)"""


def image_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable image's file size, plus the dimensions, format and colour mode from its header."""
    files = read_table(spark, data_dir, STORAGE_ENTRIES).filter(
        is_image_file(DEFAULT_EXTENSIONS)
    )
    return validation.get_image_metadata(inspect_entries(files))


IMAGE_METADATA_SQL = f"""{WITH_IMAGES}
SELECT path, filename, extension AS suffix, size_bytes, width, height, format, mode FROM images WHERE readable"""


def inbox_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the inbox images: formats, sizes, unreadable files and extension/format mismatches."""
    images = load_table_storage(spark, data_dir).images_in(
        Settings.inbox_dir, DEFAULT_EXTENSIONS
    )
    return validation.profile_images(images)


INBOX_PROFILE_SQL = f"""{WITH_IMAGES}
SELECT extension, format, mode, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes = 0) AS empty_files,
    max(width::BIGINT * height) AS max_pixels, avg(width::BIGINT * height) AS mean_pixels,
    coalesce((format = 'PNG') <> (extension = '.png'), false) AS suffix_mismatch
FROM inbox GROUP BY extension, format, mode"""
