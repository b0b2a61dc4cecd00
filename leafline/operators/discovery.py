"""Discover and select the input files for a run."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, first, lit, when

from leafline.functions import paths
from leafline.operators.keyed import union_all
from leafline.operators.ordering import with_row_number
from leafline.settings import DEFAULT_EXTENSIONS
from leafline.sources.filesystem import LINK
from leafline.sources.lookups import prefilter_by_keys
from leafline.sources.shared import materialize
from leafline.sources.storage import ImageStorage, is_image_file


def discover_images(
    storage: ImageStorage, folder: str, extensions: Iterable[str] = DEFAULT_EXTENSIONS
) -> DataFrame:
    """List the supported files in a folder (non-recursively), with their processing order as ``position``."""
    images_df = (
        storage.entries_in(folder).filter(is_image_file(extensions)).select("path")
    )
    return with_row_number(images_df, ["path"]).select(
        "path", paths.filename("path").alias("filename"), "position"
    )


def split_paths(entries_df: DataFrame) -> DataFrame:
    """Split each path into its folder, filename, stem, suffix and lowercase extension."""
    extractors = (
        paths.folder,
        paths.filename,
        paths.stem,
        paths.suffix,
        paths.extension,
    )
    return entries_df.select(
        "path",
        *(extractor("path").alias(extractor.__name__) for extractor in extractors),
    )


def resolve_manifest(
    manifest_df: DataFrame,
    extensions: Iterable[str] = DEFAULT_EXTENSIONS,
    resolve_path: Callable[[str], Column] = paths.normalize,
) -> DataFrame:
    """Resolve manifest paths, keeping those that the storage can access and that have a supported extension."""
    # Wrap the resolved path in a one-element array so it is evaluated once, not at each reference in the filter.
    resolved_paths = array(resolve_path("path"))
    supported_paths = F.filter(
        resolved_paths, lambda path: paths.has_extension(path, extensions)
    )
    return manifest_df.select("ordinal", explode(supported_paths).alias("path"))


def select_input_paths(
    manifest_df: DataFrame,
    entries_df: DataFrame,
    extensions: Iterable[str] = DEFAULT_EXTENSIONS,
) -> DataFrame:
    """Return the manifest rows that refer to a supported file. Duplicate paths are preserved."""
    images_df = entries_df.filter(is_image_file(extensions))
    return (
        resolve_manifest(manifest_df, extensions)
        .join(images_df, "path", "left_semi")
        .select("ordinal", "path")
    )


def filter_unattempted(entries_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the entries whose path has no recorded attempt, successful or not.

    A membership filter built from the entries prunes most of the history at scan time. A single aggregation
    then removes false positives; partial aggregation means a hot path shuffles only one row per task.
    """
    attempted_df = files_df.select(
        col("original_path").alias("path"), lit(True).alias("tried")
    )
    entry_aggs = [
        first(name, ignorenulls=True).alias(name)
        for name in entries_df.columns
        if name != "path"
    ]
    grouped = union_all(
        [entries_df, prefilter_by_keys(attempted_df, "path", entries_df)]
    ).groupBy("path")
    return (
        grouped.agg(count("tried").alias("tries"), *entry_aggs)
        .filter("tries = 0")
        .select(entries_df.columns)
    )


def resolve_links(
    entries_df: DataFrame, extensions: Iterable[str] = DEFAULT_EXTENSIONS
) -> DataFrame:
    """Resolve each link to its final target, returning ``outcome``, ``final_path`` and ``hops``.

    The outcome is ``image``, ``unsupported``, ``missing`` or ``loop``. Pointer jumping resolves a
    chain of n links in about log2(n) joins. Each iteration resolves at least one link as long as an
    acyclic chain remains, so once progress stops, all unresolved links lead into a cycle.
    """
    links_df = entries_df.filter(col("kind") == LINK).select(
        "path",
        col("link_target").alias("final_path"),
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("ended"),
    )
    unresolved_count = None
    while unresolved_count != 0:
        links_df = materialize(_advance_links(links_df))
        previous_count = unresolved_count
        unresolved_count = links_df.filter("NOT ended").count()
        if unresolved_count == previous_count:
            break

    targets_df = entries_df.select(
        col("path").alias("final_path"),
        when(is_image_file(extensions), "image")
        .otherwise("unsupported")
        .alias("outcome"),
    )
    resolved_df = (
        links_df.filter("ended")
        .join(targets_df, "final_path", "left")
        .fillna("missing", "outcome")
    )
    cycles_df = links_df.filter(~col("ended")).select(
        "path", lit("loop").alias("outcome")
    )
    return union_all([resolved_df, cycles_df]).select(
        "path", "outcome", "final_path", "hops"
    )


def _advance_links(links_df: DataFrame) -> DataFrame:
    next_hop_df = links_df.selectExpr(
        "path AS final_path", "struct(final_path, hops, ended) AS next"
    )
    unresolved_df = links_df.filter("NOT ended").join(next_hop_df, "final_path", "left")
    advanced_df = unresolved_df.selectExpr(
        "path",
        "if(next IS NULL, final_path, next.final_path) AS final_path",
        "hops + coalesce(next.hops, 0) AS hops",
        "next IS NULL OR next.ended AS ended",
    )
    return links_df.filter("ended").unionByName(advanced_df)
