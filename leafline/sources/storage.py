"""Image storage backends: rows of a table, or files under a root folder (see ``folders``).

Both return *image rows*: ``path``, ``kind`` (null if the path does not exist), ``size_bytes``,
``is_locked`` and ``header`` (null if unreadable). A ``content`` column (see ``image_content``) is
included only on request, so metadata operations never shuffle image bytes.
"""

from __future__ import annotations

import io
import operator
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    explode,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from leafline.functions import paths
from leafline.functions.headers import parse_image_header
from leafline.sources import filesystem
from leafline.sources.filesystem import FILE
from leafline.sources.shared import repartition_across_cores

_MAX_BROADCAST_BYTES = 8 * 2**20


def is_image_file(extensions: Iterable[str]) -> Column:
    """Check whether an entry is a regular file with a supported extension, regardless of its content."""
    return (col("kind") == FILE) & paths.has_extension("path", extensions)


def lock_error() -> Column:
    """Return the move error message for a locked file, or null if the file is not locked."""
    return when(
        col("is_locked"), concat(lit("File is held by another process: "), "path")
    )


def image_content(data: Column | None = None, location: Column | None = None) -> Column:
    """Build a struct holding an image's inline bytes or its file location, for tasks to open lazily."""
    return struct(
        lit(data).cast("binary").alias("data"),
        lit(location).cast("string").alias("location"),
    )


def open_content(content: Mapping[str, bytes | str | None]) -> BinaryIO:
    """Open an ``image_content`` value as a binary stream."""
    return (
        filesystem.open_file(content["location"])
        if content["location"]
        else io.BytesIO(content["data"])
    )


class ImageStorage(ABC):
    """Interface that a run uses to list, read and move images."""

    moves_files: bool

    def resolve(self, path_col: str) -> Column:
        """Convert the paths in ``path_col`` to this storage's canonical form, or null if unreachable."""
        return paths.normalize(path_col)

    @abstractmethod
    def entries_in(self, folder: str) -> DataFrame:
        """List the ``path`` and ``kind`` of a folder's direct children. Empty if the folder is missing."""

    @abstractmethod
    def mark_taken(
        self,
        df: DataFrame,
        folders: Sequence[str],
        recorded_paths: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``taken``: whether the row's ``name`` collides with an entry of any kind in ``folders``.

        ``recorded_paths`` holds the destination ``path`` of each file from earlier runs.
        """

    @abstractmethod
    def images_in(
        self,
        folder: str,
        extensions: Iterable[str],
        *,
        depth: int = 1,
        content: bool = False,
    ) -> DataFrame:
        """Return image rows for supported files ``depth`` levels below a folder, including empty and hidden ones."""

    @abstractmethod
    def images_at(self, paths_df: DataFrame, *, content: bool = False) -> DataFrame:
        """Join each row of ``paths_df`` with the image row for its ``path``."""

    def linked_images_in(
        self, folder: str, extensions: Iterable[str], *, content: bool = False
    ) -> DataFrame:
        """Like ``images_in``, but also follow links to files. ``source_path`` is each entry's resolved file."""
        raise NotImplementedError(f"{type(self).__name__} cannot follow links")

    @abstractmethod
    def transfer(self, routes: DataFrame) -> DataFrame:
        """Transfer each file according to its ``review_path``, ``destination`` and ``archive_path``.

        Adds ``review_error`` and ``move_error``, which are null if the step succeeded or was not needed.
        ``destination`` and ``archive_path`` are set to null if no file was placed there.
        The transfer is idempotent: re-evaluating the result is safe and returns the same rows.
        """


class TableStorage(ImageStorage):
    """Image storage backed by a table of storage entries, which avoids listing and opening small files.

    The table is read-only. A file counts as moved once its destination is recorded, but it is still
    listed at its original path, so a later run over the same folder attempts it again.
    """

    moves_files = False

    def __init__(self, entries: DataFrame) -> None:
        self.entries = entries.withColumn(
            "is_locked", col("is_locked").eqNullSafe(True)
        )

    def entries_in(self, folder: str) -> DataFrame:
        return self.entries.filter(paths.is_at_depth("path", folder)).drop("content")

    def mark_taken(
        self,
        df: DataFrame,
        folders: Sequence[str],
        recorded_paths: DataFrame | None = None,
    ) -> DataFrame:
        known_paths = self.entries.select("path")
        known_paths = (
            known_paths
            if recorded_paths is None
            else known_paths.unionByName(recorded_paths)
        )
        in_folders = reduce(
            operator.or_, (paths.is_at_depth("path", folder) for folder in folders)
        )
        names = known_paths.filter(in_folders).select(
            paths.filename("path").alias("name"), lit(True).alias("taken")
        )
        return df.join(names.distinct(), "name", "left").fillna(False, "taken")

    def images_in(
        self,
        folder: str,
        extensions: Iterable[str],
        *,
        depth: int = 1,
        content: bool = False,
    ) -> DataFrame:
        images = self.entries.filter(
            paths.is_at_depth("path", folder, depth) & is_image_file(extensions)
        )
        # Shuffling image bytes only pays off when the scan has too few partitions to use every core.
        if (
            content
            and images.rdd.getNumPartitions()
            < images.sparkSession.sparkContext.defaultParallelism
        ):
            images = repartition_across_cores(images, "path")
        return inspect_entries(images, content=content)

    def images_at(self, paths_df: DataFrame, *, content: bool = False) -> DataFrame:
        """Look up image rows by ``path``.

        A small path list is broadcast to filter the scan. Otherwise, all entries are inspected before the join.
        """
        entries = self.entries
        join_keys = paths_df.select("path")
        if (
            join_keys.select(zeroifnull(F.sum(octet_length("path")))).first()[0]
            <= _MAX_BROADCAST_BYTES
        ):
            entries = entries.join(broadcast(join_keys), "path", "left_semi")
        return paths_df.join(inspect_entries(entries, content=content), "path", "left")

    def transfer(self, routes: DataFrame) -> DataFrame:
        return routes.withColumns(
            {"review_error": lit(None).cast("string"), "move_error": lock_error()}
        )


def inspect_entries(entries: DataFrame, *, content: bool = False) -> DataFrame:
    """Convert storage entries to image rows by parsing their headers."""
    # The generator blocks predicate pushdown, so filtering on the header does not parse each image again.
    images = entries.withColumn(
        "header", explode(array(parse_image_header("content")))
    ).drop("link_target")
    return (
        images.withColumn("content", image_content(data=col("content")))
        if content
        else images.drop("content")
    )
