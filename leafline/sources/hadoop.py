"""Adapter from Spark's Hadoop clients to the subset of the PyArrow file system API that ``filesystem`` uses.

This lets a store use any storage that Spark can write to, with Spark's configured credentials. PySpark
has no public API for these clients, so this module calls the JVM through Py4J.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import BinaryIO

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileInfo, FileType
from pyspark.sql import SparkSession

from leafline.sources.java import new_instance

_NAMES_PER_CALL = 1000


class HadoopFileSystem:
    """The Hadoop file system for one ``scheme://authority/``. Usable only on the driver."""

    type_name = "hadoop"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._context = spark.sparkContext
        self._java = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(name, is_folder)`` for each entry in a folder, fetching pages lazily."""
        listing = self._system.listStatusIterator(self._path(folder))
        pager = new_instance(self._context, "NamePager")
        while page := pager.page(listing, _NAMES_PER_CALL):
            yield from ((entry[1:], entry[0] == "d") for entry in page.split("/")[:-1])

    def get_file_info(self, path: str) -> FileInfo:
        if not self._system.exists(self._path(path)):
            return FileInfo(path, FileType.NotFound)
        return _to_file_info(self._system.getFileStatus(self._path(path)))

    def open_input_file(self, path: str) -> BinaryIO:
        with closing(self._system.open(self._path(path))) as source:
            return io.BytesIO(source.readAllBytes())

    @contextmanager
    def open_output_stream(self, path: str, compression: None) -> Iterator[JavaObject]:
        with closing(self._system.create(self._path(path))) as sink:
            yield sink

    def create_dir(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, destination: str) -> None:
        """Rename, overwriting any existing file. Atomic where the file system supports it."""
        if not self.move_if_absent(source, destination):
            rename_enum = getattr(self._java.jvm, "org.apache.hadoop.fs.Options$Rename")
            options = self._java.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_util = getattr(self._java.jvm, "org.apache.hadoop.fs.FileUtil")
            file_util.rename(
                self._system, self._path(source), self._path(destination), options
            )

    def move_if_absent(self, source: str, destination: str) -> bool:
        target_path = self._path(destination)
        return not self._system.exists(target_path) and self._system.rename(
            self._path(source), target_path
        )

    def delete_file(self, path: str) -> None:
        self._system.delete(self._path(path), False)

    def delete_dir(self, path: str) -> None:
        self._system.delete(self._path(path), True)


def _to_file_info(status: JavaObject) -> FileInfo:
    file_type = FileType.Directory if status.isDirectory() else FileType.File
    return FileInfo(status.getPath().toString(), file_type, size=status.getLen())
