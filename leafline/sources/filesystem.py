"""Single-file operations on mounted file systems, HDFS and object stores.

The driver accesses remote storage through Spark's Hadoop clients. Tasks cannot reach those and use PyArrow instead.
"""

from __future__ import annotations

import io
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO

from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from leafline.sources.hadoop import HadoopFileSystem

FILE, DIR, LINK = "file", "dir", "link"

_URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]+):(//[^/]*)?(/.*)?", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_KIND_BY_FILE_TYPE = {arrow_fs.FileType.File: FILE, arrow_fs.FileType.Directory: DIR}
_READ_AHEAD_BYTES = 64 * 1024

FileSystem = arrow_fs.FileSystem | HadoopFileSystem

_filesystem_cache: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


def is_absolute(location: str) -> bool:
    return location.startswith("/") or (
        ":/" in location and bool(_URI_PATTERN.fullmatch(location))
    )


def qualify_uri(spark: SparkSession, location: str | os.PathLike) -> str:
    """Qualify a path with ``fs.defaultFS``, so that Spark and this module resolve it to the same location."""
    location = os.fspath(location).rstrip("/")
    if _URI_PATTERN.fullmatch(location):
        return location
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(location)}"
    if not location.startswith("/"):
        raise ValueError(f"On {default_fs}, a location must be absolute: {location}")
    return default_fs.rstrip("/") + location


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a file system and a path. As in Spark, the path is literal, not percent-encoded."""
    match = _URI_PATTERN.fullmatch(uri)
    scheme, authority, path = (
        match.groups("") if match else ("file", "", os.path.abspath(uri))
    )
    if scheme != "file" and TaskContext.get() is None:
        return HadoopFileSystem(SparkSession.active(), f"{scheme}:{authority}/"), path
    root = (
        "file:///"
        if scheme == "file"
        else f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}/"
    )
    if root not in _filesystem_cache:
        _filesystem_cache[root] = arrow_fs.FileSystem.from_uri(root)
    fs, base_path = _filesystem_cache[root]
    return fs, base_path.rstrip("/") + path


def stat(uri: str) -> tuple[str | None, int | None, int | None]:
    """Return the file type, size and mtime in nanoseconds, all ``None`` if missing. Symlinks are not followed."""
    fs, path = _locate(uri)
    if fs.type_name == "local" and os.path.islink(path):
        return LINK, None, None
    info = fs.get_file_info(path)
    return _KIND_BY_FILE_TYPE.get(info.type), info.size, info.mtime_ns


def exists(uri: str) -> bool:
    return stat(uri)[0] is not None


def is_mounted(uri: str) -> bool:
    """Return whether the URI is on a local or mounted file system."""
    return uri.startswith("file:") or not _URI_PATTERN.fullmatch(uri)


def renames_folders(uri: str) -> bool:
    """Return whether the file system supports folder renames. PyArrow's object store clients move only files."""
    return _locate(uri)[0].type_name in ("local", "hdfs", HadoopFileSystem.type_name)


def make_dir(uri: str) -> None:
    fs, path = _locate(uri)
    fs.create_dir(path)


def scan(folder: str) -> Iterator[tuple[str, str | None]]:
    """Yield the name and file type of each direct child of a folder, or nothing if the folder does not exist.

    Local listings are streamed without a per-file stat, which is left to parallel tasks. Remote listings
    are paginated on the driver and fetched in full inside tasks.
    """
    fs, path = _locate(folder)
    if fs.get_file_info(path).type != arrow_fs.FileType.Directory:
        return
    if fs.type_name == "local":
        with os.scandir(os.fsencode(path)) as entries:
            for entry in entries:
                yield entry.name.decode(errors="replace"), _get_entry_kind(entry)
    elif isinstance(fs, HadoopFileSystem):
        yield from (
            (name, DIR if is_folder else FILE) for name, is_folder in fs.entries(path)
        )
    else:
        for info in fs.get_file_info(arrow_fs.FileSelector(path)):
            yield info.base_name, _KIND_BY_FILE_TYPE.get(info.type)


def list_file_signatures(
    folder: str, name_filter: Callable[[str], bool]
) -> Iterator[tuple[str, int, int | None]]:
    """Yield the name, size and mtime in nanoseconds of each file directly in a folder that passes ``name_filter``.

    Remote listings already include this metadata, so tasks make no per-file requests.
    """
    fs, path = _locate(folder)
    if fs.type_name in ("local", HadoopFileSystem.type_name):
        entries = (
            (name, *stat(posixpath.join(folder, name)))
            for name, _ in scan(folder)
            if name_filter(name)
        )
    else:
        is_folder = fs.get_file_info(path).type == arrow_fs.FileType.Directory
        infos = (
            fs.get_file_info(arrow_fs.FileSelector(path, allow_not_found=True))
            if is_folder
            else []
        )
        matching_infos = (info for info in infos if name_filter(info.base_name))
        entries = (
            (
                info.base_name,
                _KIND_BY_FILE_TYPE.get(info.type),
                info.size,
                info.mtime_ns,
            )
            for info in matching_infos
        )
    return (
        (name, size, mtime_ns) for name, kind, size, mtime_ns in entries if kind == FILE
    )


def _get_entry_kind(entry: os.DirEntry) -> str | None:
    if entry.is_symlink():
        return LINK
    if entry.is_dir():
        return DIR
    return FILE if entry.is_file() else None


def open_file(uri: str) -> BinaryIO:
    """Open a seekable stream, so that reading a header takes one small read regardless of file size."""
    fs, path = _locate(uri)
    return io.BufferedReader(fs.open_input_file(path), _READ_AHEAD_BYTES)


def read_bytes(uri: str) -> bytes:
    fs, path = _locate(uri)
    with fs.open_input_file(path) as source:
        return source.read()


def read_text(uri: str) -> str:
    return read_bytes(uri).decode()


def write_bytes(uri: str, data: bytes, *, replace: bool = True) -> None:
    """Write a file atomically, creating missing parent folders.

    With ``replace=False``, an existing file raises ``FileExistsError``. That check is atomic with the write on
    HDFS and on file systems with hard links; elsewhere two concurrent writers can both pass it.
    """
    fs, path = _locate(uri)
    temp_path = _make_temp_sibling_path(fs, path)
    with fs.open_output_stream(temp_path, compression=None) as sink:
        sink.write(data)
    if replace:
        fs.move(temp_path, path)
    elif not _move_if_absent(fs, temp_path, path):
        fs.delete_file(temp_path)
        raise FileExistsError(uri)


@contextmanager
def create_file(uri: str) -> Iterator[BinaryIO]:
    """Open an output stream for a file too large for memory. The file is committed only if the block succeeds."""
    fs, path = _locate(uri)
    temp_path = _make_temp_sibling_path(fs, path)
    with fs.open_output_stream(temp_path, compression=None) as sink:
        yield sink
    fs.move(temp_path, path)


def _move_if_absent(fs: FileSystem, temp_path: str, path: str) -> bool:
    if isinstance(fs, HadoopFileSystem):
        return fs.move_if_absent(temp_path, path)
    if fs.type_name == "local":
        with suppress(OSError):
            os.link(temp_path, path)
            fs.delete_file(temp_path)
            return True
    is_absent = fs.get_file_info(path).type == arrow_fs.FileType.NotFound
    if is_absent:
        fs.move(temp_path, path)
    return is_absent


def write_text(uri: str, text: str, *, replace: bool = True) -> None:
    write_bytes(uri, text.encode(), replace=replace)


def get_or_create_text(uri: str, default_factory: Callable[[], str]) -> str:
    """Return the text stored at ``uri``, creating it on first use so that a restarted job sees the same value."""
    if not exists(uri):
        write_text(uri, default_factory(), replace=False)
    return read_text(uri)


def copy_idempotent(source: str, destination: str) -> None:
    """Copy a file unless the destination already exists, so that task retries are safe."""
    (source_fs, source_path), (target_fs, target_path) = _locate(source), _locate(
        destination
    )
    if exists(destination):
        return
    if source_fs is target_fs:
        temp_path = _make_temp_sibling_path(target_fs, target_path)
        target_fs.copy_file(source_path, temp_path)
        target_fs.move(temp_path, target_path)
    else:
        with open_file(source) as reader, create_file(destination) as sink:
            shutil.copyfileobj(reader, sink)


def get_symlink_chain(uri: str) -> list[str] | None:
    """Return the successive targets of a symlink, ending at the first non-link, or ``None`` if there is a cycle."""
    chain: dict[str, None] = {}
    while stat(uri)[0] == LINK:
        path = _locate(uri)[1]
        folder, name = posixpath.split(
            posixpath.join(posixpath.dirname(path), os.readlink(path))
        )
        uri = f"{resolve_symlinks(folder)}/{name}"
        if uri in chain:
            return None
        chain[uri] = None
    return list(chain)


def resolve_symlinks(folder: str) -> str:
    """Return the canonical URI of a folder, with all symlinks resolved."""
    fs, path = _locate(folder)
    return (
        f"file:{os.path.realpath(path)}".rstrip("/")
        if fs.type_name == "local"
        else folder
    )


def rename(source: str, destination: str) -> None:
    """Rename a file or folder within one file system, creating missing parent folders."""
    fs, target_path = _locate(destination)
    fs.create_dir(posixpath.dirname(target_path))
    fs.move(_locate(source)[1], target_path)


def move_idempotent(source: str, destination: str) -> None:
    """Rename a file without overwriting the destination.

    If the source is missing and the destination exists, a previous task attempt is assumed to have moved it.
    """
    try:
        if exists(destination):
            raise FileExistsError(f"Destination already exists: {destination}")
        rename(source, destination)
    except OSError:
        if exists(source) or not exists(destination):
            raise


class ManagedTempDir:
    """A randomly named temporary folder under ``parent``. These are the only folders that are ever deleted."""

    def __init__(self, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = f"{parent}/{self.name}"

    def remove(self) -> None:
        if exists(self.location):
            fs, path = _locate(self.location)
            fs.delete_dir(path)


@contextmanager
def temporary_folder(parent: str) -> Iterator[str]:
    """Yield a new staging path that is hidden from readers of ``parent``, and delete its contents on exit."""
    temp_dir = ManagedTempDir(parent, "_staging")
    try:
        yield f"{temp_dir.location}/files"
    finally:
        temp_dir.remove()


def _make_temp_sibling_path(fs: FileSystem, path: str) -> str:
    parent = posixpath.dirname(path)
    fs.create_dir(parent)
    return f"{parent}/.{uuid.uuid4().hex}.partial"
