"""Column expressions for storage paths.

Paths use ``/`` as the only separator and are relative to the storage root unless they lie outside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    concat,
    concat_ws,
    equal_null,
    get,
    left,
    length,
    lit,
    locate,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    startswith,
    substring_index,
    url_encode,
    when,
)

# Matches the start of a path outside the storage root: a scheme, an optional authority and a slash.
URI_ORIGIN_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]+:(?://[^/]*)?/"

_EXTENSION_PATTERN = r"\.(?<=[^/]\.)[^./]++\z"
_UNNORMALIZED_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)"
_MAX_SEGMENT_LENGTH = 200


def filename(path: Column | str) -> Column:
    """Return the part of the path after the last ``/``."""
    return substring_index(path, "/", -1)


def folder(path: Column | str) -> Column:
    """Return the part of the path before the last ``/``, or an empty string at the root."""
    return left(path, length(path) - length(filename(path)) - 1)


def suffix(path: Column | str) -> Column:
    """Return the file name from its last dot onward; empty if the dot is missing or is the first or last character."""
    return regexp_extract(path, _EXTENSION_PATTERN, 0)


def stem(path: Column | str) -> Column:
    """Return the file name without its suffix."""
    return regexp_replace(filename(path), _EXTENSION_PATTERN, "")


def extension(path: Column | str) -> Column:
    """Return the suffix in lower case."""
    return lower(suffix(path))


def has_extension(path: Column | str, extensions: Iterable[str]) -> Column:
    """Return whether the suffix matches one of ``extensions``, case-insensitively."""
    after_last_dot = lower(substring_index(path, ".", -1))
    has_stem = locate(".", filename(path), 2) > 0
    return (
        after_last_dot.isin(
            [allowed.lower().removeprefix(".") for allowed in extensions]
        )
        & has_stem
    )


def folder_prefix(parent: str) -> str:
    """Return the prefix of paths under ``parent``: the folder with one trailing ``/``, or empty for the root."""
    origin = match.group() if (match := re.match(URI_ORIGIN_PATTERN, parent)) else ""
    return origin + "".join(
        f"{part}/"
        for part in parent.removeprefix(origin).split("/")
        if part not in ("", ".")
    )


def join_path(parent: str, *segments: Column | str) -> Column:
    """Join ``segments`` into a path under ``parent``."""
    return concat(lit(folder_prefix(parent)), concat_ws("/", *segments))


def is_at_depth(path: Column | str, parent: str, depth: int = 1) -> Column:
    """Return whether the path is exactly ``depth`` segments below ``parent``.

    The prefix predicate is pushed down to Parquet scans.
    """
    prefix = folder_prefix(parent)
    num_segments = prefix.count("/") + depth
    path_to_depth, path_to_parent_depth = (
        substring_index(path, "/", count) for count in (num_segments, num_segments - 1)
    )
    return (
        startswith(path, lit(prefix))
        & equal_null(path_to_depth, path)
        & (path_to_parent_depth != path_to_depth)
    )


def normalize(typed: Column | str) -> Column:
    """Resolve empty, ``.`` and ``..`` segments lexically.

    Return null for a path that is absolute or escapes the root, to prevent path traversal outside the storage.
    """

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin("", "."), acc)
            .when(segment != "..", array_append(acc, segment))
            .when(size(acc) > 0, F.slice(acc, 1, size(acc) - 1))
        )

    typed = col(typed) if isinstance(typed, str) else typed
    segments = aggregate(
        split(typed, "/"), array().cast("array<string>"), apply_segment
    )
    relative_paths = F.filter(
        array(array_join(segments, "/")), lambda path: ~path.rlike(URI_ORIGIN_PATTERN)
    )
    resolved = when(~typed.startswith("/"), get(relative_paths, 0))
    return when(
        typed.rlike(f"{_UNNORMALIZED_PATTERN}|{URI_ORIGIN_PATTERN}"), resolved
    ).otherwise(typed)


def resolve_path(typed: str, root: str, default_origin: str) -> Column:
    """Like ``normalize``, but also accept absolute paths and URIs. Those under ``root`` are made relative to it.

    Those outside ``root`` keep their scheme, or are prefixed with ``default_origin`` if they have none.
    """
    root_prefix = folder_prefix(root).replace(":///", ":/", 1)
    origin = regexp_extract(typed, URI_ORIGIN_PATTERN, 0)
    path_without_origin = regexp_replace(typed, rf"(?:{URI_ORIGIN_PATTERN}|\A/)/*", "")
    normalized_origin = when(origin == "", default_origin).otherwise(
        replace(origin, lit(":///"), lit(":/"))
    )
    resolved = regexp_replace(
        concat(normalized_origin, normalize(path_without_origin)),
        rf"\A{re.escape(root_prefix)}",
        "",
    )
    return when(path_without_origin == col(typed), normalize(typed)).otherwise(resolved)


def encode_path_segment(text: Column | str) -> Column:
    """Encode arbitrary text as a single, non-hidden path segment. Typical run ids are unchanged.

    Separators, wildcards and a leading ``.`` or ``_`` are percent-encoded. Empty and overlong text
    is replaced by its SHA-256 digest, so different inputs never collide.
    """
    encoded = url_encode(text)
    for pattern, replacement in ((r"\*", "%2A"), (r"^\.", "%2E"), ("^_", "%5F")):
        encoded = regexp_replace(encoded, pattern, replacement)
    return when(length(encoded).between(1, _MAX_SEGMENT_LENGTH), encoded).otherwise(
        concat(lit("~"), sha2(encoded, 256))
    )
