"""CSV, JSON and text exports for downstream tools. Output that scales with the data is written by executors.

A table is exported as a folder of numbered part files. It is written to a staging folder next to the
destination and then renamed into place, so a failed export leaves the previous one intact, and old and new
parts never mix. The previous export is archived in a sibling ``_replaced`` folder rather than deleted.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from leafline.session import run_concurrently
from leafline.sources import filesystem
from leafline.sources.shared import (
    materialize,
    repartition_across_cores,
    get_target_parallelism,
)

CSV, JSON = "csv", "json"
REPLACED_DIR = "_replaced"

_EXPORT_PART_PATTERN = re.compile(rf"part-\d{{6,}}\.({CSV}|{JSON})")
_TIMESTAMP_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
}
_TIMESTAMP_READ_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSS]['+00:00']['Z']"
}

# Follow RFC 4180. By default, Spark escapes quotes with a backslash and trims values.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    CSV: {
        **_CSV_DIALECT,
        **_TIMESTAMP_WRITE_OPTIONS,
        "emptyValue": "",
        "lineSep": "\n",
    },
    JSON: {**_TIMESTAMP_WRITE_OPTIONS, "ignoreNullFields": "false"},
}


def export_table(rows: DataFrame, destination: str, file_format: str = CSV) -> None:
    """Export as UTF-8 CSV with a header in each part file, or as JSON Lines with explicit nulls.

    Sort order is preserved across part files. In CSV, nulls and empty strings are both written as empty fields.
    """
    destination = filesystem.qualify_uri(rows.sparkSession, destination)
    with filesystem.temporary_folder(posixpath.dirname(destination)) as staging_dir:
        rows.write.save(staging_dir, file_format, **_WRITE_OPTIONS[file_format])
        _publish_parts(staging_dir, destination, file_format)


def archive_export(spark: SparkSession, destination: str) -> None:
    """Archive the existing export without writing a replacement."""
    _archive_previous_export(filesystem.qualify_uri(spark, destination))


def export_formats(rows: DataFrame, folder: str, *names: str) -> None:
    """Export to each ``<folder>/<name>``, inferring the format from its extension. The rows are sorted only once."""
    materialized_df = materialize(rows)
    run_concurrently(
        rows.sparkSession,
        [
            partial(
                export_table, materialized_df, f"{folder}/{name}", _infer_format(name)
            )
            for name in names
        ],
    )


def export_per_run(rows: DataFrame, order_by: str, root: str, *names: str) -> None:
    """Export many runs in one job like ``export_formats``, each to ``<root>/<run_id>`` and sorted by ``order_by``.

    The sort column and ``run_id`` are excluded from the output. Large runs are split across tasks.
    """
    spark = rows.sparkSession
    root, sort_keys = filesystem.qualify_uri(spark, root), ["run_id", order_by]
    sorted_df = materialize(
        rows.repartitionByRange(
            get_target_parallelism(spark), *sort_keys
        ).sortWithinPartitions(sort_keys)
    ).drop(order_by)
    with filesystem.temporary_folder(root) as staging_dir:

        def stage_export(name: str) -> None:
            options = _WRITE_OPTIONS[_infer_format(name)]
            sorted_df.write.save(
                f"{staging_dir}/{name}",
                _infer_format(name),
                partitionBy="run_id",
                **options,
            )

        def publish_run(run_id: str) -> None:
            for name in names:
                _publish_parts(
                    f"{staging_dir}/{name}/run_id={run_id}",
                    f"{root}/{run_id}/{name}",
                    _infer_format(name),
                )

        run_concurrently(spark, [partial(stage_export, name) for name in names])
        _for_each_row(
            repartition_across_cores(rows.select("run_id").distinct(), "run_id"),
            publish_run,
        )


def _infer_format(name: str) -> str:
    return name.rpartition(".")[2]


def _publish_parts(staging_dir: str, destination: str, file_format: str) -> None:
    """Renumber the staged part files and publish them using only renames. Safe to retry at any point."""
    numbered_dir = f"{staging_dir}/numbered"
    cleared_marker = f"{staging_dir}/_cleared"
    parts = [
        name for name, _ in filesystem.scan(staging_dir) if name.startswith("part-")
    ]
    parts.sort(key=lambda part: (int(part.split("-")[1]), part))
    for number, part in enumerate(
        parts, start=sum(1 for _ in filesystem.scan(numbered_dir))
    ):
        filesystem.rename(
            f"{staging_dir}/{part}", f"{numbered_dir}/part-{number:06d}.{file_format}"
        )
    if not filesystem.exists(numbered_dir):
        return
    if not filesystem.exists(cleared_marker):
        _archive_previous_export(destination)
        # The marker stops a retry from mistaking newly published parts for the previous export.
        filesystem.make_dir(cleared_marker)
    if filesystem.renames_folders(destination) and not filesystem.exists(destination):
        filesystem.rename(numbered_dir, destination)
    else:
        for part, _ in list(filesystem.scan(numbered_dir)):
            filesystem.rename(f"{numbered_dir}/{part}", f"{destination}/{part}")


def _archive_previous_export(destination: str) -> None:
    """Archive the previous export, as a whole folder if it holds only part files, and otherwise file by file."""
    parent, name = posixpath.split(destination)
    archive_dir = f"{parent}/{REPLACED_DIR}/{name}-{uuid.uuid4().hex[:12]}"
    entries = [entry for entry, _ in filesystem.scan(destination)]
    previous_parts = [
        entry for entry in entries if _EXPORT_PART_PATTERN.fullmatch(entry)
    ]
    if (
        previous_parts
        and previous_parts == entries
        and filesystem.renames_folders(destination)
    ):
        filesystem.rename(destination, archive_dir)
    else:
        for part in previous_parts:
            filesystem.rename(f"{destination}/{part}", f"{archive_dir}/{part}")


def read_csv(
    spark: SparkSession, source: str, schema: str, line_end: str | None = "\n"
) -> DataFrame:
    """Read CSV whose fields may contain quotes and line breaks. Empty strings are read as null.

    A header that does not match the schema is an error, so columns cannot be silently misaligned.
    For files from other tools, ``line_end=None`` detects each file's line ending; line breaks
    inside fields are then also normalized to line feeds.
    """
    # charToEscapeQuoteEscaping defaults to NUL, which makes the parser drop NUL characters from the text.
    reader = spark.read.options(
        **_CSV_DIALECT, **_TIMESTAMP_READ_OPTIONS, charToEscapeQuoteEscaping='"'
    )
    return reader.csv(
        source, schema, multiLine=True, lineSep=line_end, enforceSchema=False
    )


def read_json(spark: SparkSession, source: str | list[str], schema: str) -> DataFrame:
    """Read JSON Lines, or documents produced by ``json_document``."""
    return spark.read.options(**_TIMESTAMP_READ_OPTIONS).json(
        source, schema, mode="FAILFAST"
    )


def json_document(fields: Mapping[str, Column | Mapping]) -> Column:
    """Serialize nested fields to single-line JSON with sorted keys and explicit nulls."""
    return to_json(sorted_struct(fields), _WRITE_OPTIONS[JSON])


def sorted_struct(fields: Mapping[str, Column | Mapping]) -> Column:
    """Build a struct with its fields sorted by name, recursing into nested mappings."""
    columns = {
        name: sorted_struct(v) if isinstance(v, Mapping) else v
        for name, v in fields.items()
    }
    return struct(*(columns[name].alias(name) for name in sorted(columns)))


def write_documents(documents_df: DataFrame, root: str) -> None:
    """Write each row's ``body`` (text or bytes) to its ``path`` under ``root``.

    Spark's writers cannot set file names. Each file is replaced atomically, so task retries are safe.
    """
    root = filesystem.qualify_uri(documents_df.sparkSession, root)
    files_df = documents_df.select("path", col("body").cast("binary"))
    _for_each_row(
        files_df, lambda path, body: filesystem.write_bytes(f"{root}/{path}", body)
    )


def _for_each_row(df: DataFrame, action: Callable[..., None]) -> None:
    """Call ``action`` on the executors with the values of each row."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns, strict=True):
                action(*(value.as_py() for value in values))
            yield pa.record_batch({"done": [batch.num_rows]})

    df.mapInArrow(process_batches, "done bigint").write.format("noop").mode(
        "append"
    ).save()
