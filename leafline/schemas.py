"""Explicit schemas for the input and lineage tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, and primary key.

    A ``numbered`` table has a surrogate key that increases in insertion order and is never reused.
    ``by_run_day`` and ``by_id_range`` control how the store partitions the table and can be combined.
    If ``looked_up_by`` names a column, data files are written with Bloom filters on that column.
    """

    name: str
    columns: Mapping[str, str] = field(hash=False)
    key: tuple[str, ...] = ()
    numbered: bool = False
    by_run_day: bool = False
    by_id_range: bool = False
    looked_up_by: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, rows: DataFrame, /, **column_exprs: Column | str) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types.

        ``column_exprs`` first adds or replaces columns, using Columns or SQL expressions evaluated on ``rows``.
        """
        if column_exprs:
            rows = rows.withColumns(
                {
                    name: expr(v) if isinstance(v, str) else v
                    for name, v in column_exprs.items()
                }
            )
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            )
        )


RUNS = Table(
    "runs",
    {
        "run_id": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "total_files": "bigint",
        "successful_files": "bigint",
        "failed_files": "bigint",
        "avg_confidence": "double",
        "notes": "string",
    },
    key=("run_id",),
    by_run_day=True,
)

FILES = Table(
    "run_files",
    {
        "file_id": "bigint",
        "run_id": "string",
        "original_path": "string",
        "filename": "string",
        "extension": "string",
        "file_size_bytes": "bigint",
        "discovered_at": "timestamp_ntz",
        "processed_at": "timestamp_ntz",
        "status": "string",
    },
    key=("file_id",),
    numbered=True,
    by_run_day=True,
)

PREDICTIONS = Table(
    "predictions",
    {
        "prediction_id": "bigint",
        "run_id": "string",
        "file_id": "bigint",
        "predicted_class": "string",
        "confidence": "double",
        "model_version": "string",
        "is_low_confidence": "boolean",
        "source_type": "string",
        "processed_at": "timestamp_ntz",
    },
    key=("prediction_id",),
    numbered=True,
    by_run_day=True,
)

ERRORS = Table(
    "run_errors",
    {
        "error_id": "bigint",
        "run_id": "string",
        "filename": "string",
        "stage": "string",
        "error_message": "string",
        "created_at": "timestamp_ntz",
    },
    key=("error_id",),
    numbered=True,
    by_run_day=True,
)

FLAGS = Table(
    "review_flags",
    {
        "review_id": "bigint",
        "run_id": "string",
        "file_id": "bigint",
        "reason": "string",
        "suggested_label": "string",
        "human_label": "string",
        "status": "string",
        "created_at": "timestamp_ntz",
        "reviewed_at": "timestamp_ntz",
    },
    key=("review_id",),
    numbered=True,
    by_run_day=True,
    by_id_range=True,
)

LINEAGE_TABLES = (RUNS, FILES, PREDICTIONS, ERRORS, FLAGS)

STORAGE_ENTRIES = Table(
    "storage_entries",
    {
        "path": "string",
        "kind": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
        "is_locked": "boolean",
        "link_target": "string",
        "content": "binary",
    },
    key=("path",),
)

PATH_MANIFEST = Table(
    "path_manifest", {"ordinal": "bigint", "path": "string"}, key=("ordinal",)
)

OBSERVATIONS = Table(
    "inbox_observations",
    {
        "path": "string",
        "size_bytes": "bigint",
        "mtime_ns": "bigint",
        "observed_at": "timestamp_ntz",
    },
)

DELIVERIES = Table(
    "observation_deliveries", {**OBSERVATIONS.columns, "delivered_at": "timestamp_ntz"}
)

MODEL_OUTPUTS = Table(
    "model_outputs",
    {
        "output_id": "bigint",
        "file_id": "bigint",
        "model_version": "string",
        "payload": "struct<predicted_class:string,confidence:string,source_type:string,notes:string>",
        "failure": "string",
        "emitted_at": "string",
    },
)

DECISIONS = Table(
    "review_decisions",
    {
        "decision_id": "bigint",
        "review_id": "bigint",
        "human_label": "string",
        "status": "string",
        "reviewed_at": "timestamp_ntz",
    },
)

# File processing statuses.
PROCESSED = "processed"
VALIDATION_FAILED = "validation_failed"
PREDICTION_FAILED = "prediction_failed"
FAILED_STATUSES = (VALIDATION_FAILED, PREDICTION_FAILED)

# Review flag statuses.
PENDING = "pending"
REVIEWED = "reviewed"
REJECTED = "rejected"
CLOSED_STATUSES = (REVIEWED, REJECTED)

# Reserved class labels; every other label is a disease.
HEALTHY = "healthy"
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Lineage:
    """DataFrames for the five tables that record run history, in ``LINEAGE_TABLES`` order."""

    runs: DataFrame
    files: DataFrame
    predictions: DataFrame
    errors: DataFrame
    flags: DataFrame
    narrowed_from: Lineage | None = None

    @classmethod
    def load(cls, read_table: Callable[[Table], DataFrame]) -> Lineage:
        return cls(*map(read_table, LINEAGE_TABLES))

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.runs, self.files, self.predictions, self.errors, self.flags))

    def tables(self) -> Iterator[tuple[Table, DataFrame]]:
        return zip(LINEAGE_TABLES, self, strict=True)

    @property
    def whole(self) -> Lineage:
        """The unfiltered lineage, used for foreign key lookups because a run may score or flag an earlier run's file."""
        return self.narrowed_from or self

    @property
    def newest_runs(self) -> DataFrame:
        """Candidate runs guaranteed to include the latest run."""
        return self.runs

    def of_run(self, run_id: str | None) -> Lineage:
        """Filter every table by ``run_id``, or keep all runs if ``None``. The filter is pushed down to Parquet scans."""
        if run_id is None:
            return self
        return Lineage(
            *(df.filter(col("run_id") == run_id) for df in self),
            narrowed_from=self.whole,
        )
