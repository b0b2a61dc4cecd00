"""Ingest raw outputs from an external model into the lineage history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, max_by, when

from leafline.functions.times import time_literal, utc_now
from leafline.operators.keyed import union_all
from leafline.operators.lineage import to_pending_flags
from leafline.operators.ordering import with_running_totals
from leafline.operators.scoring import normalize_model_outputs, deduplicate_outputs
from leafline.schemas import (
    ERRORS,
    FILES,
    FLAGS,
    MODEL_OUTPUTS,
    PREDICTION_FAILED,
    PREDICTIONS,
    PROCESSED,
    Table,
)
from leafline.settings import DEFAULT_THRESHOLD
from leafline.sources.changes import TableChange
from leafline.sources.shared import Materializer, materialize, temporary_tables
from leafline.sources.store import Snapshot, TableStore, retry_on_conflict

QUARANTINED = "quarantined"
ERROR = "error"
FLAGGED = "flagged"
ACCEPTED = "accepted"

# Records the outcome of every ingested output; used to deduplicate redeliveries.
INGESTED_OUTPUTS = Table(
    "ingested_outputs",
    {
        "output_id": "bigint",
        "file_id": "bigint",
        "run_id": "string",
        "outcome": "string",
        "prediction_id": "bigint",
        "predicted_class": "string",
        "confidence": "double",
    },
    key=("output_id",),
)
QUARANTINED_OUTPUTS = Table(
    "quarantined_outputs", MODEL_OUTPUTS.columns, key=("output_id",)
)


@retry_on_conflict
def ingest_model_outputs(
    store: TableStore, outputs: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> None:
    """Store new outputs as predictions, errors and flags, and update file statuses, in a single commit.

    Outputs for unknown files are quarantined unmodified. Previously ingested outputs are skipped.
    """
    snapshot, now = store.snapshot(), utc_now()
    ingested_at = time_literal(now)
    with temporary_tables(store.spark) as keep:
        validated = _with_ids(
            materialize(_validate_outputs(outputs, snapshot, threshold, now)),
            snapshot,
            keep,
        )
        errors = ERRORS.conform(
            validated.filter(_has_outcome(ERROR)),
            stage="'predict'",
            error_message="failure",
            created_at=ingested_at,
        )
        quarantined = outputs.join(
            validated.filter(_has_outcome(QUARANTINED)), "output_id", "left_semi"
        ).distinct()
        changes = [
            TableChange(PREDICTIONS, validated.filter(_has_outcome(ACCEPTED, FLAGGED))),
            TableChange(ERRORS, errors),
            TableChange(
                FLAGS,
                to_pending_flags(
                    validated.filter(_has_outcome(FLAGGED)), threshold, ingested_at
                ),
            ),
            TableChange(
                FILES,
                update=keep(_build_file_status_updates(validated, snapshot)).withColumn(
                    "processed_at", ingested_at
                ),
            ),
            TableChange(INGESTED_OUTPUTS, validated),
            TableChange(QUARANTINED_OUTPUTS, quarantined),
        ]
        store.commit(snapshot, changes)


def ingested_outputs(store: TableStore) -> DataFrame:
    """Return the outcome of each ingested output with its file's current status."""
    snapshot = store.snapshot()
    statuses = snapshot.read(FILES).select(
        "file_id", col("status").alias("file_status")
    )
    outputs = snapshot.read(INGESTED_OUTPUTS).join(statuses, "file_id", "left")
    return outputs.select(*INGESTED_OUTPUTS.columns, "file_status")


def _has_outcome(*outcomes: str) -> Column:
    return col("outcome").isin(*outcomes)


def _validate_outputs(
    outputs: DataFrame, snapshot: Snapshot, threshold: float, now: datetime
) -> DataFrame:
    """Normalize and deduplicate new outputs, adding ``run_id``, ``filename`` and ``outcome``."""
    prediction_columns = [
        name for name in PREDICTIONS.columns if name not in ("prediction_id", "run_id")
    ]
    is_known_file = isnotnull("run_id")
    outcome = (
        when(~is_known_file, QUARANTINED)
        .when(isnotnull("failure"), ERROR)
        .when(col("is_low_confidence"), FLAGGED)
        .otherwise(ACCEPTED)
    )
    return (
        deduplicate_outputs(
            normalize_model_outputs(outputs, threshold, now),
            "failure",
            *prediction_columns,
        )
        .join(snapshot.read(INGESTED_OUTPUTS), "output_id", "left_anti")
        .join(
            snapshot.read(FILES).select("file_id", "run_id", "filename"),
            "file_id",
            "left",
        )
        .withColumns(
            {
                name: when(is_known_file, col(name))
                for name in ("predicted_class", "confidence")
            }
        )
        .withColumn("outcome", outcome)
    )


def _with_ids(
    validated: DataFrame, snapshot: Snapshot, keep: Materializer
) -> DataFrame:
    """Assign sequential ids to each table's new rows in ``output_id`` order, continuing from its last id."""
    insert_conditions = {
        PREDICTIONS: _has_outcome(ACCEPTED, FLAGGED),
        ERRORS: _has_outcome(ERROR),
        FLAGS: _has_outcome(FLAGGED),
    }
    increments = {
        table.key[0]: condition.cast("int")
        for table, condition in insert_conditions.items()
    }
    id_columns = {
        table.key[0]: when(condition, col(*table.key) + snapshot.last_id(table))
        for table, condition in insert_conditions.items()
    }
    return with_running_totals(validated, ["output_id"], increments, keep).withColumns(
        id_columns
    )


def _build_file_status_updates(validated: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the new ``status`` of each file whose highest ``output_id`` is in this batch."""
    new_outputs = validated.filter(~_has_outcome(QUARANTINED)).select(
        "file_id", "output_id", _has_outcome(ERROR).alias("failed")
    )
    existing_outputs = (
        snapshot.read(INGESTED_OUTPUTS)
        .filter(~_has_outcome(QUARANTINED))
        .select("file_id", "output_id")
    )
    latest_per_file = (
        union_all([new_outputs, existing_outputs])
        .groupBy("file_id")
        .agg(max_by("failed", "output_id").alias("failed"))
    )
    status = when(col("failed"), PREDICTION_FAILED).otherwise(PROCESSED)
    return latest_per_file.dropna().select("file_id", status.alias("status"))
