"""Build the records of the five lineage tables from per-file processing outcomes.

An *attempt* is a single try at processing a file in a run. Attempts are ordered by ``ordinal``, then path.
Everything a run records is a projection of its attempts, so lineage rows are never updated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when

from leafline.functions import paths
from leafline.functions.confidence import CONFIDENCE_DECIMALS, review_reason
from leafline.functions.times import time_literal
from leafline.operators.ordering import with_running_totals
from leafline.operators.scoring import PREDICTION_FIELDS
from leafline.operators.validation import not_found_error
from leafline.schemas import (
    ERRORS,
    FILES,
    FLAGS,
    PENDING,
    PREDICTION_FAILED,
    PREDICTIONS,
    PROCESSED,
    RUNS,
    VALIDATION_FAILED,
    Table,
)
from leafline.sources.shared import Materializer, as_table

ATTEMPTS = Table(
    "attempts",
    {
        "run_id": "string",
        "ordinal": "bigint",
        "path": "string",
        "source_path": "string",
        "filename": "string",
        "size_bytes": "bigint",
        "discovered_at": "timestamp_ntz",
        "validation_error": "string",
        "failure": "string",
        "predicted_class": "string",
        "confidence": "double",
        "model_version": "string",
        "is_low_confidence": "boolean",
        "source_type": "string",
        "notes": "string",
        "processed_at": "timestamp_ntz",
        "review_path": "string",
        "review_error": "string",
        "renamed": "boolean",
        "destination": "string",
        "archive_path": "string",
        "move_error": "string",
    },
)

MOVES = Table(
    "file_moves",
    {
        "file_id": "bigint",
        "run_id": "string",
        "destination": "string",
        "archive_path": "string",
    },
    key=("file_id",),
    by_run_day=True,
    looked_up_by="destination",
)

# Paths in the processed folder reported by a stream. Later files must not reuse these names.
OCCUPIED_PATHS = Table(
    "occupied_paths", {"path": "string"}, key=("path",), looked_up_by="path"
)

RESULTS = Table(
    "results",
    {
        "filename": "string",
        "status": "string",
        "stage": "string",
        "error": "string",
        "predicted_class": "string",
        "confidence": "double",
        "is_low_confidence": "boolean",
        "review_flagged": "boolean",
        "move_status": "string",
        "move_error": "string",
    },
)

# Error expression for each stage, in stage order. A failed copy to the review folder counts as a prediction failure.
_STAGE_ERRORS = {
    "validate": "validation_error",
    "predict": "coalesce(failure, review_error)",
    "move": "move_error",
}
_FAILED_STAGES = "array_compact(array({}))".format(
    ", ".join(
        f"if({error} IS NULL, NULL, struct('{stage}' AS stage, {error} AS error_message))"
        for stage, error in _STAGE_ERRORS.items()
    )
)

_IS_SCORED = "(confidence IS NOT NULL)"
_IS_FLAGGED = "(is_low_confidence IS TRUE AND review_error IS NULL)"
_IS_SUCCESSFUL = f"(coalesce({', '.join(_STAGE_ERRORS.values())}) IS NULL)"


def expand_repeated_attempts(
    first_attempts_df: DataFrame, manifest_df: DataFrame
) -> DataFrame:
    """Return one attempt per row (``ordinal``, ``path``) of a manifest that may contain duplicate paths.

    A file that could not be moved stays in place and has the same outcome each time. Any other file is
    moved by its first attempt, so later attempts fail validation and the move with a not-found error.
    """
    attempts_df = manifest_df.join(
        first_attempts_df.withColumnRenamed("ordinal", "first_ordinal"), "path"
    )
    is_already_moved = (col("ordinal") > col("first_ordinal")) & isnotnull(
        "destination"
    )
    columns_to_clear = (
        "size_bytes",
        "failure",
        "review_error",
        "destination",
        "archive_path",
        *PREDICTION_FIELDS,
    )
    overrides = {name: when(~is_already_moved, col(name)) for name in columns_to_clear}
    for name in ("validation_error", "move_error"):
        overrides[name] = when(is_already_moved, not_found_error()).otherwise(col(name))
    return attempts_df.withColumns(overrides).drop("first_ordinal")


def with_id_offsets(attempts_df: DataFrame, keep: Materializer = as_table) -> DataFrame:
    """Add running counts of files, predictions, flags and errors, up to and including each attempt.

    Adding a table's last id turns these offsets into ids, so a single sort generates ids for all four tables.
    """
    increment_sql = {
        "files_so_far": "1",
        "predictions_so_far": f"int({_IS_SCORED})",
        "flags_so_far": f"int({_IS_FLAGGED})",
        "errors_so_far": " + ".join(
            f"int({error} IS NOT NULL)" for error in _STAGE_ERRORS.values()
        ),
    }
    increments = {name: expr(sql) for name, sql in increment_sql.items()}
    return with_running_totals(attempts_df, ["ordinal", "path"], increments, keep)


def build_file_records(numbered_df: DataFrame, last_file_id: int) -> DataFrame:
    """Build one file record per attempt, with its final status. A failed move does not affect the status."""
    return FILES.conform(
        numbered_df,
        file_id=f"files_so_far + {last_file_id}",
        original_path="path",
        extension=paths.extension("path"),
        file_size_bytes="size_bytes",
        processed_at="if(validation_error IS NULL, greatest(processed_at, discovered_at), NULL)",
        status=f"""CASE WHEN {_STAGE_ERRORS["validate"]} IS NOT NULL THEN '{VALIDATION_FAILED}'
            WHEN {_STAGE_ERRORS["predict"]} IS NOT NULL THEN '{PREDICTION_FAILED}' ELSE '{PROCESSED}' END""",
    )


def build_prediction_records(
    numbered_df: DataFrame, last_prediction_id: int, last_file_id: int
) -> DataFrame:
    """Build one prediction record per scored attempt, even if a later step failed."""
    return PREDICTIONS.conform(
        numbered_df.filter(_IS_SCORED),
        prediction_id=f"predictions_so_far + {last_prediction_id}",
        file_id=f"files_so_far + {last_file_id}",
    )


def build_error_records(
    numbered_df: DataFrame, last_error_id: int, now: datetime
) -> DataFrame:
    """Build one error record per failed stage of each attempt, with ids in stage order."""
    failed_df = numbered_df.filter(f"NOT {_IS_SUCCESSFUL}")
    errors_df = failed_df.selectExpr(
        "*", f"posexplode(reverse({_FAILED_STAGES})) AS (later_errors, failed_stage)"
    )
    return ERRORS.conform(
        errors_df.select("*", "failed_stage.*"),
        error_id=f"errors_so_far - later_errors + {last_error_id}",
        created_at=time_literal(now),
    )


def build_flag_records(
    numbered_df: DataFrame, last_review_id: int, last_file_id: int, threshold: float
) -> DataFrame:
    """Build one pending flag per low-confidence attempt whose image was copied to the review folder."""
    return FLAGS.conform(
        to_pending_flags(
            numbered_df.filter(_IS_FLAGGED), threshold, col("processed_at")
        ),
        review_id=f"flags_so_far + {last_review_id}",
        file_id=f"files_so_far + {last_file_id}",
    )


def build_move_records(numbered_df: DataFrame, last_file_id: int) -> DataFrame:
    """Build one record per moved file with its destination, so renamed files can be located by ``file_id``."""
    return MOVES.conform(
        numbered_df.filter("destination IS NOT NULL"),
        file_id=f"files_so_far + {last_file_id}",
    )


def to_pending_flags(
    predictions_df: DataFrame, threshold: float, created_at: Column
) -> DataFrame:
    """Add pending flag columns to low-confidence predictions, using the predicted class as the suggested label."""
    return predictions_df.withColumns(
        {
            "reason": review_reason(col("confidence"), threshold),
            "suggested_label": col("predicted_class"),
            "human_label": lit(None).cast("string"),
            "status": lit(PENDING),
            "created_at": created_at,
            "reviewed_at": lit(None).cast("timestamp_ntz"),
        }
    )


def with_result_columns(attempts_df: DataFrame) -> DataFrame:
    """Add the ``RESULTS`` columns, which report each attempt's outcome to the caller of the run.

    ``stage`` is the first stage that failed. If only the move failed, the prediction is retained.
    """
    error_sql = f"coalesce({_STAGE_ERRORS['validate']}, {_STAGE_ERRORS['predict']})"
    stage_cases = " ".join(
        f"WHEN {sql} IS NOT NULL THEN '{stage}'" for stage, sql in _STAGE_ERRORS.items()
    )
    prediction_exprs = {
        name: name for name in ("predicted_class", "confidence", "is_low_confidence")
    }
    prediction_exprs["review_flagged"] = _IS_FLAGGED
    result_exprs = {
        "status": f"if({_IS_SUCCESSFUL}, '{PROCESSED}', 'failed')",
        "stage": f"CASE {stage_cases} END",
        "error": error_sql,
        **{
            name: f"if({error_sql} IS NULL, {sql}, NULL)"
            for name, sql in prediction_exprs.items()
        },
    }
    return attempts_df.withColumns(
        {name: expr(sql) for name, sql in result_exprs.items()}
        | {"move_status": move_status()}
    )


def move_status() -> Column:
    """Return a column that is ``failed`` if ``move_error`` is set and ``moved`` otherwise."""
    return expr("if(move_error IS NULL, 'moved', 'failed')")


def build_run_records(
    attempts_df: DataFrame, run_ids_df: DataFrame, started_at: datetime, now: datetime
) -> DataFrame:
    """Build one record per run in ``run_ids_df``, including runs with no attempts.

    The mean confidence covers successful files only. Confidences are summed as integer ten-thousandths,
    so the result is deterministic regardless of task completion order.
    """
    scale = 10**CONFIDENCE_DECIMALS
    counters_df = (
        attempts_df.selectExpr(
            "run_id",
            "path",
            f"if({_IS_SUCCESSFUL}, bigint(rint(confidence * {scale})), NULL) AS units",
        )
        .unionByName(run_ids_df.select("run_id"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(count("path"), count("units"), F.sum("units"))
        .toDF("run_id", "total_files", "successful_files", "units")
    )
    return RUNS.conform(
        counters_df,
        started_at=time_literal(started_at),
        finished_at=time_literal(now),
        failed_files="total_files - successful_files",
        avg_confidence=f"coalesce(rint(try_divide(units, successful_files)) / {scale}, 0)",
        notes="NULL",
    )
