"""Idempotent jobs that export work for human review and import the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leafline.functions.times import utc_now
from leafline.operators import sheets
from leafline.operators.decisions import (
    APPLIED,
    get_applied_updates,
    build_flag_updates,
    validate_decisions,
)
from leafline.operators.review_outcomes import corrected_labels
from leafline.operators.review_queue import (
    LABELLING_SHEET,
    labelling_sheet,
    build_missing_flags,
)
from leafline.schemas import DECISIONS, FLAGS, PREDICTIONS, Lineage, Table
from leafline.settings import DEFAULT_THRESHOLD
from leafline.sources import exports, partitions
from leafline.sources.changes import TableChange, filter_by_selection
from leafline.sources.shared import as_table, temporary_tables
from leafline.sources.store import Snapshot, TableStore, retry_on_conflict

IMPORTED_DECISIONS = Table(
    "imported_decisions",
    {
        **DECISIONS.columns,
        "label": "string",
        "outcome": "string",
        "times_sent": "bigint",
    },
    key=("decision_id",),
)

CORRECTED_LABELS = Table(
    "corrected_labels",
    {
        "file_id": "bigint",
        "predicted_class": "string",
        "human_label": "string",
        "final_label": "string",
        "label_source": "string",
    },
    key=("file_id",),
)


def export_labelling_sheet(lineage: Lineage, destination: str) -> bool:
    """Replace the CSV sheet at ``destination``. With no rows to export, archive the old sheet and return False."""
    sheet = labelling_sheet(lineage)
    if sheet is None:
        exports.archive_export(lineage.flags.sparkSession, destination)
    else:
        exports.export_table(sheet, destination)
    return sheet is not None


@retry_on_conflict
def apply_decisions(store: TableStore, decisions: DataFrame) -> None:
    """Close pending flags that have a valid decision. Predictions are not modified."""
    snapshot = store.snapshot()
    with temporary_tables(store.spark) as materialize:
        store.commit(
            snapshot,
            [
                TableChange(
                    FLAGS,
                    update=materialize(
                        build_flag_updates(
                            _read_flags_in_id_ranges(snapshot, decisions), decisions
                        )
                    ),
                )
            ],
        )


def _read_flags_in_id_ranges(snapshot: Snapshot, decisions: DataFrame) -> DataFrame:
    """Read flags, pruned to the id-range partitions that the decisions reference."""
    return snapshot.read(
        FLAGS,
        partitions.prune_partitions_by_ids(
            snapshot.partitions(FLAGS), FLAGS, decisions
        ),
    )


@retry_on_conflict
def import_decisions(store: TableStore, decisions: DataFrame) -> DataFrame:
    """Apply decisions, record each with its outcome in the same commit, and return the outcomes.

    Previously imported decisions are skipped.
    """
    snapshot = store.snapshot()
    new_decisions = decisions.join(
        snapshot.read(IMPORTED_DECISIONS), "decision_id", "left_anti"
    )
    validated = as_table(
        IMPORTED_DECISIONS.conform(
            validate_decisions(
                _read_flags_in_id_ranges(snapshot, decisions), new_decisions
            )
        )
    )
    store.commit(
        snapshot,
        [
            TableChange(FLAGS, update=get_applied_updates(validated)),
            TableChange(IMPORTED_DECISIONS, validated),
        ],
    )
    return validated


def import_decision_sheets(
    store: TableStore, source: str, line_end: str | None = "\n"
) -> DataFrame:
    """Run ``import_decisions`` on CSV input with the ``DECISIONS`` schema."""
    return import_decisions(
        store, exports.read_csv(store.spark, source, DECISIONS.schema, line_end)
    )


@retry_on_conflict
def import_labelling_sheet(
    store: TableStore, sheet: str, line_end: str | None = None
) -> DataFrame:
    """Import completed labelling sheets, closing their flags and inserting closed flags for unflagged files.

    Each edited line is recorded with its outcome in ``SHEET_LINES`` in the same commit, and
    returned. Re-importing a sheet is a no-op.
    """
    snapshot = store.snapshot()
    now = utc_now()
    is_applied = col("outcome") == APPLIED
    with temporary_tables(store.spark) as materialize:
        edited_lines = materialize(
            sheets.filter_edited_lines(
                exports.read_csv(store.spark, sheet, LABELLING_SHEET.schema, line_end)
            )
        )
        existing_lines = snapshot.read(sheets.SHEET_LINES)
        unapplied = filter_by_selection(
            edited_lines,
            LABELLING_SHEET.conform(existing_lines.filter(is_applied)),
            keep=False,
        )
        validated = as_table(
            sheets.validate_sheet_lines(
                unapplied, snapshot.read(FLAGS), snapshot.read(PREDICTIONS)
            )
        )
    flag_change = TableChange(
        FLAGS,
        sheets.build_manual_flags(validated, snapshot.last_id(FLAGS), now),
        update=sheets.closed_flags(validated, now),
    )
    newly_rejected = filter_by_selection(
        validated.filter(~is_applied),
        LABELLING_SHEET.conform(existing_lines),
        keep=False,
    )
    store.commit(
        snapshot,
        [
            flag_change,
            TableChange(
                sheets.SHEET_LINES, validated.filter(is_applied).union(newly_rejected)
            ),
        ],
    )
    return validated


def read_quarantined_decisions(store: TableStore) -> DataFrame:
    """Return imported decisions that were not applied, with the reason in ``outcome``."""
    return store.read(IMPORTED_DECISIONS).filter(col("outcome") != APPLIED)


@retry_on_conflict
def backfill_flags(
    store: TableStore, predictions: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Insert and return the missing review flags for ``predictions`` at the given confidence threshold."""
    snapshot = store.snapshot()
    missing_flags = build_missing_flags(
        predictions, snapshot.read(FLAGS), threshold, snapshot.last_id(FLAGS), utc_now()
    )
    store.commit(snapshot, [TableChange(FLAGS, missing_flags)])
    return missing_flags


@retry_on_conflict
def publish_corrected_labels(lineage: Lineage, store: TableStore) -> DataFrame:
    """Overwrite ``CORRECTED_LABELS`` with each file's best known label and return the table."""
    snapshot = store.snapshot()
    overwrite = TableChange(
        CORRECTED_LABELS,
        corrected_labels(lineage),
        drop=snapshot.partitions(CORRECTED_LABELS),
    )
    return store.commit(snapshot, [overwrite]).read(CORRECTED_LABELS)
