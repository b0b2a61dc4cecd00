"""CLI command implementations. Each method's name and docstring become the command's name and help text."""

from __future__ import annotations

import json
import secrets
import signal
import threading
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from leafline.functions.times import time_literal, utc_now
from leafline.models import audit, calibration, evaluation
from leafline.operators import predictions
from leafline.operators.decisions import APPLIED
from leafline.plans import history as history_jobs
from leafline.plans import merging, reporting, review
from leafline.plans.batch import BatchJob
from leafline.plans.corrections import write_back_corrections
from leafline.plans.model_outputs import ingest_model_outputs
from leafline.plans.predict import create_manifest, predict_paths
from leafline.plans.training import train_package
from leafline.plans.views import VIEWS
from leafline.schemas import (
    DECISIONS,
    MODEL_OUTPUTS,
    PATH_MANIFEST,
    PREDICTIONS,
    STORAGE_ENTRIES,
)
from leafline.settings import Settings
from leafline.sources import exports, filesystem
from leafline.sources.folders import FolderStorage
from leafline.sources.store import TableStore
from leafline.sources.tables import read_lineage, stream_table
from leafline.streaming.arrivals import ArrivalScheduler
from leafline.streaming.monitors import MODEL_HEALTH, MONITORS
from leafline.streaming.scheduled import schedule_inbox, schedule_report
from leafline.streaming.triggers import stop_between_batches
from leafline.streaming.watcher import InboxWatcher


class Commands:
    """Command handlers that run against the configured image storage, table store and output directory."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.storage = FolderStorage(spark, settings.storage_root)
        self.store = TableStore(spark, settings.store_dir)
        self._watcher_dir = f"{self.store.root}/streams/watcher"

    def init(self, history: str | None) -> None:
        """Create the lineage store. Existing data is kept."""
        self.store.create()
        if history is not None:
            history_jobs.load_history(
                self.store, dict(read_lineage(self.spark, history).tables())
            )
        _print_json({"store": self.store.root})

    def predict(self, paths: Sequence[str]) -> int:
        """Score images without recording or moving them. Exits with 1 if any cannot be scored."""
        scored_df = predict_paths(self.storage, self._manifest(paths), self.settings)
        rows = [row.asDict() for row in scored_df.orderBy("path").take(len(paths))]
        _print_json(rows)
        return int(any(row["error"] is not None for row in rows))

    def run(
        self,
        input_dir: str | None,
        paths: list[str] | None,
        manifest: str | None,
        archive: bool,
        follow_links: bool,
        run_id: str | None,
    ) -> None:
        """Score, flag and route a folder or list of images, and record the results as one run."""
        if follow_links and (paths or manifest):
            raise ValueError("Links are followed only in a run over a whole folder")
        if paths is not None:
            run = self._job().run_paths(
                self._manifest(paths), run_id=run_id, archive=archive
            )
        elif manifest is not None:
            manifest_df = self.spark.read.schema(PATH_MANIFEST.schema).parquet(manifest)
            run = self._job().run_paths(manifest_df, run_id=run_id, archive=archive)
        else:
            folder = self.storage.relative(
                self.settings.inbox_dir if input_dir is None else input_dir
            )
            run = self._job().run_folder(
                folder, run_id=run_id, archive=archive, follow_links=follow_links
            )
        _print_json(json.loads(filesystem.read_text(run.summary_path)))

    def watch(self, stable_seconds: float, poll_seconds: float) -> None:
        """Watch the inbox and ingest each upload once it has stopped changing. Runs until interrupted."""
        watcher = InboxWatcher.ingesting(self._job(), self._watcher_dir, stable_seconds)
        _await_termination(
            *watcher.follow(watcher.polls_of(self.storage), poll_seconds)
        )

    def uploads(self, view: str, rows: int, csv: str | None) -> None:
        """Print or export the upload state tracked by the inbox watcher."""
        _show_or_export(
            getattr(InboxWatcher(self.spark, self._watcher_dir), view)().orderBy(1, 2),
            rows,
            csv,
        )

    def schedule(self, job: str, interval_seconds: float, run_once: bool) -> None:
        """Process the inbox, or report on the latest run, at a fixed interval until interrupted."""
        if job == "inbox":
            query = schedule_inbox(self._job(), interval_seconds, run_once=run_once)
        else:
            query = schedule_report(
                self.store,
                self.settings.outputs_dir,
                interval_seconds,
                run_once=run_once,
            )
        if query is not None:
            _await_termination(query)

    def ingest_arrivals(
        self, data_dir: str, interval_seconds: int, run_once: bool
    ) -> None:
        """Ingest images appended to a storage table, recording one run per interval."""
        arrivals_df = stream_table(self.spark, data_dir, STORAGE_ENTRIES)
        scheduler = ArrivalScheduler(
            arrivals_df,
            self.store,
            self.settings.outputs_dir,
            interval_seconds,
            self.settings,
        )
        _await_termination(scheduler.start(run_once=run_once))

    def ingest_outputs(self, location: str) -> None:
        """Merge the raw outputs of an external model into the history."""
        outputs_df = self.spark.read.schema(MODEL_OUTPUTS.schema).parquet(location)
        ingest_model_outputs(
            self.store, outputs_df, self.settings.low_confidence_threshold
        )

    def merge_history(self, location: str) -> None:
        """Import runs from another site's store, or from its five <table>.parquet files, assigning new ids."""
        outcomes_df = merging.merge_history(
            self.store, merging.read_history(self.spark, location)
        )
        _print_json(dict(outcomes_df.groupBy("outcome").count().collect()))

    def report(self, run_id: str | None) -> None:
        """Write the summary, text report, tables and charts for one run."""
        report = reporting.export_run_report(
            self.store.lineage(), self.settings.outputs_dir, run_id
        )
        _print_json(report and {"run_id": report.run_id, **report.locations()})

    def report_all(self) -> None:
        """Write the summary, text report and charts for every run, plus charts for the full history."""
        reporting.export_all_reports(self.store.lineage(), self.settings.outputs_dir)

    def show(self, view: str, run_id: str | None, rows: int, csv: str | None) -> None:
        """Print or export one of the built-in analytics views."""
        _show_or_export(VIEWS[view](self.store.lineage().of_run(run_id)), rows, csv)

    def search(
        self,
        text: str,
        predicted_class: str,
        min_confidence: float,
        rows: int,
        csv: str | None,
    ) -> None:
        """Print or export the predictions that match by file name or class, newest first."""
        lineage = self.store.lineage()
        details_df = predictions.get_prediction_details(
            lineage.predictions, lineage.files
        )
        matches_df = predictions.filter_predictions(
            details_df, text, predicted_class, min_confidence
        )
        sorted_df = predictions.sort_newest_first(
            predictions.with_match_count(matches_df)
        )
        _show_or_export(predictions.with_display_columns(sorted_df), rows, csv)

    def sql(
        self, statement: str, parameters: Sequence[object], rows: int, csv: str | None
    ) -> None:
        """Print or export the result of a Spark SQL query over the five lineage tables."""
        _show_or_export(
            history_jobs.run_sql(self.store.lineage(), statement, parameters), rows, csv
        )

    def audit_predictions(self, rows: int, csv: str | None) -> None:
        """Print or export predictions that are inconsistent with the current threshold and built-in model."""
        lineage = self.store.lineage()
        threshold = self.settings.low_confidence_threshold
        _show_or_export(
            audit.audit_predictions(lineage.predictions, lineage.files, threshold),
            rows,
            csv,
        )

    def advise_thresholds(
        self, least_accuracy: float, rows: int, csv: str | None
    ) -> None:
        """Print or export the recommended review threshold and resulting review workload per model version."""
        lineage = self.store.lineage()
        calibration_df = calibration.calibrate_confidence(
            lineage.flags, lineage.predictions
        )
        _show_or_export(
            calibration.recommend_thresholds(
                calibration_df, lineage.predictions, least_accuracy
            ),
            rows,
            csv,
        )

    def monitor(
        self,
        table: str,
        data_dir: str,
        interval_seconds: float | None,
        rows: int,
        csv: str | None,
    ) -> None:
        """Incrementally update a monitoring table from streaming Parquet sources, then print or export it."""
        monitor = MONITORS[table]
        # Use a separate store so that the monitor's frequent commits never conflict with run commits.
        store = TableStore(self.spark, f"{self.store.root}/monitors/{table}")
        streams = [
            stream_table(self.spark, data_dir, source) for source in monitor.sources
        ]
        options = (
            {"threshold": self.settings.low_confidence_threshold}
            if monitor.table == MODEL_HEALTH
            else {}
        )
        _await_termination(monitor.start(*streams, store, interval_seconds, **options))
        _show_or_export(
            store.read(monitor.table).orderBy(*monitor.table.key), rows, csv
        )

    def export_sheet(self, destination: str) -> None:
        """Export the labelling sheet as CSV, unless there is nothing to review."""
        _print_json(
            {
                "written": review.export_labelling_sheet(
                    self.store.lineage(), destination
                )
            }
        )

    def import_sheet(self, sheet: str) -> None:
        """Apply the labels and statuses from a completed labelling sheet, and print counts by outcome."""
        outcome_counts_df = (
            review.import_labelling_sheet(self.store, sheet).groupBy("outcome").count()
        )
        _print_json(dict(outcome_counts_df.collect()))

    def decide(self, review_id: int, label: str, status: str) -> int:
        """Close one pending review flag. Exits with 1 if the decision is rejected."""
        values = secrets.randbits(63), review_id, label, status, time_literal(utc_now())
        decision_df = DECISIONS.conform(
            self.spark.range(1).select(*map(lit, values)).toDF(*DECISIONS.columns)
        )
        outcome = review.import_decisions(self.store, decision_df).first().outcome
        _print_json({"review_id": review_id, "outcome": outcome})
        return int(outcome != APPLIED)

    def backfill_flags(self) -> None:
        """Backfill missing review flags for predictions below the current threshold."""
        added_df = review.backfill_flags(
            self.store,
            self.store.read(PREDICTIONS),
            self.settings.low_confidence_threshold,
        )
        _print_json({"flags_added": added_df.count()})

    def file_corrections(self, corrected_dir: str | None) -> None:
        """Copy each reviewer-labelled image to its label's folder, and print counts by outcome."""
        folder = self.storage.relative(corrected_dir or self.settings.corrected_dir)
        outcomes_df = write_back_corrections(
            self.store, self.storage, folder, self.settings
        )
        _print_json(dict(outcomes_df.groupBy("outcome").count().collect()))

    def evaluate_models(self, location: str, rows: int, csv: str | None) -> None:
        """Evaluate the model versions in a table of raw outputs against reviewer labels, and save their metadata."""
        outputs_df = self.spark.read.schema(MODEL_OUTPUTS.schema).parquet(location)
        metrics_df = evaluation.evaluate_candidates(
            outputs_df, self.store.lineage(), f"{self.settings.outputs_dir}/models"
        )
        _show_or_export(
            metrics_df.orderBy(desc("accuracy"), "model_version"), rows, csv
        )

    def train(self, package_dir: str, model_version: str) -> None:
        """Train a colour model on the corrected images and save it as a new model package."""
        result = train_package(self.storage, package_dir, model_version, self.settings)
        _print_json({"labels": result.model.labels, **result.facts})

    def purge_runs(self, before: datetime) -> None:
        """Delete runs that started before the given time, along with all their records."""
        history_jobs.purge_runs(self.store, before)

    def purge_failed_files(self) -> None:
        """Delete the records of failed files, along with their predictions and flags."""
        _print_json(
            dict(
                history_jobs.purge_failed_files(self.store)
                .groupBy("table_name")
                .count()
                .collect()
            )
        )

    def compact(self) -> None:
        """Compact the small files that each run adds to the lineage tables into a few large files."""
        history_jobs.compact(self.store)

    def unused_folders(self) -> None:
        """List the store's folders that are no longer referenced by any table."""
        for folder in history_jobs.unused_folders(self.store):
            print(folder)

    def _manifest(self, paths: Sequence[str]) -> DataFrame:
        return create_manifest(self.spark, map(self.storage.relative, paths))

    def _job(self) -> BatchJob:
        return BatchJob(
            self.storage, self.store.create(), self.settings.outputs_dir, self.settings
        )


def _await_termination(*queries: StreamingQuery) -> None:
    """Block until a query ends or fails, or SIGINT or SIGTERM is received, then stop all queries.

    The queries resume where they left off on the next start.
    """
    stop_event = threading.Event()
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not stop_event.is_set() and not any(
            query.awaitTermination(1) for query in queries
        ):
            pass
    finally:
        for query in queries:
            stop_between_batches(query)
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _show_or_export(df: DataFrame, rows: int, csv: str | None) -> None:
    if csv is None:
        df.show(rows, truncate=False)
    else:
        exports.export_table(df, csv)


def _print_json(value: object) -> None:
    print(
        json.dumps(
            value,
            indent=2,
            sort_keys=True,
            default=lambda timestamp: f"{timestamp.isoformat()}+00:00",
        )
    )
