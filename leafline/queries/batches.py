"""Queries that run batch jobs over the image table and build their lineage records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from leafline.functions.times import new_run_id, time_literal, utc_now
from leafline.models.classifiers import FilenameClassifier
from leafline.operators import lineage, routing
from leafline.operators.keyed import union_all
from leafline.operators.ordering import get_max_id
from leafline.operators.scoring import score_images
from leafline.plans.reporting import export_run_report
from leafline.plans.staging import StagingBatch
from leafline.queries.images import SELECT_INPUT_PATHS_SQL
from leafline.queries.sql_parts import RUN_COUNTERS, WITH_IMAGES
from leafline.queries.workspace import (
    create_batch_job,
    create_outputs_dir,
    create_store,
    load_table_storage,
)
from leafline.schemas import ERRORS, FILES, PATH_MANIFEST, PREDICTIONS, RUNS, Table
from leafline.settings import DEFAULT_EXTENSIONS, Settings
from leafline.sources import exports
from leafline.sources.shared import materialize
from leafline.sources.storage import is_image_file
from leafline.sources.tables import read_table

# A second input folder, in addition to the inbox.
FIELD_CARDS = "field_cards"


def _build_inbox_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processing attempts for an inbox run without routing files or writing to the store."""
    storage = load_table_storage(spark, data_dir)
    settings = Settings()
    now = utc_now()
    images = storage.images_in(settings.inbox_dir, settings.supported_extensions)
    run_columns = {
        "run_id": lit(new_run_id()),
        "ordinal": lit(0),
        "discovered_at": time_literal(now),
    }
    scored = score_images(
        images.withColumns(run_columns), FilenameClassifier(), settings, now
    )
    return lineage.with_id_offsets(materialize(storage.transfer(scored)))


def _last_id(spark: SparkSession, data_dir: str, table: Table) -> int:
    return get_max_id(read_table(spark, data_dir, table), *table.key)


def file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the file records for an inbox run, with IDs starting after the current maximum."""
    return lineage.build_file_records(
        _build_inbox_attempts(spark, data_dir), _last_id(spark, data_dir, FILES)
    )


FILE_RECORDS_SQL = f"""{WITH_IMAGES}
SELECT (SELECT coalesce(max(file_id), 0) FROM run_files) + row_number() OVER (ORDER BY path) AS file_id,
    path AS original_path, filename, extension, size_bytes AS file_size_bytes,
    if(readable, 'processed', 'validation_failed') AS status
FROM inbox"""


def prediction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prediction records for an inbox run, referencing its new file records."""
    last_ids = (_last_id(spark, data_dir, table) for table in (PREDICTIONS, FILES))
    return lineage.build_prediction_records(
        _build_inbox_attempts(spark, data_dir), *last_ids
    )


PREDICTION_RECORDS_SQL = f"""{WITH_IMAGES}
SELECT (SELECT coalesce(max(prediction_id), 0) FROM predictions) + row_number() OVER (ORDER BY path)
        AS prediction_id,
    (SELECT coalesce(max(file_id), 0) FROM run_files) + attempt AS file_id,
    predicted_class, confidence, 'stub-v1' AS model_version, confidence < 0.6 AS is_low_confidence, source_type
FROM (SELECT *, row_number() OVER (ORDER BY path) AS attempt FROM inbox) WHERE readable"""


def error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the error records for an inbox run, one row per file and failed stage."""
    last_error_id = _last_id(spark, data_dir, ERRORS)
    return lineage.build_error_records(
        _build_inbox_attempts(spark, data_dir), last_error_id, utc_now()
    )


ERROR_RECORDS_SQL = f"""{WITH_IMAGES},
failures AS (
    SELECT path, filename, 'validate' AS stage, 'Invalid image file: ' || path AS error_message
    FROM inbox WHERE NOT readable
    UNION ALL
    SELECT path, filename, 'move', 'File is held by another process: ' || path FROM inbox WHERE locked
)
SELECT (SELECT coalesce(max(error_id), 0) FROM run_errors) + row_number() OVER (ORDER BY path, stage DESC)
    AS error_id, filename, stage, error_message
FROM failures"""


def route_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination of each file in both input folders, as staged for the move tasks."""
    storage = load_table_storage(spark, data_dir)
    processed_dir = Settings.processed_dir
    entries = union_all(map(storage.entries_in, (Settings.inbox_dir, FIELD_CARDS)))
    files = entries.filter(is_image_file(DEFAULT_EXTENSIONS)).select(
        "path", "is_locked", lit(0).alias("ordinal")
    )
    mark_taken = partial(storage.mark_taken, folders=[processed_dir])
    routes = StagingBatch(create_store(spark), new_run_id()).stage(
        "routed",
        lambda: routing.plan_moves(
            routing.number_duplicate_names(files), mark_taken, processed_dir, utc_now()
        ),
        accept=partial(routing.stamps_are_free, mark_taken=mark_taken),
    )
    move_status = lineage.move_status().alias("move_status")
    return storage.transfer(routes).select(
        "path", move_status, "renamed", "destination"
    )


ROUTE_PROCESSED_FILES_SQL = f"""{WITH_IMAGES}
SELECT path, if(locked, 'failed', 'moved') AS move_status,
    CASE WHEN NOT locked THEN 'processed/' || filename IN (SELECT path FROM entries)
        OR row_number() OVER (PARTITION BY filename, locked ORDER BY path) > 1 END AS renamed
FROM images WHERE folder IN ('inbox', 'field_cards')"""


def manifest_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the path manifest in order, including duplicates, and return each entry's outcome."""
    job = create_batch_job(spark, load_table_storage(spark, data_dir))
    results = lineage.with_result_columns(
        job.run_paths(read_table(spark, data_dir, PATH_MANIFEST)).attempts()
    )
    output_columns = [
        "ordinal",
        "path",
        "status",
        "stage",
        "error",
        "predicted_class",
        "confidence",
        "move_status",
    ]
    return results.select(output_columns)


MANIFEST_BATCH_RUN_SQL = f"""{WITH_IMAGES},
attempts AS (
    SELECT *, NOT locked AND ordinal > min(ordinal) OVER (PARTITION BY path) AS gone
    FROM ({SELECT_INPUT_PATHS_SQL}) JOIN images USING (path)
)
SELECT ordinal, path, if(successful AND NOT gone, 'processed', 'failed') AS status,
    CASE WHEN gone OR NOT readable THEN 'validate' WHEN locked THEN 'move' END AS stage,
    CASE WHEN gone THEN 'Image file not found: ' WHEN NOT readable THEN 'Invalid image file: ' END || path
        AS error,
    if(gone, NULL, predicted_class) AS predicted_class, if(gone, NULL, confidence) AS confidence,
    if(gone OR locked, 'failed', 'moved') AS move_status
FROM attempts"""


def export_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process both input folders and a nonexistent one, then read back the exported run summaries."""
    job = create_batch_job(spark, load_table_storage(spark, data_dir))
    runs = job.run_folders([Settings.inbox_dir, FIELD_CARDS, "no_such_folder"])
    summaries = union_all(
        run.summary().withColumn(
            "result_count", run.results(exports.JSON).select(count("*")).scalar()
        )
        for run in runs
    )
    return summaries.select("input_dir", *RUNS.columns, "result_count").drop("notes")


EXPORT_BATCH_SUMMARY_SQL = f"""{WITH_IMAGES}
SELECT input_dir, {RUN_COUNTERS}, count(path) AS result_count
FROM (VALUES ('inbox'), ('field_cards'), ('no_such_folder')) AS folders(input_dir)
LEFT JOIN images ON folder = input_dir GROUP BY input_dir"""


def ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: create a store, ingest the inbox, then export and read back the report."""
    job = create_batch_job(spark, load_table_storage(spark, data_dir))
    run = job.run_folder()
    report = export_run_report(
        job.store.lineage(), create_outputs_dir(spark), run.run_id
    )
    return report.summary().select(
        "run_id",
        "total_files",
        "files_discovered",
        "predictions_generated",
        "successful_files",
        "failed_files",
        "errors_logged",
        "average_confidence",
        "low_confidence_rate",
        "review_queue_count",
        col("top_classes.predicted_class").alias("top_classes"),
    )


INGEST_AND_REPORT_SQL = f"""{WITH_IMAGES},
diseases AS (SELECT predicted_class, count(*) AS n FROM inbox WHERE predicted_class <> 'healthy' GROUP BY ALL)
SELECT count(*) AS total_files, count(*) AS files_discovered, count(confidence) AS predictions_generated,
    count(*) FILTER (successful) AS successful_files, count(*) FILTER (NOT successful) AS failed_files,
    count(*) FILTER (NOT readable) + count(*) FILTER (locked) AS errors_logged,
    coalesce(avg(confidence), 0) AS average_confidence,
    coalesce(avg((confidence < 0.6)::INT), 0) AS low_confidence_rate,
    least(count(*) FILTER (confidence < 0.6), 25) AS review_queue_count,
    coalesce((SELECT list(predicted_class ORDER BY n DESC, predicted_class)[:5] FROM diseases), []) AS top_classes
FROM inbox"""
