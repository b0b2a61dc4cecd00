"""Queries that run a streaming job over all input in the data directory and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from leafline.queries.sql_parts import (
    RUN_COUNTERS,
    WITH_IMAGES,
    WITH_OBSERVATIONS,
    WITH_OUTPUTS,
    strip_whitespace,
)
from leafline.queries.workspace import (
    create_batch_job,
    create_outputs_dir,
    create_store,
    load_table_storage,
)
from leafline.schemas import (
    DECISIONS,
    DELIVERIES,
    FLAGS,
    MODEL_OUTPUTS,
    OBSERVATIONS,
    PREDICTIONS,
    STORAGE_ENTRIES,
)
from leafline.sources.shared import scratch_dir
from leafline.sources.tables import stream_table
from leafline.streaming import monitors
from leafline.streaming.arrivals import ArrivalScheduler
from leafline.streaming.watcher import InboxWatcher


def _run_inbox_watcher(spark: SparkSession, data_dir: str) -> InboxWatcher:
    return InboxWatcher(spark, scratch_dir(spark, "watcher")).catch_up(
        stream_table(spark, data_dir, OBSERVATIONS)
    )


def observe_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log of inbox file creations, modifications and deletions."""
    watcher = InboxWatcher(spark, scratch_dir(spark, "watcher"))
    watcher.start_intake(stream_table(spark, data_dir, OBSERVATIONS)).awaitTermination()
    return watcher.events()


OBSERVE_INBOX_SQL = f"""{WITH_OBSERVATIONS}
SELECT path, row_number() OVER (PARTITION BY path ORDER BY turn) AS sequence,
    CASE WHEN signature IS NULL THEN 'vanished' WHEN previous IS NULL THEN 'created' ELSE 'modified' END AS event,
    observed_at, size_bytes, mtime_ns
FROM looks WHERE changed"""


def stable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads released for ingestion after their size and mtime were stable for three seconds."""
    return _run_inbox_watcher(spark, data_dir).settled()


STABLE_FILES_SQL = f"""{WITH_OBSERVATIONS}
SELECT path, since AS stable_since, observed_at AS ready_at, size_bytes, mtime_ns FROM released"""


def unsettled_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads that are still pending because they never stabilized."""
    return _run_inbox_watcher(spark, data_dir).pending()


UNSETTLED_UPLOADS_SQL = f"""{WITH_OBSERVATIONS}
SELECT path, min(observed_at) OVER (PARTITION BY path) AS first_seen, since AS last_change_at,
    observed_at AS last_seen, size_bytes, mtime_ns
FROM looks ANTI JOIN released USING (path)
QUALIFY turn = max(turn) OVER (PARTITION BY path) AND signature IS NOT NULL"""


def process_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths whose re-uploads were ignored because each path is queued at most once."""
    return _run_inbox_watcher(spark, data_dir).ignored_uploads()


PROCESS_ONCE_SQL = f"""{WITH_OBSERVATIONS}
SELECT path, released.observed_at AS ready_at, count(DISTINCT looks.signature) AS ignored_versions,
    min(looks.observed_at) AS first_ignored_at, max(looks.observed_at) AS last_ignored_at
FROM looks JOIN released USING (path)
WHERE looks.turn > released.turn AND looks.signature <> released.signature GROUP BY ALL"""


def overturned_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file releases that were based on incomplete data and invalidated by late-arriving observations."""
    watcher = InboxWatcher(spark, scratch_dir(spark, "watcher"))
    return watcher.catch_up(stream_table(spark, data_dir, DELIVERIES)).overturned()


OVERTURNED_RELEASES_SQL = r"""
WITH delivered AS (
    SELECT path, observed_at, size_bytes, mtime_ns, min(delivered_at) AS delivered_at,
        CASE WHEN size_bytes IS NOT NULL AND mtime_ns IS NOT NULL THEN [size_bytes, mtime_ns] END AS signature
    FROM observation_deliveries WHERE regexp_full_match(path, 'inbox/[^/]+\.(?i:png|jpg|jpeg)') GROUP BY ALL
), known AS (
    SELECT *, row_number() OVER in_order AS turn, lag(signature) OVER in_order AS previous
    FROM (SELECT DISTINCT path, delivered_at AS known_at FROM delivered) JOIN delivered USING (path)
    WHERE delivered_at <= known_at
    WINDOW in_order AS (PARTITION BY path, known_at ORDER BY observed_at, size_bytes NULLS FIRST, mtime_ns NULLS FIRST)
), ready AS (
    FROM known QUALIFY signature = previous AND observed_at - INTERVAL 3 SECOND >= max(observed_at)
        FILTER (signature IS DISTINCT FROM previous) OVER (PARTITION BY path, known_at ORDER BY turn)
), made AS (
    SELECT DISTINCT ON (path) * FROM ready ORDER BY known_at, turn
), final AS (
    SELECT DISTINCT ON (path) * FROM ready
    WHERE known_at = (SELECT max(delivered_at) FROM delivered WHERE path = ready.path) ORDER BY turn
)
SELECT path,
    CASE WHEN final.turn IS NULL THEN 'never_stable' WHEN final.signature <> made.signature THEN 'other_version'
        WHEN final.observed_at > made.observed_at THEN 'too_early' END AS verdict,
    made.known_at AS released_at, made.observed_at AS ready_at, made.size_bytes, made.mtime_ns,
    final.observed_at AS final_ready_at, final.size_bytes AS final_size_bytes, final.mtime_ns AS final_mtime_ns
FROM made LEFT JOIN final USING (path) WHERE verdict IS NOT NULL"""


def watched_inbox_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each upload once it is stable and return the per-file results from the lineage tables."""
    job = create_batch_job(spark, load_table_storage(spark, data_dir))
    watcher = InboxWatcher.ingesting(job, scratch_dir(spark, "watcher"))
    watcher.catch_up(stream_table(spark, data_dir, OBSERVATIONS))
    lineage = job.store.lineage()
    return (
        lineage.files.withColumnsRenamed(
            {"original_path": "path", "status": "file_status"}
        )
        .join(watcher.releases(), "path", "left")
        .join(
            lineage.predictions.select("file_id", "predicted_class", "confidence"),
            "file_id",
            "left",
        )
        .join(lineage.flags.select("file_id", "review_id"), "file_id", "left")
        .withColumn("review_flagged", isnotnull("review_id"))
        .select(
            "path",
            "ready_at",
            "run_id",
            "file_status",
            "predicted_class",
            "confidence",
            "review_flagged",
        )
    )


WATCHED_INBOX_INGEST_SQL = f"""{WITH_IMAGES}
SELECT path, ready_at, if(readable, 'processed', 'validation_failed') AS file_status, predicted_class,
    confidence, coalesce(confidence < 0.6, false) AS review_flagged
FROM ({STABLE_FILES_SQL}) JOIN inbox USING (path)"""


def scheduled_inbox_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new inbox files in 30-second cycles and return the run metrics for each cycle."""
    scheduler = ArrivalScheduler(
        stream_table(spark, data_dir, STORAGE_ENTRIES),
        create_store(spark),
        create_outputs_dir(spark),
    )
    scheduler.start(run_once=True).awaitTermination()
    output_columns = [
        "cycle_at",
        "run_id",
        "total_files",
        "successful_files",
        "failed_files",
        "avg_confidence",
    ]
    return scheduler.cycles().select(output_columns)


SCHEDULED_INBOX_INGEST_SQL = f"""{WITH_IMAGES},
arrivals AS (
    SELECT *, make_timestamp((epoch_us(modified_at) + 29999999) // 30000000 * 30000000) AS arrives FROM inbox
)
SELECT cycle_at, {RUN_COUNTERS}
FROM (SELECT DISTINCT arrives AS cycle_at FROM arrivals)
JOIN arrivals ON arrives = cycle_at OR (locked AND arrives < cycle_at)
GROUP BY cycle_at"""


def stream_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trends table, incrementally updated from the predictions stream."""
    store = create_store(spark)
    monitors.maintain_daily_trends(
        stream_table(spark, data_dir, PREDICTIONS), store
    ).awaitTermination()
    return store.read(monitors.DAILY_TRENDS)


STREAM_DAILY_TRENDS_SQL = """
SELECT processed_at::DATE AS prediction_date, predicted_class, count(*) AS prediction_count,
    count(*) FILTER (is_low_confidence) AS low_confidence_predictions, avg(confidence) AS avg_confidence
FROM predictions WHERE processed_at IS NOT NULL GROUP BY ALL"""


def stream_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending review queue, incrementally updated from the flag and decision streams."""
    store = create_store(spark)
    flags_stream, decisions_stream = (
        stream_table(spark, data_dir, table) for table in (FLAGS, DECISIONS)
    )
    monitors.maintain_review_queue(
        flags_stream, decisions_stream, store
    ).awaitTermination()
    return store.read(monitors.REVIEW_QUEUE)


STREAM_REVIEW_QUEUE_SQL = f"""
SELECT review_id, run_id, file_id, suggested_label, created_at,
    (SELECT count(DISTINCT decision_id) FROM review_decisions WHERE review_id = f.review_id) AS refused_decisions
FROM review_flags f
WHERE status = 'pending' AND NOT EXISTS (
    FROM review_decisions
    WHERE review_id = f.review_id AND status IN ('reviewed', 'rejected') AND {strip_whitespace("human_label")} <> ''
)"""


def stream_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly output, failure and confidence metrics per model version, updated from the outputs stream."""
    store = create_store(spark)
    monitors.maintain_model_health(
        stream_table(spark, data_dir, MODEL_OUTPUTS), store
    ).awaitTermination()
    return store.read(monitors.MODEL_HEALTH)


STREAM_MODEL_HEALTH_SQL = f"""{WITH_OUTPUTS}
SELECT date_trunc('hour', emitted_time) AS hour_start, model_version, count(*) AS outputs,
    count(*) FILTER (failed) AS failures, count(*) FILTER (NOT failed AND confidence < 0.6) AS low_confidence,
    avg(confidence) FILTER (NOT failed) AS avg_confidence
FROM outputs GROUP BY ALL"""
