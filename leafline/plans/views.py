"""Registry of named lineage views, sorted for display, for ad hoc queries and dashboards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from leafline.models.calibration import calibrate_confidence
from leafline.models.priority import build_prioritized_queue
from leafline.operators import (
    classes,
    confidence,
    files,
    integrity,
    predictions,
    reports,
    review_outcomes,
    review_queue,
    runs,
    trends,
)
from leafline.schemas import Lineage

VIEWS: dict[str, Callable[[Lineage], DataFrame]] = {
    "totals": runs.overview_totals,
    "runs": runs.run_level_summaries,
    "recent_runs": lambda lineage: runs.recent_runs(lineage.runs),
    "latest_run": lambda lineage: runs.latest_run_summary(
        lineage.runs, lineage.predictions
    ),
    "failures": lambda lineage: runs.failure_counts(
        lineage.runs, lineage.errors
    ).orderBy("run_id"),
    "errors": lambda lineage: files.summarize_errors(lineage.errors).orderBy(
        desc("error_count")
    ),
    **reports.REPORT_TABLES,
    "classes": lambda lineage: predictions.get_distinct_classes(lineage.predictions),
    "top_classes": lambda lineage: classes.top_classes(lineage.predictions).orderBy(
        "run_id", "position"
    ),
    "alerts": lambda lineage: trends.compute_disease_alerts(lineage.predictions)
    .filter("is_alert")
    .orderBy("prediction_date"),
    "confidences": lambda lineage: predictions.get_confidence_distribution(
        lineage.predictions
    ),
    "confidence_quantiles": lambda lineage: confidence.confidence_quantiles(
        lineage.predictions
    ).orderBy(1, 2),
    "low_confidence_rate": lambda lineage: confidence.low_confidence_rate(
        lineage.predictions
    ).orderBy("run_id"),
    "threshold_sweep": lambda lineage: confidence.threshold_sweep(
        lineage.predictions
    ).orderBy(1, 2),
    "model_agreement": lambda lineage: confidence.compare_model_versions(
        lineage.predictions
    ).orderBy(1, 2),
    "calibration": lambda lineage: calibrate_confidence(
        lineage.flags, lineage.predictions
    ).orderBy(1, 2),
    "pending_reviews": review_queue.pending_reviews,
    "prioritized_reviews": lambda lineage: build_prioritized_queue(
        lineage.flags, lineage.predictions
    ),
    "unflagged": review_queue.unflagged_low_confidence,
    "review_confusion": lambda lineage: review_outcomes.review_confusion(
        lineage.flags
    ).orderBy(1, 2),
    "review_backlog": lambda lineage: review_outcomes.review_backlog(
        lineage.flags
    ).orderBy("review_date"),
    "corrected_labels": review_outcomes.corrected_labels,
    "audit_trail": files.file_audit_trail,
    "retry_candidates": lambda lineage: files.retry_candidates(lineage.files),
    "distinct_filenames": lambda lineage: files.distinct_filenames(
        lineage.files
    ).orderBy("discovery_date"),
    "frequent_filenames": lambda lineage: files.frequent_filenames(
        lineage.files
    ).orderBy(desc("count")),
    "throughput": lambda lineage: files.compute_daily_throughput(lineage.files).orderBy(
        "discovery_date"
    ),
    "integrity_violations": integrity.integrity_violations,
    "counter_audit": lambda lineage: integrity.audit_run_counters(
        lineage.runs, lineage.files
    ),
}
