"""Evaluate candidate models against reviewer labels and the current predictions before switching models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    lit,
    sort_array,
    when,
)

from leafline.functions.paths import encode_path_segment
from leafline.functions.text import normalize_label
from leafline.operators.keyed import latest, aggregate_by_key
from leafline.operators.review_outcomes import corrected_labels
from leafline.operators.scoring import get_failure_reason
from leafline.schemas import Lineage
from leafline.sources import exports
from leafline.sources.shared import as_table

METADATA_FILE = "evaluation.json"
METRICS = [
    "files",
    "failures",
    "accuracy",
    "incumbent_accuracy",
    "wins",
    "losses",
    "macro_f1",
]


def class_counts(outputs: DataFrame, lineage: Lineage) -> DataFrame:
    """Count outcomes per model version and ground-truth ``label``, using the latest output for each reviewed file.

    ``answered`` counts the files for which the version predicted the label, correctly or not. The incumbent is
    a file's latest stored prediction.
    """
    incumbent = normalize_label("predicted_class").alias("incumbent")
    ground_truth = (
        corrected_labels(lineage)
        .dropna(subset="human_label")
        .select("file_id", "human_label", incumbent)
    )
    has_failed = get_failure_reason().isNotNull()
    predicted_label = when(
        ~has_failed, normalize_label("payload.predicted_class")
    ).alias("answer")
    latest_output = latest(
        ["output_id"], predicted_label, has_failed.alias("has_failed")
    ).alias("newest")
    keys = ["model_version", "file_id"]
    labelled = (
        aggregate_by_key(outputs.dropna(subset=keys), keys, latest_output)
        .select(*keys, "newest.*")
        .join(ground_truth, "file_id")
    )

    is_correct, is_incumbent_correct = (
        col(name).eqNullSafe(col("human_label")) for name in ("answer", "incumbent")
    )
    conditions = {
        "files": lit(True),
        "failures": col("has_failed"),
        "correct": is_correct,
        "incumbent_correct": is_incumbent_correct,
        "wins": is_correct & ~is_incumbent_correct,
        "losses": is_incumbent_correct & ~is_correct,
    }
    # Each file counts towards its true label and, if different, its predicted label.
    exploded = labelled.withColumn(
        "label", explode(array_distinct(array_compact(array("human_label", "answer"))))
    )
    is_true_label, is_predicted_label = (
        col("label") == col(name) for name in ("human_label", "answer")
    )
    counts = (
        count_if(is_true_label & condition).alias(name)
        for name, condition in conditions.items()
    )
    return exploded.groupBy("model_version", "label").agg(
        *counts, count_if(is_predicted_label).alias("answered")
    )


def compute_version_metrics(counts: DataFrame) -> DataFrame:
    """Aggregate ``class_counts`` into ``METRICS`` and ``answered_classes`` per model version.

    ``wins`` counts files only the candidate classifies correctly; ``losses`` counts those only the incumbent does.
    """
    f1 = when(col("files") > 0, 2 * col("correct") / (col("files") + col("answered")))

    def sum_column(name: str) -> Column:
        return F.sum(name).alias(name)

    return counts.groupBy("model_version").agg(
        *map(sum_column, ("files", "failures")),
        (F.sum("correct") / F.sum("files")).alias("accuracy"),
        (F.sum("incumbent_correct") / F.sum("files")).alias("incumbent_accuracy"),
        *map(sum_column, ("wins", "losses")),
        avg(f1).alias("macro_f1"),
        sort_array(collect_list(when(col("answered") > 0, col("label")))).alias(
            "answered_classes"
        ),
    )


def evaluate_candidates(
    outputs: DataFrame, lineage: Lineage, models_dir: str
) -> DataFrame:
    """Write each version's results to ``<models_dir>/<version>/evaluation.json`` and return its ``METRICS``."""
    metrics = as_table(compute_version_metrics(class_counts(outputs, lineage)))
    path = concat_ws(
        "/", encode_path_segment("model_version"), lit(METADATA_FILE)
    ).alias("path")
    body = exports.json_document({name: col(name) for name in metrics.columns}).alias(
        "body"
    )
    exports.write_documents(metrics.select(path, body), models_dir)
    return metrics.select("model_version", *METRICS)
