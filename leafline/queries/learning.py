"""Queries that calibrate, train and evaluate models using human review outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from leafline.models.calibration import calibrate_confidence, recommend_thresholds
from leafline.models.evaluation import evaluate_candidates
from leafline.models.package import load_classifier
from leafline.models.pixel_models import PixelClassifier
from leafline.models.priority import predict_overturn_probabilities
from leafline.operators.keyed import union_all
from leafline.plans.predict import predict_folder
from leafline.plans.training import train_package
from leafline.queries.review import CORRECTED_LABELS_SQL
from leafline.queries.sql_parts import label
from leafline.queries.workspace import load_table_storage
from leafline.schemas import FLAGS, MODEL_OUTPUTS, PREDICTIONS
from leafline.settings import Settings
from leafline.sources.shared import scratch_dir
from leafline.sources.tables import read_lineage, read_table, read_tables

PIXEL_MODEL_VERSION = "pixel-v1"


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model version's accuracy as a monotonically non-decreasing function of confidence."""
    return calibrate_confidence(*read_tables(spark, data_dir, FLAGS, PREDICTIONS))


def recommended_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review threshold at which each model version reaches 80% accuracy, and the resulting workload."""
    flags, predictions = read_tables(spark, data_dir, FLAGS, PREDICTIONS)
    return recommend_thresholds(calibrate_confidence(flags, predictions), predictions)


def review_priority_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that review overturns the suggested label, for pending and reviewed flags."""
    return predict_overturn_probabilities(
        *read_tables(spark, data_dir, FLAGS, PREDICTIONS)
    )


def candidate_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model version's raw outputs on reviewed files, using the current predictions as a baseline."""
    outputs = read_table(spark, data_dir, MODEL_OUTPUTS)
    return evaluate_candidates(
        outputs, read_lineage(spark, data_dir), scratch_dir(spark, "models")
    )


CANDIDATE_MODEL_EVALUATION_SQL = f"""
WITH judged AS (
    SELECT model_version, human_label AS truth, failure IS NOT NULL OR payload IS NULL AS failed,
        if(failed, NULL, {label("payload.predicted_class")}) AS answer,
        answer IS NOT DISTINCT FROM truth AS is_right,
        {label("labels.predicted_class")} IS NOT DISTINCT FROM truth AS was_right
    FROM (SELECT DISTINCT ON (model_version, file_id) * FROM model_outputs ORDER BY output_id DESC)
    JOIN ({CORRECTED_LABELS_SQL}) labels USING (file_id)
    WHERE model_version IS NOT NULL AND human_label IS NOT NULL
), classes AS (
    SELECT model_version, 2 * count(*) FILTER (is_right) / (count(*)
        + (SELECT count(*) FROM judged WHERE model_version = own.model_version AND answer = own.truth)) AS f1
    FROM judged own GROUP BY model_version, truth
)
SELECT model_version, count(*) AS files, count(*) FILTER (failed) AS failures, avg(is_right::INT) AS accuracy,
    avg(was_right::INT) AS incumbent_accuracy, count(*) FILTER (is_right AND NOT was_right) AS wins,
    count(*) FILTER (was_right AND NOT is_right) AS losses,
    (SELECT avg(f1) FROM classes WHERE model_version = judged.model_version) AS macro_f1
FROM judged GROUP BY model_version"""


def pixel_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a pixel model, and return its inbox predictions and held-out predictions for labelled images."""
    storage = load_table_storage(spark, data_dir)
    training_result = train_package(
        storage, scratch_dir(spark, "model"), PIXEL_MODEL_VERSION
    )
    inbox = predict_folder(
        storage,
        Settings(),
        PixelClassifier(training_result.model, review_undecodable=True),
    )
    scored = union_all([inbox.filter(isnull("error")), training_result.held_out])
    return scored.select(
        "path", "label", "predicted_class", "confidence", "is_low_confidence"
    )


def packaged_model_inference(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score the inbox with the configured model package, returning a prediction or an error per image.

    If ``model_path`` is omitted, a package is first trained on the images with corrected labels.
    """
    storage = load_table_storage(spark, data_dir)
    if model_path is None:
        model_path = scratch_dir(spark, "model")
        train_package(storage, model_path, PIXEL_MODEL_VERSION)
    settings = Settings(use_stub_model=False, model_path=model_path)
    return predict_folder(storage, settings, load_classifier(spark, settings))
