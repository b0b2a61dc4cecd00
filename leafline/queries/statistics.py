"""Aggregations over stored predictions: class counts, confidence metrics and daily trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import classes, confidence, trends
from leafline.queries.sql_parts import TOP_DISEASES_CTE
from leafline.schemas import PREDICTIONS
from leafline.sources.tables import read_table


def disease_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per disease, most frequent first."""
    counts_df = classes.disease_counts(read_table(spark, data_dir, PREDICTIONS))
    return counts_df.orderBy(classes.most_frequent_first())


DISEASE_COUNTS_SQL = """
SELECT predicted_class, count(*) AS count FROM predictions WHERE lower(predicted_class) <> 'healthy' GROUP BY ALL
ORDER BY count DESC, predicted_class"""


def top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent diseases per run."""
    return classes.top_classes(read_table(spark, data_dir, PREDICTIONS))


TOP_CLASSES_SQL = f"WITH {TOP_DISEASES_CTE} FROM top_diseases"


def healthy_vs_diseased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return healthy and diseased counts and shares per run, plus a rollup row with a null ``run_id``."""
    return classes.healthy_vs_diseased(read_table(spark, data_dir, PREDICTIONS))


HEALTHY_VS_DISEASED_SQL = """
SELECT run_id,
    count(*) FILTER (lower(predicted_class) = 'healthy') AS healthy,
    count(*) FILTER (lower(predicted_class) <> 'healthy') AS diseased,
    healthy / nullif(count(predicted_class), 0) AS healthy_share,
    diseased / nullif(count(predicted_class), 0) AS diseased_share
FROM predictions GROUP BY ROLLUP (run_id)"""


def average_confidence_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean confidence and prediction count per class, most frequent first."""
    class_stats_df = confidence.average_confidence_by_class(
        read_table(spark, data_dir, PREDICTIONS)
    )
    return class_stats_df.orderBy(classes.most_frequent_first("prediction_count"))


AVERAGE_CONFIDENCE_BY_CLASS_SQL = """
SELECT predicted_class, avg(confidence) AS avg_confidence, count(*) AS prediction_count
FROM predictions WHERE predicted_class IS NOT NULL GROUP BY ALL
ORDER BY prediction_count DESC, predicted_class"""


def low_confidence_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-confidence rate and mean confidence per run, plus a rollup row with a null ``run_id``."""
    return confidence.low_confidence_rate(read_table(spark, data_dir, PREDICTIONS))


LOW_CONFIDENCE_RATE_SQL = """
SELECT run_id, count(*) AS total_predictions, count(*) FILTER (is_low_confidence) AS low_confidence_predictions,
    low_confidence_predictions / greatest(total_predictions, 1) AS low_confidence_rate,
    coalesce(avg(confidence), 0) AS mean_confidence
FROM predictions GROUP BY ROLLUP (run_id)"""


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per class in 20 equal-width confidence bins."""
    return confidence.confidence_histogram(read_table(spark, data_dir, PREDICTIONS))


CONFIDENCE_HISTOGRAM_SQL = """
SELECT predicted_class, bin::INT AS bin, (bin - 1) / 20 AS lower_edge, bin / 20 AS upper_edge,
    count(*) AS prediction_count
FROM predictions JOIN generate_series(1, 20) AS bins(bin)
    ON confidence >= (bin - 1) / 20 AND (confidence < bin / 20 OR (bin = 20 AND confidence = 1))
GROUP BY ALL"""


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 5th, 50th and 95th confidence percentiles per model version and class."""
    return confidence.confidence_quantiles(read_table(spark, data_dir, PREDICTIONS))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions that each threshold from 5% to 100% would flag for review, per model version."""
    return confidence.threshold_sweep(read_table(spark, data_dir, PREDICTIONS))


THRESHOLD_SWEEP_SQL = """
SELECT model_version, threshold_percent, count(*) AS scored,
    count(*) FILTER (confidence < threshold_percent / 100) AS flagged, flagged / scored AS flagged_rate,
    count(*) FILTER (confidence < threshold_percent / 100 AND is_low_confidence IS NOT TRUE) AS newly_flagged
FROM (SELECT *, unnest(generate_series(5, 100, 5))::INT AS threshold_percent FROM predictions)
WHERE confidence IS NOT NULL GROUP BY model_version, threshold_percent"""


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between model versions on the files that both scored."""
    return confidence.compare_model_versions(read_table(spark, data_dir, PREDICTIONS))


MODEL_VERSION_COMPARISON_SQL = """
WITH answers AS (
    SELECT DISTINCT ON (file_id, model_version) * FROM predictions
    WHERE model_version IS NOT NULL AND predicted_class IS NOT NULL
    ORDER BY processed_at DESC NULLS LAST, prediction_id DESC
)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS shared_files,
    count(*) FILTER (a.predicted_class = b.predicted_class) AS agreeing_files,
    agreeing_files / shared_files AS agreement_rate, avg(abs(a.confidence - b.confidence)) AS mean_confidence_gap
FROM answers a JOIN answers b ON a.file_id = b.file_id AND a.model_version < b.model_version
GROUP BY version_a, version_b"""


def predictions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per day and class, ordered by date and then class."""
    counts_df = trends.count_daily_predictions(read_table(spark, data_dir, PREDICTIONS))
    return counts_df.orderBy("prediction_date", "predicted_class")


PREDICTIONS_OVER_TIME_SQL = """
SELECT processed_at::DATE AS prediction_date, predicted_class, count(*) AS prediction_count
FROM predictions WHERE processed_at IS NOT NULL GROUP BY ALL
ORDER BY prediction_date, predicted_class NULLS FIRST"""


def low_confidence_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily low-confidence rate, ordered by date."""
    return trends.low_confidence_trend(
        read_table(spark, data_dir, PREDICTIONS)
    ).orderBy("prediction_date")


LOW_CONFIDENCE_TREND_SQL = """
SELECT processed_at::DATE AS prediction_date, count(*) AS total_predictions,
    count(*) FILTER (is_low_confidence) AS low_confidence_predictions,
    low_confidence_predictions / total_predictions AS low_confidence_rate,
    low_confidence_rate * 100 AS low_confidence_percent
FROM predictions WHERE processed_at IS NOT NULL GROUP BY prediction_date
ORDER BY prediction_date"""


def disease_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disease's daily share, with an alert when it is at least twice the trailing 7-day baseline."""
    return trends.compute_disease_alerts(read_table(spark, data_dir, PREDICTIONS))


DISEASE_TREND_ALERTS_SQL = """
WITH counts AS (
    SELECT processed_at::DATE AS day, predicted_class, count(*) AS n FROM predictions
    WHERE processed_at IS NOT NULL AND predicted_class IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT sum(n) FROM counts WHERE day = c.day) AS total,
        (SELECT sum(n) FROM counts WHERE c.day - day BETWEEN 1 AND 7) AS total_before,
        (SELECT coalesce(sum(n), 0) FROM counts
            WHERE c.day - day BETWEEN 1 AND 7 AND predicted_class = c.predicted_class) AS n_before
    FROM counts c WHERE lower(predicted_class) <> 'healthy'
)
SELECT day AS prediction_date, predicted_class, n AS prediction_count, n / total AS share,
    n_before / total_before AS baseline_share,
    coalesce(n >= 10 AND n * total_before >= 2 * n_before * total, false) AS is_alert
FROM compared"""
