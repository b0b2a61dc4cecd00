"""File and error history reports: audit trails, retries, throughput and filename frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    max_by,
    pmod,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from leafline.functions.text import strip_to_null
from leafline.functions.times import MICROS_PER_SECOND, micros_between
from leafline.operators.keyed import latest, aggregate_by_key
from leafline.operators.ordering import exact_median
from leafline.operators.trends import explode_following_days
from leafline.schemas import FAILED_STATUSES, Lineage

_SKETCH_BITS = 14
_BUCKETS_PER_FREQUENT_NAME = 64


def file_audit_trail(lineage: Lineage) -> DataFrame:
    """Return each file with its run start time and a summary of its predictions, flags and errors.

    Errors have no file id and are joined on run and filename, so files with the same name in a run
    share the same error count.
    """
    prediction_stats_df = lineage.predictions.groupBy("file_id").agg(
        count("*").alias("prediction_count"),
        max_by("predicted_class", "prediction_id").alias("last_class"),
    )
    flag_stats_df = lineage.flags.groupBy("file_id").agg(
        count("*").alias("flag_count"),
        max_by("status", "review_id").alias("last_flag_status"),
    )
    error_counts_df = aggregate_by_key(
        lineage.errors, ["run_id", "filename"], count("*").alias("name_error_count")
    )
    run_starts_df = lineage.runs.select(
        "run_id", col("started_at").alias("run_started_at")
    )
    return (
        lineage.files.join(prediction_stats_df, "file_id", "left")
        .join(flag_stats_df, "file_id", "left")
        .join(run_starts_df, "run_id", "left")
        .join(error_counts_df, ["run_id", "filename"], "left")
        .select(
            "file_id",
            "run_id",
            "filename",
            "status",
            "run_started_at",
            "prediction_count",
            "flag_count",
            "last_class",
            "last_flag_status",
            "name_error_count",
        )
        .fillna(0, ["prediction_count", "flag_count", "name_error_count"])
    )


def retry_candidates(files_df: DataFrame) -> DataFrame:
    """Return the paths whose latest attempt failed, with the number of consecutive failures.

    A camera may upload to the same path indefinitely, creating a hot key, so attempts are aggregated
    rather than sorted.
    """
    is_failed = col("status").isin(*FAILED_STATUSES)
    attempts_df = files_df.filter(isnotnull("original_path"))
    failing_paths_df = aggregate_by_key(
        attempts_df,
        ["original_path"],
        count("*").alias("attempts"),
        F.max("file_id").alias("last"),
        F.max(when(is_failed, None).otherwise(col("file_id"))).alias("last_good"),
    ).filter("last IS DISTINCT FROM last_good")
    streaks_df = (
        attempts_df.filter(is_failed)
        .join(failing_paths_df, "original_path")
        .filter("last_good IS NULL OR file_id > last_good")
    )
    latest_attempt = latest(["file_id"], "run_id", "status")
    return aggregate_by_key(
        streaks_df,
        ["original_path"],
        *(
            latest_attempt[name].alias(f"last_{name}")
            for name in ("file_id", "run_id", "status")
        ),
        F.max("attempts").alias("attempts"),
        count("*").alias("failures_in_a_row"),
    )


def compute_daily_throughput(files_df: DataFrame) -> DataFrame:
    """Compute the file count, total bytes, failure rate and median processing latency per discovery date."""
    dated_df = files_df.filter(isnotnull("discovered_at")).withColumns(
        {
            "discovery_date": col("discovered_at").cast("date"),
            "micros": micros_between(col("discovered_at"), col("processed_at")),
        }
    )
    daily_df = dated_df.groupBy("discovery_date").agg(
        count("*").alias("file_count"),
        zeroifnull(F.sum("file_size_bytes")).alias("total_bytes"),
        (count_if(col("status").isin(*FAILED_STATUSES)) / count("*")).alias(
            "failure_rate"
        ),
    )
    median_micros_df = exact_median(dated_df, "discovery_date", "micros")
    median_seconds_df = median_micros_df.select(
        "discovery_date", (col("median") / MICROS_PER_SECOND).alias("median_seconds")
    )
    return daily_df.join(median_seconds_df, "discovery_date", "left")


def summarize_errors(errors_df: DataFrame) -> DataFrame:
    """Aggregate the error log by stage and ``kind``, the message prefix before the first colon."""
    error_kind = strip_to_null(substring_index("error_message", ":", 1))
    return errors_df.groupBy("stage", error_kind.alias("kind")).agg(
        count("*").alias("error_count"),
        count_distinct("run_id").alias("run_count"),
        count_distinct("filename").alias("filename_count"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )


def distinct_filenames(files_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct filename counts, to about 1%, per day and over a trailing window (a week by default).

    Builds one HyperLogLog sketch per day and merges them over the window, so no filenames are shuffled.
    """
    daily_sketches_df = (
        files_df.dropna(subset=["discovered_at", "filename"])
        .groupBy(col("discovered_at").cast("date").alias("day"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("filename"), _SKETCH_BITS).alias("names"),
        )
    )
    is_same_day = col("day") == col("discovery_date")
    return (
        daily_sketches_df.withColumn(
            "discovery_date", explode_following_days("day", 0, window_days - 1)
        )
        .groupBy("discovery_date")
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("attempts"),
            F.max(when(is_same_day, hll_sketch_estimate("names"))).alias("names_day"),
            hll_sketch_estimate(hll_union_agg("names")).alias("names_week"),
        )
        .filter(col("attempts").isNotNull())
    )


def frequent_filenames(files_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the filenames that account for at least ``min_share`` of all attempts, with their exact ``count``.

    Most filenames are unique, so a direct count would shuffle nearly every row. A first pass counts a fixed
    number of hash buckets instead, since a frequent filename must fall in a frequent bucket. At most
    ``1 / min_share`` buckets qualify, so they are broadcast and only their filenames are counted.
    """
    bucket = pmod(xxhash64("filename"), round(_BUCKETS_PER_FREQUENT_NAME / min_share))
    filenames_df = files_df.filter(col("filename").isNotNull()).select(
        "filename", bucket.alias("bucket")
    )
    min_count = F.sum("count").over(Window.partitionBy()) * lit(min_share).cast(
        "decimal(12,11)"
    )
    is_frequent = col("count") >= col("least")
    buckets_df = (
        filenames_df.groupBy("bucket")
        .count()
        .withColumn("least", min_count)
        .filter(is_frequent)
        .drop("count")
    )
    counts_df = (
        filenames_df.join(broadcast(buckets_df), "bucket")
        .groupBy("filename", "least")
        .count()
    )
    return counts_df.filter(is_frequent).drop("least")
