"""Helpers for starting and stopping streaming queries and scheduling jobs with Spark triggers."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

logger = logging.getLogger(__name__)


def start_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval_seconds: float | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its ID.

    The callback must be idempotent, as a batch may be retried after a restart. Without an interval, the query
    processes all available data and then terminates.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(interval_seconds * 1000)} milliseconds"
        )
    return writer.foreachBatch(process_batch).start()


def stop_between_batches(query: StreamingQuery) -> None:
    """Stop the query after the current micro-batch. Stopping immediately is also safe, but wastes that batch's work."""

    def get_last_batch_id() -> int | None:
        return progress.batchId if (progress := query.lastProgress) else None

    initial_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_batch_id
    ):
        time.sleep(0.01)
    query.stop()


def run_periodically(
    spark: SparkSession,
    interval_seconds: float,
    job: Callable[[int], object],
    checkpoint_dir: str,
) -> StreamingQuery:
    """Call ``job`` with the cycle number at each interval. Failures are logged and do not stop later cycles."""

    def run_job(_: DataFrame, cycle: int) -> None:
        try:
            job(cycle)
        except Exception:
            logger.exception("Cycle %d failed", cycle)

    return start_stream(
        create_tick_stream(spark), run_job, checkpoint_dir, interval_seconds
    )


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that emits one row per trigger, so its batch IDs serve as cycle numbers."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
