"""Monitoring tables maintained by streaming queries.

Each is a streaming aggregation whose updated rows are upserted. Those rows hold totals rather than
increments, so replaying a micro-batch is idempotent. There are no watermarks: late data is always
counted, at the cost of state that grows with the number of keys and is therefore kept on disk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from leafline.functions.confidence import is_low_confidence
from leafline.functions.times import floor_time, parse_iso
from leafline.operators.decisions import refusal
from leafline.operators.keyed import union_all
from leafline.operators.review_queue import pending
from leafline.operators.scoring import get_failure_reason, with_normalized_confidence
from leafline.operators.trends import daily_trends
from leafline.schemas import DECISIONS, FLAGS, MODEL_OUTPUTS, PREDICTIONS, Table
from leafline.session import ROCKSDB_STATE_CONFIG, defaults
from leafline.settings import DEFAULT_THRESHOLD
from leafline.sources.changes import TableChange
from leafline.sources.shared import temporary_tables
from leafline.sources.store import TableStore, retry_on_conflict
from leafline.streaming.triggers import start_stream

DAILY_TRENDS = Table(
    "daily_trends",
    {
        "prediction_date": "date",
        "predicted_class": "string",
        "prediction_count": "bigint",
        "low_confidence_predictions": "bigint",
        "avg_confidence": "double",
    },
    key=("prediction_date", "predicted_class"),
)

MODEL_HEALTH = Table(
    "model_health",
    {
        "hour_start": "timestamp_ntz",
        "model_version": "string",
        "outputs": "bigint",
        "failures": "bigint",
        "low_confidence": "bigint",
        "avg_confidence": "double",
    },
    key=("hour_start", "model_version"),
)

REVIEW_QUEUE = Table(
    "review_queue",
    {
        "review_id": "bigint",
        "run_id": "string",
        "file_id": "bigint",
        "suggested_label": "string",
        "created_at": "timestamp_ntz",
        "refused_decisions": "bigint",
    },
    key=("review_id",),
    by_id_range=True,
)


def maintain_daily_trends(
    predictions: DataFrame, store: TableStore, interval_seconds: float | None = None
) -> StreamingQuery:
    """Keep ``DAILY_TRENDS`` up to date from a stream of predictions."""
    return _start_upsert_stream(
        daily_trends(predictions), DAILY_TRENDS, store, interval_seconds
    )


def maintain_model_health(
    outputs: DataFrame,
    store: TableStore,
    interval_seconds: float | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Keep ``MODEL_HEALTH`` up to date from a stream of raw model outputs, deduplicated by ``output_id``.

    Outputs with an unparseable timestamp are grouped under a null hour.
    """
    parsed_outputs = with_normalized_confidence(outputs).select(
        "output_id",
        "model_version",
        parse_iso(col("emitted_at")).alias("emitted_time"),
        when(get_failure_reason().isNull(), col("confidence")).alias("confidence"),
    )
    hourly_metrics = (
        _deduplicate_stream(parsed_outputs, "output_id")
        .groupBy(
            floor_time(col("emitted_time"), 3600).alias("hour_start"), "model_version"
        )
        .agg(
            count("*").alias("outputs"),
            count_if(isnull("confidence")).alias("failures"),
            count_if(is_low_confidence(col("confidence"), threshold)).alias(
                "low_confidence"
            ),
            avg("confidence").alias("avg_confidence"),
        )
    )
    return _start_upsert_stream(hourly_metrics, MODEL_HEALTH, store, interval_seconds)


def maintain_review_queue(
    flags: DataFrame,
    decisions: DataFrame,
    store: TableStore,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Keep ``REVIEW_QUEUE`` up to date: add pending flags, and permanently remove those with a valid decision.

    Both streams feed one aggregation per flag, so a decision counts even if it arrives before its flag.
    """
    flag_details = struct("run_id", "file_id", "suggested_label", "created_at").alias(
        "flag"
    )
    checked_decisions = decisions.dropna(subset="review_id").select(
        "decision_id", "review_id", refusal().isNotNull().alias("refused")
    )
    review_states = (
        union_all(
            [
                pending(flags).select("review_id", flag_details),
                _deduplicate_stream(checked_decisions, "decision_id"),
            ]
        )
        .groupBy("review_id")
        .agg(
            first("flag", ignorenulls=True).alias("flag"),
            count_if("refused").alias("refused_decisions"),
            count_if(~col("refused")).alias("usable_decisions"),
        )
        .select("*", "flag.*")
    )
    is_queued = isnotnull("flag") & (col("usable_decisions") == 0)
    return _start_upsert_stream(
        review_states, REVIEW_QUEUE, store, interval_seconds, is_queued
    )


class Monitor(NamedTuple):
    """A monitoring table and the function that starts its query, given one stream per source table."""

    table: Table
    start: Callable[..., StreamingQuery]
    sources: tuple[Table, ...]


MONITORS = {
    DAILY_TRENDS.name: Monitor(DAILY_TRENDS, maintain_daily_trends, (PREDICTIONS,)),
    MODEL_HEALTH.name: Monitor(MODEL_HEALTH, maintain_model_health, (MODEL_OUTPUTS,)),
    REVIEW_QUEUE.name: Monitor(REVIEW_QUEUE, maintain_review_queue, (FLAGS, DECISIONS)),
}


def _deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, including across restarts.

    Streaming deduplication has no map-side combine. Each Arrow batch is therefore deduplicated
    before the shuffle, so a heavily redelivered message cannot overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def _start_upsert_stream(
    totals: DataFrame,
    table: Table,
    store: TableStore,
    interval_seconds: float | None,
    retain_if: Column | None = None,
) -> StreamingQuery:
    """Start a query that upserts updated rows of ``totals`` and deletes those that no longer satisfy ``retain_if``."""

    @retry_on_conflict
    def upsert(updates: DataFrame) -> None:
        retained = updates if retain_if is None else updates.filter(retain_if)
        store.commit(
            store.snapshot(),
            [TableChange(table, retained, remove=[updates.select(*table.key)])],
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_tables(store.spark) as materialize:
            upsert(materialize(batch_df))

    with defaults(totals.sparkSession, ROCKSDB_STATE_CONFIG):
        return start_stream(
            totals,
            process_batch,
            f"{store.root}/streams/{table.name}",
            interval_seconds,
            "update",
        )
