"""Detect when an upload has stopped changing, based on repeated observations of its path.

A file's *signature* is its size and modification time; if either is null, the file is absent. A
*state interval* is a run of consecutive observations with the same signature, or with the file absent.
Observations are ordered in a skew-safe way, so a constantly rewritten path does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from leafline.functions.times import MICROS_PER_SECOND, add_micros, unix_micros
from leafline.operators.keyed import aggregate_by_key, union_all
from leafline.operators.ordered_groups import MAX, SUM, build_group_windows
from leafline.schemas import DELIVERIES, OBSERVATIONS, Table

DEFAULT_STABLE_SECONDS = 3.0

SIGNATURE_COLUMNS = ["size_bytes", "mtime_ns"]
OBSERVATION_ORDER = ["observed_at", *SIGNATURE_COLUMNS]

# Each interval starts with its ``event`` at ``since``. If the file is absent when first observed,
# that interval has a null event and sequence 0.
FILE_STATE_INTERVALS = Table(
    "stretches",
    {
        "path": "string",
        "sequence": "bigint",
        "event": "string",
        "size_bytes": "bigint",
        "mtime_ns": "bigint",
        "since": "timestamp_ntz",
        "ready_at": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
    },
    key=("path", "sequence"),
)


def is_present() -> Column:
    """Return whether a row's signature shows that the file exists."""
    return isnotnull("size_bytes") & isnotnull("mtime_ns")


def wait_micros(stable_seconds: float) -> int:
    """Return the wait in microseconds, at least 1 so an observation or its duplicate cannot confirm itself."""
    return max(1, round(stable_seconds * MICROS_PER_SECOND))


def build_state_intervals(
    observations: DataFrame, stable_seconds: float = DEFAULT_STABLE_SECONDS
) -> DataFrame:
    """Group consecutive observations into ``FILE_STATE_INTERVALS``.

    ``ready_at`` is the first observation at which the signature had been unchanged for ``stable_seconds``.
    Elapsed time without a confirming observation does not make a file ready.
    """
    agg_exprs = [
        *(
            F.max(when(col("begins"), col(name))).alias(name)
            for name in SIGNATURE_COLUMNS
        ),
        bool_or(isnull("previous")).alias("was_gone"),
        F.min("observed_at").alias("since"),
        F.min(when(col("is_ready"), col("observed_at"))).alias("ready_at"),
        F.max("observed_at").alias("last_seen"),
    ]
    event = (
        when(col("sequence") == 0, None)
        .when(~is_present(), "vanished")
        .when(col("was_gone"), "created")
        .otherwise("modified")
    )
    parts = _with_stability_state(OBSERVATIONS.conform(observations), stable_seconds)
    return FILE_STATE_INTERVALS.conform(
        union_all(part.groupBy("path", "sequence").agg(*agg_exprs) for part in parts),
        event=event,
    )


def summarize_path_observations(
    deliveries: DataFrame, stable_seconds: float
) -> DataFrame:
    """Aggregate observations into one compact row per path, enough to update a running stability timer.

    ``release`` is the first observation that is ready based on this input alone. ``lead`` holds the first
    interval's observations, up to the first ready one, and ``is_unbroken`` is true if no other interval follows.
    ``since`` is the start of the last interval. ``is_orderly`` is true if no observation arrived out of order.
    Timestamps are Unix epoch microseconds.
    """
    time_sources = {
        "ready_at": "observed_at",
        "released_at": "delivered_at",
        "stable_since": "clock",
    }
    ready_at, *other_times = (
        unix_micros(col(source)).alias(name) for name, source in time_sources.items()
    )
    agg_exprs = {
        "first_seen": "min(look.ready_at)",
        "last_seen": "max(look).ready_at",
        "since": "max(look).stable_since",
        **{name: f"max(look).{name}" for name in SIGNATURE_COLUMNS},
        "release": "min(look) FILTER (WHERE is_ready)",
        "lead": """if(min(sequence) = 1, array_compact(array_append(
            sort_array(collect_list(look) FILTER (WHERE sequence = 1 AND NOT is_ready)),
            min(look) FILTER (WHERE sequence = 1 AND is_ready))), NULL)""",
        "is_unbroken": "bool_and(sequence = 1)",
        "first_delivered": "min(look.released_at)",
        "last_delivered": "max(look.released_at)",
        "is_orderly": "bool_and(delivered_at <=> last_delivery)",
    }
    parts = _with_stability_state(
        DELIVERIES.conform(deliveries),
        stable_seconds,
        last_delivery=(MAX, col("delivered_at")),
    )
    grouped_parts = (
        part.withColumn(
            "look", struct(ready_at, *SIGNATURE_COLUMNS, *other_times)
        ).groupBy("path")
        for part in parts
    )
    return union_all(
        grouped.agg(*(expr(sql).alias(name) for name, sql in agg_exprs.items()))
        for grouped in grouped_parts
    )


def _with_stability_state(
    observations: DataFrame, stable_seconds: float, **running_aggs: tuple
) -> list[DataFrame]:
    """Add the interval's ``sequence`` and start time (``clock``), plus ``begins`` and ``is_ready``, to each row."""
    signature = when(is_present(), struct(SIGNATURE_COLUMNS))
    observed_at = col("observed_at")
    is_start = ~signature.eqNullSafe(col("previous"))
    running_aggs |= {
        "sequence": (SUM, is_start.cast("int")),
        "clock": (MAX, when(is_start, observed_at)),
    }
    state_cols = {
        "begins": is_start,
        "is_ready": is_present()
        & (observed_at >= add_micros("clock", wait_micros(stable_seconds))),
    }
    order_cols = [
        *OBSERVATION_ORDER,
        *(name for name in observations.columns if name not in OBSERVATIONS.columns),
    ]
    parts = build_group_windows(observations, "path", order_cols)
    return [
        part.with_previous("previous", signature)
        .with_running(**running_aggs)
        .rows.withColumns(state_cols)
        for part in parts
    ]


def build_file_events(intervals: DataFrame) -> DataFrame:
    """Build the log of ``created``, ``modified`` and ``vanished`` events for each path."""
    events = intervals.filter(isnotnull("event"))
    return events.select(
        "path",
        "sequence",
        "event",
        col("since").alias("observed_at"),
        *SIGNATURE_COLUMNS,
    )


def releases(intervals: DataFrame) -> DataFrame:
    """Return the first stable interval for each path. A path is released only once."""
    first_interval = F.min(
        struct(
            "sequence",
            col("since").alias("stable_since"),
            "ready_at",
            *SIGNATURE_COLUMNS,
        )
    )
    stable_intervals = intervals.filter(isnotnull("ready_at"))
    return (
        aggregate_by_key(stable_intervals, ["path"], first_interval.alias("first"))
        .select("path", "first.*")
        .drop("sequence")
    )


def ignored_uploads(observations: DataFrame, released: DataFrame) -> DataFrame:
    """Summarize the file versions that appeared after a path was released and were therefore not queued."""
    release = struct(col("ready_at").alias("observed_at"), *SIGNATURE_COLUMNS).alias(
        "release"
    )
    signature_changed = struct(SIGNATURE_COLUMNS) != struct(
        *(f"release.{name}" for name in SIGNATURE_COLUMNS)
    )
    joined = observations.filter(is_present()).join(
        released.select("path", release), "path"
    )
    versions = aggregate_by_key(
        joined.filter(signature_changed & (struct(OBSERVATION_ORDER) > col("release"))),
        ["path", *SIGNATURE_COLUMNS],
        F.max("release.observed_at").alias("ready_at"),
        F.min("observed_at").alias("since"),
        F.max("observed_at").alias("last_seen"),
    )
    return versions.groupBy("path", "ready_at").agg(
        count("*").alias("ignored_versions"),
        F.min("since").alias("first_ignored_at"),
        F.max("last_seen").alias("last_ignored_at"),
    )
