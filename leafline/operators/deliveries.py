"""Find a watcher's first release of each path when observations arrive out of order and it checks after every delivery.

Replaying deliveries sequentially would send all of a path's observations through one task. However, a path is
first released when an observation arrives whose nearest *decisive* observation delivered so far, either earlier
or later in event time, has the same signature. An observation is decisive if its signature differs or it is at least
the stability wait away. This can be evaluated for all observations in parallel, with one row per time slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
)

from leafline.functions.times import MICROS_PER_SECOND, unix_micros
from leafline.operators.keyed import aggregate_by_key
from leafline.operators.stability import (
    SIGNATURE_COLUMNS,
    build_state_intervals,
    is_present,
    releases,
    wait_micros,
)
from leafline.sources.shared import Materializer, as_table

_SLICE_SECONDS = 60


def find_first_releases(
    deliveries: DataFrame, stable_seconds: float, keep: Materializer = as_table
) -> DataFrame:
    """Return ``releases`` as of each path's first release, with the triggering delivery's time as ``released_at``."""
    release_times = keep(
        _compute_release_times(deliveries, wait_micros(stable_seconds), keep)
    )
    delivered_by_release = deliveries.join(release_times, "path").filter(
        "delivered_at <= released_at"
    )
    return releases(build_state_intervals(delivered_by_release, stable_seconds)).join(
        release_times, "path"
    )


def _compute_release_times(
    deliveries: DataFrame, wait: int, keep: Materializer
) -> DataFrame:
    timestamped = deliveries.withColumn("at", unix_micros(col("observed_at")))
    observations = aggregate_by_key(
        timestamped,
        ["path", "at", *SIGNATURE_COLUMNS],
        F.min("delivered_at").alias("delivered_at"),
    )
    # Only a signature observed for at least the wait can be stable, which prunes most observations of a frequently changing path.
    spans = aggregate_by_key(
        timestamped.filter(is_present()),
        ["path", *SIGNATURE_COLUMNS],
        (F.max("at") - F.min("at") >= wait).alias("lasts"),
    )
    slice_start = col("at") - pmod(
        "at", lit(max(wait, _SLICE_SECONDS * MICROS_PER_SECOND))
    )
    sliced = observations.join(spans, ["path", *SIGNATURE_COLUMNS], "left").withColumn(
        "slice", slice_start
    )
    slice_observations = collect_list(
        struct("at", *SIGNATURE_COLUMNS, "delivered_at", "lasts", "slice")
    ).alias("looks")
    slices = keep(
        sliced.groupBy("path", "slice").agg(
            slice_observations, F.min("delivered_at").alias("opened_at")
        )
    )

    neighbours = _get_neighbour_slices(slices).join(
        slices.withColumnRenamed("slice", "neighbour"), ["path", "neighbour"]
    )
    neighbourhoods = aggregate_by_key(
        neighbours, ["path", "slice"], flatten(collect_list("looks")).alias("looks")
    )
    candidates = F.filter(
        "looks", lambda obs: obs["lasts"] & (obs["slice"] == col("slice"))
    )
    first_stable_at = array_min(
        F.filter(candidates, lambda obs: _is_stable(obs, col("looks"), wait))[
            "delivered_at"
        ]
    )
    return (
        neighbourhoods.groupBy("path")
        .agg(F.min(first_stable_at).alias("released_at"))
        .dropna()
    )


def _get_neighbour_slices(slices: DataFrame) -> DataFrame:
    """Pair each slice that has a candidate observation with the slices needed to evaluate it, including itself.

    A slice is at least as long as the wait, so on either side the second slice with a delivered observation is decisive.
    """
    slices_by_path = aggregate_by_key(
        slices,
        ["path"],
        sort_array(collect_list(struct("slice", "opened_at"))).alias("all"),
    )

    def get_neighbours_as_of(delivered_at: Column) -> Column:
        open_slices = F.filter("all", lambda other: other["opened_at"] <= delivered_at)[
            "slice"
        ]
        return F.slice(
            open_slices,
            greatest(array_position(open_slices, col("slice")).cast("int") - 2, lit(1)),
            5,
        )

    delivery_times = array_distinct(
        F.filter("looks", lambda obs: obs["lasts"])["delivered_at"]
    ).alias("times")
    candidate_slices = (
        slices.select("path", "slice", delivery_times)
        .filter(size("times") > 0)
        .join(slices_by_path, "path")
    )
    neighbours = array_distinct(flatten(transform("times", get_neighbours_as_of)))
    return candidate_slices.select(
        "path", "slice", explode(neighbours).alias("neighbour")
    )


def _is_stable(observation: Column, neighbours: Column, wait: int) -> Column:
    def has_same_signature(other: Column) -> Column:
        return other["size_bytes"].eqNullSafe(observation["size_bytes"]) & other[
            "mtime_ns"
        ].eqNullSafe(observation["mtime_ns"])

    def is_decisive(other: Column) -> Column:
        spans_wait = F.abs(other["at"] - observation["at"]) >= wait
        return (other["delivered_at"] <= observation["delivered_at"]) & (
            spans_wait | ~has_same_signature(other)
        )

    previous_decisive = array_max(
        F.filter(neighbours, lambda other: is_decisive(other) & (other < observation))
    )
    next_decisive = array_min(
        F.filter(neighbours, lambda other: is_decisive(other) & (other > observation))
    )
    return exists(array(previous_decisive, next_decisive), has_same_signature)
