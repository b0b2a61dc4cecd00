"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from leafline.session import defaults
from leafline.sources.shared import (
    Materializer,
    as_table,
    get_target_parallelism,
    temporary_tables,
)

# Upstream shuffle files are never read again once a table is written. Without cleanup, they would
# fill the executors' disks until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROWS_PER_FILE = 1_000_000


def stored(rows: DataFrame, keep: Materializer = as_table) -> DataFrame:
    """Materialize ``rows`` to shared storage, where they survive executor loss, and clean up their shuffle files."""
    with defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return keep(rows)


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``stored`` whose tables are deleted when the context exits."""
    with temporary_tables(spark) as materialize:
        yield partial(stored, keep=materialize)


def with_file_compaction(keep: Materializer, estimated_rows: int) -> Materializer:
    """Wrap a materializer to coalesce first, so narrow tables don't write one small file per shuffle partition."""

    def materialize_coalesced(rows: DataFrame) -> DataFrame:
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        return keep(
            rows.coalesce(max(num_cores, math.ceil(estimated_rows / _ROWS_PER_FILE)))
        )

    return materialize_coalesced


def choose_num_partitions(
    spark: SparkSession, total_size: float, partition_size: float
) -> int:
    """Return a partition count that stays within ``partition_size`` and gives every core at least one partition."""
    return max(get_target_parallelism(spark), math.ceil(total_size / partition_size))


def task_cores(spark: SparkSession) -> int:
    """Return the number of CPU cores allocated to each task."""
    return int(spark.conf.get("spark.task.cpus", "1"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0 to ``count - 1``. Empty if ``count <= 0``, where ``sequence`` alone would count down."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open ``(start, stop)`` spans, in sorted order. Null is treated as empty."""

    def merge_endpoints(starts: Column, stops: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(stops, i - 1), lit(True))
        )
        merged_stops = F.filter(
            stops, lambda stop, i: coalesce(stop < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    def sort_endpoints(field: str) -> Column:
        return sort_array(coalesce(spans[field], array().cast("array<int>")))

    return let(
        sort_endpoints("start"),
        lambda starts: let(
            sort_endpoints("stop"), lambda stops: merge_endpoints(starts, stops)
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of non-overlapping spans. Null is treated as empty."""
    return zeroifnull(
        aggregate(spans, lit(0), lambda acc, span: acc + span["stop"] - span["start"])
    )


def map_span_gaps(
    spans: Column, length: Column, gap_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``gap_fn(1-based position, gap length)`` to the gaps before, between and after ``merged`` spans."""
    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(length))
    return zip_with(starts, stops, lambda start, stop: gap_fn(start + 1, stop - start))
