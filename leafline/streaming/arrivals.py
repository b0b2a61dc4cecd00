"""Scheduled ingestion from a stream of storage entries, using upload completion as the event time.

A file is assigned to the first cycle at or after its ``modified_at`` or, if that cycle is already
recorded, to the next unrecorded one. Each cycle is one run. All cycles in a micro-batch are processed
together, so catching up on a backlog takes a few Spark jobs in total rather than a few per cycle.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    lit,
    sequence,
    sha2,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from leafline.functions import paths, times
from leafline.models.classifiers import Classifier
from leafline.models.package import load_classifier
from leafline.operators.lineage import ATTEMPTS, OCCUPIED_PATHS
from leafline.operators.ordering import with_row_number
from leafline.plans.batch import BatchJob
from leafline.plans.staging import StagingBatch
from leafline.schemas import RUNS, STORAGE_ENTRIES, Table
from leafline.settings import Settings
from leafline.sources import filesystem
from leafline.sources.changes import TableChange
from leafline.sources.shared import as_table, repartition_across_cores
from leafline.sources.storage import TableStorage
from leafline.sources.store import Snapshot, TableStore
from leafline.sources.tables import empty_table
from leafline.streaming.scheduled import DEFAULT_INTERVAL_SECONDS
from leafline.streaming.triggers import run_periodically, start_stream

# Cycles with at least one arrival. A cycle's ordinal is its time in Unix epoch seconds.
INGEST_CYCLES = Table(
    "ingest_cycles",
    {"ordinal": "bigint", "run_id": "string", "batch_id": "bigint"},
    key=("ordinal",),
)

# The first attempt for each file that could not be moved. Every later cycle retries these files.
UNMOVED_FILES = Table("unmoved_files", ATTEMPTS.columns, key=("path",))

_STREAM, _TICKS = "arrivals", "arrival_ticks"


class ArrivalScheduler:
    """Ingests a stream of storage entries into a store, with one run per ``interval_seconds``."""

    def __init__(
        self,
        arrivals: DataFrame,
        store: TableStore,
        outputs_dir: str,
        interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
        settings: Settings = Settings(),
        classifier: Classifier | None = None,
    ) -> None:
        self.arrivals = arrivals
        self.store = store
        self.outputs_dir = outputs_dir
        self.interval_seconds = interval_seconds
        self.settings = settings
        self.classifier = classifier or load_classifier(store.spark, settings)
        self.state_dir = f"{store.root}/streams/{_STREAM}"
        self._token = filesystem.get_or_create_text(
            f"{self.state_dir}/token", lambda: secrets.token_hex(4)
        )

    def start(self, *, run_once: bool = False) -> StreamingQuery:
        """Call ``tick`` at every interval or, with ``run_once``, ingest the available arrivals and stop.

        A failed tick is logged, and the next tick retries its arrivals.
        """
        if run_once:
            return start_stream(
                self.arrivals, self._record_arrivals, f"{self.state_dir}/offsets"
            )
        return run_periodically(
            self.store.spark,
            self.interval_seconds,
            self.tick,
            f"{self.state_dir}/ticks",
        )

    def tick(self, tick_id: int) -> None:
        """Ingest new arrivals. If there are none, record a run of only the unmoved files, which may be empty."""
        snapshot = self.store.snapshot()
        self.start(run_once=True).awaitTermination()
        new_cycles = self.store.read(INGEST_CYCLES).filter(
            col("batch_id") > snapshot.last_batch(_STREAM)
        )
        if tick_id <= snapshot.last_batch(_TICKS) or not new_cycles.isEmpty():
            return
        job = self._job(empty_table(self.store.spark, STORAGE_ENTRIES))
        batch = StagingBatch(self.store, times.new_run_id())
        retries = ATTEMPTS.conform(
            snapshot.read(UNMOVED_FILES), run_id=lit(batch.name), ordinal="0"
        )
        job.record(
            batch,
            _refresh_timestamps(retries, batch),
            [batch.name],
            stream_batch={_TICKS: tick_id},
        )
        self._summarize(job, batch.same_day_runs(self.store.snapshot(), batch.name))

    def cycles(self) -> DataFrame:
        """Return the time (``cycle_at``) and run of each cycle that had an arrival."""
        snapshot = self.store.snapshot()
        cycle_at = times.from_unix_seconds(col("ordinal")).alias("cycle_at")
        return (
            snapshot.read(INGEST_CYCLES)
            .select(cycle_at, "run_id")
            .join(snapshot.read(RUNS), "run_id")
        )

    def _record_arrivals(self, entries: DataFrame, batch_id: int) -> None:
        snapshot = self.store.snapshot()
        job = self._job(entries)
        batch = StagingBatch(self.store, f"{_STREAM}-{self._token}-{batch_id}")
        if batch_id > snapshot.last_batch(_STREAM):
            images = self._with_cycles(job.images_in(self.settings.inbox_dir), snapshot)
            inbox_entries = job.storage.entries_in(self.settings.inbox_dir)
            first_attempts = job.attempt(
                batch,
                images.withColumn("run_id", self._run_of_cycle()),
                listed=inbox_entries,
            )
            cycle_runs = first_attempts.select("ordinal", "run_id").distinct()
            cycles = with_row_number(
                cycle_runs, ["ordinal"], keep=batch.keep_as("cycles")
            )
            unmoved = first_attempts.filter(isnotnull("move_error"))
            retries = _build_retry_attempts(
                _refresh_timestamps(snapshot.read(UNMOVED_FILES), batch).unionByName(
                    unmoved
                ),
                cycles,
            )
            extra_changes = [
                TableChange(
                    INGEST_CYCLES, cycles.withColumn("batch_id", lit(batch_id))
                ),
                TableChange(UNMOVED_FILES, unmoved),
            ]
            extra_changes.append(
                TableChange(
                    OCCUPIED_PATHS,
                    entries.filter(
                        paths.is_at_depth("path", self.settings.processed_dir)
                    ),
                )
            )
            job.record(
                batch,
                first_attempts.unionByName(retries),
                cycles,
                extra_changes,
                {_STREAM: batch_id},
            )
        batch_cycles = self.store.read(INGEST_CYCLES).filter(
            col("batch_id") == batch_id
        )
        self._summarize(
            job,
            batch.same_day_runs(self.store.snapshot()).join(
                batch_cycles, "run_id", "left_semi"
            ),
        )

    def _with_cycles(self, images: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Add the ``ordinal`` of each image's cycle."""
        interval = self.interval_seconds
        scheduled = images.withColumn(
            "ordinal", times.unix_seconds(times.ceil_time(col("modified_at"), interval))
        )
        if snapshot.is_empty(INGEST_CYCLES):
            return scheduled
        # Gaps and islands: ordinal - position * interval is constant across consecutive recorded cycles.
        recorded = (
            snapshot.read(INGEST_CYCLES)
            .select("ordinal")
            .filter(col("ordinal") >= scheduled.agg(F.min("ordinal")).first()[0])
        )
        islands = with_row_number(recorded, ["ordinal"]).withColumn(
            "series", col("ordinal") - col("position") * interval
        )
        next_free = islands.groupBy("series").agg(
            (F.max("ordinal") + interval).alias("next_free")
        )
        with_next_free = scheduled.join(
            as_table(islands.join(next_free, "series").select("ordinal", "next_free")),
            "ordinal",
            "left",
        )
        return with_next_free.withColumn(
            "ordinal", coalesce("next_free", "ordinal")
        ).drop("next_free")

    def _run_of_cycle(self) -> Column:
        hash_suffix = sha2(concat_ws("-", lit(self._token), "ordinal"), 256).substr(
            1, 8
        )
        return concat_ws(
            "_", times.run_prefix(times.from_unix_seconds(col("ordinal"))), hash_suffix
        )

    def _job(self, entries: DataFrame) -> BatchJob:
        return BatchJob(
            TableStorage(entries),
            self.store,
            self.outputs_dir,
            self.settings,
            self.classifier,
        )

    def _summarize(self, job: BatchJob, runs: DataFrame) -> None:
        job.summarize(runs.withColumn("input_dir", lit(self.settings.inbox_dir)))


def _build_retry_attempts(unmoved: DataFrame, cycles: DataFrame) -> DataFrame:
    """Build one retry attempt per unmoved file for every cycle after its first, without rereading the file."""
    next_cycle = zeroifnull("position") + 1
    last_cycle = lit(cycles.count())
    retryable = unmoved.join(cycles.drop("run_id"), "ordinal", "left").filter(
        next_cycle <= last_cycle
    )
    retries = repartition_across_cores(retryable, "path").withColumn(
        "position", explode(sequence(next_cycle, last_cycle))
    )
    retries = (
        retries.withColumnRenamed("ordinal", "first_ordinal")
        .drop("run_id")
        .join(cycles, "position")
    )
    return ATTEMPTS.conform(retries.filter("ordinal > first_ordinal"))


def _refresh_timestamps(attempts: DataFrame, batch: StagingBatch) -> DataFrame:
    now = times.time_literal(batch.started_at)
    return attempts.withColumns(
        {"discovered_at": now, "processed_at": when(isnotnull("processed_at"), now)}
    )
