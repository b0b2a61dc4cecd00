"""Watch the inbox, release each upload when it becomes stable, and ingest it exactly once.

Two chained streaming queries store all their state under one directory:

    intake   appends each micro-batch of observations to ``looks/`` and aggregates it into one digest per path
    release  merges the digests into each path's keyed state (``path_state``) and appends to ``notices/``

The cost of a micro-batch therefore depends only on its own observations, and a hot key (a frequently rewritten
path) is pre-aggregated across tasks before the state update. The queries only reread the observation log when a
path's state detects a late observation and requests a replay. The replay covers that path's observations from
shortly before the late one, and is exact regardless of the delay.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from leafline.functions import paths
from leafline.functions.times import from_unix_micros, new_run_id, unix_micros
from leafline.operators import stability
from leafline.operators.deliveries import find_first_releases
from leafline.operators.stability import DEFAULT_STABLE_SECONDS, SIGNATURE_COLUMNS
from leafline.plans.batch import BatchJob, FinishedRun
from leafline.schemas import DELIVERIES, Table
from leafline.session import SMALL_PARTITION_CONFIG, ROCKSDB_STATE_CONFIG, defaults
from leafline.settings import Settings
from leafline.sources import filesystem
from leafline.sources.folders import FolderStorage
from leafline.sources.lookups import prefilter_by_keys
from leafline.sources.shared import temporary_tables
from leafline.streaming import path_state
from leafline.streaming.batch_log import BatchLog
from leafline.streaming.path_state import DIGESTS, NOTICES, to_digests
from leafline.streaming.polling import DEFAULT_POLL_SECONDS, poll_inbox
from leafline.streaming.triggers import start_stream

OBSERVATION_LOG = Table("looks", DELIVERIES.columns, looked_up_by="path")


class InboxWatcher:
    """Processes one stream of inbox observations, storing all state in ``state_dir``.

    ``on_release`` is called with each batch of ``releases`` and its batch ID. After a restart, it may receive the
    same batch and ID again. If the observations have a ``delivered_at`` column, each release is evaluated as of
    the first delivery that triggered it, regardless of micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        settings: Settings = Settings(),
        stable_seconds: float = DEFAULT_STABLE_SECONDS,
        on_release: Callable[[DataFrame, int], object] | None = None,
    ) -> None:
        self.spark = spark
        self.root = filesystem.qualify_uri(spark, state_dir)
        self.settings = settings
        self.stable_seconds = stable_seconds
        self.on_release = on_release
        self.looks, self._notices = (
            BatchLog(spark, self.root, table) for table in (OBSERVATION_LOG, NOTICES)
        )
        self._digests_dir, self._state_dir = (
            f"{self.root}/{DIGESTS.name}",
            f"{self.root}/release",
        )
        self._has_new_digests = False

    @classmethod
    def ingesting(
        cls,
        job: BatchJob,
        state_dir: str,
        stable_seconds: float = DEFAULT_STABLE_SECONDS,
    ) -> InboxWatcher:
        """Create a watcher that ingests each batch of released files as one run. Empty batches create no run."""
        run_ids_dir = f"{filesystem.qualify_uri(job.spark, state_dir)}/run_ids"
        return cls(
            job.spark,
            state_dir,
            job.settings,
            stable_seconds,
            partial(_ingest_releases, job, run_ids_dir),
        )

    def polls_of(self, storage: FolderStorage) -> DataFrame:
        """Return an observation stream that polls the inbox folder once per micro-batch."""
        return poll_inbox(
            storage, self.settings, f"{self.root}/polls", self.stable_seconds
        )

    def catch_up(self, observations: DataFrame) -> InboxWatcher:
        """Consume all available observations, in as many micro-batches as needed, before releasing any files."""
        self.start_intake(observations).awaitTermination()
        self._has_new_digests = True
        while self._has_new_digests:
            self._has_new_digests = False
            self.start_release().awaitTermination()
        return self

    def follow(
        self, observations: DataFrame, poll_seconds: float = DEFAULT_POLL_SECONDS
    ) -> list[StreamingQuery]:
        """Start both queries, which run until stopped. Intake continues while released files are being ingested."""
        return [
            self.start_intake(observations, poll_seconds),
            self.start_release(poll_seconds),
        ]

    def start_intake(
        self, observations: DataFrame, interval_seconds: float | None = None
    ) -> StreamingQuery:
        in_inbox = paths.is_at_depth("path", self.settings.inbox_dir)
        filtered = observations.filter(
            in_inbox & paths.has_extension("path", self.settings.supported_extensions)
        )
        conformed = (
            filtered
            if "delivered_at" in filtered.columns
            else OBSERVATION_LOG.conform(filtered, delivered_at="NULL")
        )
        return start_stream(
            conformed, self._take_in, f"{self.root}/intake", interval_seconds
        )

    def start_release(self, interval_seconds: float | None = None) -> StreamingQuery:
        """Start the release query. Spark archives processed digest files to avoid listing them again."""
        filesystem.make_dir(self._digests_dir)
        reader = self.spark.readStream.options(
            cleanSource="archive", sourceArchiveDir=f"{self.root}/used_digests"
        )
        digests = reader.schema(DIGESTS.schema).parquet(self._digests_dir)
        notices = path_state.notices(digests, self.stable_seconds, self._shared_rows())
        process_batch = partial(self._act_on, is_catching_up=interval_seconds is None)
        with defaults(self.spark, ROCKSDB_STATE_CONFIG):
            return start_stream(
                notices, process_batch, self._state_dir, interval_seconds
            )

    def releases(self) -> DataFrame:
        """Return each ``path`` and its ``ready_at`` as published. A release is published once and never retracted."""
        return _extract_releases(self._notices.read())

    def events(self) -> DataFrame:
        """Return file create, modify and delete events, numbered on read since late observations shift the sequence."""
        return stability.build_file_events(
            stability.build_state_intervals(self.looks.read())
        )

    def settled(self) -> DataFrame:
        """Return each path's release based on all observations so far, regardless of arrival order or batching."""
        return path_state.settled(self._states())

    def pending(self) -> DataFrame:
        """Return the uploads awaiting release, excluding paths that have been released or deleted."""
        return path_state.pending(self._states())

    def overturned(self) -> DataFrame:
        """Return the releases invalidated by late-arriving observations."""
        return path_state.overturned(self._states())

    def ignored_uploads(self) -> DataFrame:
        """Return the paths whose content changed after release and was not requeued."""
        return stability.ignored_uploads(self.looks.read(), self.settled())

    def _states(self) -> DataFrame:
        return path_state.read_path_states(self.spark, self._state_dir)

    def _shared_rows(self) -> int:
        """Return the number of shared state rows, fixed by the backlog size when the release query first starts.

        State that predates this setting has one row per path.
        """

        def compute_shared_rows() -> str:
            if filesystem.exists(self._state_dir):
                return "0"
            backlog = self.spark.read.schema(DIGESTS.schema).parquet(self._digests_dir)
            return str(path_state.shared_rows_for(backlog.count()))

        return int(
            filesystem.get_or_create_text(
                f"{self.root}/shared_rows", compute_shared_rows
            )
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the observation log and write its digests.

        This is idempotent: observations are written once, and the state update skips duplicate digests.
        """
        observations = self.looks.append(
            batch_df.sortWithinPartitions("path"), batch_id
        )
        if observations is not None:
            digests = stability.summarize_path_observations(
                observations, self.stable_seconds
            ).withColumn("intake", lit(batch_id))
            self._hand_over(digests, is_replay=False)

    def _hand_over(self, digests: DataFrame, *, is_replay: bool) -> None:
        with defaults(self.spark, SMALL_PARTITION_CONFIG), filesystem.temporary_folder(
            self.root
        ) as staging_dir:
            # Stage the files: both queries write digests, and concurrent Spark appends to one directory are unsafe.
            to_digests(digests, is_replay=is_replay).write.parquet(staging_dir)
            for name in [
                name
                for name, _ in filesystem.scan(staging_dir)
                if name.startswith("part-")
            ]:
                filesystem.rename(
                    f"{staging_dir}/{name}", f"{self._digests_dir}/{name}"
                )

    def _act_on(self, notices: DataFrame, batch_id: int, is_catching_up: bool) -> None:
        """Log the notices, run any requested replays and publish releases.

        During catch-up, publishing is deferred until replays finish, so the backlog is released as one batch.
        """
        logged_notices = self._notices.append(notices, batch_id)
        replay_requests = logged_notices and logged_notices.filter(
            isnotnull("intake")
        ).drop("batch_id")
        if replay_requests and not replay_requests.isEmpty():
            self._replay(replay_requests)
            self._has_new_digests = True
            if is_catching_up:
                return
        if self.on_release is not None:
            self._announce(batch_id)

    def _replay(self, requests: DataFrame) -> None:
        batch_ranges = requests.select(explode("ranges").alias("ends")).distinct()
        batch_ids = (
            batch_ranges.selectExpr("explode(sequence(ends[0], ends[1]))")
            .distinct()
            .collect()
        )
        log = prefilter_by_keys(
            self.looks.read_batches(batch_id for (batch_id,) in batch_ids),
            "path",
            requests,
        )
        in_replay_range = (unix_micros(col("observed_at")) >= col("replay_from")) & (
            col("batch_id") <= col("intake")
        )
        with temporary_tables(self.spark) as materialize:
            observations = materialize(
                OBSERVATION_LOG.conform(
                    log.join(requests, "path").filter(in_replay_range)
                )
            )
            digests = stability.summarize_path_observations(
                observations, self.stable_seconds
            ).join(requests.select("path", "intake"), "path")
            if not observations.filter(isnotnull("delivered_at")).isEmpty():
                time_columns = (
                    unix_micros(col(name)).alias(name)
                    for name in ("ready_at", "released_at", "stable_since")
                )
                first_releases = find_first_releases(
                    observations, self.stable_seconds, materialize
                ).withColumn("made", struct(*time_columns, *SIGNATURE_COLUMNS))
                digests = digests.join(
                    first_releases.select("path", "made"), "path", "left"
                )
            self._hand_over(digests, is_replay=True)

    def _announce(self, batch_id: int) -> None:
        """Call ``on_release`` with all releases since the last successfully published micro-batch."""
        offset_path = f"{self.root}/announced"
        start_batch_id = (
            int(filesystem.read_text(offset_path)) + 1
            if filesystem.exists(offset_path)
            else 0
        )
        notices = self._notices.read_batches(range(start_batch_id, batch_id + 1))
        if notices and not _extract_releases(notices).isEmpty():
            self.on_release(_extract_releases(notices), batch_id)
        filesystem.write_text(offset_path, str(batch_id))


def _extract_releases(notices: DataFrame) -> DataFrame:
    return notices.dropna(subset="ready_at").select(
        "path", from_unix_micros(col("ready_at")).alias("ready_at")
    )


def _ingest_releases(
    job: BatchJob, run_ids_dir: str, released: DataFrame, batch_id: int
) -> FinishedRun:
    """Ingest the released files. The run ID is persisted per batch, so a retry resumes the same run."""
    return job.run_folder(
        only=released,
        run_id=filesystem.get_or_create_text(f"{run_ids_dir}/{batch_id}", new_run_id),
    )
