"""The main batch job: score a set of images, move them to their destinations, and record the run.

Each step is checkpointed before the next begins. Scores and routes are persisted first, so a restart
does not depend on files that have since moved, and a retried task moves a file to the same destination.
The lineage is committed atomically, and the summary is written afterwards. Runs are therefore
idempotent: rerunning with the same ID resumes an incomplete run and is a no-op for a finished one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, create_map, explode, lit

from leafline.functions import paths
from leafline.functions.times import new_run_id, time_literal, utc_now
from leafline.models.classifiers import Classifier
from leafline.models.package import load_classifier
from leafline.operators import lineage, routing
from leafline.operators.discovery import resolve_manifest
from leafline.operators.keyed import union_all
from leafline.operators.lineage import ATTEMPTS, MOVES, OCCUPIED_PATHS, RESULTS
from leafline.operators.scoring import score_images
from leafline.plans.staging import StagingBatch, plain_name
from leafline.schemas import ERRORS, FILES, FLAGS, PREDICTIONS, RUNS, Table
from leafline.settings import Settings
from leafline.sources import exports, filesystem
from leafline.sources.changes import TableChange
from leafline.sources.lookups import prefilter_by_keys
from leafline.sources.partitions import parse_run_id_date, get_partition_date
from leafline.sources.storage import ImageStorage, is_image_file
from leafline.sources.store import TableStore, retry_on_conflict

logger = logging.getLogger(__name__)

EXPORTED_RESULTS = Table("results", dict(sorted(RESULTS.columns.items())))
BATCH_SUMMARY = Table(
    "summary",
    {
        **RUNS.columns,
        "input_dir": "string",
        "results_csv": "string",
        "results_json": "string",
    },
)

_RESULT_FILES = {exports.CSV: "results.csv", exports.JSON: "results.json"}
_SUMMARY_FILE = "summary.json"
_FINAL_STEP = "numbered"


@dataclass(frozen=True)
class FinishedRun:
    """A committed run and its exports in ``folder``, which is ``<outputs>/predictions/<run_id>``."""

    run_id: str
    folder: str
    batch: StagingBatch

    @property
    def summary_path(self) -> str:
        return f"{self.folder}/{_SUMMARY_FILE}"

    def summary(self) -> DataFrame:
        """Read the run's summary as a single-row DataFrame."""
        return exports.read_json(
            self.batch.spark, self.summary_path, BATCH_SUMMARY.schema
        )

    def results(self, file_format: str = exports.CSV) -> DataFrame:
        """Read the per-file results from the export in ``file_format``."""
        reader = exports.read_csv if file_format == exports.CSV else exports.read_json
        results_path = f"{self.folder}/{_RESULT_FILES[file_format]}"
        return RESULTS.conform(
            reader(self.batch.spark, results_path, EXPORTED_RESULTS.schema)
        )

    def attempts(self) -> DataFrame:
        """Read the run's full attempt records, including source and destination paths."""
        return ATTEMPTS.conform(
            self.batch.read(_FINAL_STEP).filter(col("run_id") == self.run_id)
        )


class BatchJob:
    """Processes batches of images from one storage backend and records them in one lineage store."""

    def __init__(
        self,
        storage: ImageStorage,
        store: TableStore,
        outputs_dir: str,
        settings: Settings = Settings(),
        classifier: Classifier | None = None,
    ) -> None:
        self.spark = store.spark
        self.storage = storage
        self.store = store
        self.settings = settings
        self.classifier = classifier or load_classifier(self.spark, settings)
        self.results_dir = (
            f"{filesystem.qualify_uri(self.spark, outputs_dir)}/predictions"
        )

    def run_folder(
        self,
        folder: str | None = None,
        *,
        only: DataFrame | None = None,
        run_id: str | None = None,
        archive: bool = False,
        follow_links: bool = False,
    ) -> FinishedRun:
        """Process the supported files directly under ``folder`` (the inbox by default) in path order.

        ``only`` restricts the run to the files in its ``path`` column. With ``follow_links``, a symlink is
        scored using its target's content but under its own name, and the link is moved rather than the target.
        """
        if follow_links and only is not None:
            raise ValueError("Links are followed only in a run over a whole folder")
        folder = self.settings.inbox_dir if folder is None else folder

        def build_attempts(batch: StagingBatch) -> DataFrame:
            if follow_links:
                extensions = self.settings.supported_extensions
                images = self.storage.linked_images_in(
                    folder, extensions, content=self.classifier.needs_content
                )
            elif only is None:
                images = self.images_in(folder)
            else:
                images = self._images_at(
                    only.select("path")
                    .filter(paths.is_at_depth("path", folder))
                    .distinct()
                )
            return self.attempt(
                batch,
                _with_run_columns(images, batch.name),
                archive=archive,
                names_differ=True,
                listed=only,
            )

        return self._run({run_id or new_run_id(): folder}, build_attempts)[0]

    def run_folders(
        self,
        folders: Sequence[str],
        *,
        run_ids: Sequence[str] = (),
        archive: bool = False,
    ) -> list[FinishedRun]:
        """Process several folders in one batch, one run per folder. Earlier folders win filename collisions."""
        input_dirs = dict(
            zip(run_ids or [new_run_id() for _ in folders], folders, strict=True)
        )

        def build_attempts(batch: StagingBatch) -> DataFrame:
            runs = enumerate(input_dirs.items())
            images = union_all(
                _with_run_columns(self.images_in(folder), run_id, ordinal)
                for ordinal, (run_id, folder) in runs
            )
            return self.attempt(batch, images, archive=archive)

        if len(set(map(paths.folder_prefix, folders))) < len(folders):
            raise ValueError(f"A folder is named twice: {folders}")
        return self._run(input_dirs, build_attempts) if folders else []

    def run_paths(
        self, manifest: DataFrame, *, run_id: str | None = None, archive: bool = False
    ) -> FinishedRun:
        """Process the paths in a manifest in ``ordinal`` order, including duplicates.

        Entries that do not refer to a supported file are dropped silently. Each file is read only once. With
        folder storage, an absolute path may be outside the root; the file is still routed inside like any other.
        """

        def build_attempts(batch: StagingBatch) -> DataFrame:
            extensions = self.settings.supported_extensions
            entries = batch.stage(
                "lines",
                lambda: resolve_manifest(manifest, extensions, self.storage.resolve),
            )
            images = self._images_at(
                entries.groupBy("path").agg(F.min("ordinal").alias("ordinal"))
            )
            images = images.withColumn("run_id", lit(batch.name))
            return lineage.expand_repeated_attempts(
                self.attempt(batch, images, archive=archive, listed=entries), entries
            )

        return self._run(
            {run_id or new_run_id(): self.settings.inbox_dir}, build_attempts
        )[0]

    def needs_finishing(self, run_id: str) -> bool:
        """Return whether an incomplete run may have moved files, which abandoning it could leave unrecorded."""
        batch = StagingBatch(self.store, run_id)
        return batch.has("routed") and not filesystem.exists(
            self._outputs_of(run_id, batch).summary_path
        )

    def images_in(self, folder: str) -> DataFrame:
        """Load the supported images in a folder, including their binary content if the classifier needs it."""
        extensions = self.settings.supported_extensions
        return self.storage.images_in(
            folder, extensions, content=self.classifier.needs_content
        )

    def attempt(
        self,
        batch: StagingBatch,
        images: DataFrame,
        *,
        archive: bool = False,
        names_differ: bool = False,
        listed: DataFrame | None = None,
    ) -> DataFrame:
        """Score, route and transfer ``images``, which must have ``run_id`` and ``ordinal`` columns.

        ``listed`` optionally supplies all of their paths, for when it is cheaper to read than ``images``.
        """
        settings = self.settings
        folders = [settings.processed_dir, *([settings.archive_dir] if archive else [])]
        mark_taken = partial(self._mark_taken, folders=folders)
        input_names = (images if listed is None else listed).select(
            paths.filename("path").alias("name")
        )

        def build_routes() -> DataFrame:
            discovered = images.withColumn(
                "discovered_at", time_literal(batch.started_at)
            )
            scored = score_images(discovered, self.classifier, settings, utc_now())
            files = (
                scored.withColumn("namesake", lit(0))
                if names_differ
                else routing.number_duplicate_names(scored)
            )
            moves = routing.plan_moves(
                files,
                partial(mark_taken, among=input_names),
                settings.processed_dir,
                utc_now(),
            )
            return routing.plan_copies(moves, settings, archive=archive)

        routed = batch.stage(
            "routed",
            build_routes,
            accept=partial(routing.stamps_are_free, mark_taken=mark_taken),
        )
        source_col = "source_path" if "source_path" in routed.columns else "path"
        attempts = ATTEMPTS.conform(
            self.storage.transfer(routed), source_path=source_col
        )
        return (
            batch.stage("transferred", lambda: attempts)
            if self.storage.moves_files
            else attempts
        )

    @retry_on_conflict
    def record(
        self,
        batch: StagingBatch,
        attempts: DataFrame,
        run_ids: Sequence[str] | DataFrame,
        extra_changes: Sequence[TableChange] = (),
        stream_batch: Mapping[str, int] | None = None,
    ) -> None:
        """Export results for a short list or a DataFrame of runs, and commit their lineage with ``extra_changes``.

        IDs are not assigned until this step, so they continue from whatever concurrent jobs have committed.
        """
        numbered = lineage.with_id_offsets(attempts, batch.keep_as(_FINAL_STEP))
        export_tasks = self._result_exports(
            lineage.with_result_columns(numbered), run_ids
        )
        single_run_id = None
        if not isinstance(run_ids, DataFrame):
            single_run_id = run_ids[0] if len(run_ids) == 1 else None
            run_ids = self.spark.range(1, numPartitions=1).select(
                explode(lit(list(run_ids))).alias("run_id")
            )

        snapshot = self.store.snapshot()
        now = utc_now()
        threshold = self.settings.low_confidence_threshold
        if (
            not batch.same_day_runs(snapshot, single_run_id)
            .join(run_ids, "run_id", "left_semi")
            .isEmpty()
        ):
            logger.warning("Another job has just recorded batch %s", batch.name)
            return
        last_file_id = snapshot.last_id(FILES)
        inserts = {
            RUNS: lineage.build_run_records(numbered, run_ids, batch.started_at, now),
            FILES: lineage.build_file_records(numbered, last_file_id),
            PREDICTIONS: lineage.build_prediction_records(
                numbered, snapshot.last_id(PREDICTIONS), last_file_id
            ),
            ERRORS: lineage.build_error_records(
                numbered, snapshot.last_id(ERRORS), now
            ),
            FLAGS: lineage.build_flag_records(
                numbered, snapshot.last_id(FLAGS), last_file_id, threshold
            ),
            MOVES: lineage.build_move_records(numbered, last_file_id),
        }
        changes = [
            *(
                TableChange(table, df, run_day=batch.day, run_id=single_run_id)
                for table, df in inserts.items()
            ),
            *extra_changes,
        ]
        self.store.commit(snapshot, changes, stream_batch, alongside=export_tasks)
        batch.close(kept_step=_FINAL_STEP)

    def summarize(self, runs: DataFrame) -> None:
        """Write a summary for each of a batch's committed ``runs``, which must include an ``input_dir`` column."""

        def build_output_path(name: str) -> Column:
            return concat_ws("/", lit(self.results_dir), "run_id", lit(name))

        fields = {name: col(name) for name in (*RUNS.columns, "input_dir")}
        fields |= {
            f"results_{file_format}": build_output_path(name)
            for file_format, name in _RESULT_FILES.items()
        }
        path = concat_ws("/", "run_id", lit(_SUMMARY_FILE)).alias("path")
        exports.write_documents(
            runs.select(path, exports.json_document(fields).alias("body")),
            self.results_dir,
        )

    def _run(
        self,
        input_dirs: Mapping[str, str],
        build_attempts: Callable[[StagingBatch], DataFrame],
    ) -> list[FinishedRun]:
        """Execute the remaining steps for a batch of runs. The batch is named after its first run."""
        run_ids = list(map(plain_name, input_dirs))
        batch = StagingBatch(self.store, run_ids[0])
        runs = [self._outputs_of(run_id, batch) for run_id in run_ids]
        if not batch.is_closed and self._recorded(batch.name, batch).isEmpty():
            logger.info("Starting %s", ", ".join(run_ids))
            self.record(batch, build_attempts(batch), run_ids)
        if not all(filesystem.exists(run.summary_path) for run in runs):
            input_dir_map = create_map(
                *(lit(value) for pair in input_dirs.items() for value in pair)
            )
            committed_runs = union_all(
                self._recorded(run_id, batch) for run_id in run_ids
            )
            self.summarize(
                committed_runs.withColumn("input_dir", input_dir_map[col("run_id")])
            )
        logger.info("Recorded %s", ", ".join(run_ids))
        return runs

    def _mark_taken(
        self, df: DataFrame, folders: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        """Mark name collisions. If the storage never moves files, use recorded paths, prefiltered by ``among``."""
        snapshot = self.store.snapshot()
        tables = (
            []
            if self.storage.moves_files
            else [
                table
                for table in (MOVES, OCCUPIED_PATHS)
                if not snapshot.is_empty(table)
            ]
        )
        if not tables:
            return self.storage.mark_taken(df, folders)
        recorded_paths = union_all(
            snapshot.read(table).select(col(table.looked_up_by).alias("path"))
            for table in tables
        )
        lookup_paths = (df if among is None else among).select(
            paths.join_path(folders[0], "name").alias("path")
        )
        return self.storage.mark_taken(
            df, folders, prefilter_by_keys(recorded_paths, "path", lookup_paths)
        )

    def _recorded(self, run_id: str, batch: StagingBatch) -> DataFrame:
        """Return a run's row, if committed. Skips partitions older than both its ID and its batch, which cannot hold it."""
        snapshot = self.store.snapshot()
        min_date = min(parse_run_id_date(run_id), batch.day)
        return snapshot.read_placed(
            RUNS,
            [
                name
                for name in snapshot.partitions(RUNS)
                if get_partition_date(name) >= min_date
            ],
            run_id,
        )

    def _outputs_of(self, run_id: str, batch: StagingBatch) -> FinishedRun:
        return FinishedRun(run_id, f"{self.results_dir}/{run_id}", batch)

    def _images_at(self, requested_paths: DataFrame) -> DataFrame:
        images = self.storage.images_at(
            requested_paths, content=self.classifier.needs_content
        )
        return images.filter(is_image_file(self.settings.supported_extensions))

    def _result_exports(
        self, results: DataFrame, run_ids: Sequence[str] | DataFrame
    ) -> list[Callable[[], None]]:
        """Return export tasks: one per run for a list, including empty runs, or a single job for a DataFrame."""
        if isinstance(run_ids, DataFrame):
            export_df = results.select(
                "run_id", "files_so_far", *EXPORTED_RESULTS.columns
            )
            return [
                partial(
                    exports.export_per_run,
                    export_df,
                    "files_so_far",
                    self.results_dir,
                    *_RESULT_FILES.values(),
                )
            ]

        def export_run(run_id: str) -> None:
            export_df = EXPORTED_RESULTS.conform(
                results.filter(col("run_id") == run_id).orderBy("files_so_far")
            )
            exports.export_formats(
                export_df, f"{self.results_dir}/{run_id}", *_RESULT_FILES.values()
            )

        return [partial(export_run, run_id) for run_id in run_ids]


def _with_run_columns(images: DataFrame, run_id: str, ordinal: int = 0) -> DataFrame:
    return images.withColumns({"run_id": lit(run_id), "ordinal": lit(ordinal)})
