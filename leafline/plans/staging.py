"""Staging tables that let an interrupted batch resume from its last completed step."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from leafline.functions.times import utc_now
from leafline.schemas import RUNS
from leafline.sources import filesystem
from leafline.sources.filesystem import ManagedTempDir
from leafline.sources.partitions import format_run_date, prune_partitions_by_date
from leafline.sources.shared import Materializer
from leafline.sources.store import Snapshot, TableStore

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,199}")


def plain_name(run_id: str) -> str:
    """Validate that ``run_id`` is safe to use as a folder name and return it unchanged."""
    if not _SAFE_NAME_PATTERN.fullmatch(run_id):
        raise ValueError(
            f"A run id names folders, so it may hold only letters, digits and '_.-': {run_id!r}"
        )
    return run_id


class StagingBatch:
    """The staging folder for one batch, located inside its target store."""

    def __init__(self, store: TableStore, name: str) -> None:
        self.spark = store.spark
        self.name = plain_name(name)
        self.folder = f"{store.root}/staging/{name}"
        self._written: list[tuple[str, ManagedTempDir]] = []

    @property
    def started_at(self) -> datetime:
        """The batch's original start time, preserved across resumes."""
        return datetime.fromisoformat(
            filesystem.get_or_create_text(
                f"{self.folder}/started_at", utc_now().isoformat
            )
        )

    @property
    def day(self) -> str:
        """The partition date of the batch's runs."""
        return format_run_date(self.started_at)

    def same_day_runs(self, snapshot: Snapshot, run_id: str | None = None) -> DataFrame:
        """Read runs for the batch's partition date (including its own, once committed), or only ``run_id``."""
        return snapshot.read_placed(
            RUNS, prune_partitions_by_date(snapshot.partitions(RUNS), self.day), run_id
        )

    def stage(
        self,
        step: str,
        build: Callable[[], DataFrame],
        accept: Callable[[DataFrame], bool] | None = None,
    ) -> DataFrame:
        """Return a step's output, building and writing it on the first call and reading it back on later calls.

        If ``accept`` is given, the output is rebuilt until it passes that check.
        """
        while not self.has(step):
            df = build()
            output_dir = ManagedTempDir(self.folder, step)
            self._written.append((step, output_dir))
            df.write.parquet(output_dir.location)
            metadata = {
                "subfolder": output_dir.name,
                "schema": df.schema.toNullable().toDDL(),
            }
            if accept is None or accept(self._read(**metadata)):
                filesystem.write_text(
                    self._marker(step), json.dumps(metadata), replace=False
                )
        return self.read(step)

    def keep_as(self, step: str) -> Materializer:
        """Return a ``Materializer`` that stages its input as ``step``."""
        return lambda df: self.stage(step, lambda: df)

    def has(self, step: str) -> bool:
        return filesystem.exists(self._marker(step))

    def read(self, step: str) -> DataFrame:
        return self._read(**json.loads(filesystem.read_text(self._marker(step))))

    @property
    def is_closed(self) -> bool:
        return filesystem.exists(f"{self.folder}/closed")

    def close(self, kept_step: str) -> None:
        """Mark the batch as committed and delete the step outputs written by this instance, except ``kept_step``."""
        filesystem.write_text(f"{self.folder}/closed", "")
        for step, output_dir in self._written:
            if step != kept_step:
                output_dir.remove()

    def _marker(self, step: str) -> str:
        return f"{self.folder}/{step}.json"

    def _read(self, subfolder: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{subfolder}")
