"""A streaming data source that polls a folder and emits file observations.

Spark's file source reports each path once and skips empty files, so it cannot detect whether an upload is
still growing. In this source, each offset is one poll, and file names are hash-partitioned across tasks
(``share`` is the partition index). A poll emits a row only when a file is created, modified or deleted, and
once more when it becomes stable. A poll with no updates emits no rows and writes nothing.

Before emitting rows, each partition saves a snapshot of its latest observations and their poll IDs. A poll
that Spark retries after a restart therefore returns the same observations, even if the folder has changed.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from leafline.functions.paths import folder_prefix
from leafline.functions.times import utc_now
from leafline.operators.stability import wait_micros
from leafline.schemas import OBSERVATIONS
from leafline.settings import Settings
from leafline.sources import filesystem
from leafline.sources.folders import FolderStorage

DEFAULT_POLL_SECONDS = 1.0

_MISSING_SIGNATURE = None, None


class _ReportedObservation(NamedTuple):
    """The last observation emitted for a file, and the time its current signature was first seen."""

    path: str
    size_bytes: int | None
    mtime_ns: int | None
    observed_at: datetime
    since: datetime
    poll: str

    @property
    def signature(self) -> tuple[int | None, int | None]:
        return self.size_bytes, self.mtime_ns


_OBSERVATION_ARROW_TYPE = pa.struct(
    zip(
        _ReportedObservation._fields,
        [
            pa.string(),
            pa.int64(),
            pa.int64(),
            pa.timestamp("us"),
            pa.timestamp("us"),
            pa.string(),
        ],
    )
)


def poll_inbox(
    storage: FolderStorage, settings: Settings, snapshot_dir: str, stable_seconds: float
) -> DataFrame:
    """Return a stream of ``OBSERVATIONS`` for supported inbox files, including pre-existing and empty files.

    Like a checkpoint, ``snapshot_dir`` is specific to this stream. It holds one file for each of the ``poll_tasks``.
    """
    reader = _PollingStreamReader(
        folder=storage.locate(settings.inbox_dir),
        prefix=folder_prefix(settings.inbox_dir),
        extensions=[extension.lower() for extension in settings.supported_extensions],
        notes_dir=filesystem.qualify_uri(storage.spark, snapshot_dir),
        shares=settings.poll_tasks,
        wait_micros=wait_micros(stable_seconds),
    )
    storage.spark.dataSource.register(FolderPollingDataSource)
    return storage.spark.readStream.load(
        format=FolderPollingDataSource.name(), reader=json.dumps(asdict(reader))
    )


class FolderPollingDataSource(DataSource):
    def schema(self) -> str:
        return OBSERVATIONS.schema

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _PollingStreamReader(**json.loads(self.options["reader"]))


@dataclass(frozen=True)
class _PollingStreamReader(DataSourceStreamReader):
    folder: str
    prefix: str
    extensions: list[str]
    notes_dir: str
    shares: int
    wait_micros: int

    def initialOffset(self) -> dict:
        return {"poll": ""}

    def latestOffset(self) -> dict:
        """Return a new offset, using the request timestamp as the poll ID."""
        return {"poll": utc_now().isoformat()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((share, end["poll"])) for share in range(self.shares)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        share, poll_id = partition.value
        snapshot_path = f"{self.notes_dir}/{share}-of-{self.shares}.arrow"
        observations = _read_snapshot(snapshot_path)
        if not any(obs.poll == poll_id for obs in observations):
            observations = list(
                self._look(share, poll_id, {obs.path: obs for obs in observations})
            )
            if any(obs.poll == poll_id for obs in observations):
                filesystem.write_bytes(
                    snapshot_path, _to_record_batch(observations).serialize()
                )
        if updates := [obs for obs in observations if obs.poll == poll_id]:
            yield _to_record_batch(updates).select(list(OBSERVATIONS.columns))

    def _look(
        self, share: int, poll_id: str, snapshot: dict[str, _ReportedObservation]
    ) -> Iterator[_ReportedObservation]:
        """Compare this partition's files with the snapshot and yield the latest observation for each path.

        Changes use the poll's end time and stability checks use its start time, so a slow poll never shortens
        the stability window.
        """
        started_at = utc_now()
        signatures = dict(self._signatures(share))
        ended_at = utc_now()
        for path in signatures.keys() | snapshot.keys():
            previous = snapshot.get(path)
            signature = signatures.get(path, _MISSING_SIGNATURE)
            if previous is None or previous.signature != signature:
                yield _ReportedObservation(
                    path, *signature, observed_at=ended_at, since=ended_at, poll=poll_id
                )
            elif signature != _MISSING_SIGNATURE:
                became_stable = (
                    previous.observed_at
                    < previous.since + timedelta(microseconds=self.wait_micros)
                    <= started_at
                )
                yield (
                    previous._replace(observed_at=started_at, poll=poll_id)
                    if became_stable
                    else previous
                )

    def _signatures(self, share: int) -> Iterator[tuple[str, tuple[int, int]]]:
        def should_include(name: str) -> bool:
            stem, dot, suffix = name.rpartition(".")
            is_supported = bool(stem) and dot + suffix.lower() in self.extensions
            return is_supported and zlib.crc32(name.encode()) % self.shares == share

        for name, size_bytes, mtime_ns in filesystem.list_file_signatures(
            self.folder, should_include
        ):
            yield self.prefix + name, (size_bytes, mtime_ns)


def _to_record_batch(observations: list[_ReportedObservation]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(observations, _OBSERVATION_ARROW_TYPE)
    )


def _read_snapshot(snapshot_path: str) -> list[_ReportedObservation]:
    if not filesystem.exists(snapshot_path):
        return []
    batch = pa.ipc.read_record_batch(
        pa.py_buffer(filesystem.read_bytes(snapshot_path)),
        pa.schema(_OBSERVATION_ARROW_TYPE),
    )
    return [_ReportedObservation(**row) for row in batch.to_pylist()]
