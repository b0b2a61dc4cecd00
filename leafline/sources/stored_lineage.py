"""A store's lineage tables, with partition pruning to limit file listing for single-run queries."""

from __future__ import annotations

from functools import cached_property
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from leafline.schemas import (
    ERRORS,
    FILES,
    FLAGS,
    LINEAGE_TABLES,
    PREDICTIONS,
    RUNS,
    Lineage,
    Table,
)
from leafline.sources.partitions import (
    PARTITION_COLUMN,
    UNDATED,
    parse_run_id_date,
    get_partition_date,
    prune_partitions_by_date,
)

if TYPE_CHECKING:
    from leafline.sources.store import Snapshot

_SCAN_GROWTH_FACTOR = 8


class StoredLineage(Lineage):
    """Lineage backed by a store snapshot. Each table's files are listed lazily, on first access."""

    def __init__(self, snapshot: Snapshot) -> None:
        self._snapshot = snapshot

    runs = cached_property(lambda self: self._snapshot.runs)
    files = cached_property(lambda self: self._snapshot.read(FILES))
    predictions = cached_property(lambda self: self._snapshot.read(PREDICTIONS))
    errors = cached_property(lambda self: self._snapshot.read(ERRORS))
    flags = cached_property(lambda self: self._snapshot.read(FLAGS))

    @property
    def newest_runs(self) -> DataFrame:
        return self._snapshot.read(RUNS, self._newest_first()[:1])

    def of_run(self, run_id: str | None) -> Lineage:
        if run_id is None:
            return self
        snapshot = self._snapshot
        run_date = self._day_of_run(run_id)

        def read_run_rows(table: Table) -> DataFrame:
            return snapshot.read_placed(
                table,
                prune_partitions_by_date(snapshot.partitions(table), run_date),
                run_id,
            ).drop(PARTITION_COLUMN)

        return Lineage(*map(read_run_rows, LINEAGE_TABLES), narrowed_from=self)

    def _newest_first(self) -> list[str]:
        return sorted(
            self._snapshot.partitions(RUNS),
            key=lambda name: (get_partition_date(name) != UNDATED, name),
            reverse=True,
        )

    def _day_of_run(self, run_id: str) -> str:
        """Return a run's partition date, or ``UNDATED`` if the run is not found.

        Checks the date in the run ID first, if any, then the other partitions, newest first, in growing batches.
        """
        remaining = sorted(
            self._newest_first(),
            key=lambda name: get_partition_date(name) != parse_run_id_date(run_id),
        )
        batch_size = 1
        while remaining:
            if (
                run_row := self._snapshot.read_placed(
                    RUNS, remaining[:batch_size], run_id
                )
                .select(PARTITION_COLUMN)
                .first()
            ):
                return get_partition_date(run_row[PARTITION_COLUMN])
            remaining = remaining[batch_size:]
            batch_size = batch_size * _SCAN_GROWTH_FACTOR
        return UNDATED
