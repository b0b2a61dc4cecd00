"""DataFrame-based changes to a stored table, and the partitions that those changes overwrite."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, nvl2, struct

from leafline.schemas import RUNS, Table
from leafline.session import run_concurrently
from leafline.sources import partitions
from leafline.sources.partitions import PARTITION_COLUMN, RUN_DATE_COLUMN

if TYPE_CHECKING:
    from leafline.sources.store import Snapshot


class WriteResult(NamedTuple):
    """The overwritten or dropped partitions, the output folder of each written partition, and the max added id."""

    table: Table
    replaced: set[str]
    filled: Mapping[str, str]
    last_id: int | None = None


@dataclass(frozen=True)
class TableChange:
    """A set of inserts, deletes, updates and partition drops for one table.

    Attributes:
        table: The target table.
        add: Rows to insert. If they include ``RUN_DATE_COLUMN``, the join to the runs table is skipped and they
            are shuffled only if not already clustered by partition. That check costs an extra scan, so they
            should be cheap to read.
        remove: Rows to delete. Each item is a predicate, or a DataFrame of values for a subset of the columns.
        update: One row per key, with new values for any columns except the run.
        drop: Partitions to drop without reading them.
        within: If set, the only partitions searched for rows to delete or update.
        run_day: Declares that all inserted rows belong to runs on this date and are already clustered, which
            avoids a join and a shuffle.
        run_id: Declares that all inserted rows belong to this run.
    """

    table: Table
    add: DataFrame | None = None
    remove: Sequence[Column | DataFrame] = ()
    update: DataFrame | None = None
    drop: Collection[str] = ()
    within: Collection[str] | None = None
    run_day: str | None = None
    run_id: str | None = None

    def write(
        self, snapshot: Snapshot, all_changes: Collection[TableChange], folder: str
    ) -> WriteResult:
        """Write the inserted rows and rewrite the affected partitions, as one of ``all_changes``."""
        table = self.table
        affected_partitions = self._altered(snapshot)
        dfs = (
            [self._edited(snapshot.read_placed(table, affected_partitions))]
            if affected_partitions
            else []
        )
        if self.add is not None:
            runs = (
                (self.run_day or _get_run_start_times(snapshot, all_changes))
                if table.by_run_day
                else None
            )
            dfs.append(partitions.with_partition_column(table, self.add, runs))
        if not dfs:
            return WriteResult(table, set(self.drop), {})
        df = reduce(DataFrame.unionByName, dfs)
        if (table.by_run_day or table.by_id_range) and not self._lie_together(df):
            df = df.hint("rebalance", PARTITION_COLUMN)
        run_id = None if affected_partitions else self.run_id
        write_partitions = partial(partitions.write, table, df, folder, run_id)
        written_partitions, last_id = run_concurrently(
            snapshot.spark, [write_partitions, self._last_id]
        )
        folders = {
            name: f"{table.name}/{partitions.subfolder(name, run_id)}"
            for name in written_partitions
        }
        return WriteResult(
            table, affected_partitions.union(self.drop), folders, last_id
        )

    def _lie_together(self, df: DataFrame) -> bool:
        has_run_date = self.add is not None and RUN_DATE_COLUMN in self.add.columns
        return bool(self.run_day) or (
            has_run_date and partitions.is_clustered_by_partition(df)
        )

    def _last_id(self) -> int | None:
        return (
            self.add.agg(F.max(*self.table.key)).first()[0]
            if self.table.numbered and self.add
            else None
        )

    def _altered(self, snapshot: Snapshot) -> set[str]:
        """Return the partitions that contain rows to delete or update."""
        table, affected = self.table, set()
        for selection in [
            *self.remove,
            *([] if self.update is None else [self.update.select(*table.key)]),
        ]:
            candidates = set(
                snapshot.partitions(table) if self.within is None else self.within
            ).difference(self.drop, affected)
            if (
                isinstance(selection, DataFrame)
                and table.by_id_range
                and table.key[0] in selection.columns
            ):
                candidates = partitions.prune_partitions_by_ids(
                    candidates, table, selection
                )
            if candidates:
                matched_df = (
                    filter_by_selection(
                        snapshot.read_placed(table, candidates), selection
                    )
                    .select(PARTITION_COLUMN)
                    .distinct()
                )
                affected |= {name for (name,) in matched_df.collect()}
        return affected

    def _edited(self, existing_df: DataFrame) -> DataFrame:
        for selection in self.remove:
            existing_df = filter_by_selection(existing_df, selection, keep=False)
        if self.update is None:
            return existing_df
        key_columns = list(self.table.key)
        column_types = {
            name: self.table.columns[name]
            for name in self.update.columns
            if name not in key_columns
        }
        joined_df = existing_df.join(
            self.update.select(*key_columns, struct(*column_types).alias("new")),
            key_columns,
            "left",
        )
        updated_columns = {
            name: nvl2("new", f"new.{name}", name).cast(data_type)
            for name, data_type in column_types.items()
        }
        return joined_df.withColumns(updated_columns).drop("new")


def filter_by_selection(
    df: DataFrame, selection: Column | DataFrame, *, keep: bool = True
) -> DataFrame:
    """Return the rows that match a predicate or a DataFrame of values (null-safe), or the rest if ``keep=False``."""
    if isinstance(selection, Column):
        return df.filter(selection if keep else ~selection.eqNullSafe(True))
    selection_df = selection.toDF(*(f"wanted_{name}" for name in selection.columns))
    join_condition = " AND ".join(
        f"{name} <=> wanted_{name}" for name in selection.columns
    )
    return df.join(
        selection_df, expr(join_condition), "left_semi" if keep else "left_anti"
    )


def _get_run_start_times(
    snapshot: Snapshot, changes: Collection[TableChange]
) -> DataFrame:
    """Return the union of the stored runs and the runs inserted by ``changes``."""
    new_run_dfs = (
        RUNS.conform(change.add)
        for change in changes
        if change.table == RUNS and change.add is not None
    )
    return reduce(DataFrame.union, new_run_dfs, snapshot.runs)
