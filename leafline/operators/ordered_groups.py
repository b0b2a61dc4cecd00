"""Per-group lag and running aggregates that tolerate data skew.

Normal-sized groups use standard window functions, at the cost of one shuffle. A group that is too
large for one task is range-partitioned instead, and each range receives carry-over values from the
preceding ranges. Only the first group in a range can continue from an earlier range, so the
carry-over table has at most one row per shuffle partition and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnotnull,
    lag,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from leafline.operators.ordering import (
    RANGE_ID_COL,
    with_range_id,
    repartition_by_range_id,
)
from leafline.sources.shared import as_table, materialize

LARGE_GROUP_ROWS = 100_000

# An aggregate function paired with a function that merges two of its partial results.
Accumulator = tuple[
    Callable[[Column | str], Column], Callable[[Column, Column], Column]
]
SUM: Accumulator = (
    F.sum,
    lambda current, previous: zeroifnull(current) + zeroifnull(previous),
)
MAX: Accumulator = (F.max, greatest)


@dataclass(frozen=True)
class GroupWindow:
    """Window operations over ``rows``, partitioned by ``group`` and ordered by ``order_by``."""

    rows: DataFrame
    group: str
    order_by: Sequence[str]

    def with_previous(self, name: str, value: Column) -> GroupWindow:
        """Add ``value`` from the previous row in the group, or null for the first row."""
        return replace(
            self, rows=self.rows.withColumn(name, lag(value).over(self._in_order()))
        )

    def with_running(self, **aggregations: tuple[Accumulator, Column]) -> GroupWindow:
        """Add a running ``SUM`` or ``MAX`` of each value within the group, including the current row."""
        running_window = self._in_order().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_cols = {
            name: aggregate(value).over(running_window)
            for name, ((aggregate, _), value) in aggregations.items()
        }
        return replace(self, rows=self.rows.withColumns(running_cols))

    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(self.group).orderBy(*self.order_by)


class RangePartitionedGroupWindow(GroupWindow):
    """A ``GroupWindow`` for range-partitioned rows that have a ``RANGE_ID_COL`` column."""

    def with_previous(self, name: str, value: Column) -> GroupWindow:
        last_value = max_by(value, struct(*self.order_by)).alias(name)
        join_carry_over = self._hand_over(
            [last_value], lag(name).over(self._across_ranges())
        )
        is_first = row_number().over(self._in_order()) == 1
        previous_value = when(is_first, col("handed")).otherwise(
            lag(value).over(self._in_order())
        )
        return replace(
            self,
            rows=join_carry_over(self.rows)
            .withColumn(name, previous_value)
            .drop("handed"),
        )

    def with_running(self, **aggregations: tuple[Accumulator, Column]) -> GroupWindow:
        preceding_window = self._across_ranges().rowsBetween(
            Window.unboundedPreceding, -1
        )
        range_aggs = []
        carry_over_cols = []
        merged_cols = {}
        for name, ((aggregate, merge), value) in aggregations.items():
            range_aggs.append(aggregate(value).alias(name))
            carry_over_cols.append(aggregate(name).over(preceding_window).alias(name))
            merged_cols[name] = merge(col(name), col("handed")[name])
        join_carry_over = self._hand_over(range_aggs, struct(carry_over_cols))
        return replace(
            self,
            rows=join_carry_over(super().with_running(**aggregations).rows)
            .withColumns(merged_cols)
            .drop("handed"),
        )

    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(self.group, RANGE_ID_COL).orderBy(*self.order_by)

    def _across_ranges(self) -> WindowSpec:
        return Window.partitionBy(self.group).orderBy(RANGE_ID_COL)

    def _hand_over(
        self, range_aggs: list[Column], carry_over: Column
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that joins each range's ``carry_over``, computed from ``range_aggs``, as ``handed``."""
        join_keys = [self.group, RANGE_ID_COL]
        is_continuation = row_number().over(self._across_ranges()) > 1
        ranges_df = (
            self.rows.groupBy(join_keys)
            .agg(*range_aggs)
            .withColumns({"handed": carry_over, "continues": is_continuation})
        )
        return lambda rows: rows.join(
            broadcast(ranges_df.filter("continues").select(*join_keys, "handed")),
            join_keys,
            "left",
        )


def build_group_windows(
    rows: DataFrame, group_col: str, order_by: Sequence[str]
) -> list[GroupWindow]:
    """Return a window for the normal-sized groups, plus a range-partitioned one if there are large groups.

    Rows with a null ``group_col`` are dropped. Exact duplicates cannot be split across ranges, so
    all groups are deduplicated regardless of size.
    """
    rows = rows.filter(isnotnull(group_col))
    large_group_sizes_df = (
        rows.groupBy(group_col).count().filter(col("count") > LARGE_GROUP_ROWS)
    )
    range_windows = []
    if not large_group_sizes_df.isEmpty():
        large_keys_df = as_table(large_group_sizes_df.select(group_col))
        ranged_df = materialize(
            with_range_id(
                rows.join(large_keys_df, group_col, "left_semi").distinct(),
                [group_col, *order_by],
            )
        )
        rows = rows.join(large_keys_df, group_col, "left_anti")
        range_windows = [
            RangePartitionedGroupWindow(
                repartition_by_range_id(ranged_df), group_col, order_by
            )
        ]
    # Repartition by group first so that deduplication and the window functions share a single shuffle.
    return [
        GroupWindow(rows.repartition(group_col).distinct(), group_col, order_by),
        *range_windows,
    ]
