"""Tests for the operators that split skewed groups, using plain Python as the reference."""

import random
import re
import statistics
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, zeroifnull

from leafline.operators import ordered_groups, routing
from leafline.operators.keyed import union_all
from leafline.operators.ordered_groups import MAX, SUM, RangePartitionedGroupWindow
from leafline.operators.ordering import (
    RANGE_ID_COL,
    exact_median,
    with_row_number,
    with_running_totals,
)
from leafline.sources.shared import as_table
from tests.builders import NOON, at, sorted_values, make_df, values

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_totals_continue_across_partitions(spark):
    rng = random.Random(1)
    rows = [(key, rng.randrange(3)) for key in rng.sample(range(-5000, 5000), 700)]
    amounts = {"position": lit(1), "total": col("amount")}
    result = with_running_totals(
        make_df(spark, "key int, amount int", rows), ["key"], amounts
    )
    expected_totals = accumulate(amount for _, amount in sorted(rows))
    assert values(result.orderBy("key"), "position", "total") == list(
        enumerate(expected_totals, start=1)
    )


def test_row_numbers_follow_code_point_order(spark):
    names = [None, "", "Z", "a", "é", "￮", "\U0001f33f"]
    df = make_df(spark, "name string", [(name,) for name in reversed(names)])
    assert dict(values(with_row_number(df, ["name"], after=40))) == {
        name: 41 + i for i, name in enumerate(names)
    }
    assert with_row_number(df.limit(0), ["name"]).isEmpty()


def test_row_numbers_use_one_shuffle_and_continue_across_partitions(spark, capsys):
    def explain_and_materialize(df):
        df.explain()
        return as_table(df)

    keys = random.Random(4).sample(range(-5000, 5000), 700)
    numbered = with_row_number(
        make_df(spark, "key int", [(key,) for key in keys]),
        ["key"],
        keep=explain_and_materialize,
    )
    assert dict(values(numbered, "position", "key")) == dict(
        enumerate(sorted(keys), start=1)
    )
    assert (
        capsys.readouterr().out.count("Exchange") == 1
        and len(numbered.inputFiles()) > 4
    )


def test_exact_median(spark):
    rng = random.Random(2)
    groups = {
        key: [rng.randrange(50) for _ in range(size)]
        for key, size in enumerate([1, 2, 3, 4, 600, 601])
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    medians = exact_median(make_df(spark, "day int, wait bigint", rows), "day", "wait")
    assert dict(values(medians)) == {
        key: statistics.median(group) for key, group in groups.items()
    }


def test_range_partitioning_large_groups_preserves_window_results(spark, monkeypatch):
    monkeypatch.setattr(ordered_groups, "LARGE_GROUP_ROWS", 50)
    rng = random.Random(3)
    sizes = {"hot": 400, "warm": 60, "cold": 50, "single": 1}
    groups = {
        name: [rng.choice([None] * 9 + [i]) for i in range(size)]
        for name, size in sizes.items()
    }
    rows = [
        (name, i, value)
        for name, group in groups.items()
        for i, value in enumerate(group)
    ]
    unsplit, split = ordered_groups.build_group_windows(
        make_df(spark, "name string, turn int, n int", rows), "name", ["turn"]
    )
    assert (
        isinstance(split, RangePartitionedGroupWindow)
        and split.rows.filter("name = 'hot'").select(RANGE_ID_COL).distinct().count()
        > 4
    )

    n = col("n")
    result = union_all(
        window.with_previous("previous", n)
        .with_running(total=(SUM, zeroifnull(n)), most=(MAX, n))
        .rows
        for window in (unsplit, split)
    )
    expected = []
    for name, i, _ in rows:
        prefix = [value for value in groups[name][: i + 1] if value is not None]
        expected.append(
            (
                name,
                i,
                groups[name][i - 1] if i else None,
                sum(prefix),
                max(prefix, default=None),
            )
        )
    assert sorted_values(result, "name", "turn", "previous", "total", "most") == sorted(
        expected, key=repr
    )


def collect_planned_moves(spark, files, existing_names, now=NOON):
    def mark_existing(df):
        return df.withColumn("taken", col("name").isin(existing_names))

    files_df = make_df(spark, "path string, is_locked boolean", files).withColumn(
        "ordinal", lit(0)
    )
    moves = routing.plan_moves(
        routing.number_duplicate_names(files_df), mark_existing, "done", now
    )
    return {row.path: row for row in moves.collect()}, routing.stamps_are_free(
        moves, mark_existing
    )


def test_many_duplicate_filenames_get_unique_destinations(spark):
    files = [(f"card{i:04d}/image.JPG", i == 0) for i in range(3000)]
    moves, is_collision_free = collect_planned_moves(
        spark, [*files, ("a/old.png", False), ("a/Old.png", False)], ["old.png"]
    )
    assert is_collision_free
    assert {path for path, move in moves.items() if move.renamed is False} == {
        "a/Old.png",
        "card0001/image.JPG",
    }
    assert moves.pop("card0000/image.JPG").destination is None
    assert len({move.destination for move in moves.values()}) == len(moves)
    assert moves["a/old.png"].destination == "done/old_20260301120000000000.png"
    assert re.fullmatch(
        r"done/image_20260301120000\d{6}\.JPG", moves["card0002/image.JPG"].destination
    )


def test_detects_timestamped_filename_collisions(spark):
    timestamped_name = "a_20260301120000000000.png"
    assert not collect_planned_moves(
        spark, [("in/a.png", False)], ["a.png", timestamped_name]
    )[1]
    assert not collect_planned_moves(
        spark, [("in/a.png", False), (f"in/{timestamped_name}", False)], ["a.png"]
    )[1]
    assert collect_planned_moves(
        spark,
        [("in/a.png", False), (f"in/{timestamped_name}", False)],
        ["a.png"],
        now=at(1),
    )[1]
