"""Tests that the data a job reads and rewrites scales with its input, not with the size of the history."""

import re

import pytest
from pyspark.sql.functions import col, count_if

from leafline.operators.discovery import filter_unattempted
from leafline.plans.history import compact, load_history, purge_runs
from leafline.plans.merging import merge_history
from leafline.plans.review import apply_decisions, import_decisions
from leafline.sources import lookups, partitions
from tests.builders import at, make_df, make_lineage, values
from tests.images import png


def make_daily_lineage(spark, days: range, **extra_rows):
    """Build a lineage with two runs per day, an hour apart, each with one row in every child table."""
    runs = {
        2 * day + hour: (f"day{day}-{hour}", at(3600 * hour, day))
        for day in days
        for hour in range(2)
    }
    child_rows = [(row_id, run_id, row_id) for row_id, (run_id, _) in runs.items()]
    rows_by_table = {
        "runs": list(runs.values()),
        "files": [
            (file_id, run_id, None, f"{file_id}.jpg")
            for file_id, run_id, _ in child_rows
        ],
        "predictions": child_rows,
        "errors": [row[:2] for row in child_rows],
        "flags": [(*row, None, None, None, "pending") for row in child_rows],
    }
    return make_lineage(
        spark,
        **{
            name: rows + extra_rows.get(name, [])
            for name, rows in rows_by_table.items()
        },
    )


@pytest.fixture
def listed(monkeypatch) -> set:
    """Record the input files listed by calls to `partitions.read`."""
    input_files = set()
    original_read = partitions.read

    def read_spy(*args):
        input_files.update((df := original_read(*args)).inputFiles())
        return df

    monkeypatch.setattr(partitions, "read", read_spy)
    return input_files


def test_filter_unattempted_pushes_down_inbox_paths(spark, tmp_path, capsys):
    spark.range(5_000).selectExpr(
        "'inbox/' || id || '.png' AS original_path"
    ).write.parquet(f"{tmp_path}/files")
    inbox = make_df(spark, "path string", [("inbox/7.png",), ("inbox/new.png",)])
    unattempted = filter_unattempted(inbox, spark.read.parquet(f"{tmp_path}/files"))
    unattempted.explain()
    assert (
        values(unattempted) == ["inbox/new.png"]
        and "PushedFilters: [In(original_path" in capsys.readouterr().out
    )


def test_prefilter_with_many_keys_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000).selectExpr("string(id) AS key", "id")
    filtered = lookups.prefilter_by_keys(df, "key", df.filter("id % 4 = 0"))
    matches, false_positives = filtered.agg(
        count_if(col("id") % 4 == 0), count_if(col("id") % 4 != 0)
    ).first()
    assert matches == 100_000 and false_positives < 100
