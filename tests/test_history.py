"""Tests for loading, validating, querying, appending to and purging a store."""

import pytest

from leafline.operators.integrity import integrity_violations
from leafline.plans.history import load_history, purge_failed_files, purge_runs, run_sql
from leafline.plans.views import VIEWS
from tests.builders import at, sorted_values, make_lineage, values


@pytest.fixture
def lineage(spark):
    files = [
        (1, "old", "processed"),
        (2, "new", "prediction_failed"),
        (3, "undated", None),
        (4, "lost", "processed"),
    ]
    return make_lineage(
        spark,
        runs=[
            ("old", at(days=-1)),
            ("new", at()),
            {"run_id": "undated", "notes": "it's'; --"},
        ],
        files=[
            {"file_id": file_id, "run_id": run_id, "status": status}
            for file_id, run_id, status in files
        ],
        predictions=[(1, "old", 1), (2, "new", 1), (3, "new", 2), (4, "new", 99)],
        errors=[(1, "old"), (2, "new")],
        flags=[(1, "new", 1), (2, "old", 2), (3, "undated", 3)],
    )


def keys(store):
    return [sorted_values(df, df.columns[0]) for df in store.lineage()]


def test_detects_all_integrity_violation_types(spark):
    invalid_lineage = make_lineage(
        spark,
        runs=[("a",), ("a",), (None,)],
        files=[(1, "A"), (None, "a")],
        predictions=[(5, "a", 1), (5, "a", 1), (6, "b", 999)],
        flags=[(7, "a", None)],
    )
    assert sorted_values(integrity_violations(invalid_lineage)) == [
        ("predictions", "5", "primary_key", "5"),
        ("predictions", "6", "fk_file", "999"),
        ("predictions", "6", "fk_run", "b"),
        ("review_flags", "7", "not_null", None),
        ("run_files", "1", "fk_run", "A"),
        ("run_files", None, "not_null", None),
        ("runs", "a", "primary_key", "a"),
        ("runs", None, "not_null", None),
    ]


def test_run_sql_binds_parameters_as_literals(lineage):
    assert values(
        run_sql(lineage, "SELECT run_id FROM runs WHERE notes = ?", ["it's'; --"])
    ) == ["undated"]
    join_query = (
        "SELECT file_id FROM files JOIN runs USING (run_id) WHERE started_at = :start"
    )
    assert values(run_sql(lineage, join_query, {"start": at()})) == [2]


def test_run_sql_does_not_modify_session_temp_views(spark, lineage):
    spark.range(7).createTempView("runs")
    try:
        statement = "WITH own AS (SELECT '{' || run_id AS name FROM runs) SELECT * FROM own ORDER BY name; "
        assert values(run_sql(lineage, statement)) == ["{new", "{old", "{undated"]
        assert spark.table("runs").count() == 7 and not spark.catalog.tableExists(
            "files"
        )
    finally:
        spark.catalog.dropTempView("runs")


def test_run_lineage_resolves_files_from_earlier_runs(spark):
    run_lineage = make_lineage(
        spark,
        runs=[("old",), ("new",)],
        files=[{"file_id": i, "run_id": "old", "filename": f"{i}.jpg"} for i in (1, 2)],
        predictions=[
            {
                "prediction_id": 1,
                "run_id": "new",
                "file_id": 2,
                "is_low_confidence": True,
            }
        ],
        flags=[
            {"review_id": i, "run_id": "new", "file_id": i, "status": "pending"}
            for i in (1, 9)
        ],
    ).of_run("new")
    for view in ("pending_reviews", "review_queue"):
        assert values(VIEWS[view](run_lineage), "filename") == [None, "1.jpg"]
    assert values(VIEWS["unflagged"](run_lineage), "filename") == ["2.jpg"]
    assert (
        values(integrity_violations(run_lineage))
        == [("review_flags", "9", "fk_file", "9")]
        and run_lineage.files.isEmpty()
    )
