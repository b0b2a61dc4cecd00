"""Tests for analysis queries using hand-computed expected rows, independent of the reference SQL."""

from leafline.operators import confidence, files, integrity, review_outcomes
from leafline.operators.validation import profile_images
from leafline.schemas import ERRORS, FILES, FLAGS, PREDICTIONS, STORAGE_ENTRIES
from leafline.sources.storage import inspect_entries
from tests.builders import (
    at,
    sorted_values,
    make_storage_entry,
    make_df,
    make_lineage,
    values,
)
from tests.images import NOT_AN_IMAGE, jpeg_header, png


def test_review_confusion(spark):
    labels = [
        ("rust", " Rust"),
        ("RUST ", "rust"),
        ("rust", "scab"),
        ("scab", "scab"),
        ("rust", " "),
        (None, "a"),
    ]
    flags = [(0, "r", 0, None, *pair, "reviewed") for pair in labels] + [
        (0, "r", 0, None, "rust", "rust", "rejected")
    ]
    assert sorted_values(
        review_outcomes.review_confusion(make_df(spark, FLAGS, flags))
    ) == [
        ("rust", "rust", 2, 2 / 3, 1.0),
        ("rust", "scab", 1, 1 / 3, 0.5),
        ("scab", "scab", 1, 1.0, 0.5),
    ]


def test_model_version_comparison(spark):
    rows = [
        (1, "r", 1, "rust", 0.75, "a", None, None, at()),
        (2, "r", 1, "undated", 0.0, "a"),
        (3, "s", 1, "rust", 0.5, "B"),
        (4, "r", 2, "earlier id", 0.5, "a"),
        (5, "r", 2, "scab", None, "a"),
        (6, "r", 2, "Scab", 0.5, "B"),
        (7, "r", 2, None, 0.5, "c"),
        (8, "r", 3, "rust", 0.5, "c"),
    ]
    assert values(
        confidence.compare_model_versions(make_df(spark, PREDICTIONS, rows))
    ) == [("B", "a", 2, 1, 0.5, 0.25)]


def test_threshold_sweep(spark):
    scores = [(-1.0, None), (0.55, True), (0.6, False), (1.0, False), (None, True)]
    predictions = make_df(
        spark,
        PREDICTIONS,
        [(0, "r", 0, None, score, None, is_low) for score, is_low in scores],
    )
    sweep = {row[1]: row[2:] for row in values(confidence.threshold_sweep(predictions))}
    assert sorted(sweep) == list(range(5, 105, 5))
    assert sweep[5] == sweep[55] == (4, 1, 0.25, 1) and sweep[60] == (4, 2, 0.5, 1)
    assert sweep[65] == sweep[100] == (4, 3, 0.75, 2)


def test_file_audit_trail(spark):
    lineage = make_lineage(
        spark,
        runs=[("r", at())],
        files=[(1, "r", None, "a.jpg"), (2, "r", None, "a.jpg"), (3, "lost")],
        predictions=[(1, "r", 1, "rust"), (2, "later", 1, None), (3, "r", 2, "scab")],
        errors=[
            (1, "r", "a.jpg"),
            (2, "r", "a.jpg"),
            (3, "later", "a.jpg"),
            (4, "lost"),
        ],
        flags=[
            (9, "later", 1, None, None, None, "pending"),
            (8, "r", 1, None, None, None, "reviewed"),
        ],
    )
    assert sorted_values(files.file_audit_trail(lineage)) == [
        (1, "r", "a.jpg", None, at(), 2, 2, None, "pending", 2),
        (2, "r", "a.jpg", None, at(), 1, 0, "scab", None, 2),
        (3, "lost", None, None, None, 0, 0, None, None, 0),
    ]


def test_error_breakdown(spark):
    errors = [
        (1, "r", "a.jpg", "move", "Locked: a: b", at(5)),
        (2, "s", "a.jpg", "move", " Locked", at(1)),
        (3, "s", None, "move", "Locked :", None),
        (4, "r", None, None, " : why"),
        (5, "r"),
    ]
    expected = [
        ("move", "Locked", 3, 2, 1, at(1), at(5)),
        (None, None, 2, 1, 0, None, None),
    ]
    assert (
        sorted_values(files.summarize_errors(make_df(spark, ERRORS, errors)))
        == expected
    )


def test_run_counter_audit(spark):
    lineage = make_lineage(
        spark,
        runs=[
            ("sound", at(), at(), 1, 0, 1),
            ("stale", at(), at(), 3, 2, 2),
            ("open", at(), None, None, 0, 0),
        ],
        files=[
            {"run_id": run_id, "status": "processed"}
            for run_id in ("sound", "stale", "open")
        ],
    )
    assert sorted_values(integrity.audit_run_counters(lineage.runs, lineage.files)) == [
        ("open", "incomplete", None, None),
        ("stale", "file_count", 3, 1),
        ("stale", "sum", 3, 4),
        ("stale", "too_many_successes", 2, 1),
    ]


def test_inbox_profile(spark):
    contents = {
        "a.png": png(width=2, height=3),
        "b.PNG": png(width=4, height=4),
        "c.png": jpeg_header(5, 2),
    }
    entries = [
        make_storage_entry(name, content, size_bytes=10)
        for name, content in contents.items()
    ]
    entries += [
        make_storage_entry("d.jpg", None),
        make_storage_entry("e.jpg", NOT_AN_IMAGE, size_bytes=7),
    ]
    assert sorted_values(
        profile_images(inspect_entries(make_df(spark, STORAGE_ENTRIES, entries)))
    ) == [
        (".jpg", None, None, 2, 7, 1, None, None, False),
        (".png", "JPEG", "RGB", 1, 10, 0, 10, 10.0, True),
        (".png", "PNG", "RGB", 2, 20, 0, 16, 11.0, False),
    ]


def test_daily_throughput(spark):
    outcomes = [
        (10, at(), at(2), "processed"),
        (None, at(), at(9), "prediction_failed"),
        (5, at(), None, "queued"),
    ]
    outcomes += [
        (None, at(days=1), None, "validation_failed"),
        (99, None, at(), "processed"),
    ]
    throughput = files.compute_daily_throughput(
        make_df(spark, FILES, [(0, "r", None, None, None, *row) for row in outcomes])
    )
    assert sorted_values(throughput) == [
        (at().date(), 3, 15, 1 / 3, 5.5),
        (at(days=1).date(), 1, 0, 1.0, None),
    ]
