"""Test analytics operators on histories small enough to verify by hand, covering options the queries don't use."""

import pytest

from leafline.operators import confidence, files, predictions, review_outcomes, trends
from leafline.operators.tallies import pre_aggregate
from tests.builders import at, sorted_values, make_lineage, values


@pytest.fixture
def two_runs(spark):
    files_by_id = {1: ("a", "a1.jpg"), 2: ("a", "a(2).jpg"), 3: ("b", "b1.jpg")}
    return make_lineage(
        spark,
        runs=[("a", at(), None, 3, 2, 1), ("b", at(days=1)), ("childless",)],
        files=[
            {"file_id": file_id, "run_id": run_id, "filename": name}
            for file_id, (run_id, name) in files_by_id.items()
        ],
        predictions=[
            (1, "a", 1, "healthy", 0.95, "m", False),
            (2, "a", 2, "leaf_spot", 0.42, "m", True),
            (3, "b", 3, "powdery_mildew", None, "m", None),
        ],
        errors=[(1, "a"), (2, "a")],
        flags=[
            (n, run_id, n, None, None, None, "pending", at(days=n))
            for n, run_id in ((2, "a"), (3, "b"))
        ],
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"text": " \t"}, [1, 2, 3]),
        ({"text": "A1|MILDEW"}, [1, 3]),
        ({"predicted_class": "Healthy"}, []),
        ({"min_confidence": 0.42}, [1, 2]),
    ],
)
def test_filters(two_runs, options, expected):
    details_df = predictions.get_prediction_details(
        two_runs.predictions, two_runs.files
    )
    assert (
        sorted_values(
            predictions.filter_predictions(details_df, **options), "prediction_id"
        )
        == expected
    )


def test_search_supports_literal_matching(two_runs):
    details_df = predictions.get_prediction_details(
        two_runs.predictions, two_runs.files
    )
    assert values(
        predictions.search(details_df, "A(", regex=False), "prediction_id"
    ) == [2]


def test_histogram_with_custom_bins_requires_unaggregated_predictions(two_runs):
    expected = [("healthy", 4, 0.75, 1.0, 1), ("leaf_spot", 2, 0.25, 0.5, 1)]
    assert (
        sorted_values(confidence.confidence_histogram(two_runs.predictions, bins=4))
        == expected
    )
    with pytest.raises(ValueError, match="20 bins"):
        confidence.confidence_histogram(pre_aggregate(two_runs.predictions), bins=4)


def test_alerts_when_share_is_exactly_double_the_baseline(spark):
    counts_by_day = {0: (7, 63), 7: (10, 40), 8: (9, 0), 20: (30, 0)}
    rows = [
        {"predicted_class": label, "processed_at": at(days=day)}
        for day, (n_rust, n_healthy) in counts_by_day.items()
        for label in ["rust"] * n_rust + ["Healthy"] * n_healthy + [None]
    ]
    alerts_df = trends.compute_disease_alerts(
        make_lineage(spark, predictions=rows).predictions
    ).orderBy("prediction_date")
    expected = [
        (0.1, None, False),
        (0.2, 0.1, True),
        (1.0, 0.2, False),
        (1.0, None, False),
    ]
    assert values(alerts_df, "share", "baseline_share", "is_alert") == expected


def test_consecutive_failure_count_resets_after_non_failed_attempt(spark):
    validation_failed = "validation_failed"
    prediction_failed = "prediction_failed"
    statuses_by_path = {
        "mended": [validation_failed, "processed"],
        "relapsed": [validation_failed, None, prediction_failed, validation_failed],
        "hopeless": [prediction_failed],
        None: [validation_failed],
    }
    attempts = [
        (path, status)
        for path, statuses in statuses_by_path.items()
        for status in statuses
    ]
    rows = [
        {"file_id": n, "original_path": path, "status": status}
        for n, (path, status) in enumerate(attempts)
    ]
    candidates_df = files.retry_candidates(make_lineage(spark, files=rows).files)
    expected = [
        ("hopeless", prediction_failed, 1, 1),
        ("relapsed", validation_failed, 4, 2),
    ]
    assert (
        sorted_values(
            candidates_df,
            "original_path",
            "last_status",
            "attempts",
            "failures_in_a_row",
        )
        == expected
    )


def test_review_dated_before_flag_creation_closes_flag_immediately(spark):
    flag_intervals = [
        ("reviewed", 0, -3),
        ("rejected", 0, 2),
        ("reviewed", 1, 2),
        ("reviewed", 1, None),
        ("pending", 1, 2),
    ]
    rows = [
        {
            "status": status,
            "created_at": at(days=created_day),
            "reviewed_at": reviewed_day and at(days=reviewed_day),
        }
        for status, created_day, reviewed_day in flag_intervals
    ]
    backlog_df = review_outcomes.review_backlog(
        make_lineage(spark, flags=rows).flags
    ).orderBy("review_date")
    assert values(backlog_df.drop("review_date")) == [
        (2, 1, 1, 0.0),
        (3, 0, 4, None),
        (0, 2, 2, 36.0),
    ]
