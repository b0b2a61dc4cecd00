"""Tests for reviewer feedback: training image export and candidate model evaluation."""

import hashlib
import json
import re

import pytest

from leafline.models.evaluation import evaluate_candidates
from leafline.schemas import MODEL_OUTPUTS
from tests.builders import sorted_values, read_file_tree, make_df, make_lineage, values


def reviewed(labels: dict[int, str]) -> list[tuple]:
    return [
        (file_id, "r", file_id, None, None, label, "reviewed")
        for file_id, label in labels.items()
    ]


def test_evaluate_candidates_uses_latest_outputs(spark, tmp_path):
    lineage = make_lineage(
        spark,
        files=[(file_id, "r") for file_id in range(1, 6)],
        predictions=[(1, "r", 1, " RUST"), (2, "r", 2, "scab"), (3, "r", 3, "scab")],
        flags=reviewed({1: "rust", 2: "rust", 3: "scab", 4: "scab"}),
    )
    results = [
        (1, "a/1", "scab"),
        (1, "a/1", "Rust\t"),
        (2, "a/1", "rust"),
        (3, "a/1", "moss"),
        (4, "a/1", "scab"),
    ]
    results += [
        (5, "a/1", "rust"),
        (5, "unreviewed", "rust"),
        (1, None, "rust"),
        (3, "b", None),
    ]
    outputs = [
        (output_id, *key, {"predicted_class": label})
        for output_id, (*key, label) in enumerate(results)
    ]
    outputs += [
        outputs[2],
        (90, 4, "a/1", {"predicted_class": "scab"}, "made-up failure"),
    ]

    metrics = evaluate_candidates(
        make_df(spark, MODEL_OUTPUTS, outputs), lineage, tmp_path
    )
    assert sorted_values(metrics) == [
        ("a/1", 4, 1, 0.5, 0.5, 1, 1, pytest.approx(0.5)),
        ("b", 1, 0, 0.0, 1.0, 0, 1, 0.0),
    ]
    reports = {
        path: json.loads(content) for path, content in read_file_tree(tmp_path).items()
    }
    assert reports.keys() == {"a%2F1/evaluation.json", "b/evaluation.json"}
    expected = metrics.orderBy("model_version").first().asDict() | {
        "answered_classes": ["moss", "rust"]
    }
    assert reports["a%2F1/evaluation.json"] == expected
