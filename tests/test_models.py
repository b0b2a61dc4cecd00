"""Tests for trained models and approximate aggregates, against brute-force results and held-out labels."""

import json
import random
import subprocess
import sys
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from functools import partial
from itertools import accumulate

import numpy as np
import pytest
from pyspark import cloudpickle

from leafline.functions.pixels import DecodedImage
from leafline.models.calibration import calibrate_confidence, recommend_thresholds
from leafline.models.package import load_classifier, load_package
from leafline.models.pixel_models import OnnxModel, Preprocessing
from leafline.models.priority import predict_overturn_probabilities
from leafline.operators.scoring import PREDICTION_FIELDS
from leafline.plans.predict import predict_folder
from leafline.plans.training import train_package
from leafline.queries import files, learning, statistics
from leafline.schemas import FILES, PREDICTIONS, STORAGE_ENTRIES
from leafline.settings import Settings
from leafline.sources.storage import TableStorage
from tests.builders import (
    at,
    sorted_values,
    append_part_file,
    make_storage_entry,
    make_df,
    make_lineage,
    write_file_tree,
    values,
)
from tests.images import BROWN, GREEN, mean_colour_onnx_model, png


def reference_isotonic_fit(points: list[tuple[int, int]]) -> list[float]:
    """Fit isotonic regression by brute force, using the max-min formula over intervals containing each point."""
    cum_examples, cum_correct = (
        [0, *accumulate(column)] for column in zip(*points, strict=True)
    )

    def interval_mean(start, end):
        return (cum_correct[end] - cum_correct[start]) / (
            cum_examples[end] - cum_examples[start]
        )

    ends = range(1, len(cum_examples))
    return [
        max(
            min(interval_mean(start, end) for end in ends[i:]) for start in range(i + 1)
        )
        for i in range(len(points))
    ]


@pytest.mark.usefixtures("many_partitions")
def test_calibration_matches_isotonic_regression(spark):
    rng = random.Random(1)
    predictions = []
    flags = []
    outcomes = defaultdict(list)
    for i in range(900):
        version, confidence = rng.choice(["a", "a", "a", "b", None]), rng.choice(
            [None, *range(-2, 45)]
        )
        is_correct = rng.random() < 0.3 + (confidence or 0) / 90
        status = rng.choice(["reviewed"] * 5 + [None])
        label = rng.choice([" Rust\t" if is_correct else "scab"] * 8 + [" ", None])
        confidence = None if confidence is None else confidence / 40
        predictions.append((-i - 1, "r", i, "older", 0.5, "a"))
        predictions.append((i, "r", i, "RUST", confidence, version))
        flags.append((i, "r", i, None, None, label, status))
        if status and version and confidence is not None and label not in (" ", None):
            outcomes[version, confidence].append(is_correct)

    lineage = make_lineage(spark, predictions=predictions, flags=flags)
    calibration = calibrate_confidence(lineage.flags, lineage.predictions)
    rows = values(calibration.orderBy(1, 2))
    assert [row[:4] for row in rows] == [
        (*key, len(group), sum(group)) for key, group in sorted(outcomes.items())
    ]
    for version in "ab":
        model_rows = [row for row in rows if row[0] == version]
        assert [row[4] for row in model_rows] == pytest.approx(
            reference_isotonic_fit([row[2:4] for row in model_rows])
        )

    for accuracy in (0.6, 1.01):
        recommendation = (
            recommend_thresholds(calibration, lineage.predictions, accuracy)
            .filter("model_version = 'a'")
            .first()
        )
        threshold = min(
            (row[1] for row in rows if row[0] == "a" and row[4] >= accuracy),
            default=None,
        )
        confidences = [
            row[4] for row in predictions if row[5] == "a" and row[4] is not None
        ]
        review_share = np.mean(
            [threshold is None or confidence < threshold for confidence in confidences]
        )
        assert (recommendation.threshold, recommendation.review_share) == (
            threshold,
            pytest.approx(review_share),
        )


def test_priority_model_ranks_overturned_suggestions_higher(spark, data_root):
    rows = learning.review_priority_model(spark, str(data_root / "sf0.01")).collect()
    assert all(0 <= row.probability <= 1 for row in rows) and len(
        {row.review_id for row in rows}
    ) == len(rows)
    positives, negatives = (
        np.array([row.probability for row in rows if row.overturned is label])
        for label in (True, False)
    )
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert roc_auc >= 0.72
    assert np.concatenate([positives, negatives]).mean() == pytest.approx(
        len(positives) / (len(positives) + len(negatives)), abs=0.05
    )


@pytest.mark.parametrize("examples", [0, 1, 12])
def test_priority_model_scores_queue_with_little_or_no_training_data(spark, examples):
    flags = [(i, "r", i, None, "rust", "scab", "reviewed") for i in range(examples)]
    lineage = make_lineage(
        spark, flags=[*flags, (99, "r", 99, None, None, None, "pending")]
    )
    scores = dict(
        values(
            predict_overturn_probabilities(lineage.flags, lineage.predictions),
            "review_id",
            "probability",
        )
    )
    assert scores.keys() == {*range(examples), 99} and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert examples != 1 or scores[0] == 0.5


def test_pixel_classifier_is_accurate_on_held_out_images(spark, data_dir):
    rows = learning.pixel_classifier(spark, data_dir).collect()
    assert (
        np.mean([row.predicted_class == row.label for row in rows if row.label]) >= 0.8
    )
    assert np.mean([row.predicted_class == "unknown" for row in rows]) <= 0.05
    assert all(row.is_low_confidence == (row.confidence < 0.6) for row in rows)


def test_packaged_model_returns_standard_prediction_schema(spark, data_root):
    scored = learning.packaged_model_inference(spark, str(data_root / "sf0.001"))
    assert scored.columns == ["path", "filename", *PREDICTION_FIELDS, "error"]
    assert set(
        values(scored.filter("error IS NULL"), "model_version", "source_type")
    ) == {("pixel-v1", "model")}


def test_duplicate_images_do_not_leak_across_train_test_split(spark, tmp_path):
    duplicates = make_df(
        spark,
        STORAGE_ENTRIES,
        [make_storage_entry(f"corrected/rust/{i}.png", png()) for i in range(9)],
    )
    held_out = train_package(TableStorage(duplicates), tmp_path, "colour-1").held_out
    assert set(values(held_out, "predicted_class", "confidence")) == {("unknown", 0.0)}


def test_onnx_package_scores_images_and_validates_label_count(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    preprocessing = {"height": 4, "width": 2, "std": [0.1] * 3}
    metadata = {
        "model_version": "net-1",
        "format": "onnx",
        "preprocessing": preprocessing,
    }
    package = {
        "model.onnx": mean_colour_onnx_model(),
        "metadata.json": json.dumps(metadata).encode(),
    }
    write_file_tree(tmp_path, package | {"labels.json": b'["rust", "healthy", "scab"]'})
    images = make_df(
        spark,
        STORAGE_ENTRIES,
        [
            make_storage_entry("inbox/a.png", png(GREEN)),
            make_storage_entry("inbox/b.png", png(BROWN)),
        ],
    )
    settings = Settings(use_stub_model=False, model_path=tmp_path)
    scored = predict_folder(
        TableStorage(images), settings, load_classifier(spark, settings)
    )

    def expected_confidence(colour):
        exp_logits = np.exp(np.array(colour) / 25.5)
        return pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-4)

    expected = [
        ("healthy", expected_confidence(GREEN), "net-1"),
        ("rust", expected_confidence(BROWN), "net-1"),
    ]
    assert (
        sorted_values(scored, "predicted_class", "confidence", "model_version")
        == expected
    )
    with pytest.raises(ValueError, match="3 outputs"):
        load_package(spark, write_file_tree(tmp_path, {"labels.json": b'["rust"]'}))


def test_pickled_model_runs_without_leafline_installed(tmp_path):
    pytest.importorskip("onnxruntime")
    model = OnnxModel(
        "net-1",
        ["rust", "healthy", "scab"],
        mean_colour_onnx_model(),
        Preprocessing(2, 2),
    )
    pickled_task = cloudpickle.dumps(
        partial(model.predict_pixels, DecodedImage.of(np.uint8([[BROWN]])))
    )
    worker_script = "import pickle, sys; sys.modules['leafline'] = None; print(pickle.load(sys.stdin.buffer)())"
    assert b"'rust'" in subprocess.check_output(
        [sys.executable, "-c", worker_script], input=pickled_task, cwd=tmp_path
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, tmp_path):
    rng, groups = random.Random(2), defaultdict(list)
    sizes = {
        ("a", "rust"): 9000,
        ("a", "Rust"): 1,
        (None, "rust"): 40,
        ("a", None): 300,
        (None, None): 2,
    }
    for _ in range(3):
        samples = [
            (key, rng.choice([rng.random()] * 6 + [None, 0.5, 7.0]))
            for key in Counter(sizes).elements()
        ]
        append_part_file(
            tmp_path,
            PREDICTIONS,
            [(0, "r", 0, label, value, version) for (version, label), value in samples],
        )
        for key, value in samples:
            if value is not None:
                insort(groups[key], value)

    rows = values(statistics.approx_confidence_quantiles(spark, tmp_path))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for version, predicted_class, size, *estimates in rows:
        group, tolerance = groups[version, predicted_class], 0.005 * size + 1
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            min_rank = bisect_left(group, estimate) + 1
            max_rank = bisect_right(group, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_approx_distinct_filenames_is_within_tolerance(spark, tmp_path):
    rng = random.Random(3)
    sizes = {0: 30_000, 1: 3, 6: 20_000, 7: 500, 20: 1}
    names_by_day = {
        day: [f"{rng.choice('aA')}{rng.randrange(40_000)}" for _ in range(n)]
        for day, n in sizes.items()
    }
    for day, daily_names in names_by_day.items():
        append_part_file(
            tmp_path,
            FILES,
            [
                {"filename": name, "discovered_at": at(days=day)}
                for name in [*daily_names, None]
            ],
        )
    append_part_file(
        tmp_path, FILES, [{"filename": "undated.jpg"}, {"discovered_at": at(days=3)}]
    )

    expected = []
    for day, daily_names in names_by_day.items():
        weekly_names = {
            name
            for other_day in names_by_day
            if 0 <= day - other_day < 7
            for name in names_by_day[other_day]
        }
        approx_counts = (
            pytest.approx(len(set(names)), rel=0.03)
            for names in (daily_names, weekly_names)
        )
        expected.append((at(days=day).date(), len(daily_names), *approx_counts))
    assert (
        values(
            files.approx_distinct_filenames(spark, tmp_path).orderBy("discovery_date")
        )
        == expected
    )
