"""Tests for discovery, validation and scoring on both storage backends."""

import math

import pytest

from leafline.models.classifiers import (
    FilenameClassifier,
    KeywordRule,
    PerImageClassifier,
)
from leafline.operators import discovery
from leafline.operators.scoring import with_normalized_confidence
from leafline.plans.predict import predict_paths
from leafline.schemas import STORAGE_ENTRIES
from leafline.sources.storage import TableStorage
from tests.builders import sorted_values, make_storage_entry, make_df, values
from tests.images import NOT_AN_IMAGE, png

FILES = {
    "inbox/b.PNG": png(),
    "inbox/a healthy+%20.jpg": png(),
    "inbox/_empty.png": b"",
    "inbox/.hidden.jpeg": NOT_AN_IMAGE,
    "inbox/.jpg": png(),
    "inbox/notes.TXT": NOT_AN_IMAGE,
    "inbox/plot=7/c.jpg": png(),
}


def test_filename_classifier_predicts_from_filename(spark):
    expected = {
        "UNHEALTHY_blight.jpg": ("healthy", 0.97),
        "scab_blight.jpg": ("blight", 0.88),
        "carrot.png": ("root_rot", 0.88),
        "mystery_leaf_123.jpg": ("blight", 0.74),
        "rust/IMG_5.JPG": ("leaf_spot", 0.58),
        "img_2.jpg": ("powdery_mildew", 0.82),
        "img_1.jpg": ("healthy", 0.57),
    }
    files = make_df(spark, "path string", [(path,) for path in expected])
    prediction_cols = "payload.predicted_class", "payload.confidence"
    assert values(FilenameClassifier().explain(files), *prediction_cols) == list(
        expected.values()
    )
    custom_classifier = FilenameClassifier(rules=[KeywordRule(".", "wilt", 0.5)])
    assert set(values(custom_classifier.explain(files), *prediction_cols)) == {
        ("wilt", 0.5)
    }


def test_confidence_is_normalized_to_unit_interval(spark):
    string_cases = {
        " .5\t": 0.5,
        "+7e-1": 0.7,
        "0.59995": 0.5999,
        "0.59996": 0.6,
        "0.03125": 0.0312,
        "1.7": 1.0,
        "INF": 1.0,
    }
    string_cases |= dict.fromkeys(
        [None, "", "NaN", "87%", "0,73", "0.7f", "0x1p-1", "-infinity", "-0"], 0.0
    )
    double_cases = {None: 0.0, math.nan: 0.0, -1.0: 0.0, math.inf: 1.0, 0.59995: 0.5999}
    for dtype, expected in (("string", string_cases), ("double", double_cases)):
        outputs = make_df(
            spark,
            f"payload struct<confidence:{dtype}>",
            [({"confidence": raw},) for raw in expected],
        )
        assert repr(values(with_normalized_confidence(outputs), "confidence")) == repr(
            list(expected.values())
        )


def test_custom_model_errors_are_isolated_per_image(spark):
    class FailingModel:
        model_version = "moody-1"

        def predict(self, image_info):
            if image_info["width"] == 1:
                raise RuntimeError
            return {
                "confidence": len(image_info["content"])
                / image_info["size_bytes"]
                / image_info["width"]
            }

    images = [
        make_storage_entry(f"{width}.png", png(width=width)) for width in (1, 3)
    ] + [make_storage_entry("bad.png", NOT_AN_IMAGE)]
    entries = make_df(spark, STORAGE_ENTRIES, images)
    scored = predict_paths(
        TableStorage(entries),
        entries,
        classifier=PerImageClassifier(FailingModel(), needs_content=True),
    )
    assert sorted_values(
        scored,
        "path",
        "predicted_class",
        "confidence",
        "model_version",
        "notes",
        "error",
    ) == [
        ("1.png", None, None, None, None, "RuntimeError"),
        ("3.png", "unknown", 0.3333, "moody-1", "", None),
        ("bad.png", None, None, None, None, "Invalid image file: bad.png"),
    ]


def test_resolve_links_handles_long_chains_and_cycles(spark):
    targets = {f"chain{hop}": f"chain{hop - 1}" for hop in range(2, 71)} | {
        "chain1": "leaf.JPG"
    }
    targets |= {
        "ring1": "ring2",
        "ring2": "ring3",
        "ring3": "ring1",
        "into_ring": "ring2",
        "itself": "itself",
    }
    targets |= {
        "to_nothing": None,
        "to_gone": "gone.png",
        "to_folder": "folder.png",
        "via": "to_nothing",
    }
    entries = [
        make_storage_entry(path, None, kind="link", link_target=target)
        for path, target in targets.items()
    ]
    entries += [
        make_storage_entry("leaf.JPG", b""),
        make_storage_entry("folder.png", None, kind="dir"),
    ]

    expected = {f"chain{hop}": ("image", "leaf.JPG", hop) for hop in range(1, 71)}
    expected |= dict.fromkeys(
        ["ring1", "ring2", "ring3", "into_ring", "itself"], ("loop", None, None)
    )
    expected |= {"to_nothing": ("missing", None, 1), "via": ("missing", None, 2)}
    expected |= {
        "to_gone": ("missing", "gone.png", 1),
        "to_folder": ("unsupported", "folder.png", 1),
    }
    resolved = values(discovery.resolve_links(make_df(spark, STORAGE_ENTRIES, entries)))
    assert {path: tuple(resolution) for path, *resolution in resolved} == expected
