"""Save and load model packages, and select the classifier for a run.

A package is a directory with three files:

    labels.json     the class label for each model output
    metadata.json   the ``model_version``, ``format`` and any training metadata
    weights.json    for the format ``colour-linear-1``, which ``plans.training`` produces, or
    model.onnx      for the format ``onnx``; the metadata then also holds the fields of
                    ``Preprocessing`` under ``preprocessing``, and may set ``gives_probabilities``
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import SparkSession

from leafline.models.classifiers import (
    STUB_FALLBACK_VERSION,
    Classifier,
    FilenameClassifier,
)
from leafline.models.pixel_models import (
    ColourModel,
    OnnxModel,
    PixelClassifier,
    PixelModel,
    Preprocessing,
)
from leafline.settings import Settings
from leafline.sources import filesystem

COLOUR_FORMAT = "colour-linear-1"
ONNX_FORMAT = "onnx"


def save_package(
    spark: SparkSession,
    package_dir: str,
    model: ColourModel,
    **training_metadata: object,
) -> None:
    """Write a new package without overwriting. Metadata is written last, so a partial package cannot be loaded."""
    root = filesystem.qualify_uri(spark, package_dir)
    metadata = {
        **training_metadata,
        "model_version": model.model_version,
        "format": COLOUR_FORMAT,
    }
    for name, value in {
        "labels": model.labels,
        "weights": model.weights.tolist(),
        "metadata": metadata,
    }.items():
        filesystem.write_text(
            f"{root}/{name}.json",
            json.dumps(value, indent=2, sort_keys=True),
            replace=False,
        )


def load_package(spark: SparkSession, package_dir: str) -> PixelModel:
    """Load a packaged model. Raises ``ValueError`` if the format is unknown or the label and output counts differ."""
    root = filesystem.qualify_uri(spark, package_dir)
    metadata, labels = (
        json.loads(filesystem.read_text(f"{root}/{name}.json"))
        for name in ("metadata", "labels")
    )
    version = metadata["model_version"]
    weights_format = metadata["format"]
    if weights_format == COLOUR_FORMAT:
        return ColourModel(
            version,
            labels,
            np.array(json.loads(filesystem.read_text(f"{root}/weights.json"))),
        )
    if weights_format == ONNX_FORMAT:
        network = filesystem.read_bytes(f"{root}/model.onnx")
        preprocessing = Preprocessing(**metadata["preprocessing"])
        return OnnxModel(
            version,
            labels,
            network,
            preprocessing,
            metadata.get("gives_probabilities", False),
        )
    raise ValueError(
        f"{package_dir} has the format {weights_format!r}, not {COLOUR_FORMAT!r} or {ONNX_FORMAT!r}"
    )


def load_classifier(spark: SparkSession, settings: Settings) -> Classifier:
    """Return the configured classifier. Without a ``model_path``, fall back to the stub even if it is disabled."""
    if settings.use_stub_model:
        return FilenameClassifier()
    if settings.model_path is None:
        return FilenameClassifier(STUB_FALLBACK_VERSION)
    return PixelClassifier(load_package(spark, settings.model_path))
