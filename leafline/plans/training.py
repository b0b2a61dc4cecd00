"""Train a pixel model on human-labelled images."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import from_arrow_type

from leafline.functions import paths
from leafline.functions.pixels import colour_statistics
from leafline.functions.times import utc_now
from leafline.models.classifiers import PAYLOAD_TYPE
from leafline.models.crossfit import FOLDS, assign_fold
from leafline.models.discriminant import compute_feature_sums, fit_colour_model
from leafline.models.package import save_package
from leafline.models.pixel_models import UNDECODABLE_PAYLOAD, ColourModel
from leafline.operators.scoring import normalize_model_outputs
from leafline.operators.validation import is_valid, validate
from leafline.settings import Settings
from leafline.sources.decoding import with_pixel_summary
from leafline.sources.shared import materialize
from leafline.sources.storage import ImageStorage


class TrainingResult(NamedTuple):
    """A trained model and its metadata. ``held_out`` has each example's ``label`` and out-of-fold prediction."""

    model: ColourModel
    held_out: DataFrame
    facts: Mapping[str, object]


def train_package(
    storage: ImageStorage,
    package_dir: str,
    model_version: str,
    settings: Settings = Settings(),
) -> TrainingResult:
    """Train on all corrected images and save the model, with its held-out accuracy, as a new package."""
    examples = materialize(load_corrected_images(storage, settings))
    feature_sums = compute_feature_sums(examples)
    model = fit_colour_model(feature_sums, model_version)
    fold_models = [
        fit_colour_model(
            [group for group in feature_sums if group.fold != fold], model_version
        )
        for fold in FOLDS
    ]
    raw_outputs = _predict_out_of_fold(examples, fold_models).withColumn(
        "model_version", lit(model_version)
    )
    held_out = normalize_model_outputs(
        raw_outputs, settings.low_confidence_threshold, utc_now()
    )

    metrics = held_out.selectExpr(
        "count(*) AS examples", "avg(int(predicted_class = label)) AS held_out_accuracy"
    )
    metadata = {
        **metrics.first().asDict(),
        "trained_at": f"{utc_now().isoformat()}+00:00",
    }
    save_package(examples.sparkSession, package_dir, model, **metadata)
    return TrainingResult(model, held_out, metadata)


def load_corrected_images(
    storage: ImageStorage, settings: Settings = Settings()
) -> DataFrame:
    """Load the valid images at ``<corrected>/<label>/<name>`` with ``label``, ``fold`` and ``features``.

    Corrupt images have null features. The fold is derived from the features, so duplicate images
    never leak between the training and test sets.
    """
    extensions = settings.supported_extensions
    images = storage.images_in(
        settings.corrected_dir, extensions, depth=2, content=True
    )
    valid_images = validate(images, extensions).where(is_valid())
    featurized = with_pixel_summary(
        valid_images, "features", colour_statistics, pa.list_(pa.float64())
    )
    label = paths.filename(paths.folder("path")).alias("label")
    return featurized.select(
        "path", label, assign_fold("features").alias("fold"), "features"
    )


def _predict_out_of_fold(
    examples: DataFrame, fold_models: list[ColourModel]
) -> DataFrame:
    def predict_batch(folds: pa.Array, features: pa.Array) -> pa.Array:
        rows = zip(folds.to_pylist(), features.to_pylist(), strict=True)
        payloads = [
            (
                fold_models[fold].predict_features(values)
                if values
                else UNDECODABLE_PAYLOAD
            )
            for fold, values in rows
        ]
        return pa.array(payloads, PAYLOAD_TYPE)

    payload = arrow_udf(
        predict_batch, from_arrow_type(PAYLOAD_TYPE)
    ).asNondeterministic()("fold", "features")
    return examples.select(
        "path",
        "label",
        payload.alias("payload"),
        lit(None).cast("string").alias("failure"),
    )
