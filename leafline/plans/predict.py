"""Score images without recording lineage or moving files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from leafline.functions.times import utc_now
from leafline.models.classifiers import Classifier
from leafline.models.package import load_classifier
from leafline.operators.scoring import PREDICTION_FIELDS, score_images
from leafline.schemas import PATH_MANIFEST
from leafline.settings import Settings
from leafline.sources.storage import ImageStorage


def create_manifest(spark: SparkSession, raw_paths: Iterable[str]) -> DataFrame:
    """Create a manifest DataFrame from a small list of paths."""
    return spark.createDataFrame(
        list(enumerate(raw_paths, start=1)), PATH_MANIFEST.schema
    )


def predict_paths(
    storage: ImageStorage,
    manifest: DataFrame,
    settings: Settings = Settings(),
    classifier: Classifier | None = None,
) -> DataFrame:
    """Return a prediction or an ``error`` for each distinct ``path`` in ``manifest``.

    Paths are resolved first. A file outside a folder storage must be given as a full URI with a scheme, such as
    ``file:/tmp/a.jpg``. All other paths that resolve outside the storage collapse into one row with a null path.
    """
    classifier = classifier or load_classifier(manifest.sparkSession, settings)
    resolved = manifest.select(storage.resolve("path").alias("path")).distinct()
    return predict_images(
        storage.images_at(resolved, content=classifier.needs_content),
        settings,
        classifier,
    )


def predict_folder(
    storage: ImageStorage, settings: Settings, classifier: Classifier
) -> DataFrame:
    """Return a prediction or an ``error`` for each supported file in the configured inbox."""
    images = storage.images_in(
        settings.inbox_dir,
        settings.supported_extensions,
        content=classifier.needs_content,
    )
    return predict_images(images, settings, classifier)


def predict_images(
    images: DataFrame,
    settings: Settings = Settings(),
    classifier: Classifier | None = None,
) -> DataFrame:
    """Return a prediction or an ``error`` for each image row. The built-in model requires no shuffle."""
    classifier = classifier or load_classifier(images.sparkSession, settings)
    error = coalesce("validation_error", "failure").alias("error")
    scored = score_images(images, classifier, settings, utc_now())
    return scored.select("path", "filename", *PREDICTION_FIELDS, error)
