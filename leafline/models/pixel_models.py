"""Models that classify images from pixel data alone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from leafline.functions.pixels import (
    DecodedImage,
    colour_statistics,
    colour_totals,
    resize_image,
)
from leafline.models.classifiers import (
    TEXT_PAYLOAD_TYPE,
    Classifier,
    payload,
    to_text_payload,
)
from leafline.schemas import HEALTHY, UNKNOWN
from leafline.sources import decoding

SOURCE_TYPE = "model"

# A confidence of 0 routes these images to human review.
_UNKNOWN_PAYLOAD = {
    "predicted_class": UNKNOWN,
    "confidence": 0.0,
    "source_type": SOURCE_TYPE,
}
UNDECODABLE_PAYLOAD = {**_UNKNOWN_PAYLOAD, "notes": "The pixels could not be decoded."}
UNTRAINED_PAYLOAD = {
    **_UNKNOWN_PAYLOAD,
    "notes": "There were no labelled images to learn from.",
}


class PixelModel(Protocol):
    """A model that scores one decoded image at a time. It must be picklable."""

    model_version: str

    def predict_pixels(self, image: DecodedImage) -> Mapping[str, Any]:
        """Return any of the payload fields. Models that need the whole image at once can use ``resize_image``."""


class PixelClassifier(Classifier):
    """Runs a ``PixelModel`` in the tasks that read the images. Model and decoder errors become the row's ``failure``.

    With ``review_undecodable``, an undecodable image is instead classified as unknown and sent to human review.
    """

    needs_content = True

    def __init__(self, model: PixelModel, *, review_undecodable: bool = False) -> None:
        self.model = model
        self.model_version = model.model_version
        self.review_undecodable = review_undecodable

    def answer(self, images: DataFrame) -> DataFrame:
        model = self.model
        scored = decoding.with_pixel_summary(
            images,
            "payload",
            lambda image: to_text_payload(model.predict_pixels(image)),
            TEXT_PAYLOAD_TYPE,
        )
        if not self.review_undecodable:
            return scored
        is_undecodable = col("failure").startswith(decoding.DECODE_ERROR_MESSAGE)
        resolved_payload = when(
            is_undecodable, payload(**to_text_payload(UNDECODABLE_PAYLOAD))
        ).otherwise(col("payload"))
        return scored.withColumns(
            {
                "payload": resolved_payload,
                "failure": when(~is_undecodable, col("failure")),
            }
        )


class GreenRatioModel:
    """A baseline that needs no training. It always predicts healthy, with confidence ``green / (red + green)``."""

    model_version = "green-v1"

    def predict_pixels(self, image: DecodedImage) -> dict[str, Any]:
        if image.mode == "CMYK":
            raise ValueError("Printing inks say nothing about a leaf's colour")
        red, green, _ = colour_totals(image).tolist()
        confidence = green / (red + green) if red + green else 0.5
        return {
            "predicted_class": HEALTHY,
            "confidence": confidence,
            "source_type": SOURCE_TYPE,
        }


class LabelledModel:
    """Base class for models whose outputs map by position to the classes in ``labels``."""

    def __init__(self, model_version: str, labels: Sequence[str]) -> None:
        self.model_version = model_version
        self.labels = list(labels)

    def _likeliest(self, probabilities: np.ndarray) -> dict[str, Any]:
        top_index = probabilities.argmax()
        confidence = float(probabilities[top_index])
        return {
            "predicted_class": self.labels[top_index],
            "confidence": confidence,
            "source_type": SOURCE_TYPE,
        }


class ColourModel(LabelledModel):
    """A linear classifier over ``colour_statistics``. ``weights`` has one row per label, with the intercept first."""

    def __init__(
        self, model_version: str, labels: Sequence[str], weights: np.ndarray
    ) -> None:
        super().__init__(model_version, labels)
        if len(weights) != len(labels):
            raise ValueError(
                f"The model has {len(weights)} outputs, but there are {len(labels)} labels"
            )
        self.weights = weights

    def predict_pixels(self, image: DecodedImage) -> dict[str, Any]:
        return self.predict_features(colour_statistics(image))

    def predict_features(self, features: Sequence[float]) -> dict[str, Any]:
        """Return the raw prediction for precomputed ``colour_statistics``."""
        if not self.labels:
            return UNTRAINED_PAYLOAD
        return self._likeliest(
            _softmax(self.weights[:, 0] + self.weights[:, 1:] @ features)
        )


@dataclass(frozen=True)
class Preprocessing:
    """Network input settings. Pixels are scaled to [0, 1], then normalized per channel with ``mean`` and ``std``."""

    height: int
    width: int
    channels_first: bool = True
    mean: Sequence[float] = (0.0, 0.0, 0.0)
    std: Sequence[float] = (1.0, 1.0, 1.0)

    def tensor(self, image: DecodedImage) -> np.ndarray:
        """Convert the image to an input tensor with batch size 1."""
        normalized = (
            resize_image(image, self.height, self.width) / 255 - self.mean
        ) / self.std
        return np.ascontiguousarray(
            [normalized.transpose(2, 0, 1) if self.channels_first else normalized],
            np.float32,
        )


class OnnxModel(LabelledModel):
    """A pretrained image network, run single-threaded in ONNX Runtime because each task has one core.

    A test inference runs at load time, so an inconsistent package fails the job before any file is
    processed. Outputs are treated as logits unless ``gives_probabilities`` is set.
    """

    def __init__(
        self,
        model_version: str,
        labels: Sequence[str],
        network: bytes,
        preprocessing: Preprocessing,
        gives_probabilities: bool = False,
    ) -> None:
        import onnxruntime

        super().__init__(model_version, labels)
        self.network = network
        self.preprocessing = preprocessing
        self.gives_probabilities = gives_probabilities
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            network, options, ["CPUExecutionProvider"]
        )
        if (
            num_outputs := len(
                self._scores(DecodedImage.of(np.zeros((1, 1, 3), np.uint8)))
            )
        ) != len(labels):
            raise ValueError(
                f"The model has {num_outputs} outputs, but there are {len(labels)} labels"
            )

    def __reduce__(self) -> tuple:
        """Pickle only the constructor arguments. Inference sessions are not picklable, so each task creates its own."""
        return type(self), (
            self.model_version,
            self.labels,
            self.network,
            self.preprocessing,
            self.gives_probabilities,
        )

    def predict_pixels(self, image: DecodedImage) -> dict[str, Any]:
        scores = self._scores(image)
        return self._likeliest(scores if self.gives_probabilities else _softmax(scores))

    def _scores(self, image: DecodedImage) -> np.ndarray:
        input_name = self._session.get_inputs()[0].name
        return self._session.run(None, {input_name: self.preprocessing.tensor(image)})[
            0
        ].ravel()


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max())
    return exp_scores / exp_scores.sum()
