"""The classifier interface, the built-in filename stub and the adapter for user-supplied models."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    conv,
    from_json,
    get,
    lit,
    lower,
    sha2,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from leafline.functions import paths
from leafline.operators.validation import build_image_info, is_valid
from leafline.schemas import HEALTHY
from leafline.sources.storage import open_content

STUB_VERSION = "stub-v1"
STUB_FALLBACK_VERSION = "stub-fallback-v1"

# Raw prediction schema. A user-supplied model may report its confidence as an arbitrary string.
PAYLOAD_FIELDS = ("predicted_class", "confidence", "source_type", "notes")
_TEXT_FIELDS = dict.fromkeys(PAYLOAD_FIELDS, pa.string())
PAYLOAD_TYPE = pa.struct(_TEXT_FIELDS | {"confidence": pa.float64()})
TEXT_PAYLOAD_TYPE = pa.struct(_TEXT_FIELDS)
MODEL_RESPONSE_TYPE = pa.struct({"payload": TEXT_PAYLOAD_TYPE, "failure": pa.string()})


class KeywordRule(NamedTuple):
    """The prediction for any file whose lowercased name contains the keyword."""

    keyword: str
    predicted_class: str
    confidence: float


# Keyword rules for the stub model, in priority order.
KEYWORD_RULES = (
    KeywordRule("healthy", "healthy", 0.97),
    KeywordRule("blight", "blight", 0.88),
    KeywordRule("rust", "rust", 0.88),
    KeywordRule("spot", "leaf_spot", 0.88),
    KeywordRule("mildew", "powdery_mildew", 0.88),
    KeywordRule("rot", "root_rot", 0.88),
    KeywordRule("scab", "scab", 0.88),
)

# Candidate classes and confidence percentages for the stub model's hash fallback.
HASH_CLASSES = (
    "blight",
    "leaf_spot",
    "powdery_mildew",
    "rust",
    "root_rot",
    "scab",
    "healthy",
)
HASH_CONFIDENCE_PERCENTS = range(55, 90)


class Classifier(ABC):
    """Base class for models that score a DataFrame of images."""

    model_version: str
    needs_content: bool = False

    @abstractmethod
    def answer(self, images: DataFrame) -> DataFrame:
        """Add a ``payload`` struct of ``PAYLOAD_FIELDS`` and a ``failure`` column to validated image rows.

        The input includes ``content`` if ``needs_content`` is set. Rows with a ``validation_error`` must
        be preserved, but their ``payload`` and ``failure`` are ignored.
        """


def payload(
    predicted_class: Any, confidence: Any, source_type: str, notes: str
) -> Column:
    """Build a raw prediction struct from columns or literals."""
    values = (predicted_class, confidence, source_type, notes)
    return struct(
        *(
            lit(value).alias(name)
            for name, value in zip(PAYLOAD_FIELDS, values, strict=True)
        )
    )


def match_keyword(
    filename: Column, rules: Sequence[KeywordRule] = KEYWORD_RULES
) -> Column:
    """Return the first rule keyword that is a substring of the lowercased filename, ignoring word boundaries."""
    matches = (when(filename.contains(rule.keyword), rule.keyword) for rule in rules)
    return coalesce(*matches, lit(None).cast("string"))


def predict_from_keyword(
    keyword: Column, rules: Sequence[KeywordRule] = KEYWORD_RULES
) -> Column:
    """Look up the payload of the rule with this keyword, or null if there is no such rule."""

    def build_rule_payload(rule: KeywordRule) -> dict[str, Any]:
        matched = (
            "healthy keyword"
            if rule.predicted_class == HEALTHY
            else f"disease keyword '{rule.keyword}'"
        )
        return {
            **rule._asdict(),
            "source_type": "stub_rule",
            "notes": f"Matched {matched} in filename.",
        }

    lookup_json = lit(
        json.dumps({rule.keyword: build_rule_payload(rule) for rule in reversed(rules)})
    )
    return try_element_at(
        from_json(lookup_json, from_arrow_type(pa.map_(pa.string(), PAYLOAD_TYPE))),
        keyword,
    )


def predict_from_hash(filename: Column) -> Column:
    """Derive an arbitrary but deterministic prediction from the SHA-256 digest of the lowercased filename."""
    digest = sha2(filename, 256)

    def hash_bucket(start: int, length: int, num_buckets: int) -> Column:
        return (
            conv(digest.substr(start, length), 16, 10).cast("bigint") % num_buckets
        ).cast("int")

    predicted_class = get(lit(list(HASH_CLASSES)), hash_bucket(1, 8, len(HASH_CLASSES)))
    confidence = (
        HASH_CONFIDENCE_PERCENTS.start
        + hash_bucket(9, 4, len(HASH_CONFIDENCE_PERCENTS))
    ) / 100
    notes = "No keyword matched; used deterministic hash fallback."
    return payload(predicted_class, confidence, "stub_hash", notes)


class FilenameClassifier(Classifier):
    """Built-in stub model that classifies by filename alone, using native Spark expressions.

    Its predictions are not real diagnoses; it exists to run and test the pipeline deterministically.
    """

    def __init__(
        self,
        model_version: str = STUB_VERSION,
        rules: Sequence[KeywordRule] = KEYWORD_RULES,
    ) -> None:
        self.model_version = model_version
        self.rules = rules

    def answer(self, images: DataFrame) -> DataFrame:
        return (
            self.explain(images)
            .drop("keyword")
            .withColumn("failure", lit(None).cast("string"))
        )

    def explain(self, files: DataFrame) -> DataFrame:
        """Add the ``payload`` for each ``path`` and the matched ``keyword``, if any."""
        name = col("lower_name")
        return (
            files.withColumn("lower_name", lower(paths.filename("path")))
            .withColumn("keyword", match_keyword(name, self.rules))
            .withColumn(
                "payload",
                coalesce(
                    predict_from_keyword(col("keyword"), self.rules),
                    predict_from_hash(name),
                ),
            )
            .drop("lower_name")
        )


class ImageModel(Protocol):
    """A user-supplied model that scores one image at a time. It must be picklable."""

    model_version: str

    def predict(self, image_info: dict[str, Any]) -> Mapping[str, Any]:
        """Return any payload fields, given path, filename, suffix, size_bytes, width, height, format and mode."""


class PerImageClassifier(Classifier):
    """Runs an ``ImageModel`` on Arrow batches in the Python workers.

    The model is unpickled once per task. An exception raised for an image is recorded as that row's
    ``failure``. With ``needs_content``, the model also receives the image bytes as ``content``.
    """

    def __init__(self, model: ImageModel, *, needs_content: bool = False) -> None:
        self.model = model
        self.model_version = model.model_version
        self.needs_content = needs_content

    def answer(self, images: DataFrame) -> DataFrame:
        model = self.model

        def predict(info: dict[str, Any]) -> Mapping[str, Any]:
            if "content" not in info:
                return model.predict(info)
            with open_content(info["content"]) as source:
                return model.predict(info | {"content": source.read()})

        def predict_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                [
                    info and safe_predict(predict, info)
                    for info in _structs_to_dicts(batch)
                ],
                MODEL_RESPONSE_TYPE,
            )

        info = (
            build_image_info().withField("content", col("content"))
            if self.needs_content
            else build_image_info()
        )
        response = arrow_udf(
            predict_batch, from_arrow_type(MODEL_RESPONSE_TYPE)
        ).asNondeterministic()(when(is_valid(), info))
        return images.withColumn("answer", response).select(*images.columns, "answer.*")


def _structs_to_dicts(structs: pa.StructArray) -> Iterator[dict[str, Any] | None]:
    """Yield the same values as ``to_pylist``, several times faster, by converting whole columns at once."""
    field_names = structs.type.names
    non_null = structs.drop_null()
    rows = zip(
        *(
            column.to_numpy(zero_copy_only=False).tolist()
            for column in non_null.flatten()
        ),
        strict=True,
    )
    for is_present in structs.is_valid().to_numpy(zero_copy_only=False):
        yield dict(zip(field_names, next(rows), strict=True)) if is_present else None


def to_text_payload(prediction: Mapping[str, Any]) -> dict[str, str]:
    """Convert a model's raw prediction to a ``TEXT_PAYLOAD_TYPE`` value."""
    return {
        name: str(prediction[name])
        for name in PAYLOAD_FIELDS
        if prediction.get(name) is not None
    }


def safe_predict(
    predict: Callable[[Any], Mapping[str, Any]], image: Any
) -> tuple[dict[str, str] | None, str | None]:
    """Score one image and return a ``MODEL_RESPONSE_TYPE`` value holding the payload or the error message."""
    try:
        return to_text_payload(predict(image)), None
    except Exception as error:
        return None, str(error) or type(error).__name__
