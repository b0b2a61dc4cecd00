"""Language identification by the nearest centroid of TF-IDF vectors of character n-grams.

Each language has several centroids, found by clustering, so that its scripts or styles need not be
averaged into one. A text is rejected if it lies much further from the nearest centroid than that
language's texts of the same length do.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    percentile,
    row_number,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.window import Window

from leafline.llm.batches import (
    to_list_array,
    items_of,
    lengths_to_offsets,
    cache_per_worker,
    find_runs,
    slice_batches,
    with_batch_columns,
)
from leafline.llm.documents import quoted_col
from leafline.llm.frames import work_tables

UNDETERMINED = "und"

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
# A text's length class is the bit length of its n-gram count.
_NUM_LENGTH_CLASSES = 40
_CHARACTERS_AT_ONCE = 1 << 20
# A column with more distinct values than this is unlikely to hold language labels.
_MAX_LABELS = 50_000
_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramCounter:
    """Counts the hashed character n-grams of lower-cased text.

    Each run of characters other than Unicode letters and marks is collapsed into a single space.
    """

    def __init__(self, longest_ngram: int) -> None:
        self._longest = longest_ngram
        categories = np.array(
            [
                unicodedata.category(chr(code_point))[0]
                for code_point in range(sys.maxunicode + 1)
            ]
        )
        self._is_letter = categories == "L"
        self._symbols = np.where(
            self._is_letter | (categories == "M"), np.arange(len(categories)), _SPACE
        ).astype(np.uint32)

    def count(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the feature indices and counts of each text. Both are empty for a text with no letters."""
        for text in pc.utf8_lower(texts.fill_null("")).to_pylist():
            symbols = self._symbols.take(
                np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
            )
            is_word = symbols != _SPACE
            if (
                not self._is_letter[symbols[is_word.argmax()]]
                and not self._is_letter[symbols].any()
            ):
                yield np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            is_word[:-1] |= is_word[1:]
            is_word[-1] = True
            symbols = symbols[is_word]
            if len(symbols) <= _NUM_FEATURES:
                ngrams = np.sort(self._grams(symbols, len(symbols)))
                starts, counts = find_runs(ngrams)
                yield ngrams[starts].astype(np.int64), counts
            else:
                chunks = (
                    symbols[offset:]
                    for offset in range(0, len(symbols), _CHARACTERS_AT_ONCE)
                )
                counts = sum(
                    np.bincount(
                        self._grams(chunk, _CHARACTERS_AT_ONCE), minlength=_NUM_FEATURES
                    )
                    for chunk in chunks
                )
                yield counts.nonzero()[0], counts[counts > 0]

    def _grams(self, symbols: np.ndarray, num_starts: int) -> np.ndarray:
        """Return the feature indices of the n-grams that start within the first ``num_starts`` symbols."""
        hashes = [symbols[: num_starts + self._longest - 1] * _MULTIPLIER]
        for offset in range(1, self._longest):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                (
                    prefix_hashes
                    ^ prefix_hashes >> 15
                    ^ symbols[offset : offset + len(prefix_hashes)]
                )
                * _MULTIPLIER
            )
        return np.concatenate([values[:num_starts] for values in hashes]) >> (
            32 - _FEATURE_BITS
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    ``centroids`` has one unit-norm column per centroid, and ``owners`` holds each centroid's language index.
    Only features used by some centroid have their own row; ``feature_rows`` maps the rest to a row of zeros.
    ``typical`` is the median cosine similarity of the training texts, per language and length class.
    """

    languages: Sequence[str]
    longest_ngram: int
    idf: np.ndarray
    feature_rows: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    typical: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    *,
    centroids_per_language: int = 4,
    clustered_per_language: int = 2000,
    longest_ngram: int = 3,
    model_bytes: int = 1 << 29,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Fit a model on the rows that have a language label and a text containing a letter.

    Document frequencies and median similarities are computed over all such rows, including duplicates.
    The centroids are fitted on at most ``clustered_per_language`` distinct, untruncated texts per language,
    sampled by hash. If no rows qualify, the model has no languages. The model is broadcast and takes four
    bytes per centroid per feature in use; a ``ValueError`` is raised if that exceeds ``model_bytes``.
    """
    rows = labelled_df.select(
        quoted_col(lang_col).cast("string").alias("lang"),
        quoted_col(text_col).cast("string").alias("text"),
    )
    rows = rows.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("draw", shiftrightunsigned(xxhash64("text"), 11) / 2**53)
    distinct_counts = (
        rows.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(_MAX_LABELS + 1)
        .collect()
    )
    if len(distinct_counts) > _MAX_LABELS:
        raise ValueError(
            f"{lang_col} has over {_MAX_LABELS} values, which cannot all be languages"
        )

    counter = cache_per_worker(rows.sparkSession, partial(NgramCounter, longest_ngram))
    idf = _compute_idf(rows, counter)
    sample_df = _sample_per_language(
        rows, dict(distinct_counts), clustered_per_language
    )
    centroids = (
        with_batch_columns(
            sample_df,
            col("text"),
            partial(_vectorise_texts, counter, idf),
            _VECTOR_FIELDS,
            _CHARACTERS_AT_ONCE,
        )
        .drop("text")
        .groupBy("lang")
        .applyInArrow(
            lambda vectors: _spherical_kmeans(vectors, centroids_per_language),
            _CENTROID_SCHEMA,
        )
    )
    with work_tables(rows.sparkSession) as materialize:
        centroids = materialize(centroids)
        num_used_features = centroids.select(explode("features")).distinct().count()
        if (size := 4 * num_used_features * centroids.count()) > model_bytes:
            raise ValueError(
                f"The model needs {size} bytes: raise model_bytes, or fit fewer centroids per language"
            )
        centroids = centroids.toArrow().sort_by("lang")
    languages, language_indices = np.unique(
        np.array(centroids["lang"].to_pylist(), object), return_inverse=True
    )
    median_cosines = np.zeros((len(languages), _NUM_LENGTH_CLASSES))
    model = LanguageModel(
        list(languages),
        longest_ngram,
        idf,
        *_build_centroid_matrix(centroids),
        language_indices,
        median_cosines,
    )
    return replace(model, typical=_compute_median_cosines(rows, model))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score_ratio: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its cosine similarity ``score`` and a ``rejected`` flag.

    A text is rejected if its score is below ``min_score_ratio`` times the median for that language and
    length, less a noise margin of ``1 / sqrt(n)`` for ``n`` n-grams. A text that is null or has no letters
    is labelled ``und`` with score 0 and is rejected. A model with no languages labels every text ``und``
    but rejects only null texts and those with no letters.

    Predictions depend only on the text and need no shuffle. Ties go to the language whose name sorts first,
    and empty input returns no rows. Texts are not truncated, and a very long one takes about 20 bytes of
    memory per character. Output columns overwrite existing columns of the same name.
    """
    return _classify_documents(
        docs, model, min_score_ratio, text_col, ["lang_pred", "score", "rejected"]
    )


_VECTOR_FIELDS = {"features": "array<long>", "weights": "array<float>"}
_CENTROID_SCHEMA = "lang string, features array<long>, weights array<float>"
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "rejected": "boolean",
    "length_class": "long",
}


def _normalised_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = np.sqrt(counts, dtype=np.float32) * idf[features]
    return weights / np.sqrt(weights @ weights)


def _vectorise_texts(
    counter: Callable[[], NgramCounter], idf: np.ndarray, texts: pa.Array
) -> list[pa.Array]:
    ngram_counts = list(counter().count(texts))
    offsets = lengths_to_offsets(
        np.array([len(features) for features, _ in ngram_counts])
    )
    features = [indices for indices, _ in ngram_counts]
    weights = [_normalised_tfidf(*pair, idf) for pair in ngram_counts]
    return [
        to_list_array(np.concatenate(values), offsets) for values in (features, weights)
    ]


def _compute_idf(rows: DataFrame, counter: Callable[[], NgramCounter]) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature over all rows.

    Each task pre-aggregates its own counts. An extra slot after the last feature holds the row count.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in slice_batches(batches, "text", _CHARACTERS_AT_ONCE):
            doc_freqs[-1] += len(batch)
            for features, _ in counter().count(batch["text"]):
                doc_freqs[features] += 1
        yield pa.record_batch(
            {"feature": doc_freqs.nonzero()[0], "texts": doc_freqs[doc_freqs > 0]}
        )

    totals = (
        rows.select("text")
        .mapInArrow(count_doc_freqs, "feature long, texts long")
        .groupBy("feature")
        .sum("texts")
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return (np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1).astype(np.float32)


def _sample_per_language(
    rows: DataFrame, distinct_counts: dict[str, int], size: int
) -> DataFrame:
    """Sample up to ``size`` distinct texts per language, taking those with the smallest ``draw``.

    Rows that are very unlikely to be selected are filtered out before the shuffle.
    """
    sample_fractions = map_from_arrays(
        lit(list(distinct_counts)).cast("array<string>"),
        lit([(1.25 * size + 50) / count for count in distinct_counts.values()]).cast(
            "array<double>"
        ),
    )
    candidates_df = rows.filter(col("draw") < sample_fractions[col("lang")]).distinct()
    return candidates_df.withColumn(
        "turn", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ).filter(col("turn") <= size)


def _spherical_kmeans(
    vectors: pa.Table, num_clusters: int, num_iterations: int = 8
) -> pa.Table:
    """Run spherical k-means on one language's sparse unit vectors, initialised round-robin in ``turn`` order."""
    vectors = vectors.sort_by("turn")
    (features, offsets), (weights, _) = (
        items_of(vectors[name].combine_chunks()) for name in _VECTOR_FIELDS
    )
    row_indices = np.arange(len(vectors)).repeat(np.diff(offsets))
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(num_iterations):
        sums = np.bincount(
            assignments[row_indices] * _NUM_FEATURES + features,
            weights,
            num_clusters * _NUM_FEATURES,
        ).reshape(num_clusters, -1)
        sums = sums[np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1e-30)
        assignments = np.argmax(
            [
                np.bincount(row_indices, centroid[features] * weights, len(vectors))
                for centroid in centroids
            ],
            axis=0,
        )
    nonzero = centroids.nonzero()
    centroid_offsets = lengths_to_offsets(np.count_nonzero(centroids, axis=1))
    sparse_columns = {
        "features": to_list_array(nonzero[1], centroid_offsets),
        "weights": to_list_array(
            centroids[nonzero].astype(np.float32), centroid_offsets
        ),
    }
    return pa.table(
        {"lang": vectors["lang"].take([0] * len(centroids))} | sparse_columns
    )


def _build_centroid_matrix(sparse_centroids: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Convert sparse centroids to a model's ``feature_rows`` lookup and dense ``centroids`` matrix."""
    (features, offsets), (weights, _) = (
        items_of(sparse_centroids[name].combine_chunks()) for name in _VECTOR_FIELDS
    )
    is_used = np.bincount(features, minlength=_NUM_FEATURES) > 0
    feature_rows = is_used.cumsum() * is_used
    centroids = np.zeros((is_used.sum() + 1, len(sparse_centroids)), np.float32)
    centroids[
        feature_rows[features],
        np.arange(len(sparse_centroids)).repeat(np.diff(offsets)),
    ] = weights
    return feature_rows, centroids


def _classify_documents(
    docs: DataFrame,
    model: LanguageModel,
    min_score_ratio: float,
    text_col: str,
    fields: list[str],
) -> DataFrame:
    get_model_and_counter = cache_per_worker(
        docs.sparkSession, lambda: (model, NgramCounter(model.longest_ngram))
    )

    def classify(texts: pa.Array) -> list[pa.Array]:
        cached_model, counter = get_model_and_counter()
        predictions = pa.RecordBatch.from_pylist(
            [
                _predict_language(cached_model, *ngram_counts, min_score_ratio)
                for ngram_counts in counter.count(texts)
            ]
        )
        return predictions.select(fields).columns

    output_types = {name: _PREDICTION_FIELDS[name] for name in fields}
    return with_batch_columns(
        docs,
        quoted_col(text_col).cast("string"),
        classify,
        output_types,
        _CHARACTERS_AT_ONCE,
    )


def _predict_language(
    model: LanguageModel,
    features: np.ndarray,
    counts: np.ndarray,
    min_score_ratio: float,
) -> dict:
    num_ngrams = int(counts.sum())
    length_class = num_ngrams.bit_length()
    if not len(features) or not model.languages:
        return {
            "lang_pred": UNDETERMINED,
            "score": 0.0,
            "rejected": not len(features),
            "length_class": length_class,
        }
    cosines = _normalised_tfidf(features, counts, model.idf) @ model.centroids.take(
        model.feature_rows[features], axis=0
    )
    nearest = cosines.argmax()
    language_index = model.owners[nearest]
    score = min(float(cosines[nearest]), 1.0)
    is_rejected = (
        score
        < min_score_ratio * float(model.typical[language_index, length_class])
        - num_ngrams**-0.5
    )
    return {
        "lang_pred": model.languages[language_index],
        "score": score,
        "rejected": is_rejected,
        "length_class": length_class,
    }


def _compute_median_cosines(rows: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the median cosine similarity per language and length class over all rows.

    Below the shortest observed class, the median is extrapolated in proportion to the square root of the length.
    """
    scored_df = _classify_documents(
        rows.select("lang", "text"), model, 0.0, "text", ["score", "length_class"]
    )
    # A histogram of scores rounded to three decimals makes the medians independent of partitioning.
    histogram_df = scored_df.groupBy(
        "lang", "length_class", F.round("score", 3).alias("score")
    ).count()
    median_rows = (
        histogram_df.groupBy("lang", "length_class")
        .agg(percentile("score", 0.5, col("count")))
        .collect()
    )
    median_cosines = model.typical.copy()
    classes = np.arange(_NUM_LENGTH_CLASSES)
    for language_index, (_, language_rows) in enumerate(
        groupby(sorted(median_rows), lambda row: row.lang)
    ):
        _, observed_classes, medians = zip(*language_rows)
        median_cosines[language_index] = np.interp(
            classes, observed_classes, medians
        ) * np.sqrt(2.0 ** np.minimum(classes - observed_classes[0], 0))
    return median_cosines
