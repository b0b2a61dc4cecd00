"""Train a ``ColourModel`` with linear discriminant analysis.

The sufficient statistics are the sums of the features and of their pairwise products. One
aggregation computes them per fold, so the final model and all held-out models share a single pass
over the data, whereas an iterative method would need dozens of passes per model.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from leafline.models.pixel_models import ColourModel

# Regularization for small samples: a fraction of the mean variance and a constant, added to every variance.
_SHRINKAGE, _LEAST_VARIANCE = 0.05, 1e-6


def compute_feature_sums(examples: DataFrame) -> list[Row]:
    """Collect ``totals`` arrays per ``fold``: the count and feature sums for each ``label``, and the sums of pairwise
    feature products under a null label. The result size depends on the model, not on the number of examples.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            group_keys = batch.select(["fold", "label"]).to_pandas()
            sums = []
            for fold, indices in group_keys.groupby("fold").indices.items():
                sums.append(
                    {
                        "fold": fold,
                        "label": None,
                        "totals": (features[indices].T @ features[indices]).ravel(),
                    }
                )
            for (fold, label), indices in group_keys.groupby(
                ["fold", "label"]
            ).indices.items():
                sums.append(
                    {
                        "fold": fold,
                        "label": label,
                        "totals": np.append(
                            len(indices), features[indices].sum(axis=0)
                        ),
                    }
                )
            yield pa.RecordBatch.from_pylist(sums)

    return (
        examples.select("fold", "label", "features")
        .dropna()
        .mapInArrow(sum_batches, "fold bigint, label string, totals array<double>")
        .selectExpr("fold", "label", "posexplode(totals) AS (place, part)")
        .groupBy("fold", "label", "place")
        .agg(F.sum("part").alias("total"))
        .groupBy("fold", "label")
        .agg(
            sort_array(collect_list(struct("place", "total")))["total"].alias("totals")
        )
        .collect()
    )


def fit_colour_model(feature_sums: Sequence[Row], model_version: str) -> ColourModel:
    """Fit a model on some or all folds from ``compute_feature_sums``. Empty input gives a model with no labels."""
    if not feature_sums:
        return ColourModel(model_version, [], np.empty(0))
    totals_by_label = defaultdict(float)
    for row in feature_sums:
        totals_by_label[row.label] += np.array(row.totals)
    product_sums = totals_by_label.pop(None)

    labels = sorted(totals_by_label)
    totals = np.array([totals_by_label[label] for label in labels])
    counts = totals[:, 0]
    means = totals[:, 1:] / totals[:, :1]
    covariance = (
        product_sums.reshape(means.shape[1], -1) - totals[:, 1:].T @ means
    ) / counts.sum()
    covariance += np.eye(len(covariance)) * (
        _SHRINKAGE * covariance.diagonal().mean() + _LEAST_VARIANCE
    )
    coefficients = np.linalg.solve(covariance, means.T).T
    intercepts = np.log(counts) - (coefficients * means).sum(axis=1) / 2
    return ColourModel(
        model_version, labels, np.column_stack([intercepts, coefficients])
    )
