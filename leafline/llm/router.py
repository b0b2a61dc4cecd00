"""Learned space partitions (Dong, Indyk, Razenshteyn and Wagner, ICLR 2020).

The k-NN graph of a sample is split into balanced partitions with an approximately minimal edge cut. A small
neural network is then trained to predict, from a vector's direction, which partitions contain its neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from leafline.llm.batches import find_runs

_GRAPH_NEIGHBOURS = 15
_MAX_IMBALANCE = 1.05
_HIDDEN_UNITS = 256
# Prevents the hidden layer from overfitting the sample.
_WEIGHT_DECAY = 2.0
_BATCH_ROWS = 512


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Return float32 unit vectors. Pre-scaling avoids overflow and underflow for very large or small inputs."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_knn_graph(points: np.ndarray, k: int = _GRAPH_NEIGHBOURS) -> np.ndarray:
    """Return the indices of each unit vector's ``k + 1`` nearest neighbours, including the vector itself."""
    k = min(k + 1, len(points))
    blocks = (
        points[start : start + _BATCH_ROWS] @ points.T
        for start in range(0, len(points), _BATCH_ROWS)
    )
    return np.concatenate(
        [np.argpartition(block, -k, axis=1)[:, -k:].copy() for block in blocks]
    )


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each point to a partition using balanced k-means, then refine by label propagation on the graph."""
    capacity = int(np.ceil(_MAX_IMBALANCE * len(points) / num_partitions))
    centroids = points[rng.choice(len(points), num_partitions, replace=False)]
    for _ in range(10):
        labels = _assign_with_capacity(points @ centroids.T, capacity)
        sums = np.eye(num_partitions, dtype=np.float32)[labels].T @ points
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1e-12)

    src = np.arange(len(points)).repeat(graph.shape[1])
    dst = graph.ravel()
    src, dst = np.append(src, dst), np.append(dst, src)
    similarity = points @ centroids.T
    for _ in range(12):
        edge_counts = np.bincount(
            src * num_partitions + labels[dst], minlength=similarity.size
        ).reshape(similarity.shape)
        # Freeze a random half of the points each iteration, otherwise neighbours would swap labels indefinitely.
        frozen = (rng.random(len(points)) < 0.5).nonzero()[0]
        edge_counts[frozen, labels[frozen]] = len(src)
        labels = _assign_with_capacity(edge_counts + similarity, capacity)
    return labels


def _assign_with_capacity(scores: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each point to its best-scoring partition with spare capacity, accepting higher-scoring points first."""
    labels = np.full(len(scores), -1)
    remaining_capacity = np.full(scores.shape[1], capacity)
    while len(unassigned := (labels < 0).nonzero()[0]):
        choices = np.where(remaining_capacity > 0, scores[unassigned], -np.inf).argmax(
            axis=1
        )
        order = np.lexsort((-scores[unassigned, choices], choices))
        unassigned = unassigned[order]
        choices = choices[order]
        starts, counts = find_runs(choices)
        is_accepted = (
            np.arange(len(unassigned)) - starts.repeat(counts)
            < remaining_capacity[choices]
        )
        labels[unassigned[is_accepted]] = choices[is_accepted]
        remaining_capacity -= np.bincount(
            choices[is_accepted], minlength=len(remaining_capacity)
        )
    return labels


@dataclass(frozen=True)
class Router:
    """A softmax classifier with one hidden layer and a linear skip connection."""

    direct: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_partitions: int,
        seed: int = 0,
        steps: int = 600,
        zoom: bool = False,
    ) -> Router:
        """Train with Adam to predict the fraction of each point's neighbours in each partition.

        Set ``zoom`` for tightly clustered samples to centre and rescale the inputs during training.
        """
        rng = np.random.default_rng(seed)
        points = l2_normalise(sample)
        graph = build_knn_graph(points)
        labels = balanced_partition(points, graph, num_partitions, rng)
        targets = np.zeros((len(points), num_partitions), np.float32)
        np.add.at(
            targets,
            (np.arange(len(points))[:, None], labels[graph]),
            1 / graph.shape[1],
        )

        dim = points.shape[1]
        centre = points.mean(axis=0) * zoom
        scale = (
            1 / max(float(np.linalg.norm(points - centre, axis=1).mean()), 1e-6)
            if zoom
            else 1.0
        )
        points = (points - centre) * scale
        shapes = [
            (dim, num_partitions),
            (dim, _HIDDEN_UNITS),
            _HIDDEN_UNITS,
            (_HIDDEN_UNITS, num_partitions),
            num_partitions,
        ]
        weights, first_moments, second_moments = (
            [np.zeros(shape, np.float32) for shape in shapes] for _ in range(3)
        )
        weights[1] += rng.normal(size=shapes[1])
        router = cls(*weights)
        for step in range(1, steps + 1):
            batch = rng.integers(len(points), size=_BATCH_ROWS)
            learning_rate = (
                0.03 * (1 - step / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            )
            for weight, first_moment, second_moment, grad in zip(
                weights,
                first_moments,
                second_moments,
                router._slopes(points[batch], targets[batch]),
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                weight -= (
                    float(learning_rate)
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-8)
                )
            for weight in (router.hidden, router.output):
                weight *= 1 - float(learning_rate) * _WEIGHT_DECAY
        for weight, bias in (
            (router.direct, router.output_bias),
            (router.hidden, router.hidden_bias),
        ):
            weight *= scale
            bias -= centre @ weight
        return router

    def log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return log-probabilities with one row per vector and one column per partition."""
        logits = self._forward(l2_normalise(vectors).astype(np.float64))[1]
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def _forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(points @ self.hidden + self.hidden_bias, 0)
        return (
            activations,
            points @ self.direct + activations @ self.output + self.output_bias,
        )

    def _slopes(self, points: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the cross-entropy loss for each model parameter, in field order."""
        activations, logits = self._forward(points)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        logit_grad = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        ) / len(points)
        hidden_grad = logit_grad @ self.output.T * (activations > 0)
        return [
            points.T @ logit_grad,
            points.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            activations.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]
