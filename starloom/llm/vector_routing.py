"""Learned partitions of a vector space (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small neural
network is then trained on the partition labels, so that it can assign any vector. When many
partitions are needed, each one is subpartitioned in the same way.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np

from starloom.llm.adam import Weights, minimise, init_layer_weights
from starloom.llm.arrays import sizes_to_offsets, segment_positions

GRAPH_DEGREE = 10
# Maximum size of a graph partition, as a multiple of the mean size.
IMBALANCE = 1.1
HIDDEN_UNITS = 128

_MAX_BLOCK_ELEMENTS = 1 << 21
_SEEDING_PASSES = 8
_REFINING_PASSES = 12
_TRAINING_STEPS = 600
_BATCH_SIZE = 256
_LEARNING_RATE = 0.003


def exact_knn(
    queries: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    row_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, row indices and distances of each query's exact `k` nearest neighbours.

    Rows with the query's own id are excluded, and ties go to the smaller id. A matrix product selects
    candidates, allowing for rounding error, and exact distances are computed only for those.
    """
    centre = np.median(rows, axis=0)
    centred_rows = rows - centre
    row_norms = np.square(centred_rows).sum(axis=1)
    tolerance = 8 * (rows.shape[1] + 2) * np.finfo(np.float64).eps
    kth = min(k, len(rows)) - 1
    results = []
    for block in _split_into_blocks(len(queries), len(rows)):
        centred_queries = queries[block] - centre
        ids_differ = query_ids[block, None] != row_ids
        upper_bounds = np.where(
            ids_differ,
            (1 + tolerance) * row_norms - 2 * centred_queries @ centred_rows.T,
            np.inf,
        )
        cutoffs = np.partition(upper_bounds, kth, axis=1)[
            :, kth
        ] + 2 * tolerance * np.square(centred_queries).sum(axis=1)
        query, row = np.nonzero(
            ids_differ & ~(upper_bounds - 2 * tolerance * row_norms > cutoffs[:, None])
        )
        chunks = _split_into_blocks(len(query), rows.shape[1])
        distance = np.concatenate(
            [
                np.linalg.norm(queries[block[query[idx]]] - rows[row[idx]], axis=1)
                for idx in chunks
            ]
        )
        top_k = np.lexsort((row_ids[row], distance, query))[
            segment_positions(np.bincount(query)) < k
        ]
        results.append((block[query[top_k]], row[top_k], distance[top_k]))
    return tuple(map(np.concatenate, zip(*results)))


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, excluding the point itself."""
    indices = np.arange(len(points))
    _, neighbours, _ = exact_knn(points, indices, points, indices, GRAPH_DEGREE)
    return neighbours.reshape(len(points), min(GRAPH_DEGREE, len(points) - 1))


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, n_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each point a partition using k-means followed by label propagation, both capacity-constrained."""
    capacity = math.ceil(IMBALANCE * len(points) / n_parts)
    centroids = points[rng.choice(len(points), n_parts, replace=False)]
    for _ in range(_SEEDING_PASSES):
        labels = _assign_with_capacity(
            points @ centroids.T - np.square(centroids).sum(axis=1) / 2, capacity
        )
        for part in np.unique(labels):
            centroids[part] = points[labels == part].mean(axis=0)

    nodes = np.arange(len(points))
    repeated_nodes = np.repeat(nodes, graph.shape[1])
    src = np.concatenate([repeated_nodes, graph.ravel()])
    dst = np.concatenate([graph.ravel(), repeated_nodes])
    for _ in range(_REFINING_PASSES):
        edge_counts = np.bincount(
            src * n_parts + labels[dst], minlength=len(points) * n_parts
        ).reshape(-1, n_parts)
        affinity = edge_counts.astype(np.float32)
        # Freeze a random half of the points in each pass, or neighbours would keep swapping labels.
        affinity[nodes, labels] += rng.choice([0.5, len(src)], len(points))
        new_labels = _assign_with_capacity(affinity, capacity)
        if np.count_nonzero(new_labels[src] != new_labels[dst]) < np.count_nonzero(
            labels[src] != labels[dst]
        ):
            labels = new_labels
    return labels


@dataclass(frozen=True)
class PartClassifier:
    """An MLP with one hidden layer that predicts how likely each partition is to contain a vector's neighbours."""

    centre: np.ndarray
    spread: float
    weights: Weights

    @classmethod
    def fit(cls, sample: np.ndarray, n_parts: int, seed: int = 0) -> "PartClassifier":
        """Partition the sample's k-NN graph, then train on soft labels averaged over each point and its neighbours."""
        rng, sample = np.random.default_rng(seed), np.unique(sample, axis=0)
        n_parts = min(n_parts, len(sample))
        centre = np.median(sample, axis=0)
        spread = (
            float(np.median(np.sqrt(np.square(sample - centre).mean(axis=1)))) or 1.0
        )
        weights = {
            "hidden": init_layer_weights(rng, sample.shape[1], HIDDEN_UNITS),
            "hidden_bias": np.zeros(HIDDEN_UNITS, np.float32),
            "output": np.zeros((HIDDEN_UNITS, n_parts), np.float32),
            "output_bias": np.zeros(n_parts, np.float32),
        }
        classifier = cls(centre, spread, weights)
        inputs = classifier._standardised(sample)
        graph = build_knn_graph(sample)
        labels = balanced_partition(inputs, graph, n_parts, rng)
        neighbourhood_labels = np.column_stack([labels, labels[graph]])

        def compute_minibatch_gradients() -> Weights:
            batch = rng.integers(len(sample), size=_BATCH_SIZE)
            return classifier._gradients(inputs[batch], neighbourhood_labels[batch])

        minimise(weights, compute_minibatch_gradients, _TRAINING_STEPS, _LEARNING_RATE)
        return classifier

    @property
    def parts(self) -> int:
        return len(self.weights["output_bias"])

    def log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return self._forward(self._standardised(vectors))[1]

    def _standardised(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self.centre) / self.spread, -100, 100).astype(
            np.float32
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            inputs @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        logits = hidden @ self.weights["output"] + self.weights["output_bias"]
        logits -= logits.max(axis=1, keepdims=True)
        return hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def _gradients(
        self, inputs: np.ndarray, neighbourhood_labels: np.ndarray
    ) -> Weights:
        hidden, log_probabilities = self._forward(inputs)
        errors = np.exp(log_probabilities)
        np.subtract.at(
            errors,
            (np.arange(len(inputs))[:, None], neighbourhood_labels),
            1 / neighbourhood_labels.shape[1],
        )
        grad_output = errors / len(inputs)
        grad_hidden = grad_output @ self.weights["output"].T * (hidden > 0)
        return {
            "hidden": inputs.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_output,
            "output_bias": grad_output.sum(axis=0),
        }


@dataclass(frozen=True)
class Router:
    """Routes vectors to the partitions of `top`, or to subpartitions where a `finer` classifier exists."""

    top: PartClassifier
    finer: Mapping[int, PartClassifier] = field(default_factory=dict)

    @property
    def partitions(self) -> int:
        return int(self._first_partitions()[-1])

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the partition to store each vector in, taking the most probable one at each level."""
        top_parts = self.top.log_probabilities(vectors).argmax(axis=1)
        partition_ids = self._first_partitions()[top_parts]
        for part, classifier in self.finer.items():
            partition_ids[top_parts == part] += classifier.log_probabilities(
                vectors[top_parts == part]
            ).argmax(axis=1)
        return partition_ids.astype(np.int32)

    def route(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return `probes` partitions per vector: its own, which holds any duplicates, then the most probable others."""
        offsets, routes = self._first_partitions(), []
        for block in (
            vectors[indices]
            for indices in _split_into_blocks(len(vectors), offsets[-1])
        ):
            log_probs = np.repeat(
                self.top.log_probabilities(block), np.diff(offsets), axis=1
            )
            for part, classifier in self.finer.items():
                log_probs[
                    :, offsets[part] : offsets[part + 1]
                ] += classifier.log_probabilities(block)
            log_probs[np.arange(len(block)), self.home(block)] = np.inf
            routes.append(
                np.argsort(-log_probs, axis=1, kind="stable")[:, :probes].astype(
                    np.int32
                )
            )
        return np.concatenate(routes)

    def _first_partitions(self) -> np.ndarray:
        return sizes_to_offsets(
            [
                self.finer[part].parts if part in self.finer else 1
                for part in range(self.top.parts)
            ]
        )


def _split_into_blocks(n_rows: int, elements_per_row: int) -> list[np.ndarray]:
    block_size = max(_MAX_BLOCK_ELEMENTS // elements_per_row, 1)
    return np.split(np.arange(n_rows), range(block_size, n_rows, block_size))


def _assign_with_capacity(affinity: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each point to its best partition with spare capacity, highest affinity first."""
    affinity = affinity - affinity.mean(axis=1, keepdims=True)
    labels = np.full(len(affinity), -1)
    free_slots = np.full(affinity.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        scores = np.where(free_slots > 0, affinity[unassigned], -np.inf)
        preferred = scores.argmax(axis=1)
        order = np.lexsort((-scores.max(axis=1), preferred))
        accepted = order[
            segment_positions(np.bincount(preferred)) < free_slots[preferred[order]]
        ]
        labels[unassigned[accepted]] = preferred[accepted]
        free_slots -= np.bincount(preferred[accepted], minlength=len(free_slots))
    return labels
