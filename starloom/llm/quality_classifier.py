"""Train a text quality classifier on labelled documents and use it to score a corpus."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName
from starloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    segment_ids,
    segment_positions,
)
from starloom.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from starloom.llm.sampling import hashed_sample
from starloom.llm.workers import map_texts
from starloom.operators.skew import lookup
from starloom.scratch import materialize

QUALITY_THRESHOLD = 0.5


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 2000,
    chunks_per_example: int = 32,
    steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on the `text` in `docs` and the binary `label` in `labels`, joined on `doc_id`.

    Training uses a bounded sample: up to `examples_per_label` documents per label, selected by id
    hash, and up to `chunks_per_example` evenly spaced chunks per document (at most 33 MB by default).
    The output bias is then adjusted to match the class prior of the full labelled set.

    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored; duplicates count once.
    If either class has no examples, every text gets the same score (0.5 if both have none).
    """
    min_label = F.min("label").alias("label")
    max_label = F.max("label").alias("highest")
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(min_label, max_label)
        .filter("label = highest")
    )
    labelled = lookup(
        docs.select("doc_id"),
        materialize(valid_labels.select("doc_id", "label")),
        "doc_id",
        "inner",
    )
    deduplicated = materialize(labelled.distinct())
    label_counts = dict(deduplicated.groupBy("label").count().collect())

    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if len(label_counts) == 2:
        negative, positive = (
            hashed_sample(
                deduplicated.filter(F.col("label") == label),
                "doc_id",
                examples_per_label,
                label_counts[label],
            )
            for label in (0, 1)
        )
        network.fit(
            _collect_training_examples(
                docs, negative.union(positive), chunks_per_example
            ),
            steps,
            rng,
        )
    network.weights["output_bias"] += math.log(
        (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)
    )
    return network


def quality_score(text: ColumnOrName, network: ByteNetwork) -> Column:
    """Return the probability of label 1 for the full text, regardless of length. Null is scored as empty text."""
    return map_texts(
        text, lambda texts: pa.array(network.probabilities(texts)), "double"
    )


def classify_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if score >= 0.5) for every row, including duplicates."""
    scored = docs.select("doc_id", quality_score("text", network).alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def _collect_training_examples(
    docs: DataFrame, sample: DataFrame, chunks_per_example: int
) -> list[list[np.ndarray]]:
    sampled_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    chunks = map_texts(
        "text", lambda texts: _sample_chunks_evenly(texts, chunks_per_example), "binary"
    )
    chunked_docs = sampled_docs.select("doc_id", "label", chunks.alias("chunks"))
    examples_by_label = [[], []]
    for _, label, chunk_bytes in sorted(
        chunked_docs.groupBy("doc_id", "label").agg(F.min("chunks")).collect()
    ):
        examples_by_label[int(label)].append(
            np.frombuffer(chunk_bytes, np.int16).reshape(-1, CHUNK_BYTES)
        )
    return examples_by_label


def _sample_chunks_evenly(texts: pa.Array, max_chunks: int) -> pa.Array:
    chunks, counts = chunk_texts(texts)
    sample_sizes = np.minimum(counts, max_chunks)
    text_idx = segment_ids(sample_sizes)
    sampled = chunks[
        sizes_to_offsets(counts)[text_idx]
        + segment_positions(sample_sizes) * counts[text_idx] // sample_sizes[text_idx]
    ]
    return to_binary_array(
        sampled.ravel().view(np.uint8),
        sizes_to_offsets(sample_sizes) * sampled[0].nbytes,
    ).cast(pa.binary())
