"""Save and load fitted models so that later applications can reuse them on other corpora.

Each model has its own directory on any file system Spark can access. Executors write the data that
scales with the corpus as Parquet. The weights are written last, as a single NumPy archive, so a
partially saved model cannot be loaded. Saving never overwrites, and loading never uses pickle.
"""

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from starloom.files import Folder
from starloom.llm.byte_network import ByteNetwork
from starloom.llm.language_model import NgramModel
from starloom.llm.vector_routing import PartClassifier, Router
from starloom.llm.vector_search import VectorIndex

_ARCHIVE, _ROWS = "model.npz", "rows"


def save_classifier(spark: SparkSession, network: ByteNetwork, location: str) -> None:
    """Save a network returned by `train_classifier`."""
    _save(spark, location, ByteNetwork, network.weights)


def load_classifier(spark: SparkSession, location: str) -> ByteNetwork:
    return ByteNetwork(_load(spark, location, ByteNetwork))


def save_language_model(model: NgramModel, location: str) -> None:
    """Save the count tables returned by `train_model`."""
    metadata = {
        "order": model.order,
        "shard_bits": model.shard_bits,
        "n_words": model.n_words,
    }
    _save(model.counts.sparkSession, location, NgramModel, metadata, model.counts)


def load_language_model(spark: SparkSession, location: str) -> NgramModel:
    metadata = {
        name: int(value) for name, value in _load(spark, location, NgramModel).items()
    }
    return NgramModel(spark.read.parquet(f"{location}/{_ROWS}"), **metadata)


def save_index(index: VectorIndex, location: str) -> None:
    """Save the vectors, router and measured recall returned by `build_index`."""
    classifiers = {"top": index.router.top, **index.router.finer}
    arrays = {
        f"{part}.{name}": values
        for part, classifier in classifiers.items()
        for name, values in {
            "centre": classifier.centre,
            "spread": classifier.spread,
            **classifier.weights,
        }.items()
    }
    arrays |= {"finer_parts": list(index.router.finer), "recall": index.recall}
    _save(index.rows.sparkSession, location, VectorIndex, arrays, index.rows)


def load_index(spark: SparkSession, location: str) -> VectorIndex:
    arrays = _load(spark, location, VectorIndex)

    def restore_classifier(prefix: str) -> PartClassifier:
        params = {
            name.removeprefix(prefix): values
            for name, values in arrays.items()
            if name.startswith(prefix)
        }
        return PartClassifier(params.pop("centre"), float(params.pop("spread")), params)

    router = Router(
        restore_classifier("top."),
        {
            part: restore_classifier(f"{part}.")
            for part in arrays["finer_parts"].tolist()
        },
    )
    return VectorIndex(
        spark.read.parquet(f"{location}/{_ROWS}"), router, arrays["recall"]
    )


def _save(
    spark: SparkSession,
    location: str,
    model_type: type,
    arrays: Mapping[str, ArrayLike],
    df: DataFrame | None = None,
) -> None:
    folder = Folder(spark, location)
    archive = io.BytesIO()
    if folder.names("*"):
        raise FileExistsError(f"{location} is not empty")
    if df is not None:
        df.write.parquet(f"{location}/{_ROWS}")
    np.savez(archive, kind=model_type.__name__, **arrays)
    folder.publish(_ARCHIVE, archive.getvalue())


def _load(
    spark: SparkSession, location: str, model_type: type
) -> dict[str, np.ndarray]:
    folder = Folder(spark, location)
    if not folder.has(_ARCHIVE):
        raise FileNotFoundError(f"{location} holds no complete model")
    arrays = dict(np.load(io.BytesIO(folder.read_bytes(_ARCHIVE)), allow_pickle=False))
    if (saved_type := str(arrays.pop("kind"))) != model_type.__name__:
        raise ValueError(
            f"{location} holds a {saved_type}, not a {model_type.__name__}"
        )
    return arrays
