import numpy as np
import pyarrow as pa
import pytest

from starloom.files import Folder
from starloom.llm import model_store, vector_search
from starloom.llm.byte_network import ByteNetwork
from starloom.llm.language_model import NgramModel, score_documents, train_model
from tests.llm.samples import make_documents_df, prose
from tests.support import assert_rows_equal


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    initial_weights = ByteNetwork.untrained(rng).weights
    return ByteNetwork(
        {
            name: rng.normal(0, 0.2, values.shape)
            for name, values in initial_weights.items()
        }
    )


def test_classifier_round_trip_preserves_scores(spark, tmp_path, network):
    texts = pa.array(["", *map(prose, range(3))])
    model_store.save_classifier(spark, network, str(tmp_path))
    scores = model_store.load_classifier(spark, str(tmp_path)).probabilities(texts)
    assert (
        scores.tolist() == network.probabilities(texts).tolist()
        and len(set(scores)) == 4
    )


@pytest.mark.parametrize("corpus_size", [0, 6])
def test_language_model_round_trip_preserves_scores(spark, tmp_path, corpus_size):
    model = train_model(
        make_documents_df(spark, list(map(prose, range(corpus_size)))), order=2
    )
    model_store.save_language_model(model, str(tmp_path))
    loaded = model_store.load_language_model(spark, str(tmp_path))
    docs = make_documents_df(spark, [None, prose(1), prose(9)])
    assert all(str(tmp_path) in path for path in loaded.counts.inputFiles())
    assert_rows_equal(
        score_documents(docs, loaded), score_documents(docs, model).collect()
    )


@pytest.mark.parametrize("max_parts", [256, 3])
def test_index_round_trip_preserves_search_results(
    spark, tmp_path, monkeypatch, max_parts
):
    monkeypatch.setattr(vector_search, "MAX_PARTS", max_parts)
    vectors_df = spark.range(600).selectExpr(
        "id AS vec_id", "array(sin(id), cos(3 * id), sin(7 * id)) AS embedding"
    )
    index = vector_search.build_index(vectors_df)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    model_store.save_index(index, str(tmp_path))
    loaded = model_store.load_index(spark, str(tmp_path))
    assert (loaded.router.partitions, loaded.probes_for()) == (
        index.router.partitions,
        index.probes_for(),
    )
    assert_rows_equal(
        vector_search.search(loaded, query_df, probes=1),
        vector_search.search(index, query_df, probes=1).collect(),
    )


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path, network):
    model_store.save_classifier(spark, network, str(tmp_path))
    with pytest.raises(FileExistsError):
        model_store.save_classifier(spark, network, str(tmp_path))
    with pytest.raises(ValueError, match="holds a ByteNetwork"):
        model_store.load_index(spark, str(tmp_path))


def test_load_fails_after_interrupted_save(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(Folder, "publish", raise_interrupted)
    with pytest.raises(InterruptedError):
        model_store.save_language_model(
            NgramModel(spark.range(1), 3, 4, 0), str(tmp_path)
        )
    with pytest.raises(FileNotFoundError):
        model_store.load_language_model(spark, str(tmp_path))
