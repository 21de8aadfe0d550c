import math

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries, vector_routing, vector_search
from starloom.llm.vector_search import build_index, measure_recall, search
from tests.llm.samples import read_column_by_id
from tests.support import assert_rows_equal


def make_vectors_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    embeddings = pa.array(list(vectors), pa.list_(pa.float32()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": embeddings}))


def brute_force_knn(vectors: dict, query_ids, k: int = 10) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        neighbours = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(neighbours[:k], 1)
        ]
    return rows


def make_clustered_vectors(count: int, clusters: int = 24) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 4, (clusters, 16))
    return (
        centres[rng.integers(clusters, size=count)] + rng.normal(size=(count, 16))
    ).astype(np.float32)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_search_reaches_90_percent_recall_with_exact_distances(spark, generated, scale):
    vectors = read_column_by_id(str(generated / scale), "embeddings", "embedding")
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = sorted(queries.nearest_neighbours(spark, str(generated / scale)).collect())
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )
    assert len(
        {row[0:3:2] for row in actual} & {row[0:3:2] for row in expected}
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(("max_parts", "finer_classifiers"), [(256, 0), (5, 5)])
def test_clustered_vectors_require_few_probes(
    spark, monkeypatch, max_parts, finer_classifiers
):
    monkeypatch.setattr(vector_search, "MAX_PARTS", max_parts)
    vectors = make_vectors_df(spark, make_clustered_vectors(6_000))
    index = build_index(vectors, sample_size=3_000)
    query_vectors = vectors.filter("vec_id % 20 = 0")
    assert (index.rows.count(), len(index.router.finer)) == (6_000, finer_classifiers)
    assert index.probes_for() <= index.router.partitions / 4
    assert measure_recall(index, query_vectors, search(index, query_vectors)) >= 0.9


def test_probing_all_partitions_is_exact_with_tiling_and_ties(spark):
    points = make_clustered_vectors(600)
    points[::3] = points[0]
    points[1] *= 1e30
    vectors = make_vectors_df(spark, points)
    actual = search(
        build_index(vectors), vectors.filter("vec_id % 5 = 0"), probes=600, tile_rows=50
    )
    assert_rows_equal(
        actual, brute_force_knn(dict(enumerate(points.tolist())), range(0, 600, 5))
    )


@pytest.mark.parametrize("tile_rows", [None, 20])
def test_query_searches_only_routed_partitions_regardless_of_grouping(spark, tile_rows):
    points = np.random.default_rng(0).normal(size=(2_000, 16)).astype(np.float32)
    vectors = make_vectors_df(spark, points)
    index = build_index(vectors)
    partition_by_id = dict(index.rows.select("vec_id", "partition").collect())
    expected = []
    for query_id, route in zip(
        range(0, 2_000, 20), index.router.route(points[::20].astype(np.float64), 5)
    ):
        candidates = {
            vec_id: points[vec_id].tolist()
            for vec_id, partition in partition_by_id.items()
            if partition in route
        }
        expected += brute_force_knn(candidates, [query_id])
    assert_rows_equal(
        search(index, vectors.filter("vec_id % 20 = 0"), probes=5, tile_rows=tile_rows),
        expected,
    )


def test_duplicate_vectors_are_capped_at_k_plus_one_candidates(spark):
    points = make_clustered_vectors(900)
    points[::3] = points[0]
    candidates, partition_sizes = vector_search._select_candidates(
        build_index(make_vectors_df(spark, points)), k=2
    )
    assert_rows_equal(
        candidates.filter("vec_id % 3 = 0").select("vec_id"), [(0,), (3,), (6,)]
    )
    assert candidates.count() == partition_sizes.sum() == 603


def test_query_is_routed_once_per_partition_group():
    group_by_partition = vector_search._group_partitions(
        np.array([4, 4, 4, 30, 0, 4]), shelf_rows=10
    )
    assert group_by_partition.tolist() == [0, 0, 0, 1, 2, 2]
    grouped_probes = vector_search._group_probes(
        np.array([5, 2, 0, 5]), np.array([3, 0, 1]), group_by_partition
    ).to_pylist()
    last_group = {"shelf": 2, "partitions": [5]}
    assert grouped_probes == [
        [{"shelf": 0, "partitions": [0, 2]}, last_group],
        [],
        [last_group],
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {0: [1, 0], 1: [1, 0], 2: [0, -2], 3: [4, 4]}
    invalid = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [1, math.inf],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    ids = [*valid, 3, None, *range(10, 10 + len(invalid))]
    vectors = make_vectors_df(
        spark, [*valid.values(), [4, 4], [1, 1], *invalid], ids
    ).selectExpr("*", "1 AS partition")
    assert_rows_equal(
        search(build_index(vectors, partitions=3), vectors, probes=1),
        brute_force_knn(valid, valid),
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1.0]]])
def test_search_returns_no_rows_with_fewer_than_two_vectors(spark, vectors):
    df = make_vectors_df(spark, vectors)
    assert search(build_index(df), df).isEmpty()


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(2_000, clusters=5).astype(np.float64)
    graph = vector_routing.build_knn_graph(points)
    partition_ids = vector_routing.balanced_partition(
        points, graph, 8, np.random.default_rng(0)
    )
    assert np.bincount(partition_ids).max() <= math.ceil(
        vector_routing.IMBALANCE * 2_000 / 8
    )
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.3
