"""Approximate nearest neighbour search by Euclidean distance, over learned partitions.

Each vector is stored in its most probable partition according to the router. A query probes several
partitions and ranks their vectors by exact distance. The number of probes needed depends on the data,
so the index calibrates it against brute-force search on held-out vectors.

Consecutive partitions are packed into task-sized groups (the `shelf` column). A query is sent to each
group once, however many partitions it probes there, and returns a single list of neighbours.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.executors import distribute_library
from starloom.llm.arrays import sizes_to_offsets, segment_ids, segment_positions
from starloom.llm.sampling import hashed_sample
from starloom.llm.vector_routing import PartClassifier, Router, exact_knn
from starloom.operators.ranking import top_n_per_group
from starloom.scratch import materialize

NEIGHBOURS = 10
TARGET_RECALL = 0.97
# Approximate limit on vector components per task for each side (queries and index), whatever the partition size.
TILE_VALUES = 1 << 22
# Maximum partitions per classifier. A two-level router then takes about 40 MB for 64 dimensions.
MAX_PARTS = 256

# A partition is considered skewed if it exceeds this multiple of the mean size.
_CROWDED = 4
_SMALLEST_SPLIT_SHELF = 128
_ROUTES_AT_ONCE = 1 << 21
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An index of all valid `rows` with their partition. `recall[p - 1]` is the measured recall with p probes."""

    rows: DataFrame
    router: Router
    recall: np.ndarray

    def probes_for(self, target_recall: float = TARGET_RECALL) -> int:
        """Return the fewest probes that reached `target_recall` on the held-out vectors."""
        return min(
            int(np.searchsorted(self.recall, target_recall)) + 1, self.router.partitions
        )


def build_index(
    vectors: DataFrame,
    sample_size: int = 10_000,
    holdout_size: int = 500,
    partitions: int | None = None,
    k: int = NEIGHBOURS,
) -> VectorIndex:
    """Index each row's `embedding` by its `vec_id`; extra columns are ignored.

    At most `sample_size` rows are collected, sampled by a hash of their id. A fifth of them, up to
    `holdout_size`, are held out to measure recall@k against all rows, and a classifier is trained on the
    rest. `partitions` defaults to the square root of the row count. Above `MAX_PARTS`, executors train
    a second-level classifier for each top-level partition, on a sample of the same size.

    A row is dropped if its id is null, or if its vector is null, zero, has a null or non-finite
    component or does not have the most common dimension. Rows are deduplicated. The input may be empty.
    """
    distribute_library(vectors.sparkSession)
    valid = _filter_valid_vectors(vectors)
    most_common = (
        valid.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dimensions, n_rows = most_common or (1, 1)
    valid = valid.filter(F.size("embedding") == dimensions)
    sample = hashed_sample(valid, "vec_id", sample_size, n_rows).toArrow()
    holdout = sample.take(np.arange(min(holdout_size, len(sample) // 5)))
    training = (
        _to_matrix(sample["embedding"][len(holdout) :])
        if most_common
        else np.ones((1, dimensions))
    )

    target_partitions = min(partitions or math.ceil(math.sqrt(n_rows)), MAX_PARTS**2)
    n_parts = (
        target_partitions
        if target_partitions <= MAX_PARTS
        else math.ceil(math.sqrt(target_partitions))
    )
    router = Router(PartClassifier.fit(training, n_parts))
    if n_parts < target_partitions:
        training_pool = valid.filter(
            ~F.col("vec_id").isin(holdout["vec_id"].to_pylist())
        )
        router = Router(
            router.top,
            _train_subpartition_classifiers(
                training_pool, router, n_parts, sample_size
            ),
        )
    rows = materialize(
        valid.distinct().withColumn("partition", _assign_partition(router))
    )
    return VectorIndex(rows, router, _recall_by_probes(rows, router, holdout, k))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    probes: int | None = None,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id`, `score` (distance).

    Queries have a `vec_id` and an `embedding`, and are filtered in the same way as indexed rows. A query
    never matches its own id, and ties go to the smaller id. `probes` partitions are searched (by default enough
    for `TARGET_RECALL`), plus more if they hold too few vectors. Probing all partitions gives an exact search.
    A task gets at most about `tile_rows` queries and as many vectors; the default is derived from `TILE_VALUES`.
    """
    distribute_library(queries.sparkSession)
    router = index.router
    dimensions = len(index.router.top.centre)
    tile_rows = tile_rows or math.ceil(TILE_VALUES / (dimensions + 4 * k))
    candidates, sizes = _select_candidates(index, k)
    n_tasks = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_ids = _group_partitions(sizes, min(tile_rows // 2, sizes.sum() // n_tasks))
    with_group = candidates.withColumn("shelf", F.lit(group_ids)[F.col("partition")])

    valid_queries = (
        _filter_valid_vectors(queries)
        .filter(F.size("embedding") == dimensions)
        .distinct()
    )
    routes = _route_queries(router, probes or index.probes_for(), sizes, group_ids, k)
    routed = materialize(valid_queries.withColumn("route", routes)).select(
        "vec_id", "embedding", F.inline("route")
    )

    row_blocks = _block_count(np.bincount(group_ids, sizes), tile_rows)
    query_blocks = _block_count(
        _count_rows_by_group(routed, "shelf", group_ids[-1] + 1), tile_rows
    )
    tile_keys = ("shelf", "row_block", "query_block")
    row_tiles = _salt_and_replicate(
        with_group, "row_block", row_blocks, "query_block", query_blocks
    ).groupBy(*tile_keys)
    query_tiles = _salt_and_replicate(
        routed, "query_block", query_blocks, "row_block", row_blocks
    ).groupBy(*tile_keys)
    neighbours = query_tiles.cogroup(row_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, k), _FOUND
    )
    return _select_top_k(neighbours, k).select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: VectorIndex, queries: DataFrame, results: DataFrame, k: int = NEIGHBOURS
) -> float:
    """Return the recall@k of `results` against an exact search, or 1 if there are no true neighbours."""
    ground_truth = search(index, queries, k, probes=index.router.partitions).select(
        "query_id", "vec_id"
    )
    hits = ground_truth.join(
        results.select("query_id", "vec_id", "rank"), ["query_id", "vec_id"], "left"
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("rank"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, non-zero vector without nulls.

    Spark orders NaN above infinity, so checking the minimum and maximum also catches NaN.
    """
    max_abs = F.greatest(
        F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding"))
    )
    has_no_nulls = F.isnotnull("vec_id") & ~F.exists("embedding", F.isnull)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return rows.filter(has_no_nulls & (max_abs > 0) & (max_abs < math.inf))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _train_subpartition_classifiers(
    vectors: DataFrame, router: Router, n_parts: int, sample_size: int
) -> dict[int, PartClassifier]:
    assigned = vectors.withColumn("partition", _assign_partition(router))
    sizes = F.lit(
        np.maximum(_count_rows_by_group(assigned, "partition", router.partitions), 1)
    )[F.col("partition")]
    samples = assigned.filter(
        F.pmod(F.xxhash64("vec_id"), sizes) < sample_size
    ).distinct()

    def fit(sample: pa.Table) -> pa.Table:
        classifier = PartClassifier.fit(
            _to_matrix(sample.sort_by("vec_id")["embedding"][:sample_size]), n_parts
        )
        return pa.table(
            {
                "partition": sample["partition"][:1],
                "classifier": [pickle.dumps(classifier)],
            }
        )

    fitted = samples.groupBy("partition").applyInArrow(
        fit, "partition int, classifier binary"
    )
    return {
        partition: pickle.loads(classifier)
        for partition, classifier in fitted.collect()
    }


def _assign_partition(router: Router) -> Column:
    broadcast_router = SparkSession.active().sparkContext.broadcast(router)

    @F.arrow_udf("int")
    def predict_partition(vectors: pa.Array) -> pa.Array:
        return pa.array(broadcast_router.value.home(_to_matrix(vectors)))

    return predict_partition("embedding")


def _select_candidates(index: VectorIndex, k: int) -> tuple[DataFrame, np.ndarray]:
    """Return the candidate rows for a search and their count per partition.

    Ties go to the smaller id, so only the first `k + 1` identical vectors can be returned (one extra replaces a
    self-match). The rest are dropped from skewed partitions, where they would all be compared pairwise.
    """
    sizes = _count_rows_by_group(index.rows, "partition", index.router.partitions)
    skewed_partitions = np.flatnonzero(sizes > _CROWDED * sizes.mean())
    if not len(skewed_partitions):
        return index.rows, sizes
    is_skewed = F.col("partition").isin(skewed_partitions.tolist())
    pruned = top_n_per_group(
        index.rows.filter(is_skewed),
        ["partition", "embedding"],
        ["vec_id"],
        k + 1,
        "copy",
    )
    candidates = index.rows.filter(~is_skewed).unionByName(
        materialize(pruned.drop("copy"))
    )
    return candidates, _count_rows_by_group(
        candidates, "partition", index.router.partitions
    )


def _group_partitions(sizes: np.ndarray, shelf_rows: int) -> np.ndarray:
    """Return each partition's 0-based group id. A group exceeds `shelf_rows` by less than its last partition's size."""
    return np.unique(
        sizes_to_offsets(sizes)[:-1] // max(shelf_rows, 1), return_inverse=True
    )[1].astype(np.int32)


def _route_queries(
    router: Router, probes: int, sizes: np.ndarray, group_ids: np.ndarray, k: int
) -> Column:
    """Return each query's top `probes` partitions by group, adding more until they hold `k` vectors besides its own."""
    broadcast_router = SparkSession.active().sparkContext.broadcast(router)
    max_probes = max(probes, int(np.searchsorted(np.cumsum(np.sort(sizes)), k + 1)) + 1)
    chunk_size = math.ceil(_ROUTES_AT_ONCE / max_probes)

    def route(vectors: pa.Array) -> pa.Array:
        routes = broadcast_router.value.route(_to_matrix(vectors), max_probes)
        counts = sizes[routes]
        is_probed = (counts > 0) & (
            (np.arange(routes.shape[1]) < probes)
            | (counts.cumsum(axis=1) - counts <= k)
        )
        return _group_probes(routes[is_probed], is_probed.sum(axis=1), group_ids)

    @F.arrow_udf("array<struct<shelf: int, partitions: array<int>>>")
    def route_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            route(batch.slice(start, chunk_size))
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )

    return route_batches("embedding")


def _group_probes(
    partitions: np.ndarray, counts: np.ndarray, group_ids: np.ndarray
) -> pa.Array:
    """Nest the flattened `partitions` into one entry per query and group. `counts` gives each query's probe count."""
    query_idx = segment_ids(counts)
    partitions = partitions[np.lexsort((partitions, query_idx))]
    groups = group_ids[partitions]
    starts = np.flatnonzero(
        np.diff(query_idx, prepend=-1) | np.diff(groups, prepend=-1)
    )
    partition_lists = pa.ListArray.from_arrays(
        np.append(starts, len(partitions)), partitions
    )
    routes = pa.StructArray.from_arrays(
        [groups[starts], partition_lists], ["shelf", "partitions"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, sizes_to_offsets(counts)), routes
    )


def _count_rows_by_group(rows: DataFrame, group_col: str, n_groups: int) -> np.ndarray:
    counts = dict(rows.groupBy(group_col).count().collect())
    return np.array([counts.get(group, 0) for group in range(n_groups)])


def _block_count(sizes: np.ndarray, tile_rows: int) -> Column:
    """Return the block count for a row's partition group. Groups far above the mean are split even if they fit a tile."""
    limit = min(tile_rows, max(2 * sizes.mean(), _SMALLEST_SPLIT_SHELF))
    return F.lit(np.ceil(sizes / limit).clip(min=1).astype(np.int32))[F.col("shelf")]


def _salt_and_replicate(
    rows: DataFrame,
    salt_col: str,
    n_salts: Column,
    replica_col: str,
    n_replicas: Column,
) -> DataFrame:
    """Salt the rows into blocks by id hash, and replicate them for each block on the other side of the cogroup."""
    salted = rows.withColumn(
        salt_col, F.pmod(F.xxhash64("vec_id"), n_salts).cast("int")
    )
    return salted.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )


def _search_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest neighbours among the rows in the `partitions` it probes."""
    probe_queries = segment_ids(pc.list_value_length(queries["partitions"]).to_numpy())
    probe_partitions = pc.list_flatten(queries["partitions"]).to_numpy()
    row_partitions = rows["partition"].to_numpy()
    queries = queries.select(["vec_id", "embedding"]).combine_chunks()
    # The first k columns hold the running top k, the rest a partition's candidates. Empty slots are NaN and sort last.
    scores = np.full((len(queries), 2 * k), np.nan)
    ids = np.zeros((len(queries), 2 * k), np.int64)
    for partition in np.intersect1d(probe_partitions, row_partitions):
        active = probe_queries[probe_partitions == partition]
        query, neighbours, distance = _find_nearest_rows(
            queries.take(active), rows.filter(row_partitions == partition), k
        )
        slots = active[query], k + segment_positions(np.bincount(query))
        scores[slots], ids[slots] = distance, neighbours["vec_id"].to_numpy()
        order = active[:, None], np.lexsort((ids[active], scores[active]))
        scores[active], ids[active] = scores[order], ids[order]
    filled = np.nonzero(~np.isnan(scores[:, :k]))
    return pa.table(
        {
            "query_id": queries["vec_id"].take(filled[0]),
            "vec_id": ids[filled],
            "score": scores[filled],
        }
    )


def _find_nearest_rows(
    queries: pa.Table, rows: pa.Table, k: int
) -> tuple[np.ndarray, pa.Table, np.ndarray]:
    """Run `exact_knn`, returning each neighbour's id and partition instead of its row index."""
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query, row, distance = exact_knn(
        _to_matrix(queries["embedding"]),
        query_ids,
        _to_matrix(rows["embedding"]),
        row_ids,
        k,
    )
    return query, rows.select(["vec_id", "partition"]).take(row), distance


def _select_top_k(neighbours: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(neighbours, ["query_id"], ["score", "vec_id"], k, "rank")


def _recall_by_probes(
    rows: DataFrame, router: Router, holdout: pa.Table, k: int
) -> np.ndarray:
    """Return recall@k per probe count. With no holdout, recall short of a full scan is unknown and reported as 0."""
    if not len(holdout):
        return np.append(np.zeros(router.partitions - 1), 1.0)

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            query, neighbours, distance = _find_nearest_rows(
                holdout, pa.table(batch), k
            )
            columns = [
                holdout["vec_id"].take(query),
                neighbours["vec_id"],
                distance,
                neighbours["partition"],
            ]
            yield from pa.table(
                columns, ["query_id", "vec_id", "score", "partition"]
            ).to_batches()

    ground_truth = (
        _select_top_k(rows.mapInArrow(brute_force, f"{_FOUND}, partition int"), k)
        .select("query_id", "partition")
        .collect()
    )
    routes = router.route(_to_matrix(holdout["embedding"]), router.partitions)
    ranks_by_query = dict(
        zip(holdout["vec_id"].to_pylist(), np.argsort(routes, axis=1))
    )
    probe_ranks = [
        ranks_by_query[query][partition] for query, partition in ground_truth
    ] or [router.partitions - 1]
    return np.cumsum(np.bincount(probe_ranks, minlength=router.partitions)) / len(
        probe_ranks
    )
