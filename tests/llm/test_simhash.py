import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm import queries, simhash
from tests.llm.samples import make_documents_df, prose, read_column_by_id, split_words
from tests.samples import make_df
from tests.support import assert_rows_equal


def compute_reference_simhash(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = Counter(
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    counts = np.array(list(shingles.values()))
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * counts[hashes >> bit & 1 == 1].sum() > counts.sum()
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return [
        (fingerprints[i], fingerprints[j])
        for i, j in zip(
            *np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
        )
    ]


def find_connected_components(nodes, edges) -> dict[int, set[int]]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def test_fingerprints_and_groups_match_brute_force(spark, corpus_dir):
    texts = read_column_by_id(corpus_dir, "documents", "text")
    fingerprints = {
        doc_id: compute_reference_simhash(text) for doc_id, text in texts.items()
    }
    components = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(list(fingerprints.values()), 2)
    )
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows_equal(queries.simhash_dedup(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"),
    [(0, 9), (1, 9), (2, 1024), (2, 12), (3, 60), (7, 1024)],
)
def test_bucketing_and_bucket_splits_preserve_connected_components(
    spark, distance, bucket_limit
):
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    neighbours = [
        flip_random_bits(centre, rng.randint(distance, distance + 1))
        for centre in centres
    ]
    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(1, 6), bit_width)
        for bit_width in (64, 24)
        for _ in range(150)
    ]
    fingerprints = [value - 2**63 for value in {*centres, *neighbours, *dense_cluster}]
    edges = simhash.build_hamming_edges(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), distance, bucket_limit
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_cluster_edge_count_is_proportional_to_size(spark):
    edges = simhash.build_hamming_edges(
        spark.range(2**12).toDF("fingerprint")
    ).collect()
    assert len(find_connected_components(range(2**12), edges)[0]) == 2**12
    assert len(edges) < len(find_near_duplicate_pairs(list(range(2**12)), 2)) / 8


def test_deduplication_retains_one_row_per_group_with_all_columns(spark):
    original = prose(1, 20_000)
    rows = [
        (7, original),
        (3, original + " more"),
        (None, original.upper()),
        (5, prose(2)),
        (5, prose(2)),
    ]
    rows += [(5, prose(3)), (None, prose(4)), (None, prose(4)), (9, None), (8, " ")]
    ids, texts = zip(*rows)
    docs = make_documents_df(spark, texts, ids).withColumns(
        dict.fromkeys(["identity", "row", "rank"], F.lit("clash"))
    )
    expected_rows = [rows[i] for i in (1, 3, 5, 6, 9)]
    assert_rows_equal(
        simhash.drop_near_duplicates(docs),
        [(*row, "clash", "clash", "clash") for row in expected_rows],
    )
    groups_df = simhash.near_duplicate_groups(docs).select("doc_id", "component_id")
    assert_rows_equal(groups_df, zip(ids, [3, 3, 3, 5, 5, 5, None, None, 8, 8]))
