"""Near-duplicate detection using SimHash fingerprints and the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is
a segment from which every chain of l consecutive segments differs in at most l * d / m bits. With
m = d + 1 that first segment must match exactly, so it serves as the bucket key. Longer chains
then prune the candidate pairs in each bucket before the full Hamming distance check.

Fingerprints are deduplicated first. Buckets that are still oversized are recursively split on
their remaining bits, which bounds task size without losing any edges.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.executors import distribute_library
from starloom.functions import ColumnOrName
from starloom.llm.arrays import sizes_to_offsets, segment_positions, split_words
from starloom.llm.workers import map_texts
from starloom.operators.components import connected_components
from starloom.operators.ranking import top_n_per_group
from starloom.operators.skew import lookup, find_oversized_groups
from starloom.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BUCKET_LIMIT = 1024

_SHINGLES_PER_BATCH = 1 << 17
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the full text's 64-bit SimHash as a long: the bits set in more than half of its shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is `shingle_words` words joined
    by spaces, or all the words of a shorter text. Every shingle occurrence is hashed with XXH64.
    Null or blank text has fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row. Extra columns are ignored.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest id
    in the connected component. Blank texts get no special handling. Rows are grouped by text only, even
    if their ids are duplicated or null; a group with only null ids has a null `component_id`.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    representatives = materialize(
        _find_group_representatives(fingerprints, F.col("doc_id"), max_distance)
    )
    return lookup(fingerprints, representatives, "fingerprint").select(
        "doc_id", "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, preserving all columns.

    Null ids sort last, and exact duplicates are reduced to one row.
    """
    identity = F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("identity")
    fingerprints = docs.select(
        "doc_id", identity, fingerprint("text", shingle_words).alias("fingerprint")
    )
    representatives = _find_group_representatives(
        fingerprints,
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "identity"),
        max_distance,
    )
    keys_to_keep = representatives.filter("own = first").select("first.identity")
    # Deduplication and the join use the same partitioning, so the texts are shuffled only once.
    keyed_docs = docs.select(identity, F.struct("*").alias("row"))
    deduplicated = top_n_per_group(keyed_docs, ["identity"], ["identity"], 1, "rank")
    return deduplicated.join(keys_to_keep, "identity", "left_semi").select("row.*")


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Build edges (`a`, `b`) over distinct fingerprints, with the same connectivity as all pairs within `max_distance` bits."""
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, not {max_distance}")
    distribute_library(fingerprints.sparkSession)
    n_segments = max_distance + 1
    members = fingerprints.select(
        "fingerprint", F.lit(0).alias("bucket"), F.col("fingerprint").alias("rest")
    )
    remaining_bits, edge_dfs = 64, []
    while members is not None:
        width = remaining_bits // n_segments
        remaining_bits -= width
        entries = _explode_to_buckets(members, n_segments, width)
        oversized = (
            find_oversized_groups(entries, ["bucket"], bucket_limit)
            if remaining_bits >= n_segments
            else None
        )
        searchable = (
            entries
            if oversized is None
            else lookup(entries, oversized, "bucket", "left_anti")
        )
        members = (
            None
            if oversized is None
            else materialize(lookup(entries, oversized, "bucket", "left_semi"))
        )
        buckets = searchable.groupBy("bucket").agg(
            F.collect_list(F.struct("fingerprint", "rest")).alias("members")
        )
        search = partial(_search_buckets, width=width, max_distance=max_distance)
        edge_dfs.append(
            buckets.filter(F.size("members") > 1)
            .select("members")
            .mapInArrow(search, "a long, b long")
        )
    return reduce(DataFrame.union, edge_dfs)


def _find_group_representatives(
    fingerprints: DataFrame, key: Column, max_distance: int
) -> DataFrame:
    """For each distinct fingerprint, return the minimum key of its rows (`own`) and of its component (`first`)."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(key).alias("own"))
    )
    components = connected_components(
        materialize(build_hamming_edges(distinct_fingerprints, max_distance))
    )
    members = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    representatives = materialize(
        members.groupBy("component").agg(F.min("own").alias("first"))
    )
    assignments = lookup(members, representatives, "component").select(
        "fingerprint", "first"
    )
    return distinct_fingerprints.join(assignments, "fingerprint", "left").withColumn(
        "first", F.coalesce("first", "own")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_counts = split_words(pc.ascii_lower(texts))
    shingle_counts = np.where(
        word_counts >= shingle_words,
        word_counts - shingle_words + 1,
        np.minimum(word_counts, 1),
    )
    words = words.cast(pa.binary())
    word_offsets = sizes_to_offsets(word_counts)
    shingle_offsets = sizes_to_offsets(shingle_counts)
    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, shingle_offsets[-1], _SHINGLES_PER_BATCH):
        shingle_idx = np.arange(
            batch_start, min(batch_start + _SHINGLES_PER_BATCH, shingle_offsets[-1])
        )
        text_idx = np.searchsorted(shingle_offsets, shingle_idx, "right") - 1
        starts = word_offsets[text_idx] + shingle_idx - shingle_offsets[text_idx]
        hashes = _hash_shingles(
            words, starts, word_offsets[text_idx + 1], shingle_words
        )
        # Building a histogram per byte takes an eighth as many passes as counting each bit.
        for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                text_idx * 256 + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_idx] += histogram.reshape(-1, 256) @ _BYTE_TO_BITS
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _hash_shingles(
    words: pa.Array, starts: np.ndarray, text_ends: np.ndarray, shingle_words: int
) -> np.ndarray:
    columns = [
        words.take(pa.array(starts + n, mask=starts + n >= text_ends))
        for n in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(
        *columns, b" ", null_handling="skip"
    ).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )


def _explode_to_buckets(members: DataFrame, n_segments: int, width: int) -> DataFrame:
    """Emit one row per segment of `rest`, bucketed by that segment. The following segments become the new `rest`."""

    def extract_segment(index: int) -> Column:
        left_aligned = F.shiftleft("rest", 64 - (index % n_segments + 1) * width)
        return F.shiftrightunsigned(left_aligned, 64 - width)

    leftover_bits = (
        [F.shiftrightunsigned("rest", n_segments * width)]
        if n_segments * width < 64
        else []
    )

    def build_entry(start: int) -> Column:
        following = [
            *(extract_segment(start + step) for step in range(1, n_segments)),
            *leftover_bits,
        ]
        shifted = (
            F.shiftleft(bits, position * width)
            for position, bits in enumerate(following)
        )
        remainder = reduce(
            lambda acc, bits: acc.bitwiseOR(bits), shifted, F.lit(0).cast("long")
        )
        return F.struct(
            F.xxhash64("bucket", F.lit(start), extract_segment(start)).alias("bucket"),
            remainder.alias("rest"),
        )

    return members.select(
        "fingerprint", F.inline(F.array(*map(build_entry, range(n_segments))))
    )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], width: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket and emit edges from each component's root to its other members."""
    n_segments = max_distance + 1
    for batch in batches:
        members, bucket_sizes = (
            batch["members"].flatten(),
            pc.list_value_length(batch["members"]).to_numpy(),
        )
        fingerprints, remainders = (
            members.field(name).to_numpy().view(np.uint64)
            for name in ("fingerprint", "rest")
        )
        nodes, node_idx = np.unique(fingerprints.view(np.int64), return_inverse=True)
        roots = np.arange(len(nodes))
        max_offsets = (
            np.repeat(bucket_sizes, bucket_sizes) - 1 - segment_positions(bucket_sizes)
        )
        active = np.arange(len(fingerprints))
        for offset in count(1):
            active = candidates = active[max_offsets[active] >= offset]
            if not len(active):
                break
            for chain_length in range(2, n_segments):
                diff_bits = (
                    remainders[candidates] ^ remainders[candidates + offset]
                ) & np.uint64((1 << (chain_length - 1) * width) - 1)
                candidates = candidates[
                    np.bitwise_count(diff_bits)
                    <= chain_length * max_distance // n_segments
                ]
            candidates = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            roots = _union_components(
                roots, node_idx[candidates], node_idx[candidates + offset]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each (`left`, `right`) pair using union-find and return every node's root."""
    while not np.array_equal(roots[left], roots[right]):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
