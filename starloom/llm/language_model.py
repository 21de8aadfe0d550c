"""Score documents with an n-gram model and stupid backoff (Brants et al., 2007).

The model has one count table per n-gram order, sharded by the n-gram's 64-bit hash. Documents are
exploded into n-grams, which are joined to the count tables by shard, and the log scores are summed
per document. Nothing is pruned, broadcast or collected.

Shuffling one row per occurrence would move many times the size of the text. Instead, documents are
grouped into blocks, and each row holds the distinct n-grams of one (block, shard) pair as compressed
columns. This also limits skew, since each block emits an n-gram once regardless of its frequency.
When there are so many shards that these rows would be nearly empty, the shuffle has two stages: blocks
are split into coarser hash ranges, then intermediate groups (relays) merge each range across many
blocks and split it into shards.

Words are split on ASCII whitespace, and only A-Z is lowercased.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.executors import distribute_library
from starloom.llm.arrays import sizes_to_offsets, mix64, split_words
from starloom.llm.workers import iter_batch_slices, sanitize_text
from starloom.scratch import materialize, materialize_bucketed

ORDER = 3
BACKOFF = 0.4
# Words per document block and corpus words per shard. Together they bound task memory.
BLOCK_WORDS = 1 << 21
SHARD_WORDS = 1 << 20
# The shard ID is the leading bits of the hash. Above this many bits, the two-stage shuffle is used.
DIRECT_BITS = 13

_BLOCKS = (
    "doc_ids array<long>, sizes binary, vocabulary binary, words binary, n_words long"
)
_NGRAMS = "n int, shard int, block long, ngrams binary, counts binary"
_JOINED = "block long, n int, shard int, counts binary"
_SCORES = "doc_id long, n_words long, n_backoffs long, log10_score double"


@dataclass(frozen=True)
class NgramModel:
    """Count tables for a corpus of `n_words` words. Rows of `counts` sharing `n` and `shard` are partial counts."""

    counts: DataFrame
    order: int
    shard_bits: int
    n_words: int


@dataclass(frozen=True)
class _ShardedNgrams:
    """The sharded n-grams of `blocks`. `relayed` holds the first-stage rows if the two-stage shuffle was used."""

    blocks: DataFrame
    own_model: NgramModel
    relayed: DataFrame | None


def train_model(
    corpus: DataFrame, order: int = ORDER, shard_bits: int | None = None
) -> NgramModel:
    """Count all n-grams of up to `order` words in the full `text` of every row and materialize the counts.

    The model has 2 ** `shard_bits` shards, by default one per `SHARD_WORDS` words. Increase `shard_bits`
    if the model will score a corpus much larger than its training corpus.
    """
    model = _explode_ngrams(corpus, order, shard_bits).own_model
    return replace(
        model,
        counts=materialize(
            _merge_partial_counts(
                model.counts.withColumn("relay", F.lit(0)), model.shard_bits
            )
        ),
    )


def score_documents(
    docs: DataFrame, model: NgramModel, backoff: float = BACKOFF
) -> DataFrame:
    """Score each full `text`, returning `doc_id`, `n_words`, `n_backoffs`, total `log10_score` and `perplexity`.

    A word's score is the count of the longest known n-gram ending in that word, divided by the count
    of its context, and multiplied by `backoff` for each context word dropped. An out-of-vocabulary
    word backs off once more and gets a count of 1. Null or empty text has a score of 0 and a null
    perplexity. Every row is scored, including duplicates and rows with a null ID. Other columns
    are ignored.
    """
    return _score_ngrams(
        _explode_ngrams(docs, model.order, model.shard_bits),
        model,
        backoff,
        leave_out=False,
    )


def score_against_rest(
    docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF
) -> DataFrame:
    """Compute leave-one-out scores: like `score_documents`, but using the counts from all other rows.

    If a document's own n-grams were included, even random words would score well.
    """
    exploded = _explode_ngrams(docs, order)
    # This is a self-join, so Spark reuses one shuffle for both sides.
    return _score_ngrams(exploded, exploded.own_model, backoff, leave_out=True)


def _build_word_blocks(docs: DataFrame) -> DataFrame:
    """Hash words and group whole documents into numbered blocks, materialized so task retries see the same blocks."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                hashes, sizes = _hash_words(batch["text"][row_slice])
                buffer.append((batch["doc_id"][row_slice], sizes, hashes))
                buffer_size += len(hashes) + len(sizes)
                if buffer_size >= BLOCK_WORDS:
                    yield _encode_block(*zip(*buffer))
                    buffer, buffer_size = [], 0
        if buffer:
            yield _encode_block(*zip(*buffer))

    distribute_library(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    blocks = texts.mapInArrow(build_blocks, _BLOCKS).withColumn(
        "block", F.monotonically_increasing_id()
    )
    return materialize_bucketed(blocks, "block")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, sizes = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes[encoded.indices.to_numpy()], sizes


def _encode_block(
    doc_ids: Sequence[pa.Array],
    sizes: Sequence[np.ndarray],
    hashes: Sequence[np.ndarray],
) -> pa.RecordBatch:
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    # Give frequent words the smallest dictionary indices, which compress best.
    by_frequency = np.argsort(-np.bincount(encoded.indices.to_numpy()))
    ids = pa.concat_arrays(doc_ids)
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "sizes": [_compress_ints(np.concatenate(sizes))],
            "vocabulary": [_compress_ints(encoded.dictionary.to_numpy()[by_frequency])],
            "words": [
                _compress_ints(np.argsort(by_frequency)[encoded.indices.to_numpy()])
            ],
            "n_words": [len(encoded)],
        }
    )


def _first_stage_bits(shard_bits: int) -> int:
    """Return the hash prefix length used to split a block: `shard_bits`, or half that for a two-stage shuffle."""
    return shard_bits if shard_bits <= DIRECT_BITS else shard_bits // 2


def _explode_ngrams(
    docs: DataFrame, order: int, shard_bits: int | None = None
) -> _ShardedNgrams:
    blocks = _build_word_blocks(docs)
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_bits = (
        shard_bits or max(n_words // SHARD_WORDS, 2 * n_partitions).bit_length()
    )
    first_stage_bits = _first_stage_bits(shard_bits)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            for n, _, hashes in _iter_ngram_hashes(block, order):
                yield _split_by_shard(
                    n,
                    block["block"],
                    *np.unique(hashes, return_counts=True),
                    first_stage_bits
                )

    ngrams = blocks.drop("doc_ids").mapInArrow(explode, _NGRAMS)
    relayed = None
    if first_stage_bits < shard_bits:
        n_relays = 1 + (n_words // SHARD_WORDS >> first_stage_bits)
        relayed = ngrams.withColumn("relay", F.pmod(F.xxhash64("block"), n_relays))
        ngrams = _merge_partial_counts(relayed, shard_bits)
    return _ShardedNgrams(
        blocks, NgramModel(ngrams, order, shard_bits, n_words), relayed
    )


def _split_by_shard(
    n: int, block: int, ngrams: np.ndarray, counts: np.ndarray, shard_bits: int
) -> pa.RecordBatch:
    """Return one row per non-empty shard. `ngrams` must be sorted in ascending order."""
    shard_ids = (ngrams >> 64 - shard_bits).astype(np.int32)
    shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    shard_slices = [
        slice(*bounds) for bounds in pairwise([*shard_starts.tolist(), len(ngrams)])
    ]
    deltas = (
        np.diff(ngrams[shard_slice], prepend=np.uint64(0))
        for shard_slice in shard_slices
    )
    return pa.record_batch(
        {
            "n": np.full(len(shard_slices), n, np.int32),
            "shard": shard_ids[shard_starts],
            "block": np.full(len(shard_slices), block),
            "ngrams": pa.array(map(_compress_ints, deltas), pa.binary()),
            "counts": pa.array(
                (_compress_ints(counts[shard_slice]) for shard_slice in shard_slices),
                pa.binary(),
            ),
        }
    )


def _merge_partial_counts(ngrams: DataFrame, shard_bits: int) -> DataFrame:
    """Merge the blocks of each `relay` and split the result by shard, using the relay ID as the new block ID."""

    def merge(rows: pa.Table) -> pa.Table:
        return pa.table(
            _split_by_shard(
                rows["n"][0].as_py(),
                rows["relay"][0].as_py(),
                *_build_count_table(rows),
                shard_bits
            )
        )

    return ngrams.groupBy("n", "shard", "relay").applyInArrow(merge, _NGRAMS)


def _iter_ngram_hashes(
    block: dict, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each order `n`, a mask of the words that end an n-gram within their document, and the n-gram hashes."""
    words = _decompress_ints(block["vocabulary"]).view(np.uint64)[
        _decompress_ints(block["words"])
    ]
    sizes = _decompress_ints(block["sizes"])
    hashes = words
    is_ngram_end = np.ones(len(words), bool)
    yield 1, is_ngram_end, words
    for n in range(2, order + 1):
        hashes = mix64(np.roll(hashes, 1))
        hashes += words
        is_ngram_end = is_ngram_end.copy()
        is_ngram_end[(sizes_to_offsets(sizes)[:-1] + n - 2)[sizes >= n - 1]] = False
        yield n, is_ngram_end, hashes[is_ngram_end]


def _score_ngrams(
    exploded: _ShardedNgrams, model: NgramModel, backoff: float, leave_out: bool
) -> DataFrame:
    blocks = exploded.blocks
    ngrams = exploded.own_model.counts
    # Re-alias the columns to avoid ambiguous references in a self-join.
    model_counts = model.counts.toDF(*model.counts.columns)
    joined = (
        ngrams.groupBy("n", "shard")
        .cogroup(model_counts.groupBy("n", "shard"))
        .applyInArrow(_join_counts, _JOINED)
    )
    if exploded.relayed is not None:
        hash_range = F.shiftright(
            "shard", model.shard_bits - _first_stage_bits(model.shard_bits)
        ).alias("range")
        relay_counts = joined.select("*", hash_range).groupBy("n", "range", "block")
        joined = (
            exploded.relayed.groupBy("n", "shard", "relay")
            .cogroup(relay_counts)
            .applyInArrow(_scatter_counts_to_blocks, _JOINED)
        )
    order, n_words = model.order, model.n_words

    def sum_per_document(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(
            block.to_pylist()[0],
            counts.sort_by("shard"),
            order,
            n_words,
            backoff,
            leave_out,
        )

    scores = (
        blocks.groupBy("block")
        .cogroup(joined.groupBy("block"))
        .applyInArrow(sum_per_document, _SCORES)
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


def _build_count_table(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's distinct n-grams in ascending order and their total counts."""
    ngrams = np.concatenate(
        [_decompress_ngrams(packed) for packed in rows["ngrams"].to_pylist()]
    )
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, _unpack_counts(rows)).astype(np.int64)


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    return np.concatenate(
        [np.zeros(0, np.int64), *map(_decompress_ints, rows["counts"].to_pylist())]
    )


def _join_counts(asked: pa.Table, table: pa.Table) -> pa.Table:
    known_ngrams, counts = (
        _build_count_table(table)
        if len(table)
        else (np.zeros(1, np.uint64), np.zeros(1, np.int64))
    )
    return _look_up_counts(asked, known_ngrams, counts)


def _scatter_counts_to_blocks(asked: pa.Table, joined: pa.Table) -> pa.Table:
    """Map the counts joined to a relay's merged n-grams back to the original blocks."""
    merged_ngrams, _ = _build_count_table(asked)
    return _look_up_counts(
        asked, merged_ngrams, _unpack_counts(joined.sort_by("shard"))
    )


def _look_up_counts(
    asked: pa.Table, known_ngrams: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Look up the counts of each row's n-grams, preserving order. N-grams missing from `known_ngrams` get 0."""

    def look_up_row(packed: pa.Scalar) -> bytes:
        ngrams = _decompress_ngrams(packed.as_py())
        indices = np.minimum(
            np.searchsorted(known_ngrams, ngrams), len(known_ngrams) - 1
        )
        return _compress_ints(
            np.where(known_ngrams[indices] == ngrams, counts[indices], 0)
        )

    packed_counts = pa.array(map(look_up_row, asked["ngrams"]), pa.binary())
    return asked.select(["block", "n", "shard"]).append_column("counts", packed_counts)


def _score_block(
    block: dict,
    joined: pa.Table,
    order: int,
    n_words: int,
    backoff: float,
    leave_out: bool,
) -> pa.Table:
    sizes = _decompress_ints(block["sizes"])
    doc_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    context_counts = np.repeat(np.maximum(n_words - sizes * leave_out, 1), sizes)
    frequencies = 1 / context_counts
    backoffs = np.zeros(len(doc_indices), np.int8)
    for n, is_ngram_end, hashes in _iter_ngram_hashes(block, order):
        ngram_ids = _dense_ranks(hashes)
        counts = np.zeros(len(doc_indices), np.int64)
        counts[is_ngram_end] = _unpack_counts(joined.filter(pc.equal(joined["n"], n)))[
            ngram_ids
        ]
        if leave_out:
            doc_ngram_ids = _dense_ranks(
                doc_indices[is_ngram_end].astype(np.int64) << 32 | ngram_ids
            )
            counts[is_ngram_end] -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
        is_known = counts > 0
        np.divide(
            counts,
            context_counts,
            out=frequencies,
            where=is_known & (context_counts > 0),
        )
        backoffs = np.where(is_known, 0, backoffs + is_ngram_end)
        context_counts = np.roll(counts, 1)
    n_backoffs = np.bincount(doc_indices, backoffs, len(sizes)).astype(np.int64)
    log_scores = np.bincount(
        doc_indices, np.log10(frequencies), len(sizes)
    ) + n_backoffs * math.log10(backoff)
    doc_ids = pa.array(block["doc_ids"], pa.int64())
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": sizes,
            "n_backoffs": n_backoffs,
            "log10_score": log_scores,
        }
    )


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based ascending dense rank, using half the memory of `numpy.unique`."""
    order = np.argsort(values)
    sorted_values = values[order]
    ranks = np.zeros(len(values), np.int32)
    ranks[order[1:]] = np.cumsum(
        sorted_values[1:] != sorted_values[:-1], dtype=np.int32
    )
    return ranks


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so leading zero bytes take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(8 * len(values))
    byte_planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    compressed = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in byte_planes
    ]
    return b"".join([*compressed, compressor.flush()])


def _decompress_ints(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(byte_planes, axis=1).view("<i8").ravel()


def _decompress_ngrams(packed: bytes) -> np.ndarray:
    return np.cumsum(_decompress_ints(packed).view(np.uint64))
