import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from starloom.llm import packing, packing_plan, queries, tokens
from tests.llm.samples import make_documents_df, prose, read_column_by_id
from tests.samples import make_df

TOKENIZER = tokens.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def count_sequences(packed_rows: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and fits within `capacity`."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, end = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_packs_each_token_once_with_near_optimal_sequence_count(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = []
    for doc_id, text in read_column_by_id(corpus_dir, "documents", "text").items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (doc_id, chunk_index, chunk_index * 2048, len(chunk), zlib.crc32(chunk))
            )
    packed_rows = queries.sequence_packing(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        count_sequences(packed_rows, 2048)
        <= sum(row.length for row in packed_rows) / 2048 + 2
    )


def test_assembled_sequences_contain_chunk_tokens(spark):
    docs = make_documents_df(
        spark,
        [
            None,
            "",
            " a" * 63,
            " a" * 64,
            *(prose(seed, 3 * seed) for seed in range(20)),
        ],
    )
    packed_df = packing.pack_chunks(
        packing.tokenize_and_chunk(docs, TOKENIZER, end_token=7, capacity=64),
        capacity=64,
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.collect()
    assert sorted((row.doc_id, row.length) for row in chunks)[:5] == [
        (0, 1),
        (1, 1),
        (2, 64),
        (3, 1),
        (3, 64),
    ]
    assert sum(len(row.token_ids) for row in sequences.values()) == sum(
        4 * row.length for row in chunks
    )
    for row in chunks:
        sequence = sequences[row.sequence_id]
        assert sequence.token_ids[4 * row.offset :].startswith(row.token_ids)
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_handles_large_capacity_and_duplicate_chunks(spark):
    chunks = [(None, 0, 3_000)] * 300 + [
        (i, 0, length) for i, length in enumerate([10_001, 10_000, 1] + [7_000] * 300)
    ]
    packed_df = packing.pack_chunks(
        make_df(spark, PIECES_SCHEMA, chunks).selectExpr(
            "*", "'x' AS offset", "1 AS steps"
        ),
        10_001,
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "steps",
        "sequence_id",
        "offset",
    ]
    assert count_sequences(packed_df.collect(), 10_001) == 303


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(PySparkException, match="length not in 1..2048"):
        packing.pack_chunks(make_df(spark, PIECES_SCHEMA, [(1, 0, length)]))


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=30))
def test_plan_covers_any_length_histogram_exactly(counts):
    planned_counts = Counter()
    for pattern, repeats in packing_plan.plan_packing(np.array([0, *counts])).items():
        assert repeats > 0 and sum(pattern) <= len(counts)
        planned_counts.update(
            {length: repeats * pattern.count(length) for length in pattern}
        )
    assert [planned_counts[length] for length in range(len(counts) + 1)] == [0, *counts]


def test_least_squares_finds_optimal_packing_missed_by_longest_first():
    histogram = np.bincount([51, 26, 23] * 600 + [27, 27, 46] * 300, minlength=101)
    patterns = packing_plan.enumerate_full_patterns(histogram)
    plan, residual = packing_plan.round_pattern_counts(
        patterns, packing_plan.fit_pattern_counts(patterns, histogram), histogram
    )
    assert plan == {(51, 26, 23): 600, (46, 27, 27): 300} and not residual.any()
