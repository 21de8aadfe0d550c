"""Pack documents into fixed-length training sequences, splitting only those that exceed that length.

Only the length histogram is collected to the driver. The packing plan built from it has one slot
per chunk, and chunks are assigned to slots by their row index when sorted by length.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import sizes_to_offsets
from starloom.llm.packing_plan import Pattern, plan_packing
from starloom.llm.tokens import TOKEN_ID, token_count, tokenize
from starloom.operators.ranking import with_row_index
from starloom.scratch import materialize

SEQUENCE_TOKENS = 2048
# Maximum number of length buckets in a plan. For larger capacities, lengths are rounded up to a bucket boundary.
PLANNED_LENGTHS = 2048


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_token: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each full `text`, append `end_token`, and split the result every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`
    and `token_ids`. Null or empty text produces one chunk containing only the end token. Duplicate rows
    and rows with a null ID are treated like any other document. Other columns are ignored.
    """
    ids = F.concat(
        tokenize("text", tokenizer_path), F.lit(np.array(end_token, TOKEN_ID).tobytes())
    )
    chunk_bytes = capacity * TOKEN_ID.itemsize
    chunk_starts = F.sequence(F.lit(1), F.octet_length("ids"), F.lit(chunk_bytes))
    chunks = F.transform(chunk_starts, lambda pos: F.substring("ids", pos, chunk_bytes))
    exploded = docs.select("doc_id", ids.alias("ids")).select(
        "doc_id", F.posexplode(chunks).alias("piece", "token_ids")
    )
    start = F.col("piece").cast("long") * capacity
    return exploded.select(
        "doc_id",
        "piece",
        start.alias("start"),
        token_count("token_ids").alias("length"),
        "token_ids",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack chunks into sequences without gaps, adding a zero-based `sequence_id` and the `offset` within it.

    The input needs `doc_id`, `piece` and a `length` between 1 and `capacity`; any other length raises an
    error. Other columns are preserved, except that existing `sequence_id` and `offset` columns are
    replaced. Chunks of equal length are assigned to slots in ID order. Empty input returns no rows.
    """
    bucket_width = -(-capacity // PLANNED_LENGTHS)
    length_bucket = F.least(
        F.ceil(F.col("length") / bucket_width), F.lit(capacity // bucket_width)
    )
    length_error = F.raise_error(f"length not in 1..{capacity}")
    keyed = chunks.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.when(F.col("length").between(1, capacity), length_bucket)
        .otherwise(length_error)
        .alias("steps"),
        F.monotonically_increasing_id().alias("key"),
    )
    materialized = materialize(keyed)

    histogram = np.zeros(capacity // bucket_width + 1, np.int64)
    for bucket, count in materialized.groupBy("steps").count().collect():
        histogram[bucket] = count
    # Compute placements without the payload columns, which may hold the tokens, so those are shuffled only once.
    metadata = materialized.select(
        "key", "steps", "row.doc_id", "row.piece", "row.length"
    )
    indexed = with_row_index(metadata, ["steps", "doc_id", "piece", "key"], "number")
    assigned = indexed.withColumn(
        "sequence_id", _assign_sequence("number", plan_packing(histogram))
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("number"))
    )
    placements = assigned.select(
        "key", "sequence_id", (end_offset - F.col("length")).alias("offset")
    )
    return materialized.join(placements, "key").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `token_ids` and the `doc_ids` and `offsets` of its chunks."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _assign_sequence(index_col: str, plan: Mapping[Pattern, int]) -> Column:
    """Map row indices to sequence IDs. Each pattern slot gets a run of consecutive chunks, one per sequence."""
    pattern_offsets = zip(plan.items(), sizes_to_offsets(list(plan.values())))
    slots = sorted(
        (length, first_id, repeats)
        for (pattern, repeats), first_id in pattern_offsets
        for length in pattern
    )
    _, first_ids, run_lengths = np.array(slots, np.int64).reshape(-1, 3).T
    run_starts = sizes_to_offsets(run_lengths)[:-1]
    shifts = first_ids - run_starts

    @F.arrow_udf("long")
    def sequence_id(batch: pa.Array) -> pa.Array:
        row_indices = batch.to_numpy()
        return pa.array(
            row_indices + shifts[np.searchsorted(run_starts, row_indices, "right") - 1]
        )

    return sequence_id(index_col)
