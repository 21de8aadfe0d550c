"""Bloom filtering before a join, to avoid shuffling rows that cannot match.

The other table's join keys are hashed into a blocked Bloom filter (Putze et al., 2007): each key sets
three bits in one of a bounded number of 64-bit words. More keys only raise the false positive rate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.scratch import materialize

KEYS_PER_WORD = 6
MAX_WORDS = 1 << 21


def split_by_candidate_keys(
    rows: DataFrame, other_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose integer `key` may be in `other_df` and those whose key definitely is not.

    Both inputs are read twice, so they should be materialized.
    """
    num_words = min(MAX_WORDS, other_df.count() // KEYS_PER_WORD + 1)
    hash_expr = f"xxhash64(bigint(`{key}`))"
    word_index = F.expr(f"pmod(shiftright({hash_expr}, 18), {num_words})").alias(
        "_word"
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = materialize(
        other_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    )
    joined = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    is_candidate = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.filter(is_candidate).select(rows.columns), joined.filter(
        ~is_candidate
    ).select(rows.columns)
