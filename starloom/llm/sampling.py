"""Deterministic sampling of training data, independent of row order and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(df: DataFrame, key: str, sample_size: int, n_rows: int) -> DataFrame:
    """Sample up to `sample_size` of the `n_rows` rows in `df`, ordered by the hash of `key`.

    Pre-filters to about twice the sample size during the scan; otherwise every task would emit `sample_size` rows.
    """
    key_hash = F.xxhash64(key)
    return (
        df.filter(F.pmod(key_hash, n_rows) < 2 * sample_size + 50)
        .orderBy(key_hash, key)
        .limit(sample_size)
    )
