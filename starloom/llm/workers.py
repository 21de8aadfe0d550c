"""Helpers for running NumPy code on executors over size-bounded batches of text."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starloom.executors import distribute_library
from starloom.functions import ColumnOrName
from starloom.llm.arrays import sizes_to_offsets

# Limit the text a task processes at once, since intermediate arrays take tens of bytes per input byte.
BATCH_BYTES = 2 << 20


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as every operator expects."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_batch_slices(
    values: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about `batch_bytes` bytes each, without splitting a value."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(offsets // batch_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def map_values(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to slices of a non-null string or binary column. It must return one result per value."""
    distribute_library(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(batch[batch_slice])
            for batch in batches
            for batch_slice in iter_batch_slices(batch)
        )

    return apply_to_slices(values)


def map_texts(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Sanitize a text column and apply `map_values` to the whole texts."""
    return map_values(sanitize_text(text), func, return_type)
