"""Vectorised operations on text batches stored as flat arrays, avoiding a Python call per byte or word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multiplier of the polynomial hash over words: 2^64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit consecutive segments of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the sizes of consecutive segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + HASH_BASE
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace (space and bytes 9 to 13). Return all words in order and each text's word count."""
    parts = pc.ascii_split_whitespace(texts)
    flat_parts = parts.flatten()
    is_word = pc.binary_length(flat_parts).to_numpy() > 0
    offsets = sizes_to_offsets(pc.list_value_length(parts).to_numpy())
    return flat_parts.filter(is_word), np.diff(sizes_to_offsets(is_word)[offsets])
