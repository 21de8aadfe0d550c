"""Tokenize text into a binary column of little-endian unsigned 32-bit token ids.

Training jobs can memory-map this layout and read it with `numpy.frombuffer(token_ids, "<u4")`, and
Spark can measure, slice, concatenate and hash it without deserializing it.
"""

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import islice
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.functions import ColumnOrName
from starloom.llm.arrays import to_binary_array, flatten_bytes
from starloom.llm.workers import map_texts

TOKEN_ID = np.dtype("<u4")
CACHE_BYTES = 96 << 20
_ENTRY_OVERHEAD_BYTES = 120
_LONGEST_CACHED_WORD = 64

_SPACES = b" \t\n\v\f\r"
_PUNCTUATION = ".,;:!?"
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
# Lookup table of split positions for adjacent byte pairs, indexed by [second byte, first byte].
_BEFORE_PAIR, _WITHIN_PAIR = 1, 2
_CUTS = np.zeros((256, 256), np.uint8)
_CUTS[
    np.ix_(
        np.setdiff1d(np.arange(256), list(_SPACES + _WIDE_SPACE_LEADS)), list(_SPACES)
    )
] = _BEFORE_PAIR
_CUTS[np.ix_(list(_PUNCTUATION.encode()), list(ascii_letters.encode()))] = _WITHIN_PAIR

# Most words match this pattern, and word-level pre-tokenizers never split them further before merging.
PLAIN_WORD = re.compile(" ?[A-Za-z]+")
_BRACKETED = re.compile(rf"[<\[][^\s{_PUNCTUATION}]*[>\]]")

# Tokenizer pipeline steps known to process each word, with its leading space, independently.
BYTE_LEVEL_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_SPLITS = [
    BYTE_LEVEL_SPLIT,
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
_WORDWISE_STEPS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_SQUEEZE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file so executors do not need access to the file."""
    return SparkSession.active().sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )


def token_count(token_ids: ColumnOrName) -> Column:
    return (F.octet_length(token_ids) / TOKEN_ID.itemsize).cast("long")


def tokenize(text: ColumnOrName, tokenizer_path: str) -> Column:
    """Encode the full text as the `tokenizers` library does, without adding special tokens. Null yields no tokens."""
    definition = broadcast_tokenizer(tokenizer_path)
    return map_texts(
        text, lambda texts: _library_encoder(definition.value)(texts), "binary"
    )


class WordCache:
    """Encodes batches of texts, calling `encode` once per distinct word instead of once per occurrence.

    Texts are split before the last whitespace character preceding a word and before punctuation that follows
    a letter, so `encode` must put token boundaries there. When the cache exceeds `CACHE_BYTES` it evicts
    the newer half of its entries, since frequent words tend to be seen first.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        split_types = _CUTS.take(data[1:].astype(np.uint16) << 8 | data[:-1])
        is_boundary[:-2] = split_types == _BEFORE_PAIR
        is_boundary[1:-1] |= split_types == _WITHIN_PAIR
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(
            [self._known.get(word) or self._learn(word) for word in distinct_words],
            pa.large_binary(),
        )
        ids, id_offsets = flatten_bytes(encoded.take(words.indices))
        return to_binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, offsets)]
        ).cast(pa.binary())

    def _learn(self, word: bytes) -> bytes:
        if self._size > CACHE_BYTES:
            self._known, self._size = (
                dict(islice(self._known.items(), len(self._known) // 2)),
                self._size // 2,
            )
        ids = _pack_token_ids(self._encode(word.decode()))
        if len(word) <= _LONGEST_CACHED_WORD:
            self._known[word] = ids
            self._size += len(word) + len(ids) + _ENTRY_OVERHEAD_BYTES
        return ids


def matches_any_config(step: dict | None, configs: Sequence[dict]) -> bool:
    """Return whether a tokenizer pipeline step has all the settings of at least one of `configs`."""
    return any(config.items() <= (step or {}).items() for config in configs)


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _supports_word_cache(settings: dict) -> bool:
    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            settings[stage].get(steps_key, [settings[stage]])
            if settings.get(stage)
            else []
        )

    split_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    drops_spaces = not matches_any_config(split_step, [BYTE_LEVEL_SPLIT])
    allowed_steps = (
        [*_WORDWISE_STEPS, _SQUEEZE_SPACES] if drops_spaces else _WORDWISE_STEPS
    )
    return (
        matches_any_config(split_step, _WORD_SPLITS)
        and all(
            matches_any_config(step, allowed_steps)
            for step in get_steps("normalizer", "normalizers") + remaining_steps
        )
        and all(map(is_plain_literal, settings["added_tokens"]))
    )


def is_plain_literal(added_token: dict) -> bool:
    """Return whether an added token is like `<mask>`: never split or part of a plain word, and matched in any context."""
    is_context_sensitive = any(
        added_token[option] for option in ("single_word", "lstrip", "rstrip")
    )
    return not is_context_sensitive and bool(
        _BRACKETED.fullmatch(added_token["content"])
    )


@lru_cache(maxsize=1)
def _library_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not _supports_word_cache(json.loads(definition)):
        return lambda texts: pa.array(
            [_pack_token_ids(encode(text)) for text in texts.to_pylist()], pa.binary()
        )

    def preprocess(word: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        return tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]

    # Preprocessing dominates the library's runtime; for plain words, a per-character translation is equivalent.
    translation_table = str.maketrans(
        {letter: preprocess(letter) for letter in ascii_letters}
        | {" ": preprocess(" a")[:-1]}
    )
    model_tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        return (
            [token.id for token in model_tokenize(word.translate(translation_table))]
            if PLAIN_WORD.fullmatch(word)
            else encode(word)
        )

    return WordCache(encode_word)
