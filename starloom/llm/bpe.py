"""Byte-level BPE in linear time, by backtracking over the longest token matches.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's text yields the same two tokens. Merges therefore need not be
replayed: the encoder picks the longest token compatible with the previous one, and backtracks when
there is none. Dead-end positions are memoised and never retried, which keeps the running time linear.
"""

import json
import math
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from starloom.functions import ColumnOrName
from starloom.llm import tokens
from starloom.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets
from starloom.llm.workers import map_texts, map_values

# Maximum size of the token pair compatibility cache. Precomputing all pairs would take billions of entries.
PAIR_TABLE_SIZE = 1 << 17

# Vocabulary files represent printable bytes as themselves and map the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)).difference(_PRINTABLE)), 0x100)
)
_BYTE_LEVEL_SPACE = chr(0x100 + ord(" "))


def encode(text: ColumnOrName, tokenizer_path: str) -> Column:
    """Encode text as token ids in the binary format described in `starloom.llm.tokens`.

    The file must be a byte-level BPE tokenizer from the `tokenizers` library. The ids match the library's
    output with `add_special_tokens=False`. A special token that appears in the text maps to its own id.
    Null or empty text yields no ids. There is no limit on text or word length.
    """
    definition = _broadcast_byte_level_tokenizer(tokenizer_path)
    return map_texts(
        text, lambda texts: _get_encoder(definition.value)(texts), "binary"
    )


def decode(token_ids: ColumnOrName, tokenizer_path: str) -> Column:
    """Decode token ids to text, including special tokens.

    Null decodes to an empty string. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    definition = _broadcast_byte_level_tokenizer(tokenizer_path)
    return map_values(
        F.coalesce(token_ids, F.lit(b"")),
        lambda ids: _get_decoder(definition.value)(ids),
        "string",
    )


def round_trip(text: ColumnOrName, tokenizer_path: str) -> Column:
    """Encode and then decode text, returning a struct of `token_ids` and `decoded`.

    This uses one Python worker per task, whereas chaining `encode` and `decode` uses two.
    """
    definition = _broadcast_byte_level_tokenizer(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(definition.value)(texts)
        return pa.StructArray.from_arrays(
            [ids, _get_decoder(definition.value)(ids)], ["token_ids", "decoded"]
        )

    return map_texts(text, encode_and_decode, "token_ids binary, decoded string")


class BacktrackingEncoder:
    """A BPE encoder built from the vocabulary and merges in a tokenizer file's `settings`."""

    def __init__(self, settings: dict):
        vocab = settings["model"]["vocab"]
        self._merge_rank: dict[tuple[int, int], int] = {}
        # Maps each reachable token id to (merge rank, left id, right id). Single-byte tokens have no merge.
        self._origin = {
            token_id: (-1, None, None)
            for token, token_id in vocab.items()
            if len(token) == 1
        }
        for rank, merge in enumerate(settings["model"]["merges"]):
            left_token, right_token = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left_id = vocab[left_token]
            right_id = vocab[right_token]
            if (
                left_id in self._origin
                and right_id in self._origin
                and self._stay_apart(left_id, right_id)
            ):
                self._merge_rank[left_id, right_id] = rank
                self._origin[vocab[left_token + right_token]] = (
                    rank,
                    left_id,
                    right_id,
                )
        self._compatible = lru_cache(PAIR_TABLE_SIZE)(self._stay_apart)

        reachable_vocab = {
            token: token_id
            for token, token_id in vocab.items()
            if token_id in self._origin
        }
        self._length = {
            token_id: len(token) for token, token_id in reachable_vocab.items()
        }
        self._shorter = {
            token_id: _longest_prefix(token, reachable_vocab)
            for token, token_id in reachable_vocab.items()
        }
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, token_id in reachable_vocab.items():
            self._matcher.add_word(token, token_id)
        self._matcher.make_automaton()

        self._special = {
            added_token["content"]: added_token["id"]
            for added_token in settings["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Delegate pre-tokenization to the library, since its Unicode tables define what counts as a letter.
        self._splitter = ByteLevel(add_prefix_space=False)

    def encode(self, text: str) -> list[int]:
        if tokens.PLAIN_WORD.fullmatch(text):
            return self._encode_word(text.replace(" ", _BYTE_LEVEL_SPACE))
        ids = []
        for part in self._special_pattern.split(text):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._encode_word(word)
        return ids

    def _encode_word(self, word: str) -> list[int]:
        token_lengths = self._length
        # Matches are ordered by end position, so the longest match at each start position is stored last.
        longest_matches = {
            last_index + 1 - token_lengths[token_id]: token_id
            for last_index, token_id in self._matcher.iter(word)
        }
        ids, dead_ends = [], set()
        position, token_id = 0, longest_matches[0]
        while position < len(word):
            end = position + token_lengths[token_id]
            if end not in dead_ends and (
                not ids or self._compatible(ids[-1], token_id)
            ):
                ids.append(token_id)
                position, token_id = end, longest_matches.get(end)
            elif self._shorter[token_id] is not None:
                token_id = self._shorter[token_id]
            else:
                dead_ends.add(position)
                token_id = ids.pop()
                position -= token_lengths[token_id]
        return ids

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Check that two tokens are compatible: undoing their merges, latest first, finds no earlier merge across the boundary."""
        rank_limit = math.inf
        while self._merge_rank.get((left_id, right_id), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origin[left_id]
            right_rank, right_head, _ = self._origin[right_id]
            if left_rank > right_rank:
                rank_limit, left_id = left_rank, left_tail
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so the one across the boundary takes precedence.
                rank_limit, right_id = right_rank + 1, right_head
            else:
                return True
        return False


class OffsetDecoder:
    """A decoder that stores all token bytes in one buffer, with an offset table indexed by token id."""

    def __init__(self, settings: dict):
        vocab_items = settings["model"]["vocab"].items()
        bytes_by_id = {
            token_id: token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
            for token, token_id in vocab_items
        }
        bytes_by_id |= {
            added_token["id"]: added_token["content"].encode()
            for added_token in settings["added_tokens"]
        }
        self._unknown = max(bytes_by_id) + 1
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(self._unknown + 1)
        ]
        self._table = to_binary_array(
            np.frombuffer(b"".join(token_bytes), np.uint8),
            sizes_to_offsets(list(map(len, token_bytes))),
        )

    def __call__(self, token_ids: pa.Array) -> pa.Array:
        packed_ids, row_offsets = flatten_bytes(token_ids)
        data, token_offsets = flatten_bytes(
            self._table.take(
                np.minimum(packed_ids.view(tokens.TOKEN_ID), self._unknown)
            )
        )
        texts = to_binary_array(
            data, token_offsets[row_offsets // tokens.TOKEN_ID.itemsize]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _longest_prefix(token: str, vocab: dict[str, int]) -> int | None:
    for prefix_length in range(len(token) - 1, 0, -1):
        if token[:prefix_length] in vocab:
            return vocab[token[:prefix_length]]
    return None


def _broadcast_byte_level_tokenizer(path: str) -> Broadcast:
    definition = tokens.broadcast_tokenizer(path)
    settings = json.loads(definition.value)
    model = settings["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if not (
        model["type"] == "BPE"
        and not settings["normalizer"]
        and not any(map(model.get, unsupported_options))
        and tokens.matches_any_config(
            settings["pre_tokenizer"], [tokens.BYTE_LEVEL_SPLIT]
        )
        and all(map(tokens.is_plain_literal, settings["added_tokens"]))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    ):
        raise ValueError(
            f"{path} is not a plain byte-level BPE; starloom.llm.tokens.tokenize takes any tokenizer"
        )
    return definition


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> tokens.WordCache:
    return tokens.WordCache(BacktrackingEncoder(json.loads(definition)).encode)


@lru_cache(maxsize=1)
def _get_decoder(definition: str) -> OffsetDecoder:
    return OffsetDecoder(json.loads(definition))
