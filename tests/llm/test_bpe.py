import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import bpe, queries, tokens
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, read_column_by_id
from tests.support import assert_rows_equal

BYTE_LEVEL_TOKENIZER = tokens.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
WORD_LEVEL_TOKENIZER = tokens.resolve_tokenizer_path(queries.PACKING_TOKENIZER)

many_examples = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
fragments = st.sampled_from(
    [*" \n\t  ́.,!'sAé7", "'ll", "the", "  ", "<|endoftext|>"]
) | st.text(max_size=3)
batches = st.lists(
    st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="module")
def encoder():
    return bpe.BacktrackingEncoder(json.loads(Path(BYTE_LEVEL_TOKENIZER).read_text()))


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_round_trip_matches_reference_tokenizer(spark, corpus_dir, library):
    expected = []
    for doc_id, text in read_column_by_id(corpus_dir, "documents", "text").items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (packed(ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, corpus_dir), expected)


@many_examples
@given(batches)
def test_encode_matches_reference_for_arbitrary_text(library, encoder, texts):
    expected = [packed(library.encode(text).ids) for text in texts]
    assert tokens.WordCache(encoder.encode)(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("alphabet", ["a", "ab", "aeth", "-=", ". ", "01", "éè"])
def test_backtracking_matches_reference_for_small_alphabets(library, encoder, alphabet):
    rng = random.Random(alphabet)
    for length in [*range(1, 140), 50_000]:
        text = "".join(rng.choices(alphabet, k=length))
        assert encoder.encode(text) == library.encode(text).ids


def test_encode_skips_tokens_unreachable_by_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    tokenizer_config = {
        "model": {"vocab": vocabulary, "merges": ["b c", "a b", "ab c"]},
        "added_tokens": [],
    }
    assert bpe.BacktrackingEncoder(tokenizer_config).encode("abcab") == [0, 3, 4]


def test_decode_matches_reference_for_arbitrary_ids(spark, library):
    rng = random.Random(0)
    sequences = [
        list(range(50_257)),
        [60_000, 64],
        *(rng.choices(range(300), k=6) for _ in range(500)),
    ]
    ids_df = spark.createDataFrame(pa.table({"ids": [*map(packed, sequences), None]}))
    expected = [
        (library.decode(ids, skip_special_tokens=False),) for ids in [*sequences, []]
    ]
    assert_rows_equal(ids_df.select(bpe.decode("ids", BYTE_LEVEL_TOKENIZER)), expected)


def test_invalid_utf8_becomes_replacement_character(spark):
    invalid_df = spark.range(1).select(F.lit(b"a\xff b").cast("string").alias("text"))
    assert_rows_equal(
        invalid_df.select(
            bpe.decode(bpe.encode("text", BYTE_LEVEL_TOKENIZER), BYTE_LEVEL_TOKENIZER)
        ),
        [("a� b",)],
    )


def test_encode_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.encode("text", WORD_LEVEL_TOKENIZER)


@pytest.mark.parametrize(
    "path", [BYTE_LEVEL_TOKENIZER, WORD_LEVEL_TOKENIZER], ids=["bytes", "words"]
)
def test_cache_eviction_does_not_change_token_ids(path, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2_000)
    tokenizer = Tokenizer.from_file(path)
    cached_encoder = tokens._library_encoder(Path(path).read_text())

    @many_examples
    @given(batches)
    def assert_matches_reference(texts):
        assert cached_encoder(pa.array(texts)).to_pylist() == [
            packed(tokenizer.encode(text).ids) for text in texts
        ]

    assert_matches_reference()
    assert len(cached_encoder._known) < 40


def test_context_dependent_tokenizer_encodes_whole_texts(spark, tmp_path):
    tokenizer_config = json.loads(Path(BYTE_LEVEL_TOKENIZER).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(tokenizer_config))
    tokenizer = Tokenizer.from_file(str(path))
    expected = [(packed(tokenizer.encode(text or "").ids),) for text in EDGE_CASE_TEXTS]
    assert_rows_equal(
        make_documents_df(spark, EDGE_CASE_TEXTS).select(
            tokens.tokenize("text", str(path))
        ),
        expected,
    )
