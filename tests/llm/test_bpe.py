"""Tests that BPE encoding and decoding exactly match the tokenizers library."""

import hashlib
import os
import random
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm import bpe, queries
from stallbook.llm.flat import RaggedArray
from tests.llm.support import documents, edge_case_rows, with_clashes
from tests.support import query_with_views, collect_in_order, get_physical_plan, rows

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x0b\x85\xa0　'aaesS10²٣!-=_éß未🎡́\x00",
    *["'s", "'ll", "'re", "the", "ing", "<|endoftext|>", "<|endof", "text|>"],
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE))
    )


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.from_file()


def expected_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encode_batch_matches_library_and_round_trips(library, tokenizer, texts):
    encoded = tokenizer.encode_batch(pa.array(texts))
    assert encoded.to_lists().to_pylist() == [
        expected_ids(library, text) for text in texts
    ]
    assert tokenizer.decode_batch(encoded).to_pylist() == texts


@pytest.mark.parametrize("letters", ["a", " ", "=-", "ab", "0", "etaoinshr", "未設定"])
def test_encodes_very_long_words(library, tokenizer, letters):
    texts = [
        "".join(random.Random(size).choices(letters, k=size))
        for size in (131, 1000, 20_001)
    ]
    actual = tokenizer.encode_batch(pa.array(texts)).to_lists().to_pylist()
    assert actual == [expected_ids(library, text) for text in texts]


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_batch_matches_library(library, tokenizer, ids):
    actual = tokenizer.decode_batch(
        RaggedArray.of_lists(pa.array([ids], pa.list_(pa.int32())))
    )
    assert actual.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_rows_round_trip_without_shuffle(spark, library, tokenizer):
    records = edge_case_rows("a<|endoftext|> b")
    encoded = bpe.encode(with_clashes(documents(spark, records)), tokenizer)
    result = bpe.decode(encoded, tokenizer)
    actual = collect_in_order(result, "doc_id", "text", "key", "ids")
    assert Counter((*row, *ids) for *row, ids in actual) == Counter(
        (doc_id, text or "", "theirs", *expected_ids(library, text))
        for doc_id, text in records
    )
    assert "Exchange" not in get_physical_plan(result)
    assert (
        rows(bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer)) == []
    )


def test_null_and_unknown_ids_are_skipped(spark, tokenizer):
    array_df = spark.sql(
        "VALUES (1, array(64, NULL, -1, 99999, 65)), (2, NULL) AS lists(n, ids)"
    )
    assert rows(bpe.decode(array_df, tokenizer), "n", "text") == [(1, "ab"), (2, "")]
    binary_df = spark.sql(
        "VALUES (1, X'40000000FFFFFFFF41000000'), (2, NULL) AS lists(n, ids)"
    )
    assert rows(bpe.decode(binary_df, tokenizer), "n", "text") == [(1, "ab"), (2, "")]


def test_corpus_digests_match_library(spark, library, small_dir):
    def compute_digests(text):
        ids = expected_ids(library, text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    docs = query_with_views(small_dir, "SELECT doc_id, text FROM documents ORDER BY 1")
    assert rows(queries.bpe_round_trip(spark, small_dir)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in docs
    ]
