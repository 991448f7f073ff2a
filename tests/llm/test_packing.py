"""Tests that sequence packing places each token once and matches the best-fit sequence count."""

import math
import os
import random
import struct
import zlib
from collections import defaultdict

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import BinaryType

from stallbook.llm import bpe, packing, queries
from stallbook.schemas import LONG, schema_of
from tests.llm.support import with_clashes
from tests.support import query_with_views, create_df, rows

ENCODED_SCHEMA = schema_of(doc_id=LONG, ids=BinaryType())


def ids(*token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def reference_bin_packing(lengths, capacity):
    """Return the free space in each item's best-fit bin before placement, and the bin count."""
    bins, free_spaces = [], []
    for length in lengths:
        free_space = min((space for space in bins if space >= length), default=capacity)
        if free_space < capacity:
            bins.remove(free_space)
        bins.append(free_space - length)
        free_spaces.append(free_space)
    return free_spaces, len(bins)


def count_gapless_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(size <= capacity for size in sequence_lengths.values())
    return len(sequence_lengths)


def count_sequences(packed_df, capacity):
    return count_gapless_sequences(
        rows(packed_df, "sequence_id", "offset", "length"), capacity
    )


@settings(deadline=None, derandomize=True)
@given(st.integers(1, 33), st.lists(st.integers(0, 99), max_size=80))
def test_segment_tree_finds_best_fit_bin(capacity, raw_lengths):
    lengths = [raw_length % capacity + 1 for raw_length in raw_lengths]
    assignments = list(packing.pack_best_fit(lengths, capacity))
    free_spaces, num_bins = reference_bin_packing(lengths, capacity)
    assert [capacity - offset for _, offset in assignments] == free_spaces
    placements = [
        (*assignment, length) for assignment, length in zip(assignments, lengths)
    ]
    assert count_gapless_sequences(placements, capacity) == num_bins


def test_splits_only_long_documents_and_packs_every_row(spark):
    records = [(None, ids(5)), (1, None), *[(2, b"")] * 2, (3, ids(7, 8, 9))]
    records.append((4, ids(*range(10, 18))))
    pieces_df = packing.split_into_pieces(
        with_clashes(create_df(spark, ENCODED_SCHEMA, records)), capacity=4
    )
    assert rows(pieces_df) == [
        (None, 0, 0, 2, ids(5, 2)),
        (1, 0, 0, 1, ids(2)),
        (2, 0, 0, 1, ids(2)),
        (2, 0, 0, 1, ids(2)),
        (3, 0, 0, 4, ids(7, 8, 9, 2)),
        (4, 0, 0, 1, ids(10)),
        (4, 1, 1, 4, ids(11, 12, 13, 14)),
        (4, 2, 5, 4, ids(15, 16, 17, 2)),
    ]
    packed_df = packing.pack(with_clashes(pieces_df), capacity=4)
    assert rows(packing.build_sequences(packed_df)) == [
        (0, ids(7, 8, 9, 2), [3], [0]),
        (1, ids(11, 12, 13, 14), [4], [0]),
        (2, ids(15, 16, 17, 2), [4], [0]),
        (3, ids(5, 2, 2, 2), [None, 1, 2], [0, 2, 3]),
        (4, ids(2, 10), [2, 4], [0, 1]),
    ]


def test_each_shard_adds_at_most_one_sequence_with_skewed_lengths(
    spark, many_partitions
):
    rng = random.Random(1)
    lengths = [
        rng.choice([40, rng.randint(1, 64), rng.randint(1, 64)]) for _ in range(3000)
    ]
    encoded_df = create_df(
        spark,
        ENCODED_SCHEMA,
        [(n, ids(9) * (size - 1)) for n, size in enumerate(lengths)],
    )
    packed_df = packing.pack(
        packing.split_into_pieces(encoded_df, 64), 64, shard_pieces=500
    )
    _, unsharded_count = reference_bin_packing(sorted(lengths, reverse=True), 64)
    assert count_sequences(packed_df, 64) <= unsharded_count + 6


def test_pack_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        rows(
            packing.pack(
                packing.split_into_pieces(create_df(spark, ENCODED_SCHEMA, []))
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 2"):
        packing.pack(
            packing.split_into_pieces(
                create_df(spark, ENCODED_SCHEMA, [(1, ids(7, 8))])
            ),
            capacity=2,
        )


def test_packed_corpus_matches_reference(spark, small_dir):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_FILE}"
    )
    expected = []
    for doc_id, text in query_with_views(
        small_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        tokens = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        ends = sorted(range(len(tokens), 0, -1024))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(ids(*tokens[start:end]))
            expected.append((doc_id, piece, start, end - start, checksum))

    packed_df = queries.packed_pieces(spark, small_dir)
    assert rows(packed_df.drop("sequence_id", "offset")) == expected
    lengths = sorted((row[3] for row in expected), reverse=True)
    num_sequences = count_sequences(packed_df, 1024)
    assert (
        math.ceil(sum(lengths) / 1024)
        <= num_sequences
        == reference_bin_packing(lengths, 1024)[1]
    )
