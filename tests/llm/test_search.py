"""Tests that M-tree search returns the exact top-k by inner product and prunes most candidates."""

import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType, FloatType

from stallbook.llm import mtree, search
from stallbook.schemas import LONG, schema_of
from tests.llm.support import with_clashes
from tests.support import create_df, rows

EMBEDDINGS_SCHEMA = schema_of(vec_id=LONG, embedding=ArrayType(FloatType()))


def brute_force_top_k(vectors, query_id, k):
    query = vectors[query_id]
    scores = {
        n: sum(a * b for a, b in zip(query, v))
        for n, v in vectors.items()
        if n != query_id
    }
    return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]


@pytest.mark.parametrize(("spread", "width"), [(1, 2), (300, 8), (10**9, 3), (0, 4)])
def test_deep_tree_search_is_exact_with_ties_and_large_values(spread, width):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (400, width))
    ids = rng.permutation(400) - 200
    result = mtree.search(
        mtree.build_tree(ids, vectors, page_entries=4), vectors[:30], ids[:30], k=5
    )
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist()))
    for query_id, *top_k in zip(ids, result.ids, result.scores):
        assert list(zip(*top_k)) == brute_force_top_k(vectors_by_id, query_id, 5)


def test_search_prunes_most_of_a_clustered_index():
    rng = np.random.default_rng(0)
    vectors = rng.choice([-200, 200], (40, 32))[rng.integers(0, 40, 8000)]
    vectors += rng.integers(-5, 6, vectors.shape)
    ids = np.arange(8000)
    result = mtree.search(
        mtree.build_tree(ids, vectors, page_entries=32), vectors[:100], ids[:100], k=5
    )
    assert result.products_computed < 0.3 * 100 * 8000


def test_edge_case_vectors_across_multiple_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    valid_vectors = dict(
        enumerate(rng.normal(0, 0.5, (150, 4)).astype(np.float32).tolist(), start=-50)
    )
    valid_vectors |= dict.fromkeys(range(100, 170), [1.5, 1.5, -1.5, 0.0]) | {
        170: [],
        180: [2.0] * 6,
    }
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf], [-math.inf]]
    records = [
        *valid_vectors.items(),
        *zip(range(200, 300, 10), invalid_vectors),
        (0, valid_vectors[0]),
        (None, [9.0]),
    ]

    vectors_df = search.quantize_embeddings(
        with_clashes(create_df(spark, EMBEDDINGS_SCHEMA, records))
    )
    index = search.build_index(vectors_df, shard_values=300, page_entries=8)
    result_df = search.search_top_k(
        index, vectors_df.where("vec_id % 10 = 0"), k=3, block_queries=10
    )
    quantized = {
        n: [math.floor(256 * x) for x in vector] for n, vector in valid_vectors.items()
    }
    assert index.shards == 4
    assert rows(result_df) == [
        (query_id, rank, *match)
        for query_id in range(-50, 190, 10)
        for rank, match in enumerate(brute_force_top_k(quantized, query_id, 3), start=1)
    ]


@pytest.mark.parametrize(
    ("listed", "expected"),
    [
        ([], []),
        ([(0, [1.0])], []),
        ([(0, [1.0]), (1, [-0.001])], [(0, 1, 1, -256), (1, 1, 0, -256)]),
    ],
)
def test_search_with_fewer_than_k_candidates(spark, listed, expected):
    vectors_df = search.quantize_embeddings(create_df(spark, EMBEDDINGS_SCHEMA, listed))
    assert (
        rows(search.search_top_k(search.build_index(vectors_df), vectors_df))
        == expected
    )
