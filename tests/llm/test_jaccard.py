"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm import cluster_pairs, partenum, set_blocks
from stallbook.llm.components import find_connected_components
from stallbook.llm.flat import RaggedArray
from stallbook.llm.jaccard import JaccardJoin
from stallbook.schemas import LONG, schema_of
from stallbook.session import changed_settings
from tests.llm.support import (
    documents,
    edge_case_rows,
    prose,
    with_clashes,
    split_words,
)
from tests.support import (
    NO_BROADCASTS,
    create_df,
    reference_components,
    collect_in_order,
    rows,
)


def reference_shingles(text, width=5):
    words = split_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def mutate_text(text, seed, num_changes):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def brute_force_clusters(records, width=5, percent=75):
    """Return the expected components and links by comparing all pairs of shingle sets."""

    def min_doc_id(sets):
        return min(
            (n for n, shingles in doc_shingles if shingles in sets and n is not None),
            default=None,
        )

    doc_shingles = [
        (doc_id, reference_shingles(text, width)) for doc_id, text in records
    ]
    sets = {shingles for _, shingles in doc_shingles if shingles}
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 100 * len(a & b) >= percent * len(a | b)
    ]
    clusters = reference_components(
        [*links, *((shingles, shingles) for shingles in sets)]
    )
    components = Counter(
        (
            (n, len(shingles), min_doc_id(clusters[shingles]), min_doc_id({shingles}))
            if shingles
            else (n, 0, n, n)
        )
        for n, shingles in doc_shingles
    )
    scored_links = [
        (*sorted([min_doc_id({a}), min_doc_id({b})]), len(a & b) / len(a | b))
        for a, b in links
    ]
    return components, sorted(scored_links)


@pytest.fixture(scope="module")
def corpus():
    original = prose(1, 120)
    passage = prose(2, 70)
    words = prose(3, 600).split()
    near_duplicates = [mutate_text(original, seed, seed % 7) for seed in range(60)]
    boilerplate = [f"{passage} {prose(100 + extra, extra)}" for extra in range(6, 46)]
    chain = [" ".join(words[start : start + 104]) for start in range(0, 400, 12)]
    suffixes = [" ".join(words[-length:]) for length in range(1, 14)]
    boundary_cases = [
        prose(seed, 4 + size) for seed in (4, 5) for size in (100, 79 - seed)
    ]
    texts = [
        *near_duplicates,
        *boilerplate,
        *chain,
        *suffixes,
        *boundary_cases,
        original.upper(),
    ]
    return [
        *edge_case_rows(*random.Random(0).sample(texts, len(texts))),
        (None, original),
    ]


def test_components_links_and_deduplication_with_small_blocks(spark, corpus):
    docs = with_clashes(documents(spark, corpus))
    components, links = brute_force_clusters(corpus)
    with changed_settings(spark, NO_BROADCASTS):
        join = JaccardJoin(docs, block_sets=8)
        assert Counter(collect_in_order(join.components())) == components
        assert rows(join.links()) == links
    deduplicated_df = join.keep_one_per_group()
    assert deduplicated_df.columns == docs.columns
    assert Counter(collect_in_order(deduplicated_df, "doc_id")) == Counter(
        (doc_id,) for doc_id, _, component, _ in components if doc_id == component
    )


def test_custom_width_and_threshold_with_broadcast_disabled(spark, corpus, monkeypatch):
    monkeypatch.setattr("stallbook.llm.runtime.BROADCAST_ROWS", 0)
    components_df = JaccardJoin(
        documents(spark, corpus), width=2, percent=90
    ).components()
    assert (
        Counter(collect_in_order(components_df))
        == brute_force_clusters(corpus, 2, 90)[0]
    )


@pytest.mark.parametrize("listed", [[], [(1, None), (2, " "), (3, "alone")]])
def test_corpus_without_similar_pairs(spark, listed):
    assert (
        Counter(rows(JaccardJoin(documents(spark, listed)).components()))
        == brute_force_clusters(listed)[0]
    )


def test_near_duplicates_and_boilerplate_need_few_block_comparisons(
    spark, monkeypatch, many_partitions
):
    captured_tiles = []
    original_tiles = cluster_pairs.tiles

    def spy_tiles(blocks):
        captured_tiles.append(original_tiles(blocks))
        return captured_tiles[-1]

    monkeypatch.setattr(cluster_pairs, "tiles", spy_tiles)
    original = prose(6, 100)
    records = [(doc_id, mutate_text(original, doc_id, 2)) for doc_id in range(1500)]
    records += [
        (doc_id, f"{prose(7, 70)} {prose(doc_id, 30)}") for doc_id in range(1500, 2500)
    ]
    components_df = JaccardJoin(documents(spark, records), block_sets=128).components()
    assert rows(components_df.groupBy("component_id").count().where("count > 1")) == [
        (0, 1500)
    ]
    assert captured_tiles[0].count() < 2 * len(records) / 128


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_sets_at_threshold_meet_minimum_signature_overlap(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 140), *rng.integers(140, 3000, 60)]:
        values = rng.integers(-(2**63), 2**63, union_size)
        num_differences = union_size * (100 - percent) // 100
        for num_left_only in {0, num_differences // 2}:
            pair = [
                values[: union_size - num_differences + num_left_only],
                values[num_left_only:],
            ]
            hashes, min_overlap = partenum.compute_signatures(
                RaggedArray.of_lists(pa.array(pair)), percent
            )
            assert len(np.intersect1d(*hashes.lists())) >= min_overlap.max() >= 1


def test_unrelated_texts_share_no_signatures():
    sets = partenum.build_shingle_sets(
        pa.array([prose(seed, 30 + seed) for seed in range(200)]), 5
    )
    hashes = partenum.compute_signatures(sets, 75).hashes.values
    assert len(np.unique(hashes)) == len(hashes)


def test_intersection_sizes_include_rare_and_frequent_values():
    rng = random.Random(2)
    sets = [
        {*rng.sample(range(20), 10), *rng.sample(range(2000), 30)} for _ in range(100)
    ]
    actual = set_blocks.compute_intersection_sizes(
        RaggedArray.of_lists(pa.array(map(list, sets)))
    )
    assert np.array_equal(
        actual, np.triu([[len(a & b) for b in sets] for a in sets], 1)
    )


def test_connected_components_merge_across_partitions(spark):
    nodes = random.Random(3).sample(range(-1000, 1000), 400)
    star = [(nodes[200], node) for node in nodes[201:300]]
    edges = [*zip(nodes[:199], nodes[1:200]), *star, *zip(nodes[300::2], nodes[301::2])]
    actual = rows(
        find_connected_components(
            create_df(spark, schema_of(a=LONG, b=LONG), edges), part_edges=60
        )
    )
    assert len(actual) == 400
    assert reference_components(actual) == reference_components(edges)
    assert len({component for _, component in actual}) == 52
