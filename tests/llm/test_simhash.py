import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from canvass.llm import simhash
from canvass.llm.bk_tree import BKForest, hamming_distance
from canvass.llm.components import connected_components
from canvass.llm.simhash import SimHashConfig
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    split_words,
)


def fingerprint(text):
    words = split_words(text, lower_case=True)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def make_near_duplicate_fingerprints():
    """Generate random fingerprints plus variants of the first one with a few bits flipped."""
    rng = np.random.default_rng(0)
    random_fingerprints = rng.integers(-(2**63), 2**63 - 1, 400)
    flip_masks = np.packbits(rng.random((400, 64)) < 0.07).view(np.int64)
    return np.unique(
        np.append(random_fingerprints, random_fingerprints[0] ^ flip_masks)
    )


@pytest.mark.parametrize(("mask", "radius"), [(0, 0), (0, 3), (0, 26), (-(2**62), 5)])
def test_bk_tree_search_matches_brute_force(mask, radius):
    values = make_near_duplicate_fingerprints()
    forest = BKForest.build(values[::2], mask)
    actual = [pair for batch in forest.search(values, radius) for pair in zip(*batch)]
    is_match = (hamming_distance(values[:, None], forest.values) <= radius) & (
        (values[:, None] ^ forest.values) & mask == 0
    )
    assert sorted(actual) == list(zip(*np.nonzero(is_match)))


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_any_three_bit_flips_leave_at_least_one_block_unchanged(count):
    masks = simhash.build_block_masks(count, SimHashConfig())
    assert all(
        any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)
        for bits in combinations(range(64), 3)
    )


@pytest.mark.parametrize("broadcast_nodes", [10**6, 0], ids=["broadcast", "shuffled"])
def test_splitting_skewed_shard_preserves_components(
    spark, like_a_cluster, broadcast_nodes
):
    values = make_near_duplicate_fingerprints()
    expected_edges = values[
        np.argwhere(hamming_distance(values[:, None], values) <= 3)
    ].tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values.tolist()], "bits long"
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, SimHashConfig(shard_size=40, broadcast_nodes=broadcast_nodes)
    ).collect()
    assert reference_connected_components(
        values.tolist(), edges
    ) == reference_connected_components(values.tolist(), expected_edges)


def test_connected_components_of_paths_stars_and_cycles(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(300, 700)),
        (900, 901),
        (901, 900),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_deduplication_of_edited_duplicate_and_edge_case_texts_matches_brute_force(
    spark,
):
    words = prose(1, 1500).split(" ")
    texts = (
        [" ".join(words[2 * n :]) for n in range(40)]
        + [prose(2)] * 250
        + [*map(prose, range(3, 40))]
    )
    rows = make_edge_case_rows(texts)
    docs_df = make_edge_case_documents(spark, texts)

    fingerprints = [fingerprint(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= 3
        ],
    )
    member_ids = [
        [
            doc_id
            for (doc_id, _), other_fp in zip(rows, fingerprints)
            if roots[other_fp] == roots[fp]
        ]
        for fp in fingerprints
    ]
    component_ids = [
        min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for ids in member_ids
    ]
    assert len(set(roots.values())) < len(roots) - 10

    actual_df = simhash.find_near_duplicates(docs_df).select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        map("{:016x}".format, fingerprints),
        component_ids,
        map(len, member_ids),
    )
    assert Counter(actual_df.collect()) == Counter(expected)
    deduplicated_df = simhash.drop_near_duplicates(
        docs_df, SimHashConfig(sieve_words=4)
    )
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        dict(zip(map(roots.get, fingerprints), component_ids)).values()
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
