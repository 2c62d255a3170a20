"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ordermill.llm.queries import NEAR_DUPLICATES, simhash_groups
from ordermill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    edge_case_docs,
    random_text,
    rows,
)
from tests.support.datasets import read_rows
from tests.support.results import assert_same_rows


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1)) if words else []
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(b" ".join(words[n : n + 4]), 42) for n in starts]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups(nodes, edges) -> set[frozenset]:
    group_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in group_by_node[a]:
            merged = group_by_node[a] | group_by_node[b]
            group_by_node |= dict.fromkeys(merged, merged)
    return set(group_by_node.values())


def near_groups(fingerprints: set[int], max_distance: int) -> set[frozenset]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    )
    return groups(fingerprints, edges)


def brute_force_simhash(docs) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    group_ids = {}
    for group in near_groups({value for _, value in fingerprints}, 4):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        group_ids |= dict.fromkeys(group, min(ids, default=None))
    return [(doc_id, value, group_ids[value]) for doc_id, value in fingerprints]


@pytest.mark.parametrize(
    ("distance", "block_size", "key_bytes"),
    [
        (4, 256, None),
        (4, 5, None),
        (4, 256, 1),
        (4, 9, 3),
        (4, 256, 4),
        (1, 256, 2),
        (7, 256, 1),
    ],
)
def test_index_preserves_connected_components(spark, distance, block_size, key_bytes):
    rng = random.Random(distance)

    def flip_bits(value: int, n_bits: int) -> int:
        return value ^ sum(
            1 << 8 * byte + rng.randrange(8) for byte in rng.sample(range(8), n_bits)
        )

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(250))]
    fingerprints = {
        *centres,
        *(flip_bits(c, n_bits) for c in centres for n_bits in (distance, distance + 1)),
    }
    fingerprints |= {flip_bits(centres[2], rng.randrange(7)) for _ in range(300)}
    column = pa.array(
        np.array([*fingerprints, *fingerprints], np.uint64).view(np.int64)
    )

    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": column})),
        distance,
        block_size,
        key_bytes,
    )

    unsigned_edges = [(a % 2**64, b % 2**64) for a, b in rows(edges_df, "a", "b")]
    assert groups(fingerprints, unsigned_edges) == near_groups(fingerprints, distance)


@pytest.mark.parametrize(
    ("block_size", "key_bytes"), [(8192, None), (300, None), (300, 2)]
)
def test_dense_cluster_components_match_brute_force(spark, block_size, key_bytes):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    noisy_bits = [*range(8, 16), *range(36, 64)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(noisy_bits, 5)) for _ in range(700)
    }
    fingerprints |= {
        centre ^ sum(1 << bit for bit in rng.sample(noisy_bits, 8)) for _ in range(700)
    }
    column = pa.array(np.array([*fingerprints], np.uint64).view(np.int64))

    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": column})),
        4,
        block_size,
        key_bytes,
    )

    expected = near_groups(fingerprints, 4)
    assert len(expected) > 100 and max(map(len, expected)) > 600
    assert (
        groups(
            fingerprints, [(a % 2**64, b % 2**64) for a, b in rows(edges_df, "a", "b")]
        )
        == expected
    )


def edge_case_and_similar_docs():
    similar = [(20 + n, f"{random_text(9, 3000)} edit{n}") for n in range(4)]
    return [
        *edge_case_docs(),
        *similar,
        (30, random_text(9, 3000).upper()),
        (None, random_text(5, 30)),
    ]


def test_edge_case_rows(spark):
    docs = edge_case_and_similar_docs()

    groups_df = find_near_duplicate_groups(
        documents(spark, docs, clashing=True), **NEAR_DUPLICATES
    )

    unsigned_rows = [
        (doc_id, value % 2**64, group) for doc_id, value, group in groups_df.collect()
    ]
    assert_same_rows(unsigned_rows, brute_force_simhash(docs))
    assert {
        group for doc_id, _, group in unsigned_rows if doc_id in (21, 22, 23, 30)
    } == {20}


def test_keeps_exactly_one_row_per_group(spark):
    docs = edge_case_and_similar_docs()

    deduped_df = drop_near_duplicates(
        documents(spark, docs, clashing=True), **NEAR_DUPLICATES
    )

    assert_columns_pass_through(deduped_df)
    expected = {
        doc
        for doc, (doc_id, _, group) in zip(docs, brute_force_simhash(docs))
        if doc_id == group
    }
    assert_same_rows(rows(deduped_df, "doc_id", "text"), expected)


def test_empty_input(spark):
    assert (
        find_near_duplicate_groups(documents(spark, []), **NEAR_DUPLICATES).collect()
        == []
    )


def test_dataset_groups_match_brute_force(spark, medium):
    expected = brute_force_simhash(
        [(doc["doc_id"], doc["text"]) for doc in read_rows(medium, "documents")]
    )
    assert_same_rows(
        simhash_groups(spark, medium),
        [(n, f"{value:016x}", group) for n, value, group in expected],
    )
