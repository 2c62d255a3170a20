"""Tests for cost-balanced packing, using a linear-search reference and round-trip checks."""

import zlib
from collections import Counter, defaultdict
from functools import partial

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.packing import (
    assign_balanced_sequences,
    pack_balanced,
    training_cost,
)
from ordermill.llm.queries import balanced_sequences
from ordermill.llm.token_matrices import pack_best_fit
from tests.llm.corpus import documents, edge_case_docs
from tests.support.datasets import read_rows

COST = partial(training_cost, hidden_size=2)


@settings(deadline=None, derandomize=True)
@given(lengths=st.lists(st.integers(1, 30), max_size=50))
def test_assigns_each_segment_to_lowest_cost_sequence_with_capacity(lengths):
    count = -(-sum(lengths) // 30)
    sizes = [0] * count
    costs = [0.0] * count
    assigned = [0] * len(lengths)
    prev_remaining = 30
    for segment, start, length, sequence, offset in assign_balanced_sequences(
        lengths, 30, COST
    ):
        remaining = lengths[segment] - start
        candidate_costs = [costs[n] for n in range(count) if sizes[n] + remaining <= 30]
        assert (start, offset) == (
            assigned[segment],
            sizes[sequence],
        ) and remaining <= prev_remaining
        if candidate_costs:
            assert (length, costs[sequence]) == (remaining, min(candidate_costs))
        else:
            assert 0 < length == 30 - min(sizes)
        sizes[sequence] += length
        costs[sequence] += COST(length)
        assigned[segment] += length
        prev_remaining = remaining

    assert assigned == lengths and max(sizes, default=0) <= 30


def test_cost_variance_is_lower_than_with_best_fit():
    lengths = sorted(
        np.random.default_rng(0).integers(1, 200, 2000).tolist(), reverse=True
    )
    _, _, sizes, sequences, _ = np.array(
        list(assign_balanced_sequences(lengths, 1024, COST))
    ).T

    balanced_costs = np.bincount(sequences, COST(sizes))
    best_fit_costs = np.bincount(pack_best_fit(lengths, 1024), COST(np.array(lengths)))

    assert balanced_costs.std() < best_fit_costs.std() / 10


def sequence_sizes(segments: list[dict], capacity: int) -> list[int]:
    """Return each sequence's token count, asserting it is contiguous and within `capacity`."""
    sizes = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert segment["offset"] == sizes[segment["sequence_id"]]
        sizes[segment["sequence_id"]] += segment["length"]
    assert max(sizes.values()) <= capacity
    return list(sizes.values())


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, tokenizer, library_ids):
    docs_df = documents(spark, edge_case_docs(), clashing=True)

    packed_df = pack_balanced(
        docs_df, tokenizer, capacity=100, end_id=0, shard_bytes=300_000
    )

    segments = packed_df.toArrow().to_pylist()
    actual = Counter(
        (segment["doc_id"], segment["doc_tokens"], segment["start"] + position, token)
        for segment in segments
        for position, token in enumerate(
            np.frombuffer(segment["token_ids"], "<u4").tolist()
        )
    )
    encoded = [(doc_id, [*library_ids(text), 0]) for doc_id, text in edge_case_docs()]
    assert actual == Counter(
        (n, len(ids), *pair) for n, ids in encoded for pair in enumerate(ids)
    )
    shards = {segment["sequence_id"] >> 32 for segment in segments}
    assert len(shards) > 1
    assert sum(100 - size for size in sequence_sizes(segments, 100)) < 100 * len(shards)


def test_result_is_independent_of_input_partitioning(spark, tokenizer):
    df = documents(spark, [(n, "tie " * (n % 5)) for n in range(200)])
    pack = partial(
        pack_balanced, tokenizer=tokenizer, capacity=7, end_id=0, shard_bytes=1000
    )
    assert sorted(pack(df).collect()) == sorted(
        pack(df.repartition(2, "text")).collect()
    )


def test_empty_input(spark, tokenizer):
    assert (
        pack_balanced(documents(spark, []), tokenizer, capacity=8, end_id=0).collect()
        == []
    )


def test_packs_dataset_losslessly_into_fewest_sequences(spark, medium, library_ids):
    ids = {
        doc["doc_id"]: [*library_ids(doc["text"]), 0]
        for doc in read_rows(medium, "documents")
    }

    segments = balanced_sequences(spark, medium).toArrow().sort_by("start").to_pylist()

    packed_counts = Counter()
    for segment in segments:
        expected_ids = ids[segment["doc_id"]][segment["start"] :][: segment["length"]]
        assert segment["start"] == packed_counts[segment["doc_id"]]
        assert segment["ids_crc32"] == zlib.crc32(
            np.array(expected_ids, "<u4").tobytes()
        )
        packed_counts[segment["doc_id"]] += segment["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert len(sequence_sizes(segments, 1024)) == -(-packed_counts.total() // 1024)
