"""Tests for best-fit packing against a linear-search reference, and token matrix round trips."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.queries import MATRIX_WIDTH, token_matrices
from ordermill.llm.token_matrices import (
    pack_best_fit,
    load_matrix,
    pack_matrices,
    write_matrices,
)
from tests.llm.corpus import documents, edge_case_docs
from tests.support.datasets import read_rows
from tests.support.results import assert_same_rows

END = 50256


@settings(deadline=None, derandomize=True)
@given(capacity=st.integers(1, 40), sizes=st.lists(st.integers(0, 39), max_size=60))
def test_best_fit_selects_fullest_row_with_capacity(capacity, sizes):
    lengths = [size % capacity + 1 for size in sizes]
    free_space = []
    for length, row in zip(lengths, pack_best_fit(lengths, capacity), strict=True):
        candidates = [space for space in free_space if space >= length]
        if not candidates:
            free_space.append(capacity)
        assert free_space[row] == min(candidates, default=capacity)
        free_space[row] -= length


def segments(matrices_df, width: int):
    """Yield (doc id, start, token ids) for each segment, validating position ids and padding."""
    for row in matrices_df.toArrow().to_pylist():
        ids, positions = (
            np.frombuffer(row[name], f"<u{row['id_bytes']}").tolist()
            for name in ("input_ids", "position_ids")
        )
        offsets = row["cu_seqlens"]
        padding = width - row["n_tokens"]
        assert (offsets[0], offsets[-1]) == (0, row["n_tokens"])
        assert (ids[offsets[-1] :], positions[offsets[-1] :]) == (
            [END] * padding,
            [0] * padding,
        )
        for n, (start, end) in enumerate(zip(offsets, offsets[1:])):
            assert positions[start:end] == list(range(end - start))
            yield row["doc_ids"][n], row["doc_starts"][n], tuple(ids[start:end])


def expected_segments(docs, library_ids, width: int):
    for doc_id, text in docs:
        ids = (*library_ids(text), END)
        yield from ((doc_id, n, ids[n : n + width]) for n in range(0, len(ids), width))


def test_edge_cases_round_trip_and_only_long_docs_are_split(
    spark, tokenizer, library_ids, tmp_path
):
    docs_df = documents(spark, edge_case_docs(), clashing=True)
    packed_df = pack_matrices(
        docs_df, tokenizer, width=256, end_id=END, shard_bytes=300_000
    )

    written_df = write_matrices(packed_df, str(tmp_path / "matrices"))

    assert_same_rows(
        segments(written_df, 256), expected_segments(edge_case_docs(), library_ids, 256)
    )
    ids, positions, cu_seqlens = load_matrix(written_df, 1)
    assert ids.shape == positions.shape == (len(cu_seqlens), 256)
    assert 0 < len(cu_seqlens) < written_df.count() / 2
    with pytest.raises(KeyError):
        load_matrix(written_df, 99)


def test_empty_input(spark, tokenizer, tmp_path):
    packed_df = pack_matrices(documents(spark, []), tokenizer, width=8, end_id=END)
    assert write_matrices(packed_df, str(tmp_path / "matrices")).collect() == []


def test_packs_dataset_with_under_one_percent_padding(spark, medium, library_ids):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(medium, "documents")]

    written_df = token_matrices(spark, medium)

    assert_same_rows(
        segments(written_df, MATRIX_WIDTH),
        expected_segments(docs, library_ids, MATRIX_WIDTH),
    )
    assert written_df.selectExpr("avg(n_tokens)").first()[0] > 0.99 * MATRIX_WIDTH
