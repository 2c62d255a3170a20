"""Tests for the tokenizer and token counts against the `tokenizers` library."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from ordermill.llm.queries import token_counts
from ordermill.llm.token_counts import count_tokens
from ordermill.llm.tokenizer import ByteBpe, find_whole_tokens
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    edge_case_docs,
    rows,
)
from tests.support.datasets import read_rows
from tests.support.results import assert_same_rows

FRAGMENTS = [
    *" \n\t\x00\x1c\x85\u00a0\u2003\u3000'’sa1!é世²\u0301\U0001f600",
    *(
        "  ",
        "'s",
        "'ll",
        "'re",
        "'S",
        "ve",
        " the",
        "<|endoftext|>",
        "<|",
        "endoftext|>",
    ),
]
PARTS = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(PARTS, max_size=12).map("".join)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_ids_and_counts_match_reference_tokenizer(tokenizer, library_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    expected = [library_ids(text) for text in texts]

    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert tokenizer.count(pa.array(texts))[0].tolist() == [
        len(tokens) for tokens in expected
    ]


def test_pre_token_cache_eviction_does_not_change_ids(
    tokenizer, library_ids, monkeypatch
):
    monkeypatch.setattr("ordermill.llm.tokenizer._REMEMBERED_BYTES", 100)
    for length in range(1, 70):
        text = f"{'a' * length} the {('unbelievably' * 6)[:length]} {'=' * length} qzx"
        assert tokenizer.encode(pa.array([text]))[0].tolist() == library_ids(text)


def test_vocab_entry_unreachable_by_merges_skips_fast_path(tmp_path):
    vocab = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    reference = Tokenizer(
        models.BPE({token: n for n, token in enumerate(vocab)}, merges)
    )
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    reference.save(str(tmp_path / "tiny.json"))

    n_tokens, n_whole_tokens = ByteBpe(tmp_path / "tiny.json").count(
        pa.array(["abc", "ab"])
    )

    assert b"ab" in find_whole_tokens(reference) and b"abc" not in find_whole_tokens(
        reference
    )
    assert (n_tokens.tolist(), n_whole_tokens.tolist()) == ([2, 1], [0, 1])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_rows(spark, tokenizer, library_ids):
    counts_df = count_tokens(
        documents(spark, edge_case_docs(), clashing=True), tokenizer
    )

    assert_columns_pass_through(counts_df, "n_bytes", "n_tokens", "n_whole_tokens")
    assert_same_rows(
        rows(counts_df, "doc_id", "n_bytes", "n_tokens"),
        [
            (n, len((text or "").encode()), len(library_ids(text)))
            for n, text in edge_case_docs()
        ],
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, tokenizer, library_ids
):
    counts_df = count_tokens(
        spark.sql("SELECT CAST(X'61FF62' AS string) AS text"), tokenizer
    )
    assert counts_df.first().n_tokens == len(library_ids("a\ufffdb"))


def test_empty_input(spark, tokenizer):
    assert count_tokens(documents(spark, []), tokenizer).collect() == []


def test_dataset_counts_match_reference_tokenizer(spark, medium, library_ids):
    counts = (
        (d["doc_id"], len(library_ids(d["text"])))
        for d in read_rows(medium, "documents")
    )
    expected = [(doc_id, n_tokens, n_tokens > 512) for doc_id, n_tokens in counts]
    assert_same_rows(token_counts(spark, medium).drop("n_bytes"), expected)
