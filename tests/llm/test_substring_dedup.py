"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pyarrow as pa
import pytest

from ordermill.crosscheck import build_crosscheck_sql
from ordermill.llm import substring_dedup
from ordermill.llm.queries import repeated_passages
from ordermill.llm.substring_dedup import remove_duplicate_substrings
from ordermill.llm.suffix_trees import find_anchors
from ordermill.llm.words import Words
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    edge_case_docs,
    random_text,
    rows,
)
from tests.support.results import assert_same_rows, duckdb_result


def brute_force_dedup(docs, window: int) -> list[tuple]:
    """Return the expected (doc id, word count, removed word count, retained words) for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = b" ".join(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_words = tuple(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        results[doc_id, text] = (doc_id, len(words), len(removed_positions), kept_words)
    return [results[doc] for doc in docs]


def outcome(deduped_df) -> list[tuple]:
    result_rows = rows(deduped_df, "doc_id", "n_words", "n_removed", "kept_text")
    return [
        (*fields, tuple(kept_text.encode().split()))
        for *fields, kept_text in result_rows
    ]


def overlapping_docs(seed: int) -> list[tuple]:
    """Generate documents from slices of shared passages, including repeated and similar words."""
    rng = random.Random(seed)
    similar_words = [
        "a",
        "aa",
        "a\x00",
        "é",
        "A",
        "beginning-x-ending-alike",
        "beginning-y-ending-alike",
    ]
    passages = [rng.choices(similar_words, k=60) for _ in range(3)] + [
        ["a"] * 60,
        ["a", "aa"] * 30,
    ]
    passages += [random_text(n, 60).split() for n in range(4)]
    docs = []
    for doc_id in rng.sample(range(-100, 400), 300):
        words = passages[-1][:30] if doc_id % 3 == 0 else []
        for passage in rng.choices(passages, k=rng.randrange(4)):
            start = rng.randrange(50)
            words = (
                words
                + passage[start : start + rng.randrange(45)]
                + rng.choices(similar_words, k=2)
            )
        docs.append(
            (
                doc_id,
                "".join(rng.choice([" ", " ", "\n", " \t"]) + word for word in words),
            )
        )
    return docs


@pytest.mark.parametrize(
    ("window", "group_bytes"),
    [(20, 1 << 20), (20, 1000), (20, 60), (5, 1000), (1, 5000)],
)
def test_matches_brute_force_for_any_partitioning(
    spark, configure, window, group_bytes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    docs = overlapping_docs(seed=window + group_bytes)

    deduped_df = remove_duplicate_substrings(
        documents(spark, docs), window=window, group_bytes=group_bytes
    )

    assert_same_rows(outcome(deduped_df), brute_force_dedup(docs, window))


def test_partitioner_extends_skewed_prefixes_to_balance_groups(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"the w{rng.randrange(10**6)}" for _ in range(200)) for _ in range(300)
    ]
    corpus_df = spark.createDataFrame(pa.table({"text": texts}))

    partitioner = substring_dedup._build_prefix_partitioner(
        corpus_df, window=20, groups=20
    )

    anchors = find_anchors(Words([text.encode() for text in texts]), window=20)
    groups = partitioner.groups_of(anchors).tolist()
    assert [len(counters) for counters in partitioner.crowded.values()] == [1]
    assert set(groups) == set(range(20))
    assert max(map(groups.count, range(20))) < 1.3 * len(groups) / 20


@pytest.mark.parametrize("most_listed", [2, 40])
def test_finds_all_duplicates_when_skewed_prefix_limit_is_reached(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(substring_dedup, "_MOST_LISTED", most_listed)
    docs = overlapping_docs(seed=most_listed)

    partitioner = substring_dedup._build_prefix_partitioner(
        documents(spark, docs), window=20, groups=100
    )
    deduped_df = remove_duplicate_substrings(
        documents(spark, docs), window=20, group_bytes=1000
    )

    assert all(
        len(counters) <= most_listed for counters in partitioner.crowded.values()
    )
    assert_same_rows(outcome(deduped_df), brute_force_dedup(docs, 20))


def test_treats_duplicate_rows_as_one_document(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    docs = [(1, random_text(1, 50))] * 500 + [
        (None, f"{random_text(2, 30)} {random_text(1, 25)}")
    ] * 500

    deduped_df = remove_duplicate_substrings(
        documents(spark, docs), window=20, group_bytes=2000
    )

    assert_same_rows(outcome(deduped_df), brute_force_dedup(docs, 20))


def test_preserves_first_occurrence_and_whitespace_of_remaining_text(spark):
    docs = [(2, "  Head\n\na b\tc d\n\nMiddle,  a b c  "), (1, "a b c d")]

    deduped_df = remove_duplicate_substrings(documents(spark, docs), window=3)

    assert sorted(rows(deduped_df, "doc_id", "kept_text", "repeats")) == [
        (1, "a b c d", []),
        (2, "  Head\n\nMiddle,", [{"start": 1, "end": 5}, {"start": 6, "end": 9}]),
    ]


def test_edge_case_rows(spark):
    docs = [
        *edge_case_docs(),
        (None, random_text(5, 25)),
        (9, random_text(3, 100_000)),
        (9, random_text(3, 100_000)),
    ]

    deduped_df = remove_duplicate_substrings(
        documents(spark, docs, clashing=True), window=20, group_bytes=200_000
    )

    assert_columns_pass_through(
        deduped_df, "kept_text", "n_words", "n_removed", "repeats"
    )
    assert_same_rows(outcome(deduped_df), brute_force_dedup(docs, 20))


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "too short")]])
def test_empty_input_or_docs_shorter_than_window(spark, docs):
    deduped_df = remove_duplicate_substrings(documents(spark, docs), window=20)
    assert_same_rows(outcome(deduped_df), brute_force_dedup(docs, 20))


def test_dataset_result_matches_crosscheck_sql(spark, medium):
    expected = duckdb_result(medium, build_crosscheck_sql("repeated_passages"))
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(repeated_passages(spark, medium), expected)
