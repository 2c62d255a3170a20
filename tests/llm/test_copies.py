"""Tests that salting distributes heavily duplicated rows without skew or data loss."""

import pytest

from ordermill.llm import html_extraction
from ordermill.llm.copies import salt_duplicate_rows
from ordermill.llm.packing import pack_balanced
from ordermill.llm.pieces import chunk_and_shard_documents
from tests.llm.corpus import documents, random_text, rows
from tests.support.results import assert_same_rows

UNIQUE_DOCS = [(n, random_text(n, 10)) for n in range(2000)]
DOCS = [*UNIQUE_DOCS, *[(None, random_text(5000, 10))] * 2049, *[(7, None)] * 20]


@pytest.mark.parametrize("partitions", [1, 5])
def test_salt_values_are_independent_of_partitioning(spark, as_if_large, partitions):
    salted = salt_duplicate_rows(
        documents(spark, DOCS).repartition(partitions), "doc_id"
    )

    expected = [(*doc, 0) for doc in UNIQUE_DOCS]
    expected += [(None, random_text(5000, 10), n) for n in range(2049)]
    expected += [(7, None, n) for n in range(20)]
    assert_same_rows(salted, expected)


def test_duplicate_rows_are_all_packed_without_shard_skew(
    spark, tokenizer, library_ids
):
    docs = documents(spark, DOCS)

    shard_sizes = chunk_and_shard_documents(
        docs, tokenizer, 64, 0, 15_000, "doc_id", "text"
    ).count()
    chunks = pack_balanced(docs, tokenizer, capacity=64, end_id=0, shard_bytes=15_000)

    assert max(rows(shard_sizes, "count"))[0] < len(DOCS) / 10
    actual = rows(chunks, "doc_id", "start", "length")
    assert_same_rows(
        [(n,) for n, start, _ in actual if start == 0], [doc[:1] for doc in DOCS]
    )
    assert sum(chunk[2] for chunk in actual) == sum(
        len(library_ids(text)) + 1 for _, text in DOCS
    )


def test_duplicate_pages_do_not_skew_cohorts(spark):
    pages = documents(spark, DOCS).selectExpr(
        "doc_id AS page_id",
        "'//a.test' AS url",
        "coalesce(text, '') AS html",
        "'a.test' AS host",
    )

    cohort_sizes = rows(
        html_extraction._group_into_cohorts(pages, 200, 1 << 20).count(), "count"
    )
    extracted = html_extraction.extract_main_text(pages, cohort_pages=200)

    assert max(cohort_sizes)[0] < 300
    assert_same_rows(
        rows(extracted, "page_id", "text"), [(n, text or "") for n, text in DOCS]
    )
