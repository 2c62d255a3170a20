"""Tests suffix automaton decontamination against a brute-force n-gram search."""

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.crosscheck import build_crosscheck_sql
from ordermill.llm.columns import sanitize_text
from ordermill.llm.decontamination import find_benchmark_overlap
from ordermill.llm.queries import CONTAMINATION, benchmark_overlap
from ordermill.llm.suffix_automaton import SuffixAutomaton
from ordermill.llm.window_screen import build_window_prefilter
from ordermill.llm.words import Words, encode_utf8
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    edge_case_docs,
    random_text,
    rows,
)
from tests.support.results import assert_same_rows, duckdb_result

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)
ADDED_COLUMNS = (
    "n_words",
    "n_hit",
    "longest_match",
    "hit_spans",
    "item_ids",
    "contaminated",
    "cut_text",
)


def occurrences(words: list, items: list[tuple], window: int) -> set[tuple]:
    """Return `(start, end, item_id)` for every occurrence of a benchmark n-gram in `words`."""
    matches = set()
    for item_id, item in items:
        if size := min(window, len(item)):
            ngrams = {tuple(item[n : n + size]) for n in range(len(item) - size + 1)}
            starts = (
                n for n in range(len(words)) if tuple(words[n : n + size]) in ngrams
            )
            matches.update((start, start + size, item_id) for start in starts)
    return matches


@settings(max_examples=500, deadline=None, derandomize=True)
@given(words=WORDS, texts=st.lists(WORDS, max_size=5), window=st.integers(1, 5))
def test_automaton_matches_brute_force_search(words, texts, window):
    items = [(str(n), text) for n, text in enumerate(texts)]
    expected = occurrences(words, items, window)
    all_matches = (
        match for size in range(window, 13) for match in occurrences(words, items, size)
    )

    longest_match, spans, item_ids = SuffixAutomaton(items, window).scan(words)

    assert set(spans) == {(start, end) for start, end, _ in expected}
    assert item_ids == {item_id for _, _, item_id in expected}
    assert longest_match == max(
        (end - start for start, end, _ in all_matches), default=0
    )


def normalise_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 250])
def test_handles_edge_cases_with_one_or_multiple_benchmark_shards(
    spark, automaton_bytes
):
    items = [
        (10, random_text(1, 20)),
        (10, random_text(1, 20)),
        (9, random_text(1, 30)),
        (11, random_text(3, 13)),
    ]
    items += [
        (12, "ONE"),
        (13, None),
        (14, "?!"),
        (None, random_text(6, 15)),
        (15, random_text(7, 12) + " x"),
    ]
    expected = []
    for doc_id, text in edge_case_docs():
        words = normalise_words(text)
        matches = occurrences(
            words, [(n, normalise_words(item)) for n, item in items], 13
        )
        n_hit = len({n for start, end, _ in matches for n in range(start, end)})
        item_ids = tuple(sorted({str(n) for _, _, n in matches if n is not None}))
        expected.append(
            (doc_id, len(words), n_hit, 0 < 20 * n_hit >= len(words), item_ids)
        )

    overlap = find_benchmark_overlap(
        documents(spark, edge_case_docs(), clashing=True),
        make_benchmark_df(spark, items),
        automaton_bytes=automaton_bytes,
        **CONTAMINATION,
    )

    assert_columns_pass_through(overlap, *ADDED_COLUMNS)
    matches = rows(overlap, "doc_id", "n_words", "n_hit", "contaminated", "item_ids")
    assert_same_rows(
        [(*fields, tuple(item_ids)) for *fields, item_ids in matches], expected
    )
    assert (1, 60, 30, True, ("10", "9")) in expected


@pytest.mark.parametrize(("filter_bytes", "is_sharp"), [(20_000, True), (1, False)])
def test_prefilter_has_no_false_negatives_at_any_size(spark, filter_bytes, is_sharp):
    items = [random_text(size, size) for size in range(40)]
    windows = [" ".join(item.split()[-13:]) for item in items[1:]]
    contaminated = [text for window in windows for text in (window, f"a {window} b")]
    clean = [
        None,
        "",
        *(" ".join(["a", *window.split()[1:], "b"]) for window in windows[1:]),
    ]
    tokenized_items = [(n, item.split()) for n, item in enumerate(items)]
    expected = {
        text
        for text in contaminated + clean
        if occurrences((text or "").split(), tokenized_items, 13)
    }

    prefilter = build_window_prefilter(
        make_benchmark_df(spark, list(enumerate(items))),
        lambda texts: Words(encode_utf8(texts)),
        13,
        filter_bytes,
    )

    docs = documents(spark, list(enumerate(contaminated + clean)))
    flagged = {
        text for (text,) in rows(docs.filter(prefilter(sanitize_text("text"))), "text")
    }
    assert flagged >= expected >= set(contaminated)
    assert (flagged == expected) == is_sharp


def test_sharded_benchmark_requires_only_two_corpus_scans(spark):
    items = [(n, random_text(n, 15)) for n in range(12)]
    docs = documents(spark, [(n, random_text(n, 30)) for n in range(50)])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    overlap = find_benchmark_overlap(
        docs.mapInArrow(count_rows, docs.schema),
        make_benchmark_df(spark, items),
        automaton_bytes=250,
        **CONTAMINATION,
    )

    assert sorted(rows(overlap, "doc_id", "n_hit")) == [
        (n, 15 * (n < 12)) for n in range(50)
    ]
    assert rows_read.value == 2 * 50


def test_sharded_benchmark_automata_are_built_on_executors(spark, monkeypatch):
    benchmark = make_benchmark_df(
        spark, [(n, random_text(n % 20, 15 + n // 2)) for n in range(40)]
    )
    docs = documents(spark, [(n, random_text(n % 25, 40)) for n in [*range(50), 7, 7]])
    expected = sorted(
        rows(find_benchmark_overlap(docs, benchmark, **CONTAMINATION), *ADDED_COLUMNS)
    )
    driver_pid = os.getpid()

    def build_on_executor(items, window):
        assert not items or os.getpid() != driver_pid
        return SuffixAutomaton(items, window)

    monkeypatch.setattr(
        "ordermill.llm.decontamination.SuffixAutomaton", build_on_executor
    )
    overlap = find_benchmark_overlap(
        docs, benchmark, automaton_bytes=250, **CONTAMINATION
    )

    assert sorted(rows(overlap, *ADDED_COLUMNS)) == expected
    assert sum(n_hit > 0 for _, n_hit, *_ in expected) == 42


def test_matches_are_removed_and_contamination_threshold_is_inclusive(spark):
    docs = [
        (1, "Before: RED, fox!\nAfter " + "w " * 36),
        (2, "w " * 39 + "red fox"),
        (3, "red ox"),
    ]

    overlap = find_benchmark_overlap(
        documents(spark, docs),
        make_benchmark_df(spark, [(1, "red fox")]),
        **CONTAMINATION,
    )

    assert sorted(rows(overlap, "doc_id", "n_words", "contaminated", "cut_text")) == [
        (1, 40, True, "Before: After " + "w " * 36),
        (2, 41, False, "w " * 38 + "w"),
        (3, 2, False, None),
    ]


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_corpus_or_benchmark(spark, docs, items):
    overlap = find_benchmark_overlap(
        documents(spark, docs), make_benchmark_df(spark, items), **CONTAMINATION
    )
    assert rows(overlap, "n_hit", "contaminated") == [(0, False)] * len(docs)


def test_benchmark_overlap_matches_reference_sql(spark, small):
    expected = duckdb_result(small, build_crosscheck_sql("benchmark_overlap"))
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_overlap(spark, small), expected)
