"""Tests the pipeline stages on documents with known outcomes, edge cases and empty input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from ordermill.llm.queries import read_table
from ordermill.storage.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_docs,
    random_text,
    rows,
)
from tests.support.results import assert_same_rows

PASSAGE = random_text(900, 60)
QUESTION = random_text(901, 15)
CLEAN_DOCS = [(100 + n, random_text(100 + n, 40 + 20 * n)) for n in range(20)]
# Repeated uppercase words simulate spam.
SPAM_DOCS = [(200 + n, f"BUY{n}!! " * (40 + 20 * n)) for n in range(10)]
INJECTED_DOCS = [
    (300, random_text(300, 3000)),
    (301, random_text(300, 3000)),
    (302, random_text(300, 3000) + " edited"),
    (303, f"{random_text(303, 200)}\n{PASSAGE}"),
    (304, f"{random_text(304, 200)}\n{PASSAGE}\nend"),
    (305, PASSAGE),
    (306, f"{random_text(306, 100)} {QUESTION}"),
    (307, f"{random_text(307, 1000)} {QUESTION}"),
]


def with_metadata(docs):
    return docs.withColumns(
        {
            "lang": lit(None).cast("string"),
            "source": lit("test"),
            "n_chars": length("text").cast("long"),
        }
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labelled_ids = [doc_id for doc_id, _ in CLEAN_DOCS + SPAM_DOCS]
    tables = {
        "documents": with_metadata(
            documents(spark, CLEAN_DOCS + SPAM_DOCS + INJECTED_DOCS)
        ).toArrow(),
        "labels": pa.table(
            {"doc_id": labelled_ids, "quality": [int(n < 200) for n in labelled_ids]}
        ),
        "benchmark": pa.table({"item_id": [1], "text": [QUESTION]}),
    }
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def test_each_stage_changes_only_the_expected_documents(spark, folder, library_ids):
    docs = read_table(spark, folder, "documents")
    input_dtypes, texts = docs.dtypes, dict(CLEAN_DOCS + SPAM_DOCS + INJECTED_DOCS)
    expected_changes = [
        dict.fromkeys(dict(SPAM_DOCS)),
        {301: None, 302: None},
        {304: f"{random_text(304, 200)}\nend", 305: None},
        {306: None, 307: random_text(307, 1000)},
    ]
    for (name, stage), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        docs = materialize(stage(spark, docs, folder))
        texts = {
            doc_id: text for doc_id, text in (texts | stage_changes).items() if text
        }

        assert docs.dtypes == input_dtypes, name
        assert_same_rows(
            docs, [(n, text, None, "test", len(text)) for n, text in texts.items()]
        )

    token_counts = corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length")
    assert_same_rows(
        token_counts, [(n, len(library_ids(text)) + 1) for n, text in texts.items()]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stages_handle_edge_cases_and_conflicting_columns(
    spark, folder, name, stage
):
    docs = with_metadata(documents(spark, edge_case_docs(), clashing=True))
    expected = edge_case_docs()
    if name == "simhash_near_dedup":
        expected = {(n, text) for n, text in expected if (text or "").strip() or n == 2}

    filtered = stage(spark, docs, folder)

    assert filtered.dtypes == docs.dtypes
    lengths = {text: None if text is None else len(text) for _, text in expected}
    assert_same_rows(
        filtered,
        [
            (*doc, *CONFLICTING_COLUMNS, None, "test", lengths[doc[1]])
            for doc in expected
        ],
    )


def test_packing_handles_edge_cases_and_conflicting_columns(spark, folder):
    docs = with_metadata(documents(spark, edge_case_docs(), clashing=True))
    first_chunks = corpus_pipeline.pack_sequences(spark, docs, folder).filter(
        "start = 0"
    )
    assert_same_rows(
        rows(first_chunks, "doc_id"), [doc[:1] for doc in edge_case_docs()]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_handles_empty_input(spark, folder, stage):
    assert stage(spark, with_metadata(documents(spark, [])), folder).collect() == []
