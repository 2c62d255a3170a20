"""Tests for the factorisation machine, using an explicit pairwise sum and held-out accuracy."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ordermill.llm.quality import (
    Features,
    QualityModel,
    score_quality,
    train_quality_model,
)
from ordermill.llm.queries import fit_quality_classifier, quality_scores, read_table
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    edge_case_docs,
    random_text,
    rows,
)


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, good int")


def test_log_odds_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=9)
    vectors = rng.normal(size=(3, 9))
    values = rng.normal(size=7)
    model = QualityModel((), 1, 0.3, weights, vectors, np.zeros(9), np.ones(9))
    feature_indices = np.array([0, 2, 3, 8, 5, 1, 2])

    log_odds, _ = model.log_odds(
        Features(np.array([0, 4, 5, 7]), feature_indices, values)
    )

    for actual, entries in zip(log_odds, (range(4), [4], [5, 6]), strict=True):
        scaled = [vectors[:, feature_indices[n]] * values[n] for n in entries]
        linear_term = sum(weights[feature_indices[n]] * values[n] for n in entries)
        interaction_term = sum(a @ b for a, b in combinations(scaled, 2))
        assert actual == pytest.approx(0.3 + linear_term + interaction_term)


def test_learns_interaction_between_word_and_metadata(spark):
    docs_df = spark.range(400).selectExpr(
        "id AS doc_id",
        "IF(id % 2 = 0, 'pear', 'plum') AS text",
        "string(id div 2 % 2) AS shelf",
    )
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 4 IN (0, 3)) AS good")

    model = train_quality_model(
        docs_df, labels_df, label_col="good", metadata=["shelf"], sample_size=100
    )

    assert 50 < model.examples <= 100
    scored_df = score_quality(docs_df, model).join(labels_df, "doc_id")
    assert all(
        abs(score - label) < 0.1 for score, label in rows(scored_df, "score", "good")
    )


def test_edge_case_rows_and_labels(spark):
    # Simulate spam with repeated uppercase words.
    spam = [(100 + n, f"BUY{n}!! " * 50) for n in range(10)]
    clean = [(200 + n, random_text(n, 50)) for n in range(10)]
    docs_df = documents(spark, [*edge_case_docs(), *spam, *clean], clashing=True)
    labels = [(1, 1), (1, 1), (2, 0), (2, 1), (5, None), (6, 7), (None, 1), (999, 0)]
    labels += [(doc_id, int(doc_id >= 200)) for doc_id, _ in spam[2:] + clean[2:]]

    model = train_quality_model(
        docs_df, make_labels_df(spark, labels), label_col="good", metadata=["a.b"]
    )
    scored_df = score_quality(docs_df, model)

    assert model.examples == 18
    assert_columns_pass_through(scored_df, "score")
    actual = rows(scored_df, "text", "score")
    scores = dict(actual)
    assert len(actual) == 35 and all(
        0 <= score == scores[text] <= 1 for text, score in actual
    )
    assert scores[None] == scores[""]
    assert all(
        scores[bad] < 0.3 < 0.7 < scores[good]
        for (_, bad), (_, good) in zip(spam, clean)
    )


def test_empty_input_and_empty_training_set(spark):
    empty_df = documents(spark, [])
    model = train_quality_model(
        empty_df, make_labels_df(spark, [(1, 1)]), label_col="good"
    )

    assert score_quality(empty_df, model).collect() == []
    assert score_quality(documents(spark, [(1, "text")]), model).first().score == 0.5


def test_held_out_accuracy(spark, medium):
    scored_df = quality_scores(spark, medium).join(
        read_table(spark, medium, "labels"), "doc_id"
    )
    predictions = rows(scored_df.filter("held_out"), "predicted", "quality")

    for label in (0, 1):
        assert (
            np.mean([pred == label for pred, target in predictions if target == label])
            >= 0.97
        )


def test_held_out_labels_and_source_do_not_leak_into_training(spark, small):
    docs_df = read_table(spark, small, "documents")
    labels_df = read_table(spark, small, "labels")
    flipped = expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")

    model = fit_quality_classifier(docs_df, labels_df)
    retrained = fit_quality_classifier(
        docs_df.drop("lang", "source"), labels_df.withColumn("quality", flipped)
    )

    assert (model.weights == retrained.weights).all() and (
        model.vectors == retrained.vectors
    ).all()
