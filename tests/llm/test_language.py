"""Tests for language identification: error-correcting codewords, decoding and held-out accuracy."""

import random
from itertools import combinations

import numpy as np
import pytest

from ordermill.llm.language import (
    LanguageModel,
    build_codewords,
    identify_language,
    train_language_model,
)
from ordermill.llm.queries import predicted_languages, read_table
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    edge_case_docs,
    rows,
)

# Synthetic languages, each with its own syllables.
SYLLABLES = {
    "a": "ka ki ku",
    "b": "ak ik uk",
    "c": "lo la li",
    "d": "жа ши ры",
    "e": "世 界 和",
    "f": "θα πε λο",
    "g": "कि ता बे",
}


def sentence(language: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(12)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = [(name, sentence(name, n)) for name in SYLLABLES for n in range(8)]
    docs += [("a", sentence("a", n)) for n in range(8, 1000)]
    docs += [(None, "unlabelled"), ("z", None), ("z", "123")]
    return train_language_model(
        spark.createDataFrame(docs, ["lang", "text"]), sample_size=140
    )


@pytest.mark.parametrize("count", [2, 3, 4, 5, 7, 16, 100])
def test_codewords_differ_in_over_half_their_bits(count):
    codewords = build_codewords(count)
    assert len(codewords) == count
    assert all(
        (a != b).sum() > codewords.shape[1] / 2 for a, b in combinations(codewords, 2)
    )


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    uniform_model = LanguageModel(
        list("wxyz"), codewords, np.zeros((1, 7)), np.full((4, 7), 1 / 7)
    )
    for language in range(4):
        single_bit_errors = 3.0 * codewords[language] * (1 - 2 * np.eye(7))
        assert (
            uniform_model.decode(single_bit_errors).argmax(axis=1) == language
        ).all()

    tied = (
        3.0
        * np.where(
            np.cumsum(codewords[0] != codewords[1]) <= 2, codewords[0], codewords[1]
        )[None]
    )
    weights = np.where(tied * codewords > 0, 1, [[1], [0.5], [1], [1]])
    weighted_model = LanguageModel(
        list("wxyz"),
        codewords,
        np.zeros((1, 7)),
        weights / weights.sum(1, keepdims=True),
    )
    assert uniform_model.decode(tied)[0, 0] == pytest.approx(
        uniform_model.decode(tied)[0, 1]
    )
    assert weighted_model.decode(tied).argmax() == 1


def test_identifies_rare_languages_across_scripts(spark, model):
    docs_df = documents(
        spark, [(n, sentence(name, -1).upper()) for n, name in enumerate(SYLLABLES)]
    )

    actual = sorted(
        rows(identify_language(docs_df, model), "doc_id", "lang_pred", "ambiguous")
    )

    assert model.languages == list(SYLLABLES)
    assert actual == [(n, name, False) for n, name in enumerate(SYLLABLES)]


def test_edge_case_rows(spark, model):
    mixed_text = f"{sentence('c', 0)} " * 50 + f"{sentence('d', 0)} " * 5000
    docs = [*edge_case_docs(), (20, "12 + 3 = ²½ \u0301"), (21, "ש"), (22, mixed_text)]

    predictions_df = identify_language(documents(spark, docs, clashing=True), model)

    assert_columns_pass_through(predictions_df, "lang_pred", "score", "ambiguous")
    actual = rows(predictions_df, "text", "lang_pred", "score", "ambiguous")
    predictions_by_text = {text: prediction for text, *prediction in actual}
    assert len(actual) == len(docs)
    for text, language, score, ambiguous in actual:
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 0 < score <= 1
        else:
            assert (language, score, ambiguous) == ("und", 0, True)
    assert predictions_by_text["ש"][2] and predictions_by_text[mixed_text][0] == "d"


@pytest.mark.parametrize(
    ("known", "verdict"), [([], ("und", 0)), ([("a", "ka")], ("a", 1))]
)
def test_training_with_zero_or_one_language(spark, known, verdict):
    model = train_language_model(
        spark.createDataFrame(known, "lang string, text string")
    )
    predictions_df = identify_language(documents(spark, [(1, "lo")]), model)

    assert rows(predictions_df, "lang_pred", "score") == [verdict]
    assert identify_language(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, medium):
    predictions_df = predicted_languages(spark, medium).filter("held_out")
    labelled_df = predictions_df.join(read_table(spark, medium, "documents"), "doc_id")
    assert (
        np.mean(
            [pred == label for pred, label in rows(labelled_df, "lang_pred", "lang")]
        )
        >= 0.98
    )
