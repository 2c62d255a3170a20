"""Tests digests against a brute-force reference, and similarity scores on known overlaps."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql.functions import col, lit

from ordermill.llm.digests import (
    FILTER_BYTES,
    digest,
    rank_entropy_classes,
    digest_similarity,
)
from tests.llm.corpus import documents, edge_case_docs, random_text, rows

HIGH_ENTROPY_FIRST = np.arange(1001)[::-1]


def windows(text: str) -> list[bytes]:
    data = text.encode().ljust(32, b"\xff") if text else b""
    return [data[start : start + 32] for start in range(len(data) - 31)]


def entropy_class(window: bytes) -> int:
    terms = (int(n * math.log2(n) / 160 * 4096000) for n in Counter(window).values())
    return 1000 - sum(terms) // 4096


def brute_force_digest(text: str, class_ranks: np.ndarray) -> bytes:
    shingles = windows(text)
    ranks = [class_ranks[entropy_class(window)] for window in shingles]
    spans = (
        range(max(start, 0), min(start + 32, len(shingles)))
        for start in range(-31, len(shingles))
    )
    votes = Counter(min(span, key=ranks.__getitem__) for span in spans if span)
    features = [
        shingles[position] for position in sorted(votes) if votes[position] >= 8
    ]
    bits = np.zeros((math.ceil(len(features) / 160), 2048), bool)
    for n, feature_hash in enumerate(map(xxhash.xxh3_64_intdigest, features)):
        bits[
            n * len(bits) // len(features),
            [feature_hash >> 11 * k & 2047 for k in range(5)],
        ] = True
    return np.packbits(bits).tobytes()


def test_entropy_class_ranks_and_digests_match_brute_force(spark):
    texts = [
        "",
        "a",
        "é" * 16,
        "z" * 33,
        "ab" * 200,
        *(random_text(n, 4**n) for n in range(7)),
    ]
    docs = documents(spark, list(enumerate(texts)))
    counts = Counter(
        entropy_class(window) for text in texts for window in windows(text)
    )

    class_ranks = rank_entropy_classes(docs)

    assert [counts[n] for n in np.argsort(class_ranks)] == sorted(
        counts[n] for n in range(1001)
    )
    actual = dict(
        rows(docs.withColumn("digest", digest("text", class_ranks)), "text", "digest")
    )
    assert actual == {text: brute_force_digest(text, class_ranks) for text in texts}
    assert len(actual[texts[-1]]) > 3 * FILTER_BYTES


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(0)
    a, b = ("".join(rng.choices("abcdefghijklmnop  ", k=3000)) for _ in range(2))
    long_text = "".join(rng.choices("abcdefghijklmnop  ", k=60_000))
    cases = {
        "equal": (a, a, 1, 1),
        "one edit": (a, a[:1500] + "!" + a[1500:], 0.9, 1),
        "half": (a, a[:1500] + b[:1500], 0.35, 0.65),
        "unrelated": (a, b, 0, 0.08),
        "excerpt": (long_text[30_000:31_000], long_text, 0.5, 1),
        "unrelated to long": (a, long_text, 0, 0.15),
        "both empty": ("", None, 1, 1),
        "one empty": ("", a, 0, 0),
    }
    table = pa.table(
        [list(cases), *zip(*cases.values())], ["name", "x", "y", "least", "most"]
    )
    x, y = (digest(name, HIGH_ENTROPY_FIRST) for name in "xy")

    scored = spark.createDataFrame(table).withColumns(
        {"xy": digest_similarity(x, y), "yx": digest_similarity(y, x)}
    )

    for name, min_score, max_score, score_xy, score_yx in rows(
        scored, "name", "least", "most", "xy", "yx"
    ):
        assert min_score <= score_xy == score_yx <= max_score, name


def test_handles_edge_cases(spark):
    docs = documents(spark, edge_case_docs(), clashing=True)

    digests = docs.withColumn("digest", digest("text", rank_entropy_classes(docs)))
    digests = digests.withColumn(
        "to_null", digest_similarity(col("digest"), lit(None).cast("binary"))
    )

    results = rows(digests, "text", "digest", "to_null")
    assert len(results) == len(edge_case_docs())
    assert all(
        bool(text) == bool(value) == (null_score == 0)
        for text, value, null_score in results
    )
    assert len({value for _, value, _ in results}) == len(
        {text or "" for text, _, _ in results}
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (rank_entropy_classes(docs) == HIGH_ENTROPY_FIRST).all()
    assert docs.select(digest("text", HIGH_ENTROPY_FIRST)).collect() == []
