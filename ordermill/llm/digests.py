"""Similarity digests from statistically improbable features (Roussev, 2010).

A feature is a window of bytes. Windows are ranked by how rare their entropy is in the corpus, and
those that outrank their neighbours often enough are inserted into a chain of small Bloom filters.
Texts that share passages select the same windows there, so their filters share bits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from ordermill.llm.columns import iter_slices, sanitize_text, text_udf
from ordermill.llm.words import (
    encode_utf8,
    offsets,
    concat_ranges,
    sliding_argmin,
    split_at,
)

FEATURE_BYTES = 32
ENTROPY_CLASSES = 1001
FILTER_BYTES = 256

_MIN_POPULARITY = (
    8  # A window must rank first in this many of its FEATURE_BYTES neighbourhoods.
)
_FILTER_BITS = 8 * FILTER_BYTES
_FEATURES_PER_FILTER = 160
_BIT_SHIFTS = np.arange(
    0, 55, 11, dtype=np.uint64
)  # Split a feature's hash into five 11-bit indices.
_SLICE_BYTES = 128 << 10  # Small enough to fit in the CPU cache.

# A window's entropy is log2(size) - sum(n log2 n) / size over its byte counts n. The sums use
# fixed-point integers, 2**12 units per class, so rolling updates accumulate no rounding error.
_FRACTION_BITS = 12
_COUNTS = np.arange(FEATURE_BYTES + 1)
_TERMS = _COUNTS * np.log2(np.maximum(_COUNTS, 1))
_ENTROPY_DELTAS = np.diff(
    np.int32(_TERMS / _TERMS[-1] * ((ENTROPY_CLASSES - 1) << _FRACTION_BITS))
)
_PADDING = b"\xff" * FEATURE_BYTES  # This byte never occurs in UTF-8.


def rank_entropy_classes(docs: DataFrame, *, text_col: str = "text") -> np.ndarray:
    """Rank the `ENTROPY_CLASSES` by window count across the whole corpus, rarest first.

    Ties are broken by higher entropy, so even an empty corpus produces a ranking. Store the result
    with the digests: they are comparable only if built with the same ranking.
    """

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for rows in iter_slices(batch["text"], _SLICE_BYTES):
                classes = _compute_entropy_classes(
                    *_concat_with_padding(batch["text"][rows])
                )
                totals += np.bincount(classes, minlength=len(totals))
        yield pa.record_batch(
            [np.arange(ENTROPY_CLASSES), totals[:-1]], ["entropy", "n"]
        )

    counts = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        count_classes, "entropy long, n long"
    )
    count_by_class = dict(counts.groupBy("entropy").sum("n").collect())
    return np.argsort(
        sorted(range(ENTROPY_CLASSES), key=lambda c: (count_by_class.get(c, 0), -c))
    )


def digest(text: str | Column, entropy_ranks: np.ndarray) -> Column:
    """Compute a text's digest: a chain of Bloom filters, using `FILTER_BYTES` per ~4 kB of text.

    The digest depends only on the text and the `rank_entropy_classes` ranking, so equal texts have
    equal digests regardless of ids and other columns. Ties in rank go to the leftmost window. A text
    shorter than a window is a single feature, and a null or empty text has an empty digest.
    """
    ranks = np.append(entropy_ranks, ENTROPY_CLASSES).astype(np.uint16)

    def compute_digests(texts: pa.Array) -> pa.Array:
        data, bounds = _concat_with_padding(texts)
        classes = _compute_entropy_classes(data, bounds)
        popularity = np.bincount(sliding_argmin(ranks.take(classes), FEATURE_BYTES))
        features = np.flatnonzero(popularity >= _MIN_POPULARITY)
        features = features[classes[features] < ENTROPY_CLASSES]
        windows = [data[start : start + FEATURE_BYTES] for start in features.tolist()]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, windows), np.uint64)
        return _build_bloom_filter_chains(
            hashes, np.diff(np.searchsorted(features, bounds))
        )

    return text_udf(compute_digests, pa.binary(), _SLICE_BYTES)(sanitize_text(text))


def digest_similarity(first: Column, second: Column) -> Column:
    """Score the containment of the smaller digest in the larger one, from 0 to 1.

    Each filter of the smaller digest is scored against its best match in the other, by the fraction
    of shared bits beyond chance. Equal digests score 1, including empty or null ones; an empty digest
    scores 0 against any non-empty one.
    """

    def score_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_similarity, encode_utf8(left), encode_utf8(right)),
            pa.float64(),
        )

    return text_udf(score_pairs, pa.float64())(
        *(coalesce(d, lit(b"")) for d in (first, second))
    )


def _concat_with_padding(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their offsets, padding short texts and both buffer ends."""
    parts = [
        text and text.ljust(FEATURE_BYTES, _PADDING[:1]) for text in encode_utf8(texts)
    ]
    return b"".join([_PADDING, *parts, _PADDING]), len(_PADDING) + offsets(
        [len(part) for part in parts]
    )


def _compute_entropy_classes(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """Return each sliding window's entropy class, or `ENTROPY_CLASSES` if not within a single text."""
    codes = np.frombuffer(data, np.uint8)
    equal_before, equal_after = np.zeros((2, len(codes)), np.uint8)
    for distance in range(1, FEATURE_BYTES):
        equal = (codes[distance:] == codes[:-distance]).view(np.uint8)
        equal_before[distance:] += equal
        equal_after[:-distance] += equal
    deltas = _ENTROPY_DELTAS.take(equal_before)
    deltas[FEATURE_BYTES:] -= _ENTROPY_DELTAS.take(equal_after[:-FEATURE_BYTES])
    sums = np.cumsum(deltas, dtype=np.int32)[FEATURE_BYTES - 1 :]
    classes = ENTROPY_CLASSES - 1 - (sums >> _FRACTION_BITS)
    classes[bounds[:, None] - np.arange(1, FEATURE_BYTES)] = classes[[0, -1]] = (
        ENTROPY_CLASSES
    )
    return classes


def _build_bloom_filter_chains(
    hashes: np.ndarray, feature_counts: np.ndarray
) -> pa.Array:
    """Insert each text's features, in order, into the fewest evenly loaded Bloom filters."""
    filter_counts = -(-feature_counts // _FEATURES_PER_FILTER)
    chain_offsets = offsets(filter_counts)
    text_idx = np.repeat(np.arange(len(feature_counts)), feature_counts)
    feature_idx = concat_ranges(np.zeros_like(feature_counts), feature_counts)
    filter_idx = (
        chain_offsets[text_idx]
        + feature_idx * filter_counts[text_idx] // feature_counts[text_idx]
    )
    bits = np.zeros((chain_offsets[-1], _FILTER_BITS), bool)
    bits[
        filter_idx[:, None], (hashes[:, None] >> _BIT_SHIFTS) % np.uint64(_FILTER_BITS)
    ] = True
    return split_at(np.packbits(bits), chain_offsets * FILTER_BYTES)


def _compute_similarity(first: bytes, second: bytes) -> float:
    if first == second or not first or not second:
        return float(first == second)
    ordered = sorted(
        [first, second], key=lambda d: (int.from_bytes(d, "big").bit_count(), d)
    )
    small, large = (
        np.frombuffer(d, np.uint64).reshape(-1, FILTER_BYTES // 8) for d in ordered
    )
    large_bits = np.bitwise_count(large).sum(axis=1, dtype=float)
    weighted_sum = total_bits = 0.0
    for bloom_filter in small:
        bits = float(np.bitwise_count(bloom_filter).sum())
        expected_bits = bits * large_bits / _FILTER_BITS
        shared_bits = np.bitwise_count(bloom_filter & large).sum(axis=1)
        overlap = (shared_bits - expected_bits) / (
            np.minimum(bits, large_bits) - expected_bits
        )
        weighted_sum = weighted_sum + bits * max(overlap.max(), 0.0)
        total_bits = total_bits + bits
    return weighted_sum / total_bits
