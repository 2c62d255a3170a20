"""Score text quality with a factorisation machine (Rendle, ICDM 2010).

Each feature has a linear weight and a latent vector, and pairwise interactions are weighted by the
dot product of those vectors. The features are hashed words, structural text statistics and
hashed metadata.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    floor,
    lit,
    log2,
    pmod,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from ordermill.llm.columns import (
    bounded_sample,
    quoted_col,
    struct_array,
    sanitize_text,
    text_udf,
    with_fields,
)
from ordermill.llm.words import Words, encode_utf8, offsets, concat_ranges

_BYTE_CLASSES = [
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,",
    string.punctuation.encode().translate(None, b".,"),
    b"\n",
]

# The feature vector has three consecutive slot ranges: statistics, metadata and words.
_NUM_STATISTICS = len(_BYTE_CLASSES) + 5
_METADATA_SLOTS = 1 << 10
_WORD_SLOTS = 1 << 15
NUM_FEATURE_SLOTS = _NUM_STATISTICS + _METADATA_SLOTS + _WORD_SLOTS

_FEATURES_TYPE = pa.list_(pa.struct({"slot": pa.int32(), "value": pa.float32()}))
_BATCH_ROWS = 64
_LEARNING_RATE = 0.1
_DECAY = 1e-3


@dataclass(frozen=True)
class Features:
    """Sparse CSR feature matrix with no empty rows. Row `n` spans `bounds[n]:bounds[n + 1]`."""

    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def rows(self, row_indices: np.ndarray) -> "Features":
        row_sizes = np.diff(self.bounds)[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], row_sizes)
        return Features(
            offsets(row_sizes), self.slots[entry_indices], self.values[entry_indices]
        )


@dataclass
class QualityModel:
    """A factorisation machine on standardised features. `vectors` has one row per latent factor."""

    metadata: tuple[str, ...]
    examples: int
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray

    def standardised(self, features: Features) -> Features:
        values = (features.values - self.centres[features.slots]) / self.spreads[
            features.slots
        ]
        return Features(features.bounds, features.slots, np.clip(values, -5, 5))

    def log_odds(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds of being high quality, and its per-factor sums.

        Pairwise interactions are computed as (square of the sum - sum of the squares) / 2, which
        takes linear time in the number of features.
        """
        slots = features.slots
        values = features.values
        row_starts = features.bounds[:-1]
        factor_sums = np.array(
            [
                np.add.reduceat(factor[slots] * values, row_starts)
                for factor in self.vectors
            ]
        )
        squared_terms = np.square(self.vectors).sum(axis=0)[slots] * values**2
        unary_terms = np.add.reduceat(
            self.weights[slots] * values - squared_terms / 2, row_starts
        )
        return (
            self.bias
            + unary_terms
            + np.square(factor_sums).sum(axis=0, dtype=float) / 2,
            factor_sums,
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str,
    metadata: Sequence[str] = (),
    sample_size: int = 8000,
    factors: int = 8,
    steps: int = 300,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the model to a deterministic sample of at most `sample_size` labelled documents.

    `labels` must have the ID column and a `label_col` of 1 (good) or 0 (bad). Other label values,
    null IDs and IDs with no matching document are ignored. Multiple labels for an ID are averaged.
    `metadata` lists columns of `docs` to use as additional features. With no training examples,
    the model scores every document 0.5.
    """
    doc_id = quoted_col(id_col).cast("long").alias("doc_id")
    label = quoted_col(label_col).cast("double")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(doc_id)
        .agg(avg(label).alias("label"))
        .join(docs.select(doc_id), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(
        valid_labels, col("doc_id"), lit("all"), sample_size
    )
    training_data = (
        docs.select(
            doc_id,
            sanitize_text(text_col).alias("text"),
            _hash_metadata(docs, metadata).alias("tags"),
        )
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(
            F.min(
                text_udf(_extract_feature_lists, _FEATURES_TYPE)("text", "tags")
            ).alias("features")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    feature_lists = training_data["features"].combine_chunks()
    slots, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    features = Features(
        offsets(feature_lists.value_lengths().to_numpy()), slots, values
    )
    return _fit(
        features, training_data["label"].to_numpy(), tuple(metadata), factors, steps
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a `score` column with the probability that each row's full text is high quality.

    Rows are scored independently without a shuffle, so duplicates are preserved, IDs are ignored
    and empty input returns an empty DataFrame. Null text is scored as empty text, and null metadata
    is treated as a regular value. An existing `score` column is overwritten.
    """

    def score_batch(texts: pa.Array, tags: pa.Array) -> pa.Array:
        log_odds, _ = model.log_odds(model.standardised(_extract_features(texts, tags)))
        return struct_array(score=_logistic(log_odds))

    score_udf = text_udf(score_batch, pa.struct({"score": pa.float64()}))
    return with_fields(
        docs, score_udf(sanitize_text(text_col), _hash_metadata(docs, model.metadata))
    )


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash metadata values to feature slots, bucketing numbers by sign and log2 magnitude."""
    slots = []
    for name in metadata:
        value = quoted_col(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            number = value.cast("double")
            value = signum(number) * floor(log2(F.abs(number) + 1))
        slots.append(
            _NUM_STATISTICS + pmod(xxhash64(lit(name), value), lit(_METADATA_SLOTS))
        )
    return array(*slots).cast("array<long>")


def _extract_features(texts: pa.Array, tags: pa.Array) -> Features:
    encoded_texts = encode_utf8(texts)
    words = Words([text.lower() for text in encoded_texts])
    rows = np.arange(len(encoded_texts))
    hashes = words.hashes()
    word_rows = np.repeat(rows, words.counts)
    slots = (
        NUM_FEATURE_SLOTS
        - _WORD_SLOTS
        + (hashes % np.uint64(_WORD_SLOTS)).view(np.int64)
    )
    term_keys, term_counts = np.unique(
        word_rows * NUM_FEATURE_SLOTS + slots, return_counts=True
    )
    term_rows = term_keys // NUM_FEATURE_SLOTS
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.array([len(text) or 1 for text in encoded_texts])

    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
    byte_values = np.frombuffer(
        b"".join(text or b" " for text in encoded_texts), np.uint8
    )
    byte_counts = np.bincount(
        np.repeat(256 * rows, n_bytes) + byte_values, minlength=256 * len(rows)
    )
    statistics = [
        *(
            byte_counts.reshape(-1, 256)[:, list(byte_class)].sum(1) / n_bytes
            for byte_class in _BYTE_CLASSES
        ),
        np.bincount(term_rows, minlength=len(rows)) / n_words,
        np.bincount(term_rows, term_counts * (term_counts - 1.0), len(rows))
        / n_words**2,
        np.bincount(word_rows[1:][is_adjacent_repeat], minlength=len(rows)) / n_words,
        words.counts / n_bytes,
        np.log2(n_words) / 32,
    ]

    metadata_slots = tags.flatten().to_numpy().reshape(len(rows), -1)
    fixed_slots = np.hstack(
        [np.tile(np.arange(_NUM_STATISTICS), (len(rows), 1)), metadata_slots]
    )
    fixed_values = np.hstack(
        [np.column_stack(statistics), np.ones(metadata_slots.shape)]
    )
    term_offsets = np.searchsorted(term_rows, np.arange(len(rows) + 1))
    insert_positions = np.repeat(term_offsets[:-1], fixed_slots.shape[1])
    return Features(
        offsets(np.diff(term_offsets) + fixed_slots.shape[1]),
        np.insert(
            term_keys - term_rows * NUM_FEATURE_SLOTS,
            insert_positions,
            fixed_slots.ravel(),
        ),
        np.sqrt(
            np.insert(
                term_counts / n_words[term_rows], insert_positions, fixed_values.ravel()
            ),
            dtype=np.float32,
        ),
    )


def _extract_feature_lists(texts: pa.Array, tags: pa.Array) -> pa.Array:
    features = _extract_features(texts, tags)
    return pa.ListArray.from_arrays(
        features.bounds, struct_array(slot=features.slots, value=features.values)
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit(
    features: Features,
    labels: np.ndarray,
    metadata: tuple[str, ...],
    factors: int,
    steps: int,
) -> QualityModel:
    """Minimise the logistic loss with mini-batch AdaGrad."""
    rng = np.random.default_rng(0)
    params = np.zeros((1 + factors, NUM_FEATURE_SLOTS), np.float32)
    means = np.zeros(NUM_FEATURE_SLOTS, np.float32)
    scales = np.ones(NUM_FEATURE_SLOTS, np.float32)
    model = QualityModel(
        metadata, len(labels), 0.0, params[0], params[1:], means, scales
    )
    if not len(labels):
        return model
    statistics = features.values[features.slots < _NUM_STATISTICS].reshape(
        -1, _NUM_STATISTICS
    )
    means[:_NUM_STATISTICS], scales[:_NUM_STATISTICS] = (
        statistics.mean(0),
        statistics.std(0) + 0.02,
    )
    model.bias = float(np.log((labels.sum() + 0.1) / ((1 - labels).sum() + 0.1)))
    model.vectors[:] = rng.normal(0, 0.01, model.vectors.shape)

    squared_gradients = np.full_like(params, 1e-3)
    for _ in range(steps):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = model.standardised(features.rows(batch_indices))
        log_odds, factor_sums = model.log_odds(batch)
        errors = (_logistic(log_odds) - labels[batch_indices]) / _BATCH_ROWS
        row_sizes = np.diff(batch.bounds)
        linear_grads = np.repeat(errors.astype(np.float32), row_sizes) * batch.values
        cross_terms = (
            np.repeat(factor_sums, row_sizes, axis=1)
            - model.vectors[:, batch.slots] * batch.values
        )
        gradients = _DECAY * params
        gradients += [
            np.bincount(batch.slots, g, NUM_FEATURE_SLOTS)
            for g in (linear_grads, *(linear_grads * cross_terms))
        ]
        squared_gradients += gradients**2
        params -= _LEARNING_RATE * gradients / np.sqrt(squared_gradients)
        model.bias -= float(errors.sum())
    return model
