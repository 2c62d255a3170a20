"""Identifies languages with error-correcting output codes.

Each language has a codeword, and each bit has a logistic classifier on hashed character n-grams. A
text is assigned the language whose codeword is nearest by loss-weighted decoding (Escalera, Pujol
and Radeva, 2010), which tolerates a few misclassified bits.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.llm.columns import (
    bounded_sample,
    quoted_col,
    struct_array,
    sanitize_text,
    text_udf,
    with_fields,
)
from ordermill.llm.words import offsets

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_SLOT_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 128 << 10  # Small enough to fit in the CPU cache.
_POSITIONS_PER_BATCH = 4096
_WEIGHT_UNIT = 2.0**-10

_PASSAGE_PATTERN = (
    r"(?s)\p{L}.{0,31}\S{0,16}"  # Only a few words, to produce hard training examples.
)
_BATCH_ROWS = 512
_MIN_STEPS = 40
_LEARNING_RATE = 0.5

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `weights` has a column per bit. The code matrix `code` (values 1 and -1) and the decoding
    weights `trust` have a row per language.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities, weighting each bit's loss by its per-language accuracy."""
        pos_weights = self.trust * (self.code > 0)
        neg_weights = self.trust * (self.code < 0)
        losses = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        # Two codewords differ in half their bits, so the log-odds is twice the loss difference.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def build_codewords(num_classes: int) -> np.ndarray:
    """Build codewords from Hadamard matrix rows, any two of which differ in over half their bits.

    For up to five languages this is the exhaustive code: one bit for every binary split.
    """
    order = max((num_classes - 1).bit_length(), min(num_classes - 1, 4), 1)
    rows = np.array(sorted(range(2**order), key=int.bit_count)[:num_classes])
    return 1 - 2 * (
        np.bitwise_count(rows[:, None] & np.arange(1, 2**order)) % 2
    ).astype(int)


def train_language_model(
    docs: DataFrame,
    *,
    lang_col: str = "lang",
    sample_size: int = 4000,
    passages: int = 16,
    text_col: str = "text",
) -> LanguageModel:
    """Fit the model on a deterministic sample of at most `sample_size` documents.

    The sample is stratified evenly by language. Each document contributes up to `passages` short
    snippets, sampled from its entire text. Rows with a null language or no letters are ignored; if
    none remain, the model predicts `UNDETERMINED` for every text.
    """
    labeled_docs = docs.select(
        quoted_col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
    passages_sql = f"array_distinct(regexp_extract_all(text, r'{_PASSAGE_PATTERN}', 0))"
    shuffled_sql = f"sort_array(transform({passages_sql}, passage -> struct(xxhash64(passage), passage AS p)))"
    sample = (
        bounded_sample(labeled_docs, col("text"), col("lang"), sample_size)
        .selectExpr("lang", f"explode(slice({shuffled_sql}, 1, {passages}).p) AS text")
        .toArrow()
        .sort_by([("lang", "ascending"), ("text", "ascending")])
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    return _fit(
        sample["text"].combine_chunks(), labels, languages.tolist() or [UNDETERMINED]
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score_gap: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1 and `ambiguous` to every row, with no shuffle.

    Texts are not truncated. A prediction is ambiguous if the top two scores differ by less than
    `min_score_gap`, and ties go to the language that sorts first. A text that is null or has no
    letters is `UNDETERMINED` and ambiguous, with score 0. Rows are scored independently, so
    duplicates are preserved, ids are ignored and an empty input produces an empty result. Output
    columns overwrite input columns of the same name.
    """
    languages = pa.array([*model.languages, UNDETERMINED])
    # Integer sums are exact, so a text's score does not depend on the other texts in its batch.
    quantized_weights = np.rint(model.weights / _WEIGHT_UNIT).astype(np.int32)

    def predict(texts: pa.Array) -> pa.Array:
        ngrams = _CharNgrams(texts)
        probs = model.decode(ngrams.margins(quantized_weights) * _WEIGHT_UNIT)
        probs[~ngrams.has_letter | (model.languages == [UNDETERMINED])] = 0
        second_best, best = np.sort(np.pad(probs, [(0, 0), (0, 1)]))[:, -2:].T
        return struct_array(
            lang_pred=languages.take(
                np.where(best > 0, probs.argmax(axis=1), len(languages) - 1)
            ),
            score=best,
            ambiguous=best - second_best < min_score_gap,
        )

    return with_fields(
        docs, text_udf(predict, _PREDICTION_TYPE, _SLICE_BYTES)(sanitize_text(text_col))
    )


class _CharNgrams:
    """Hashed character n-grams of the lowercased words in a batch, including word boundaries.

    `slots[n]` holds the hash bucket of the n-gram of length `n + 1` at each position, or 0 if none.
    """

    def __init__(self, texts: pa.Array):
        padded = [f" {text.lower()} " for text in texts.to_numpy(zero_copy_only=False)]
        self.sizes = np.array([len(text) for text in padded])
        self._starts, length = offsets(self.sizes)[:-1], self.sizes.sum()
        joined = "".join(padded) + " " * _MAX_NGRAM_LENGTH
        codepoints = np.frombuffer(joined.encode("utf-32-le"), np.uint32)

        alphabet = np.flatnonzero(np.bincount(codepoints))
        category_lookup = np.zeros(alphabet[-1] + 1, np.uint8)
        category_lookup[alphabet] = [
            ord(unicodedata.category(chr(cp))[0]) for cp in alphabet.tolist()
        ]
        categories = category_lookup.take(codepoints)
        in_word = (categories == ord("L")) | (categories == ord("M"))
        self.has_letter = np.logical_or.reduceat(categories == ord("L"), self._starts)
        self.scales = (
            np.add.reduceat(in_word, self._starts, dtype=np.float32) + 1
        ) ** -0.5

        codepoints = codepoints * in_word + np.uint32(1)
        hashes = np.uint32(0)
        self.slots = []
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes + codepoints[offset : length + offset]) * _HASH_MULTIPLIER
            if offset < 2:
                valid = in_word[:length] | in_word[offset : length + offset]
            else:
                valid = valid & in_word[offset - 1 : length + offset - 1]
            self.slots.append((hashes >> np.uint32(32 - _SLOT_BITS)) * valid)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-odds of each code bit for each text."""
        starts = self._starts
        sums = np.zeros((len(self._starts), weights.shape[1]))
        for low in range(0, len(self.slots[0]), _POSITIONS_PER_BATCH):
            high = low + _POSITIONS_PER_BATCH
            texts = slice(
                np.searchsorted(starts, low, "right") - 1, np.searchsorted(starts, high)
            )
            position_scores = sum(
                weights.take(slots[low:high], axis=0) for slots in self.slots
            )
            local_starts = np.maximum(starts[texts] - low, 0)
            sums[texts] += np.add.reduceat(
                position_scores, local_starts, dtype=weights.dtype
            )
        return sums * self.scales[:, None]


def _fit(texts: pa.Array, labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Train the bit classifiers with AdaGrad, measuring accuracy on each batch before the update."""
    code = build_codewords(len(languages))
    weights = np.zeros((1 << _SLOT_BITS, code.shape[1]), np.float32)
    squared_gradients = np.full_like(weights, 1e-3)
    num_correct = np.ones(code.shape)
    order = np.random.default_rng(0).permutation(len(labels))
    num_steps = max(_MIN_STEPS, -(-len(labels) // _BATCH_ROWS)) if len(labels) else 0
    for batch_idx in np.resize(order, (num_steps, _BATCH_ROWS)):
        ngrams = _CharNgrams(texts.take(batch_idx))
        targets = code[labels[batch_idx]]
        margins = ngrams.margins(weights)
        np.add.at(num_correct, labels[batch_idx], margins * targets > 0)
        errors = (np.tanh(margins / 2) - targets) / 2 * ngrams.scales[:, None]
        ngram_errors = np.tile(
            np.repeat(errors.T, ngrams.sizes, axis=1), _MAX_NGRAM_LENGTH
        )
        slots, inverse = np.unique(np.concatenate(ngrams.slots), return_inverse=True)
        gradients = np.column_stack(
            [np.bincount(inverse, bit_errors) for bit_errors in ngram_errors]
        )
        squared_gradients[slots] += gradients**2
        weights[slots] -= _LEARNING_RATE * gradients / np.sqrt(squared_gradients[slots])
        weights[0] = 0
    return LanguageModel(
        languages, code, weights, num_correct / num_correct.sum(axis=1, keepdims=True)
    )
