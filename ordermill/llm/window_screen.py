"""A Bloom filter over a benchmark's windows that rules out most documents in a single pass."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ordermill.llm.columns import SLICE_BYTES, iter_slices, text_udf
from ordermill.llm.words import Words, mixed, concat_ranges
from ordermill.operators.frames import aggregate

MAX_FILTER_BYTES = 64 << 20  # Capped because every task holds the filter in memory.
_NUM_PROBES = 12


def build_window_prefilter(
    items: DataFrame,
    split_words: Callable[[pa.Array], Words],
    window: int,
    filter_bytes: int,
) -> Callable[[Column], Column]:
    """Build a predicate that is true for every text containing a window from any item's `text`.

    A window is `window` consecutive words from `split_words`, or the entire item if it is shorter.
    False positives are rare when `filter_bytes` matches the total size of the items. The filter is
    capped at `MAX_FILTER_BYTES`; an undersized one gives more false positives but no false negatives.
    """
    blocks = np.zeros(-(-min(filter_bytes, MAX_FILTER_BYTES) // 8), np.int64)
    n_bits = np.uint64(64 * len(blocks))

    def compute_bit_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text_slices = (
            b["text"][rows]
            for b in batches
            for rows in iter_slices(b["text"], SLICE_BYTES)
        )
        for texts in text_slices:
            hashes = _window_hashes(split_words(texts), window)
            for _ in range(_NUM_PROBES):
                hashes = mixed(hashes)
                yield pa.record_batch({"bit": (hashes % n_bits).view(np.int64)})

    def might_contain_window(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        is_candidate = np.zeros(len(texts), bool)
        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        for hashes in _ngram_hashes(words, window):
            candidates = text_indices[: len(hashes)]
            for _ in range(_NUM_PROBES):
                hashes = mixed(hashes)
                bit_indices = (hashes % n_bits).view(np.int64)
                hits = np.flatnonzero(
                    (blocks[bit_indices >> 6] >> (bit_indices & 63)) & 1
                )
                candidates = candidates[hits]
                hashes = hashes[hits]
            is_candidate[candidates] = True
        return pa.array(is_candidate)

    nonzero_blocks = aggregate(
        items.select("text").mapInArrow(compute_bit_indices, "bit long"),
        ["int(bit div 64) AS block"],
        "bit_or(shiftleft(1L, int(bit % 64))) AS bits",
    ).toArrow()
    blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return text_udf(might_contain_window, pa.bool_())


def _ngram_hashes(words: Words, max_size: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams starting at each word, for each n from 1 to `max_size`."""
    ngram_hashes = word_hashes = words.hashes()
    for size in range(1, max_size + 1):
        yield ngram_hashes
        ngram_hashes = mixed(ngram_hashes[:-1] * np.uint64(31) + word_hashes[size:])


def _window_hashes(items: Words, window: int) -> np.ndarray:
    window_sizes = np.minimum(items.counts, window)
    window_hashes = []
    for size, ngram_hashes in enumerate(_ngram_hashes(items, window), 1):
        window_counts = np.where(window_sizes == size, items.counts - size + 1, 0)
        window_hashes.append(
            ngram_hashes[concat_ranges(items.firsts[:-1], window_counts)]
        )
    return np.concatenate(window_hashes)
