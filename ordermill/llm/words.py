"""Array-based word tokenization for batches of texts, with supporting NumPy utilities."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = 0x20
_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def split_at(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split `data` at the ascending byte offsets in `bounds`, without copying it."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    values = values * _GOLDEN_RATIO
    return values ^ (values >> np.uint64(32))


def sliding_argmin(ranks: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of uint32 ranks."""
    keys = ranks.astype(np.uint64) << np.uint64(32)
    keys |= np.arange(len(ranks), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        keys = np.minimum(keys[:-step], keys[step:])
        current_size += step
    return (keys & np.uint64(2**32 - 1)).view(np.int64)


class Words:
    """A batch of texts tokenized on ASCII whitespace, with words indexed across the batch.

    Attributes:
        data: All words concatenated, each followed by one space.
        bounds: Byte offsets. Word `i` and its trailing space are `data[bounds[i]:bounds[i + 1]]`.
        firsts: Word offsets. Text `t` spans words `firsts[t]` to `firsts[t + 1]` (exclusive).
        counts: The number of words in each text.
    """

    def __init__(self, texts: list[bytes]):
        source = np.frombuffer(
            b" ".join([*texts, b""]).translate(_WHITESPACE_TO_SPACES), np.uint8
        )
        in_word = source != SPACE
        follows_word = np.roll(in_word, 1)
        data = source[in_word | follows_word]
        self.data = data.tobytes()
        self.bounds = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        self._word_starts = np.flatnonzero(in_word & ~follows_word)
        self._text_starts = offsets([len(text) + 1 for text in texts])
        self.firsts = np.searchsorted(self._word_starts, self._text_starts)
        self.counts = np.diff(self.firsts)

    def starts_in(self, text_index: int) -> np.ndarray:
        """Return the byte offset of each word in the original text at `text_index`."""
        word_slice = slice(self.firsts[text_index], self.firsts[text_index + 1])
        return self._word_starts[word_slice] - self._text_starts[text_index]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the space-separated words in each index range `[start, end)`."""
        data = self.data
        spans = zip(memoryview(self.bounds[starts]), memoryview(self.bounds[ends] - 1))
        return (data[start:end] for start, end in spans)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word's length and its first and last eight bytes."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds) - 1
        excess_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
        prefix = uint64_view[starts] << excess_bits >> excess_bits
        suffix = uint64_view[starts + np.maximum(lengths - 8, 0)] << excess_bits
        return mixed(mixed(prefix) + suffix + lengths.view(np.uint64))
