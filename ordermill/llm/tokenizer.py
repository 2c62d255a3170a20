"""Byte-level BPE that produces the same ids as the `tokenizers` library at a fraction of the cost.

Texts are pre-tokenized one batch at a time. Pre-tokens known to encode to a single token are looked
up; BPE merges are applied to the rest, once per distinct pre-token.
"""

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordermill.llm.merges import BYTE_TO_UNICODE, BpeMerges, bytes_to_vocab_string
from ordermill.llm.words import SPACE, encode_utf8, offsets, split_at

SLICE_BYTES = 4 << 20  # Large enough for most pre-tokens to recur within a slice.
_REMEMBERED_BYTES = 8 << 20

_LETTER, _DIGIT, _SYMBOL, _BLANK = range(4)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def find_whole_tokens(hf_tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map each vocabulary string that encodes to exactly its own token to that token's id.

    Vocabulary membership is not enough: higher-priority merges may split a string differently.
    """
    unicode_to_byte = {char: byte for byte, char in BYTE_TO_UNICODE.items()}
    model = hf_tokenizer.model
    return {
        vocab_string.translate(unicode_to_byte).encode("latin-1"): token_id
        for vocab_string, token_id in hf_tokenizer.get_vocab(
            with_added_tokens=False
        ).items()
        if [token.id for token in model.tokenize(vocab_string)] == [token_id]
    }


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or any(
            model[key]
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or not model["vocab"].keys() >= set(bytes_to_vocab_string(bytes(range(256))))
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Only byte-level BPE with the standard split pattern is supported."
        )


class ByteBpe:
    """A tokenizer loaded from a `tokenizers` JSON file, which only needs to exist on the driver.

    Special tokens are never added automatically, but are recognised when they appear in the text.
    """

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(str(path))
        config = json.loads(self._library.to_str())
        _require_plain_byte_bpe(config)
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._ascii_kinds = bytes(map(self._kind, range(128))) + bytes(128)
        self.dtype = np.dtype(
            "<u2" if max(self._library.get_vocab().values()) < 2**16 else "<u4"
        )
        self._merges = BpeMerges(self._library, config["model"]["merges"], self.dtype)

        # Cache of pre-tokens and their ids: whole tokens first, then recently merged pre-tokens.
        whole_tokens = find_whole_tokens(self._library) | special_tokens
        self._whole_tokens = len(whole_tokens)
        self._known = pa.array(whole_tokens, pa.large_binary())
        byte_offsets = np.arange(len(whole_tokens) + 1) * self.dtype.itemsize
        self._known_ids = split_at(
            np.fromiter(whole_tokens.values(), self.dtype).tobytes(), byte_offsets
        )

    def token_id(self, token: str) -> int:
        """Return the id of a vocabulary string, such as `<|endoftext|>`."""
        return self._library.get_vocab()[token]

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total token count and its count of whole tokens, which skip merging."""
        cache_indices, text_offsets = self._pre_tokens(texts)
        token_counts = (
            pc.binary_length(self._known_ids).to_numpy() // self.dtype.itemsize
        )
        is_whole = cache_indices < self._whole_tokens
        return np.diff(offsets(token_counts[cache_indices])[text_offsets]), np.diff(
            offsets(is_whole)[text_offsets]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        cache_indices, text_offsets = self._pre_tokens(texts)
        _, offsets_buffer, data_buffer = self._known_ids.take(cache_indices).buffers()
        token_offsets = (
            np.frombuffer(offsets_buffer, np.int64)[text_offsets] // self.dtype.itemsize
        )
        return np.frombuffer(data_buffer, self.dtype, token_offsets[-1]), token_offsets

    def _pre_tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache index of each pre-token and each text's offset into those indices."""
        encoded_texts = encode_utf8(texts)
        data = b"".join(encoded_texts)
        byte_offsets = offsets([len(text) for text in encoded_texts])
        split_points = np.flatnonzero(self._cuts(data, byte_offsets))
        pre_tokens = pc.dictionary_encode(split_at(data, split_points))
        cache_indices = self._entries(pre_tokens.dictionary)
        return cache_indices.take(pre_tokens.indices.to_numpy()), np.searchsorted(
            split_points, byte_offsets
        )

    def _entries(self, unique_pre_tokens: pa.Array) -> np.ndarray:
        """Return the cache index of each pre-token, encoding and caching any misses."""
        if self._known[self._whole_tokens :].nbytes > _REMEMBERED_BYTES:
            self._known = self._known[: self._whole_tokens]
            self._known_ids = self._known_ids[: self._whole_tokens]
        cache_indices = np.array(
            pc.index_in(unique_pre_tokens, self._known).fill_null(-1)
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_pre_tokens = unique_pre_tokens.take(misses)
        self._known = pa.concat_arrays([self._known, new_pre_tokens])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._merges.apply(new_pre_tokens)]
        )
        return cache_indices

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token boundaries over all byte offsets, including the end offset."""
        special_spans = [
            match.span()
            for start, end in pairwise(text_offsets.tolist())
            for match in self._special.finditer(data, start, end)
        ]
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[text_offsets] = hard_boundaries[
            np.array(special_spans, np.int64)
        ] = True
        byte_values = np.frombuffer(data, np.uint8)
        char_classes = self._kinds(data)
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before other text; a plain space attaches to that text.
        last_whitespace = (
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~hard_boundaries[1:-1]
        )
        boundaries[1:-1] &= ~(last_whitespace & (byte_values[:-1] == SPACE))
        while (
            is_continuation := last_whitespace & (byte_values[:-1] & 0xC0 == 0x80)
        ).any():
            last_whitespace = last_whitespace & ~is_continuation | np.roll(
                is_continuation, -1
            )
        boundaries[:-2] |= last_whitespace

        for start, end in map(re.Match.span, _CONTRACTION.finditer(data)):
            if (
                boundaries[start]
                and not hard_boundaries[start + 1]
                and not hard_boundaries[end - 1]
            ):
                boundaries[start + 1], boundaries[end] = False, True
        for start, end in special_spans:
            boundaries[start + 1 : end] = False
        return boundaries

    def _kinds(self, data: bytes) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        byte_values = np.frombuffer(data, np.uint8)
        char_classes = np.frombuffer(
            bytearray(data.translate(self._ascii_kinds)), np.uint8
        )
        non_ascii = np.flatnonzero(byte_values >= 0x80)
        code_points = np.frombuffer(
            byte_values[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        unique_code_points, inverse = np.unique(code_points, return_inverse=True)
        code_point_classes = np.array(
            [self._kind(cp) for cp in unique_code_points.tolist()], np.uint8
        )[inverse]
        char_classes[non_ascii] = code_point_classes[
            np.cumsum(byte_values[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def _kind(self, code_point: int) -> int:
        """Classify a code point using `tokenizers`, whose Unicode version may differ from Python's."""
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        examples = {_LETTER: "a", _DIGIT: "1", _SYMBOL: "!"}
        return next(
            (
                k
                for k, char in examples.items()
                if len(pre_tokenize(char + chr(code_point))) == 1
            ),
            _BLANK,
        )
