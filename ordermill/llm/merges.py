"""Vectorized byte-level BPE merges over batches of pre-tokens."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordermill.llm.words import encode_utf8, offsets, split_at

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_TO_UNICODE = {
    byte: 0x100 + n for n, byte in enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES))
}

# Batched merging is quadratic in length, so longer pre-tokens use the tokenizer's heap-based BPE.
_MAX_BATCHED_PIECE_LENGTH = 32


def bytes_to_vocab_string(piece: bytes) -> str:
    """Convert bytes to their string representation in a byte-level vocabulary."""
    return piece.decode("latin-1").translate(BYTE_TO_UNICODE)


class BpeMerges:
    """Repeatedly merges the adjacent token pair that ranks first in `merges`."""

    def __init__(self, tokenizer: Tokenizer, merges: list[list[str]], dtype: np.dtype):
        vocab = tokenizer.get_vocab(with_added_tokens=False)
        self._library, self._dtype = tokenizer, dtype
        self._byte_ids = np.array(
            [vocab[char] for char in bytes_to_vocab_string(bytes(range(256)))]
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._joined = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

    def apply(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token as packed binary integers."""
        lengths = pc.binary_length(pieces).to_numpy()
        long_idx = np.flatnonzero(lengths > _MAX_BATCHED_PIECE_LENGTH)
        tokenized = (
            self._library.model.tokenize(bytes_to_vocab_string(p))
            for p in encode_utf8(pieces.take(long_idx))
        )
        encoded = [
            np.array([t.id for t in tokens], self._dtype).tobytes()
            for tokens in tokenized
        ]
        indices = [long_idx]
        chunks = [pa.array(encoded, pa.large_binary())]
        for piece_idx, ids in self._in_step(b"".join(encode_utf8(pieces)), lengths):
            bounds = np.arange(len(ids) + 1) * ids.shape[1] * self._dtype.itemsize
            indices.append(piece_idx)
            chunks.append(split_at(ids.astype(self._dtype).tobytes(), bounds))
        return pa.concat_arrays(chunks).take(np.argsort(np.concatenate(indices)))

    def _in_step(
        self, data: bytes, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pre-token indices and their token id matrix, grouped by final token count.

        All pre-tokens with `size` tokens take one vectorized merge step, then join the batch with
        `size - 1` tokens.
        """
        symbols = self._byte_ids[np.frombuffer(data, np.uint8)]
        starts = offsets(lengths)
        piece_idx = np.empty(0, np.int64)
        ids = np.empty((0, _MAX_BATCHED_PIECE_LENGTH), np.int64)
        for size in range(_MAX_BATCHED_PIECE_LENGTH, 0, -1):
            new_idx = np.flatnonzero(lengths == size)
            piece_idx = np.append(piece_idx, new_idx)
            ids = np.vstack([ids, symbols[starts[new_idx, None] + np.arange(size)]])
            if size == 1:
                break
            pairs = ids[:, :-1] << 32 | ids[:, 1:]
            ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # Unknown pairs have rank -1, which becomes the maximum value when viewed as unsigned.
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            best_rank = ranks[np.arange(len(ids)), merge_pos]
            can_merge = best_rank >= 0
            yield piece_idx[~can_merge], ids[~can_merge]
            piece_idx = piece_idx[can_merge]
            ids = ids[can_merge]
            merge_pos = merge_pos[can_merge]
            best_rank = best_rank[can_merge]
            ids = np.where(
                np.arange(size - 1) < merge_pos[:, None], ids[:, :-1], ids[:, 1:]
            )
            ids[np.arange(len(ids)), merge_pos] = self._joined[best_rank]
        yield piece_idx, ids
