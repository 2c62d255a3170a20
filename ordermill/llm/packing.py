"""Pack documents into sequences with approximately equal training cost."""

import heapq
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.pieces import (
    SHARD_BYTES,
    sort_longest_first,
    chunk_and_shard_documents,
)
from ordermill.llm.tokenizer import ByteBpe
from ordermill.llm.words import encode_utf8, offsets, split_at

_PLACEMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "cost": pa.float64(),
        "token_ids": pa.binary(),
    }
)


def training_cost(length: int | np.ndarray, hidden_size: int) -> float | np.ndarray:
    """Estimate the training cost of a segment that attends only to itself.

    The unit is the dense-layer cost of one token. For n tokens, a transformer layer of hidden size
    d takes about 24 * d^2 * n FLOPs in its dense layers and 4 * d * n^2 in attention.
    """
    return length + length**2 / (6 * hidden_size)


def assign_balanced_sequences(
    lengths: Sequence[int], capacity: int, cost_fn: Callable[[int], float]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily assign each chunk, longest first, to the lowest-cost sequence that can fit it.

    Uses the minimum number of sequences needed to hold all tokens. A chunk that fits in none is
    split to fill the sequence with the most free space, and the remainder is requeued.
    Yields (chunk index, start within the chunk, length, sequence index, offset in the sequence).
    """
    pending = [(-length, chunk_idx, 0) for chunk_idx, length in enumerate(lengths)]
    heapq.heapify(pending)
    cost_heap = [(0.0, seq_idx, 0) for seq_idx in range(-(-sum(lengths) // capacity))]
    fill_heap: list[tuple[int, float, int]] = (
        []
    )  # Sequences too full for the current chunk.
    while pending:
        neg_length, chunk_idx, start = heapq.heappop(pending)
        length = -neg_length
        while fill_heap and fill_heap[0][0] + length <= capacity:
            seq_length, seq_cost, seq_idx = heapq.heappop(fill_heap)
            heapq.heappush(cost_heap, (seq_cost, seq_idx, seq_length))
        if cost_heap:
            seq_cost, seq_idx, seq_length = heapq.heappop(cost_heap)
        else:
            seq_length, seq_cost, seq_idx = heapq.heappop(fill_heap)
            free_space = capacity - seq_length
            heapq.heappush(
                pending, (free_space - length, chunk_idx, start + free_space)
            )
            length = free_space
        yield chunk_idx, start, length, seq_idx, seq_length
        heapq.heappush(
            fill_heap, (seq_length + length, seq_cost + cost_fn(length), seq_idx)
        )


def pack_balanced(
    docs: DataFrame,
    tokenizer: ByteBpe,
    *,
    capacity: int,
    end_id: int,
    hidden_size: int = 768,
    shard_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack each document's token IDs plus `end_id` into sequences of at most `capacity` tokens.

    Each shard of about `shard_bytes` of text is packed by `assign_balanced_sequences` using the
    `training_cost` for `hidden_size`. Total padding per shard is less than one sequence.

    Returns one row per chunk: `doc_id`; `start` and `length` within the document's `doc_tokens`;
    `sequence_id` (unique, not consecutive) and the `offset` in that sequence; `cost`; and
    `token_ids` as little-endian uint32 values. Every token belongs to exactly one chunk.

    Null or empty text produces only `end_id`, and long text spans multiple sequences. Every input
    row is packed, including duplicates and rows with null IDs. Ties in chunk length are broken by
    document ID, and ties in sequence cost by sequence index. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    cost_fn = partial(training_cost, hidden_size=hidden_size)
    token_dtype = tokenizer.dtype

    def pack_shard(shard: pa.Table) -> pa.Table:
        chunks = sort_longest_first(shard)
        placements = assign_balanced_sequences(
            chunks["length"].to_pylist(), capacity, cost_fn
        )
        chunk_idx, start, length, seq_idx, offset = np.array(sorted(placements)).T
        token_ids = np.frombuffer(
            b"".join(encode_utf8(chunks["token_ids"])), token_dtype
        )
        columns = [
            chunks["doc_id"].take(chunk_idx),
            chunks["start"].to_numpy()[chunk_idx] + start,
            length,
            chunks["doc_tokens"].take(chunk_idx),
            (chunks["shard"][0].as_py() << 32) + seq_idx,
            offset,
            cost_fn(length),
            split_at(token_ids.astype("<u4").tobytes(), 4 * offsets(length)),
        ]
        return pa.table(columns, _PLACEMENT_SCHEMA.names).cast(_PLACEMENT_SCHEMA)

    shards = chunk_and_shard_documents(
        docs, tokenizer, capacity, end_id, shard_bytes, id_col, text_col
    )
    return shards.applyInArrow(pack_shard, from_arrow_schema(_PLACEMENT_SCHEMA))
