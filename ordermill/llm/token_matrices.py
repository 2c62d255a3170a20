"""Packs token ids into training matrices using best-fit decreasing (Ding et al., ICML 2024)."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.pieces import (
    SHARD_BYTES,
    sort_longest_first,
    chunk_and_shard_documents,
)
from ordermill.llm.tokenizer import ByteBpe
from ordermill.llm.words import encode_utf8, offsets, concat_ranges, split_at

_MATRIX_ROW_SCHEMA = pa.schema(
    {
        "matrix_id": pa.int64(),
        "row": pa.int32(),
        "n_tokens": pa.int32(),
        "id_bytes": pa.int32(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_starts": pa.list_(pa.int64()),
    }
)


class _FreeSpaceIndex:
    """Indexes open rows by free space, using a range-maximum segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = defaultdict(list)

    def add(self, row: int, free_space: int) -> None:
        self._rows[free_space].append(row)
        self._update(free_space, free_space)

    def take(self, required_space: int) -> tuple[int, int] | None:
        """Pop the best-fitting row and return it with its free space, or None if no row fits."""
        if self._largest[1] < required_space:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < required_space)
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        if not self._rows[free_space]:
            self._update(free_space, 0)
        return row, free_space

    def _update(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def pack_best_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each length in order to the fullest row it fits in, or a new row; return the row indices."""
    open_rows = _FreeSpaceIndex(capacity)
    assignments = []
    n_rows = 0
    for length in lengths:
        row, free_space = open_rows.take(length) or (n_rows, capacity)
        n_rows = max(n_rows, row + 1)
        open_rows.add(row, free_space - length)
        assignments.append(row)
    return assignments


def pack_matrices(
    docs: DataFrame,
    tokenizer: ByteBpe,
    *,
    width: int,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack each document's token ids, followed by `end_id`, into matrices of `width` columns.

    Only documents longer than a row are split, and no tokens are dropped. Each shard of about
    `shard_bytes` of text becomes one matrix, returned as one record per matrix row:

    - `matrix_id`, `row`, and `n_tokens`: the token count excluding padding, which also uses `end_id`.
    - `input_ids`, `position_ids`: `width` unsigned little-endian integers of `id_bytes` each.
      Positions restart at 0 for every segment, and are 0 in the padding.
    - `cu_seqlens`: cumulative segment lengths starting at 0, as used by variable-length attention.
    - `doc_ids`, `doc_starts`: each segment's document id and token offset within that document.

    A null or empty text yields only `end_id`. Every input row is packed, including duplicates and
    null ids; chunks of equal length are ordered by id. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    dtype = tokenizer.dtype if width <= 2**16 else np.dtype("<u4")
    chunk_dtype = tokenizer.dtype

    def pack_shard(shard: pa.Table) -> pa.Table:
        chunks = sort_longest_first(shard)
        row_indices = np.array(pack_best_fit(chunks["length"].to_pylist(), width))
        chunks = chunks.take(np.argsort(row_indices, kind="stable"))
        lengths = chunks["length"].to_numpy()
        segment_counts = np.bincount(row_indices)
        row_offsets = offsets(segment_counts)
        token_offsets = offsets(lengths)
        n_tokens = np.diff(token_offsets[row_offsets])
        token_mask = np.arange(width) < n_tokens[:, None]

        def pad_and_serialize(values: np.ndarray, pad_value: int) -> pa.Array:
            matrix = np.full(token_mask.shape, pad_value, dtype)
            matrix[token_mask] = values
            return split_at(
                matrix.tobytes(), np.arange(len(matrix) + 1) * matrix[0].nbytes
            )

        columns = [
            chunks["shard"][: len(segment_counts)],
            np.arange(len(segment_counts)),
            n_tokens,
            np.full(len(segment_counts), dtype.itemsize),
            pad_and_serialize(
                np.frombuffer(b"".join(encode_utf8(chunks["token_ids"])), chunk_dtype),
                end_id,
            ),
            pad_and_serialize(concat_ranges(np.zeros_like(lengths), lengths), 0),
            pa.array(
                [
                    token_offsets[start : end + 1] - token_offsets[start]
                    for start, end in pairwise(row_offsets)
                ]
            ),
            pa.ListArray.from_arrays(row_offsets, chunks["doc_id"]),
            pa.ListArray.from_arrays(row_offsets, chunks["start"]),
        ]
        return pa.table(columns, _MATRIX_ROW_SCHEMA.names).cast(_MATRIX_ROW_SCHEMA)

    shards = chunk_and_shard_documents(
        docs, tokenizer, width, end_id, shard_bytes, id_col, text_col
    )
    return shards.applyInArrow(pack_shard, from_arrow_schema(_MATRIX_ROW_SCHEMA))


def write_matrices(matrix_rows: DataFrame, path: str) -> DataFrame:
    """Write the output of `pack_matrices` to a new Parquet directory and read it back.

    Each matrix is stored in a single file, in row order. Spark only commits files from completed tasks.
    """
    matrix_rows.write.parquet(path, compression="zstd")
    return matrix_rows.sparkSession.read.schema(matrix_rows.schema).parquet(path)


def load_matrix(
    matrix_rows: DataFrame, matrix_id: int
) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Collect one shard-sized matrix to the driver as `(input_ids, position_ids, cu_seqlens)`."""
    table = matrix_rows.where(col("matrix_id") == matrix_id).toArrow().sort_by("row")
    if not table.num_rows:
        raise KeyError(f"There is no matrix {matrix_id}.")
    dtype = f"<u{table['id_bytes'][0]}"
    input_ids, position_ids = (
        np.frombuffer(b"".join(table[name].to_pylist()), dtype).reshape(
            table.num_rows, -1
        )
        for name in ("input_ids", "position_ids")
    )
    return input_ids, position_ids, table["cu_seqlens"].to_pylist()
