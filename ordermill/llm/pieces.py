"""Tokenize documents, split them into chunks that fit a sequence, and shard them for packing."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from ordermill.llm.columns import (
    count_shards,
    quoted_col,
    struct_array,
    sanitize_text,
    text_udf,
)
from ordermill.llm.copies import salt_duplicate_rows
from ordermill.llm.tokenizer import SLICE_BYTES, ByteBpe
from ordermill.llm.words import offsets, concat_ranges, split_at

SHARD_BYTES = 4 << 20

_CHUNKED_DOC_TYPE = pa.struct(
    {"doc_tokens": pa.int64(), "pieces": pa.list_(pa.binary())}
)


def chunk_and_shard_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int,
    end_id: int,
    shard_bytes: int,
    id_col: str,
    text_col: str,
) -> GroupedData:
    """Tokenize documents into chunks of at most `capacity` tokens, grouped by `shard`.

    `end_id` is appended to each document before splitting. Each chunk has `doc_id`, `doc_tokens`,
    `start`, `length` and `token_ids` (raw `tokenizer.dtype` values). Chunks are hash-partitioned
    individually to avoid skew from long documents, duplicate texts or duplicate rows, so no shard
    holds much more than the tokens for `shard_bytes` of text.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    bytes_per_token = tokenizer.dtype.itemsize

    def tokenize_and_chunk(texts: pa.Array) -> pa.Array:
        token_ids, doc_offsets = tokenizer.encode(texts)
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
        doc_tokens = np.diff(doc_offsets) + 1
        chunk_counts = -(-doc_tokens // capacity)
        starts = np.repeat(offsets(doc_tokens)[:-1], chunk_counts)
        starts += capacity * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunks = split_at(
            token_ids.tobytes(), np.append(starts, len(token_ids)) * bytes_per_token
        )
        return struct_array(
            doc_tokens=doc_tokens,
            pieces=pa.ListArray.from_arrays(offsets(chunk_counts), chunks),
        )

    text_df = docs.select(
        quoted_col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    num_shards = count_shards(docs, text_col, shard_bytes)
    return (
        salt_duplicate_rows(text_df, "doc_id")
        .select(
            "doc_id",
            "copy",
            text_udf(tokenize_and_chunk, _CHUNKED_DOC_TYPE, SLICE_BYTES)("text").alias(
                "tokens"
            ),
        )
        .selectExpr(
            "doc_id",
            "copy",
            "tokens.doc_tokens",
            "posexplode(tokens.pieces) AS (n, token_ids)",
        )
        .selectExpr(
            f"pmod(xxhash64(doc_id, copy, n, token_ids), {num_shards}) AS shard",
            "doc_id",
            "doc_tokens",
            f"bigint(n) * {capacity} AS start",
            f"length(token_ids) div {bytes_per_token} AS length",
            "token_ids",
        )
        .groupBy("shard")
    )


def sort_longest_first(chunks: pa.Table) -> pa.RecordBatch:
    """Sort a shard's chunks by descending length, breaking ties independently of input order."""
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "token_ids")
    ]
    return (
        chunks.sort_by([("length", "descending"), *tiebreakers])
        .combine_chunks()
        .to_batches()[0]
    )
