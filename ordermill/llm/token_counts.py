"""Exact token counting with a fast path for whole tokens."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermill.llm.columns import struct_array, sanitize_text, text_udf, with_fields
from ordermill.llm.tokenizer import SLICE_BYTES, ByteBpe

_TOKEN_COUNTS_TYPE = pa.struct(
    {"n_bytes": pa.int64(), "n_tokens": pa.int64(), "n_whole_tokens": pa.int64()}
)


def count_tokens(
    docs: DataFrame, tokenizer: ByteBpe, *, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `n_whole_tokens` to every row, in one pass with no shuffle.

    The tokenizer precomputes which vocabulary strings encode to a single token. Pre-tokens that
    match one count as one token (`n_whole_tokens`); BPE merges are applied only to the rest.

    Null and empty texts have zero counts, and long texts are never truncated. Rows are processed
    independently, so duplicates are preserved and ids are ignored. Existing columns with the output
    names are overwritten. Empty input returns an empty DataFrame.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        n_tokens, n_whole_tokens = tokenizer.count(texts)
        return struct_array(
            n_bytes=pc.binary_length(texts),
            n_tokens=n_tokens,
            n_whole_tokens=n_whole_tokens,
        )

    return with_fields(
        docs,
        text_udf(count_batch, _TOKEN_COUNTS_TYPE, SLICE_BYTES)(sanitize_text(text_col)),
    )
