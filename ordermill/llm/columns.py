"""Column expressions and DataFrame transformations shared by the text operators."""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    create_map,
    desc,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

MAX_ID = 2**63 - 1
SLICE_BYTES = 1 << 20
_ROW_BYTES = 256  # Per-row overhead, so that a slice of empty texts is bounded too.


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def sanitize_text(text: str | Column) -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    column = quoted_col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Return a non-null, sortable composite key (`id`, `variant`), even for null or duplicate ids."""
    doc_id = quoted_col(id_col).cast("long")
    text_hash = shiftrightunsigned(xxhash64(sanitize_text(text_col)), 1)
    return [
        coalesce(doc_id, lit(MAX_ID)).alias("id"),
        when(doc_id.isNull(), text_hash)
        .otherwise(bitwise_not(text_hash))
        .alias("variant"),
    ]


def wrap_with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the `document_key` and nest all input columns in a `doc` struct to avoid name clashes."""
    return docs.select(*document_key(id_col, text_col), F.struct("*").alias("doc"))


def unwrap_keyed_rows(df: DataFrame, struct: Column) -> DataFrame:
    """Restore the input columns nested by `wrap_with_key` and add the fields of `struct`."""
    names = df.schema["doc"].dataType.names
    return _select_with_struct_fields(
        df, {name: col("doc")[name].alias(name) for name in names}, struct
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing existing columns with the same names."""
    return _select_with_struct_fields(
        df, {name: quoted_col(name) for name in df.columns}, struct
    )


def _select_with_struct_fields(
    df: DataFrame, columns: dict[str, Column], struct: Column
) -> DataFrame:
    # Expanding the struct with a generator keeps downstream filters from re-evaluating it.
    fields = inline(F.array(struct))
    new_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(columns[name] for name in columns if name.lower() not in new_names), fields
    )


def count_shards(docs: DataFrame, text_col: str, shard_bytes: int) -> int:
    """Return the number of shards needed for about `shard_bytes` of text per shard."""
    total_bytes = docs.select(
        F.sum(octet_length(sanitize_text(text_col)) + 16)
    ).first()[0]
    return math.ceil((total_bytes or 1) / shard_bytes)


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices that each hold about `max_bytes` of text, plus at most one longer text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    slice_starts = np.flatnonzero(
        np.diff(end_offsets // max_bytes, prepend=-1)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*slice_starts, len(texts)]))


def text_udf(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF over bounded slices of a `sanitize_text` column and any others."""

    def apply_in_slices(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        chunks = [
            func(texts[rows], *(array[rows] for array in extra_arrays)).cast(
                return_type
            )
            for rows in iter_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    return arrow_udf(apply_in_slices, from_arrow_type(return_type))


def struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def bounded_sample(
    df: DataFrame, key: Column, stratum: Column, max_rows: int
) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` distinct rows, balanced across strata.

    Rows are sampled by a hash of `key`. A filter first reduces them to about `max_rows`, so the
    final sort and limit process only sample-sized data, however large the input is.
    """
    strata = df.groupBy(stratum.alias("stratum")).count()
    counts = strata.orderBy(desc("count"), "stratum").limit(max_rows).collect()
    if not counts:
        return df.limit(0)
    count_by_stratum = create_map(*(lit(value) for pair in counts for value in pair))
    expected_rank = pmod(xxhash64(key), lit(2**40)) / 2**40 * count_by_stratum[stratum]
    sampled_df = df.where(expected_rank <= max_rows / len(counts)).distinct()
    return sampled_df.orderBy(expected_rank).limit(max_rows)
