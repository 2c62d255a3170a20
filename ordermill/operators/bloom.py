"""A blocked Bloom filter stored as a table, so it does not have to fit on a single machine.

Each key sets a few bits in one 64-bit word. Building is an aggregation and probing is a join.
"""

from pyspark.sql import DataFrame

from ordermill.operators.frames import aggregate

FILTER_SCHEMA = "word bigint, bits bigint, word_count bigint"

# Tuned for a false positive rate of about 1%, using at most 3.2 bytes per key before compression.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 5


def _word_index_sql(key: str, word_count: int) -> str:
    return f"pmod(xxhash64({key}), {word_count}L)"


def _bit_mask_sql(key: str) -> str:
    positions = (
        f"int(shiftright(xxhash64({key}, 1), {6 * i}) & 63)"
        for i in range(_BITS_PER_KEY)
    )
    return " | ".join(f"shiftleft(1L, {position})" for position in positions)


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the values of `key`, with schema `FILTER_SCHEMA`."""
    word_count = df.count() // _KEYS_PER_WORD + 1024
    words = aggregate(
        df,
        [f"{_word_index_sql(key, word_count)} AS word"],
        f"bit_or({_bit_mask_sql(key)}) AS bits",
    )
    return words.selectExpr("*", f"{word_count}L AS word_count")


def probe_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is false only if the key is definitely not in the Bloom filter."""
    first_row = bloom_filter.first()
    word_expr = _word_index_sql(key, first_row.word_count if first_row else 1)
    return (
        df.selectExpr("*", f"{word_expr} AS word", f"{_bit_mask_sql(key)} AS wanted")
        .join(bloom_filter, "word", "left")
        .selectExpr(*df.columns, f"(bits & wanted) <=> wanted AS {flag_col}")
    )
