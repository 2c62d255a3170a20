"""Many-to-one joins that split skewed keys across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.operators.frames import all_not_null


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with at most one row per join key. Null keys never match.

    Adaptive query execution broadcasts the lookup table if it is small at runtime, and otherwise
    splits skewed partitions of `rows`. Splitting only applies when both sides come directly from
    a shuffle, but a table just grouped by the join key would reuse its partitioning. Null-safe
    equality hashes the key differently, which forces the required shuffle.
    """
    aliases = {column: f"_{column}" for column in on}
    aliased_df = lookup_df.filter(all_not_null(on)).withColumnsRenamed(aliases)
    join_condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    return rows.join(aliased_df, expr(join_condition), how).drop(*aliases.values())


def matched(rows: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose join key exists in `other_df` (semi join). Both sides may be skewed."""
    return lookup_join(rows, other_df.selectExpr(*on).distinct(), on, "left_semi")


def unmatched(rows: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose join key is null or missing from `other_df` (anti join)."""
    return lookup_join(rows, other_df.selectExpr(*on).distinct(), on, "left_anti")


def mark_matched(
    rows: DataFrame, other_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true if the join key exists in `other_df` and null otherwise."""
    return lookup_join(
        rows, other_df.selectExpr(*on, f"true AS {flag_col}").distinct(), on
    )
