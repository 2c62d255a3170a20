"""Top-N, ranking and running totals that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermill.operators.frames import aggregate, all_not_null
from ordermill.operators.joins import lookup_join

# Each band (a log-scale bucket) spans under 1% of its values' magnitude, and 23,000 bands cover
# the full decimal range.
_BANDS_PER_LOG_UNIT = 128


def _over_clause(partition_by: Sequence[str], order_by: str = "") -> str:
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} {f'ORDER BY {order_by}' if order_by else ''})"


def top_per_key(
    df: DataFrame, group_by: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `place`.

    Spark also applies the limit before the shuffle, so a skewed key shuffles `n` rows per task.
    """
    return df.selectExpr(
        "*", f"row_number() {_over_clause(group_by, order_by)} AS place"
    ).filter(f"place <= {n}")


def first_per_key(df: DataFrame, group_by: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the first row according to the SQL ordering `order_by`."""
    return top_per_key(df, group_by, order_by, 1).drop("place")


def mark_first_per_key(
    df: DataFrame, group_by: Sequence[str], order_by: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true for the rows that `first_per_key` would keep.

    Rows are ranked within each input partition, then only the first row per partition and key is
    ranked globally. Salting by partition ID rather than by content also spreads exact duplicates.
    """
    local_window = _over_clause([*group_by, "_heat"], order_by)
    global_window = _over_clause([*group_by, "IF(_won_heat, -1, _heat)"], order_by)
    return (
        df.selectExpr("*", "spark_partition_id() AS _heat")
        .selectExpr("*", f"row_number() {local_window} = 1 AS _won_heat")
        .selectExpr(
            *df.columns, f"_won_heat AND row_number() {global_window} = 1 AS {flag_col}"
        )
    )


def rank_top_per_key(
    df: DataFrame,
    group_by: Sequence[str],
    measure: str,
    tiebreaker: str,
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group by `measure`, with their rank in `rank_col`.

    Any row that outranks a top-N row is also in the top N, so ranking after the limit is exact.
    """
    top_df = top_per_key(df, group_by, f"{measure} DESC, {tiebreaker}", n)
    rank_expr = f"CAST(rank() {_over_clause(group_by, f'{measure} DESC')} AS bigint) AS {rank_col}"
    return top_df.selectExpr(*df.columns, rank_expr)


def running_totals(
    df: DataFrame,
    value_col: str,
    measures: dict[str, str],
    group_by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Compute running totals of additive aggregates per group, ordered by a numeric column.

    Returns one row per group and distinct value of `value_col`, excluding nulls. Each measure `m`
    produces `m` (total at this value), `m_before` (total of preceding values) and `m_overall`.

    Rows with equal values are aggregated first. The values are then bucketed into narrow
    logarithmic bands that are summed in parallel, so only the band subtotals pass through a
    group-wide window.
    """
    direction = "DESC" if descending else "ASC"
    band_expr = f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BANDS_PER_LOG_UNIT}) AS _band"
    band_keys = [*group_by, "_band"]
    total_exprs = (f"{expression} AS {name}" for name, expression in measures.items())
    non_null_df = df.filter(all_not_null([*group_by, value_col]))
    value_totals = aggregate(
        non_null_df, [*group_by, value_col], *total_exprs
    ).selectExpr("*", band_expr)

    group_window = _over_clause(group_by, f"_band {direction}")
    subtotal_exprs = (f"sum({name}) AS {name}" for name in measures)
    band_offsets = aggregate(value_totals, band_keys, *subtotal_exprs).selectExpr(
        *band_keys,
        *(f"sum({name}) {group_window} - {name} AS {name}_offset" for name in measures),
        *(
            f"sum({name}) {_over_clause(group_by)} AS {name}_overall"
            for name in measures
        ),
    )
    band_window = _over_clause(band_keys, f"{value_col} {direction}")
    return value_totals.join(band_offsets, band_keys, "left").selectExpr(
        *group_by,
        value_col,
        *measures,
        *(
            f"{name}_offset + sum({name}) {band_window} - {name} AS {name}_before"
            for name in measures
        ),
        *(f"{name}_overall" for name in measures),
    )


def descending_ranks(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Return each distinct value with its rank: one plus the number of rows with a higher value."""
    running_counts = running_totals(df, value_col, {"n": "count(*)"}, descending=True)
    return running_counts.selectExpr(value_col, f"n_before + 1 AS {rank_col}")


def with_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a rank by descending `value_col`. Materialize `df` first, as it is read several times."""
    return lookup_join(df, descending_ranks(df, value_col, rank_col), [value_col])


def lower_medians(df: DataFrame, value_col: str, group_by: Sequence[str]) -> DataFrame:
    """Return the exact lower `median` of `value_col` and the `group_size` for each group."""
    return (
        running_totals(df, value_col, {"n": "count(*)"}, group_by)
        .filter("(n_overall + 1) div 2 BETWEEN n_before + 1 AND n_before + n")
        .selectExpr(*group_by, f"{value_col} AS median", "n_overall AS group_size")
    )
