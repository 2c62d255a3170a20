"""Deterministic stratified sampling with a fixed sample size per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermill.operators.frames import aggregate
from ordermill.operators.ranking import top_per_key
from ordermill.storage.scratch import materialize


def sample_per_key(
    df: DataFrame, group_by: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per group without replacement, adding `sample_no` and `group_size`.

    Each row is assigned a random arrival time and the earliest rows are selected. The times are
    derived from hashes, so row order and retries do not affect the sample. Duplicate rows would
    share a hash, so they are counted instead, and their earliest arrival times are cumulative
    sums of interarrival times: with `k` copies remaining, the next is exponential with rate `k`.
    """
    columns = df.columns
    columns_sql = ", ".join(columns)
    row_counts = materialize(aggregate(df, columns, "count(*) AS copies"))
    uniform_expr = f"(shiftrightunsigned(xxhash64({seed}L, {columns_sql}, copy), 11) + 1) / pow(2, 53)"
    interval_expr = f"-ln({uniform_expr}) / (copies - copy)"
    interval_array_expr = f"transform(sequence(0, least(copies, {sample_size}) - 1), copy -> {interval_expr})"
    arrival_times = (
        row_counts.selectExpr(*columns, f"{interval_array_expr} AS gaps")
        .selectExpr("*", "explode(sequence(1, size(gaps))) AS copy")
        .selectExpr(
            *columns,
            "aggregate(slice(gaps, 1, copy), 0D, (sum, gap) -> sum + gap) AS due",
        )
    )
    sampled_df = top_per_key(
        arrival_times, group_by, f"due, {columns_sql}", sample_size
    )
    group_sizes = aggregate(row_counts, group_by, "sum(copies) AS group_size")
    return sampled_df.join(group_sizes, list(group_by)).selectExpr(
        *columns, "place AS sample_no", "group_size"
    )
