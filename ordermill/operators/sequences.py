"""Skew-resistant `lag` and `row_number` for groups of any size.

A standard window processes an entire group in one task. Here, rows are first range-partitioned
into even slices on the full sort key, which can split both groups and ties, and each window spans
a single slice. The `order_by` columns sort ascending and must be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermill.operators.frames import aggregate
from ordermill.storage.scratch import materialize


def _assign_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, str]:
    """Return the rows with their range partition ID in `slice`, and the per-slice window clause.

    The rows are materialized so that all consumers see the same partition IDs.
    """
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    window = f"OVER (PARTITION BY slice, {', '.join(group_by)} ORDER BY {', '.join(order_by)})"
    return (
        materialize(partitioned_df.selectExpr("*", "spark_partition_id() AS slice")),
        window,
    )


def with_previous(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the grouping and ordering columns, plus each ordering column's lag as `previous_*`."""
    columns = [*group_by, *order_by]
    sliced_df, window = _assign_slices(df.selectExpr(*columns), group_by, order_by)
    last_rows = aggregate(
        sliced_df, ["slice"], f"max(struct({', '.join(columns)})) AS last"
    )
    boundary_rows = last_rows.selectExpr(
        "last.*", "lead(slice) OVER (ORDER BY slice) AS slice", "false AS own"
    )
    return (
        sliced_df.selectExpr("*", "true AS own")
        .unionByName(boundary_rows)
        .selectExpr(
            "*",
            *(f"lag({column}) {window} AS previous_{column}" for column in order_by),
        )
        .filter("own")
        .drop("slice", "own")
    )


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group. Grouping keys must be non-null."""
    sliced_df, window = _assign_slices(df, group_by, order_by)
    slice_offsets = aggregate(
        sliced_df, ["slice", *group_by], "count(*) AS n"
    ).selectExpr(
        "slice",
        *group_by,
        f"sum(n) OVER (PARTITION BY {', '.join(group_by)} ORDER BY slice) - n AS start",
    )
    return sliced_df.join(slice_offsets, ["slice", *group_by]).selectExpr(
        *df.columns, f"start + row_number() {window} AS position"
    )
