"""Salts duplicate rows so that hash partitioning can distribute them across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ordermill.operators.joins import matched, unmatched
from ordermill.storage.scratch import materialize

_MAX_ROWS_PER_SALT = 16  # An id with more rows than this is treated as a hot key.
_RUN_ROWS = 1024


def salt_duplicate_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Add a salt column `copy` such that only a few identical rows share each value.

    Unlike a random salt, it does not depend on partitioning or row order, so a retried task
    distributes its rows the same way. Only rows with hot keys, including null, are shuffled: they
    are collapsed to counts, then exploded again in chunks distributed across the cluster.
    """
    hashed_df = df.withColumn("id_hash", xxhash64(id_col))
    hot_keys = (
        hashed_df.groupBy("id_hash").count().filter(f"count > {_MAX_ROWS_PER_SALT}")
    )
    if hot_keys.isEmpty():
        return df.selectExpr("*", "0L AS copy")
    hot_keys = materialize(hot_keys)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_range_sql = f"sequence(run_start, least(run_start + {_RUN_ROWS}, count) - 1)"
    salted_df = (
        matched(hashed_df, hot_keys, ["id_hash"])
        .groupBy(*df.columns)
        .count()
        .selectExpr("*", f"explode(sequence(0, count - 1, {_RUN_ROWS})) AS run_start")
        .repartition(num_partitions, *df.columns, "run_start")
        .selectExpr(*df.columns, f"explode({salt_range_sql}) AS copy")
    )
    unsalted_df = unmatched(hashed_df, hot_keys, ["id_hash"]).selectExpr(
        *df.columns, "0L AS copy"
    )
    return unsalted_df.unionByName(salted_df)
