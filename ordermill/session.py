"""Spark session setup and performance tuning."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# No result depends on these settings; they only make the jobs faster.
SETTINGS = {
    # Split skewed join partitions, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has the statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load reuses the same few hundred generated classes for every delivery.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Target task size for large jobs. In a sort or hash table, rows take many times their stored size.
TASK_ROWS = 1_000_000
TASK_BYTES = 16 << 20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one given to spark-submit."""
    builder = SparkSession.builder.appName("ordermill").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def scale_partitions_for(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Scale the number of partitions with `row_count` to keep task size bounded.

    Existing settings that give smaller partitions are kept. The overrides apply only to what is
    computed within the `with` block.
    """
    settings = {}
    if row_count > TASK_ROWS:
        parse_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        )
        settings = {
            name: min(parse_bytes(spark.conf.get(name)), TASK_BYTES)
            for name in _PARTITION_SIZE_KEYS
        }
        settings[_SHUFFLE_PARTITIONS_KEY] = max(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), -(-row_count // TASK_ROWS)
        )
    return configured(spark, {name: str(value) for name, value in settings.items()})
