"""Intermediate results materialized to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import configured, is_local
from ordermill.storage.files import Folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new, empty folder under `spark.checkpoint.dir` that lasts until the application ends."""
    folder = Folder(spark, f"{_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}").make()
    folder.discard_on_exit()
    return folder


def materialize(
    rows: DataFrame, partition_by: str | None = None, free_shuffles: bool = False
) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage like a checkpoint, but also allows column and partition pruning and
    lets Spark plan joins using the table's actual size. With `free_shuffles`, upstream shuffle
    files are deleted as soon as the write completes instead of at a later garbage collection.
    """
    spark = rows.sparkSession
    with configured(spark, {_SHUFFLE_CLEANUP: "true"} if free_shuffles else {}):
        return _write_and_read(rows, scratch_folder(spark, "table"), partition_by)


@contextmanager
def scratch_tables() -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    folders = []

    def write_table(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        folder = scratch_folder(rows.sparkSession, "table")
        folders.append(folder)
        return _write_and_read(rows, folder, partition_by)

    try:
        yield write_table
    finally:
        for folder in folders:
            folder.discard()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` to a scratch table that is deleted when the context exits."""
    with scratch_tables() as write_table:
        yield write_table(rows)


def _write_and_read(
    rows: DataFrame, folder: Folder, partition_by: str | None
) -> DataFrame:
    rows.write.parquet(folder.path, mode="append", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
