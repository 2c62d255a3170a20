"""Shared streaming utilities: exactly-once micro-batch processing and deduplication by key."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.storage.warehouse import Layout, Warehouse


class StreamJob(ABC):
    """Base class for streaming jobs whose micro-batches update warehouse tables.

    On restart, Spark replays the unfinished batch with the same rows and batch number. Every write
    is tied to that number, so a replay neither loses nor duplicates rows. The checkpoint is stored
    in the warehouse because batch numbers are only meaningful together with its tables.
    """

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the streaming DataFrame that `apply` consumes."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch to the tables. Batch numbers start at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job. It stops once caught up, unless `every` sets an interval."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.trigger(**trigger)
            .option(
                "checkpointLocation",
                f"{self.warehouse.folder.path}/_checkpoints/{self.name}",
            )
            .foreachBatch(lambda batch_df, batch_id: self.apply(batch_df, batch_id + 1))
            .start()
        )


def first_seen_layout(name: str, columns: str, key_cols: Sequence[str]) -> Layout:
    """Define an insert-only table with one row per key, partitioned by micro-batch."""
    return Layout(
        name, f"{columns}, batch_no bigint", partition_by="batch_no", bucket_by=key_cols
    )


def insert_new_keys(
    warehouse: Warehouse, layout: Layout, df: DataFrame, batch_no: int
) -> DataFrame:
    """Insert and return the rows whose key was not seen in an earlier batch. Keys must be unique.

    A replayed batch inserts only its missing rows, but returns all rows stored for that batch.
    """
    new_rows_df = warehouse.new_keys(layout, df)
    warehouse.append(layout, new_rows_df.selectExpr("*", f"{batch_no}L AS batch_no"))
    return warehouse.read(layout).filter(f"batch_no = {batch_no}")


def append_once(
    warehouse: Warehouse, layout: Layout, df: DataFrame, batch_no: int
) -> None:
    """Idempotently append a micro-batch to a table that has a `batch_no` column."""
    batch_df = df.selectExpr("*", f"{batch_no}L AS batch_no")
    warehouse.append_missing(layout, batch_df, f"batch_no = {batch_no}")
