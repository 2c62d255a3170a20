"""A catalog database of Parquet tables under a single root directory."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.text import quoted
from ordermill.storage.files import Folder
from ordermill.storage.scratch import scratch_folder
from ordermill.storage.swaps import Swap, complete_pending_swaps

_BUCKETS_MARKER = "_buckets_"


@dataclass(frozen=True)
class Layout:
    """A table's schema and storage layout. `bucket_by` must be nearly unique to avoid bucket skew.

    If `files_of` is set, the table reads the named table's data files with a different schema.
    """

    name: str
    columns: str
    partition_by: str | None = None
    bucket_by: Sequence[str] = ()
    properties: dict[str, str] = field(default_factory=dict)
    files_of: str | None = None

    @property
    def folder_name(self) -> str:
        return self.files_of or self.name


class Warehouse:
    """The database that jobs write to. It never deletes data files and assumes a single writer.

    All state is stored under the root directory, so a new session sees the same tables with or
    without a metastore. Keyed tables are bucketed by their key, so joins on that key do not
    shuffle the stored rows. The number of `buckets` is fixed when the warehouse is first opened
    and defaults to one per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str = "shop",
        buckets: int | None = None,
    ):
        self.spark = spark
        self.database = database
        self.folder = Folder(spark, location).make()
        self._created: dict[str, Layout] = {}
        self._open_database()
        self.buckets = self._settle_buckets(
            buckets or spark.sparkContext.defaultParallelism
        )
        self.recover()

    @classmethod
    def temporary(cls, spark: SparkSession, buckets: int | None = None) -> Warehouse:
        """Create an empty warehouse that is deleted on application exit."""
        location = scratch_folder(spark, "warehouse").path
        warehouse = cls(spark, location, f"temporary_{uuid.uuid4().hex}", buckets)
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(warehouse._leave_catalog)
        return warehouse

    def reopened(self) -> Warehouse:
        """Return a new instance of this warehouse, initialized from persisted state only."""
        return Warehouse(self.spark, self.folder.path, self.database)

    def recover(self) -> None:
        """Complete any file swaps left pending by an interrupted job."""
        if complete_pending_swaps(self.folder):
            for table in self.spark.catalog.listTables(self.database):
                if table.tableType == "EXTERNAL":
                    self.spark.catalog.refreshTable(self.qualified(table.name))
            self._created.clear()

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.database}`.`{name}`"

    def table(self, name: str) -> DataFrame:
        """Return an existing table or view by name."""
        return self.spark.table(self.qualified(name))

    def create(self, layout: Layout) -> None:
        """Create a table if it does not exist, registering any data already at its location."""
        if layout.name in self._created:
            return
        folder = self.folder / layout.folder_name
        folder_existed = folder.exists()
        clauses = ["USING parquet", f"LOCATION {quoted(folder.make().path)}"]
        if layout.partition_by:
            clauses.append(f"PARTITIONED BY ({layout.partition_by})")
        if layout.bucket_by:
            key = ", ".join(layout.bucket_by)
            clauses.append(
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
            )
        if layout.properties:
            properties = (
                f"{quoted(k)} = {quoted(v)}" for k, v in layout.properties.items()
            )
            clauses.append(f"TBLPROPERTIES ({', '.join(properties)})")
        name = self.qualified(layout.name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({layout.columns}) {' '.join(clauses)}"
        )
        self._created[layout.name] = layout
        if folder_existed:
            self._rescan(layout)

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def read(self, layout: Layout) -> DataFrame:
        """Read a table, returning an empty DataFrame if nothing has been written yet."""
        self.create(layout)
        return self.table(layout.name)

    def read_stream(self, layout: Layout) -> DataFrame:
        """Read a table as a stream of appended rows."""
        self.create(layout)
        return self.spark.readStream.table(self.qualified(layout.name))

    def aligned(self, layout: Layout, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the table's buckets, so key joins do not shuffle the table."""
        return (
            df.repartition(self.buckets, *layout.bucket_by) if layout.bucket_by else df
        )

    def new_keys(self, layout: Layout, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the table. `df` must have unique keys."""
        return self.other_keys(layout, df, self.read(layout))

    def other_keys(
        self, layout: Layout, df: DataFrame, existing_df: DataFrame
    ) -> DataFrame:
        """Return the rows of `df` whose key is not in `existing_df`.

        The result matches the table's bucketing, so appending it needs no further shuffle.
        """
        join_keys = list(layout.bucket_by)
        existing_keys_df = existing_df.selectExpr(*join_keys, "true AS _known")
        # Spark would push an anti join below the repartition, and might then shuffle the table.
        joined_df = self.aligned(layout, df).join(existing_keys_df, join_keys, "left")
        return joined_df.filter("_known IS NULL").drop("_known")

    def append(self, layout: Layout, df: DataFrame) -> None:
        """Append `df` to a table, matching columns by name."""
        df = self.aligned(layout, df.selectExpr(*self.read(layout).columns))
        df.write.insertInto(self.qualified(layout.name))
        self._refresh(layout)

    def append_missing(
        self, layout: Layout, df: DataFrame, condition: str = "true"
    ) -> None:
        """Idempotently append the rows missing from a table, preserving duplicate counts.

        All rows of `df` must satisfy `condition`. If no stored row does, the comparison is skipped.
        """
        existing_df = self.read(layout).filter(condition)
        if not existing_df.isEmpty():
            df = df.selectExpr(*existing_df.columns).exceptAll(existing_df)
        self.append(layout, df)

    def fill_once(self, layout: Layout, df: DataFrame) -> bool:
        """Run a keyed table's initial load unless already done, and return whether it ran."""
        marker = f"_filled_{layout.name}"
        if (self.folder / marker).exists():
            return False
        self.append(layout, self.new_keys(layout, df))
        self.folder.mark(marker)
        return True

    def replace(self, layout: Layout, df: DataFrame) -> DataFrame:
        """Overwrite an unbucketed table's entire directory with `df`, and return the table."""
        swap, name = Swap(self.folder), layout.folder_name
        conformed_df = df.to(self.read(layout).schema)
        conformed_df.write.parquet(
            (swap.staged / name).path, partitionBy=layout.partition_by
        )
        self.commit(layout, swap, [name], {name: name})
        return self.read(layout)

    def commit(
        self,
        layout: Layout,
        swap: Swap,
        to_archive: Iterable[str],
        to_publish: Mapping[str, str],
    ) -> None:
        """Commit a swap of a table's files and refresh its catalog metadata."""
        swap.commit(to_archive, to_publish)
        self.create(layout)
        self._rescan(layout)

    def _rescan(self, layout: Layout) -> None:
        if layout.partition_by:
            self.spark.sql(
                f"REPAIR TABLE {self.qualified(layout.name)} SYNC PARTITIONS"
            )
        self._refresh(layout)

    def _refresh(self, layout: Layout) -> None:
        """Refresh every table that shares this layout's data files.

        Spark only refreshes the cached file listing for the table and session used for the write.
        """
        for other in list(self._created.values()):
            if other.folder_name == layout.folder_name:
                self.spark.catalog.refreshTable(self.qualified(other.name))

    def _open_database(self) -> None:
        if not self.spark.catalog.databaseExists(self.database):
            self.spark.sql(
                f"CREATE DATABASE `{self.database}` LOCATION {quoted(self.folder.path)}"
            )
            return
        details = dict(self.spark.sql(f"DESCRIBE DATABASE `{self.database}`").collect())
        if Folder(self.spark, details["Location"]).path != self.folder.path:
            raise ValueError(
                f"Database {self.database} belongs to {details['Location']}."
            )

    def _leave_catalog(self) -> None:
        """Drop the temporary database from a persistent metastore if a session is still active."""
        if SparkSession.getActiveSession():
            self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")

    def _settle_buckets(self, requested_buckets: int) -> int:
        markers = self.folder.find(f"{_BUCKETS_MARKER}*")
        if markers:
            return int(markers[0].removeprefix(_BUCKETS_MARKER))
        self.folder.mark(f"{_BUCKETS_MARKER}{requested_buckets}")
        return requested_buckets
