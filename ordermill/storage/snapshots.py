"""Small job state tables stored as full, versioned snapshots."""

import uuid

from pyspark.sql import DataFrame

from ordermill.functions.text import quoted
from ordermill.operators.frames import create_literal_df
from ordermill.storage.files import Folder
from ordermill.storage.warehouse import Layout, Warehouse

_PUBLISHED_MARKER = "_PUBLISHED"


class Snapshot:
    """A table that writes each version to a new directory, then updates its catalog location.

    Parquet tables cannot be updated in place. With this approach an interrupted write loses no
    data, and a new version can be derived from the old. `version` is -1 until the first publish.
    """

    def __init__(self, warehouse: Warehouse, layout: Layout):
        self._warehouse = warehouse
        self._layout = layout
        self._root = warehouse.folder / layout.name
        self._written: list[Folder] = []
        self.version = -1
        markers = self._root.find(f"*/{_PUBLISHED_MARKER}")
        if markers:
            latest_dir = markers[-1].split("/")[0]
            self._point_at(
                self._root / latest_dir, version=int(latest_dir.split("-")[0])
            )

    def read(self) -> DataFrame:
        if self.version < 0:
            return create_literal_df(self._warehouse.spark, [], self._layout.columns)
        return self._warehouse.table(self._layout.name)

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents, unless `version` or a later one is already published."""
        version = self.version + 1 if version is None else version
        if version <= self.version:
            return
        folder = (self._root / f"{version:010d}-{uuid.uuid4().hex[:8]}").make()
        conformed_df = df.to(self.read().schema)
        conformed_df.write.parquet(folder.path, mode="append")
        folder.mark(_PUBLISHED_MARKER)
        self._point_at(folder, version)

        # Retain the previous version for in-flight reads.
        self._written.append(folder)
        if len(self._written) > 2:
            self._written.pop(0).discard()

    def _point_at(self, folder: Folder, version: int) -> None:
        warehouse, layout = self._warehouse, self._layout
        location = f"LOCATION {quoted(folder.path)}"
        table_name = warehouse.qualified(layout.name)
        definition = f"({layout.columns}) USING parquet {location}"
        warehouse.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {definition}")
        warehouse.spark.sql(f"ALTER TABLE {table_name} SET {location}")
        self.version = version
