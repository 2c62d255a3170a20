"""Merge-on-read tables that support upserts at a cost proportional to the size of the change."""

from dataclasses import replace

from pyspark.sql import DataFrame

from ordermill.operators.ranking import first_per_key
from ordermill.storage.maintenance import group_by_bucket, data_files, rewrite_files
from ordermill.storage.warehouse import Layout, Warehouse


class KeyedTable:
    """A table with one current row per key, where the key is the layout's `bucket_by` columns.

    Changed rows are appended with their batch number to the bucketed table `<name>_changes`, and
    the view `<name>` exposes the latest row per key. Neither reads nor merges shuffle the stored
    rows. Run `compact` periodically to remove superseded versions.
    """

    def __init__(self, warehouse: Warehouse, layout: Layout):
        self._warehouse = warehouse
        self._name = layout.name
        self._key = list(layout.bucket_by)
        self.changes = replace(
            layout,
            name=f"{layout.name}_changes",
            columns=f"{layout.columns}, batch_no bigint",
        )
        self._columns = warehouse.read(self.changes).columns
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self._key)} ORDER BY batch_no DESC)"
        warehouse.create_view(
            layout.name,
            f"""SELECT {", ".join(self._columns[:-1])}
            FROM (SELECT *, {rank_expr} AS age FROM {warehouse.qualified(self.changes.name)})
            WHERE age = 1""",
        )

    def read(self) -> DataFrame:
        return self._warehouse.table(self._name)

    def start_from(self, df: DataFrame) -> None:
        """Load the initial rows as batch 0, unless the table is already initialized."""
        self._warehouse.fill_once(self.changes, df.selectExpr("*", "0L AS batch_no"))

    def next_batch_no(self) -> int:
        changes_df = self._warehouse.read(self.changes)
        return changes_df.selectExpr("coalesce(max(batch_no), 0) + 1").first()[0]

    def merge(
        self, df: DataFrame, batch_no: int, *exprs: str, where: str = "true"
    ) -> None:
        """Upsert `df`, which must have unique keys, by appending a new version of each row.

        `exprs` select the non-key columns, and `where` filters to the changed rows. Both are SQL
        over the source row and the struct `old` (the stored row, or null). Keys that already have
        a version from this batch or a later one are skipped, so replaying a batch is idempotent.
        """
        warehouse, key_cols = self._warehouse, self._key
        versions_df = warehouse.read(self.changes).selectExpr(
            *key_cols, "struct(*) AS old"
        )
        joined_df = warehouse.aligned(self.changes, df).join(
            versions_df, key_cols, "left"
        )
        upserts_df = first_per_key(joined_df, key_cols, "old.batch_no DESC").filter(
            f"(old.batch_no >= {batch_no}) IS NOT TRUE AND ({where})"
        )
        warehouse.append(
            self.changes,
            upserts_df.selectExpr(*key_cols, *exprs, f"{batch_no}L batch_no"),
        )

    def add(self, df: DataFrame, batch_no: int) -> None:
        """Upsert `df`, adding each non-key column to its stored value."""
        sums = (
            f"{add_to_stored(name)} AS {name}"
            for name in df.columns
            if name not in self._key
        )
        self.merge(df, batch_no, *sums)

    def compact(self) -> None:
        """Keep only the latest version of each key, in one file per bucket."""
        self._warehouse.recover()
        file_names = [
            file.name for file in data_files(self._warehouse, self.changes).collect()
        ]
        rewrite_files(
            self._warehouse,
            self.changes,
            group_by_bucket(file_names),
            lambda versions_df: first_per_key(versions_df, self._key, "batch_no DESC"),
        )


def add_to_stored(column: str) -> str:
    """Return a SQL expression for `KeyedTable.merge` that sums the incoming and stored values."""
    return f"({column} + coalesce(old.{column}, 0))"
