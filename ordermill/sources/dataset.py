"""Reader for a shop's Parquet tables, each stored at `<folder>/<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES, Feeds, Table

LINE_SCHEMA = "file_name string, file_line int, line_text string, batch_date date"
UPLOAD_SCHEMA = f"{LINE_SCHEMA}, feed string"
LINE_TABLES = {
    CUSTOMERS: "customers_csv",
    ORDERS: "orders_jsonl",
    ORDER_ITEMS: "order_items_csv",
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables with explicit schemas to avoid a schema inference job."""

    spark: SparkSession
    folder: str

    def raw(self, table: Table) -> DataFrame:
        """Read `raw_<table>`: all deliveries of a feed, split into fields but not cleaned."""
        return self._read(f"raw_{table.name}", table.feed_schema)

    def feeds(self, *tables: Table) -> Feeds:
        """Read the raw feeds of the given tables, or of all tables by default."""
        return {table: self.raw(table) for table in tables or TABLES}

    def stored(self, table: Table) -> DataFrame:
        """Read `stored_<table>`: a snapshot of the curated table before the raw deliveries."""
        return self._read(f"stored_{table.name}", table.schema)

    def legacy(self, table: Table) -> DataFrame:
        """Read `legacy_<table>`: a curated table written by jobs that enforced no constraints."""
        return self._read(f"legacy_{table.name}", table.schema)

    def lines(self, table: Table) -> DataFrame:
        """Read the archive of a feed's delivered files, one row per line."""
        return self._read(LINE_TABLES[table], LINE_SCHEMA)

    def archives(self) -> Feeds:
        """Read the archived `lines` of all three feeds."""
        return {table: self.lines(table) for table in TABLES}

    def uploads(self) -> Feeds:
        """Read the lines of each feed's manually uploaded files. A null marks an empty file."""
        lines = self._read("uploaded_lines", UPLOAD_SCHEMA)
        return {
            table: lines.filter(f"feed = '{table.name}'").drop("feed")
            for table in TABLES
        }

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
