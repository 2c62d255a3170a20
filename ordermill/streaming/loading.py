"""Streaming jobs that load orders and customers into warehouse tables."""

from pyspark.sql import DataFrame

from ordermill.cleaning.clean import filter_valid_rows
from ordermill.cleaning.rules import cleaned_columns
from ordermill.operators.frames import aggregate
from ordermill.operators.ranking import first_per_key
from ordermill.quality.validation import get_row_checks, stored_columns
from ordermill.schema import CUSTOMERS, ORDERS
from ordermill.sources.dataset import LINE_SCHEMA
from ordermill.sources.jsonl_files import HAS_TEXT, parse_json_lines
from ordermill.storage.keyed import KeyedTable, add_to_stored
from ordermill.storage.warehouse import Layout, Warehouse
from ordermill.streaming.job import (
    StreamJob,
    insert_new_keys,
    append_once,
    first_seen_layout,
)


class OrderLoadStream(StreamJob):
    """Loads order file lines into `live_orders`, keeping the first valid record for each order.

    Malformed lines and invalid records are quarantined individually in `live_orders_quarantine`.
    """

    name = "live_orders"
    _ORDERS = first_seen_layout(name, f"{ORDERS.schema}, batch_date date", ORDERS.key)
    _QUARANTINE = Layout(
        f"{name}_quarantine",
        f"{LINE_SCHEMA}, reject_reason string, batch_no bigint",
        partition_by="batch_no",
    )

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        lineage_cols = ["file_name", "file_line", "line_text"]
        reject_cases = " ".join(
            f"WHEN {expr} THEN '{kind}: {column}'"
            for kind, column, expr in get_row_checks(ORDERS)
        )
        return (
            parse_json_lines(lines_df, ORDERS)
            .filter(HAS_TEXT)
            .selectExpr(*lineage_cols, "malformed", *cleaned_columns(ORDERS))
            .selectExpr(
                *lineage_cols,
                "batch_date",
                *stored_columns(ORDERS),
                f"CASE WHEN malformed THEN 'malformed_line' {reject_cases} END AS reject_reason",
            )
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        batch_df.persist()
        try:
            rejected_df = batch_df.filter("reject_reason IS NOT NULL")
            append_once(self.warehouse, self._QUARANTINE, rejected_df, batch_no)
            valid_df = batch_df.filter("reject_reason IS NULL")
            deduped_df = first_per_key(
                valid_df, ORDERS.key, "batch_date, file_name, file_line"
            )
            insert_new_keys(self.warehouse, self._ORDERS, deduped_df, batch_no)
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self.warehouse.read(self._ORDERS).drop("batch_no")

    def quarantine(self) -> DataFrame:
        return self.warehouse.read(self._QUARANTINE)


class LatestCustomersStream(StreamJob):
    """Upserts the latest signup per valid email into `live_customers`, in any arrival order."""

    name = "live_customers"
    _WINNERS = Layout(
        name,
        "email string, customer_id bigint, signup_date date, batch_date date, full_name string, "
        "rows_seen bigint",
        bucket_by=("email",),
    )
    _PRECEDENCE = ("signup_date", "customer_id", "batch_date", "full_name")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._winners = KeyedTable(warehouse, self._WINNERS)

    def prepare(self, customers: DataFrame) -> DataFrame:
        return filter_valid_rows(CUSTOMERS, customers).selectExpr(
            "email", *self._PRECEDENCE
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        cols = self._PRECEDENCE
        latest_df = aggregate(
            batch_df,
            ["email"],
            f"max(struct({', '.join(cols)})) AS best",
            "count(*) AS rows_seen",
        )
        latest_expr = (
            f"greatest(best, struct({', '.join(f'old.{column}' for column in cols)}))"
        )
        self._winners.merge(
            latest_df,
            batch_no,
            *(f"{latest_expr}.{column} AS {column}" for column in cols),
            f"{add_to_stored('rows_seen')} AS rows_seen",
        )

    def result(self) -> DataFrame:
        return self._winners.read()
