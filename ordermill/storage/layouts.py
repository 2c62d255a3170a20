"""Layouts of the warehouse tables maintained by the batch jobs."""

from ordermill.functions.money import AMOUNT_SUM_TYPE
from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES, Table
from ordermill.storage.warehouse import Layout


def _curated_layout(table: Table) -> Layout:
    """Build a curated table's layout, recording its constraints as table properties.

    Parquet tables do not enforce constraints, so the load jobs enforce them instead.
    """
    constraints = {
        "constraint.primary_key": ",".join(table.key),
        "constraint.required": ",".join(
            field.name for field in table.fields if field.required
        ),
        **{f"constraint.check.{rule.name}": rule.holds() for rule in table.rules},
        **{f"constraint.width.{f.name}": str(f.width) for f in table.fields if f.width},
    }
    if table.unique:
        constraints["constraint.unique"] = table.unique
    if table.parent:
        constraints["constraint.foreign_key"] = (
            f"{table.parent.name}({','.join(table.parent.key)})"
        )
    return Layout(table.name, table.schema, bucket_by=table.key, properties=constraints)


CURATED = {table: _curated_layout(table) for table in TABLES}

# Backed by the curated files, but also exposing each row's source batch (null for other sources).
TRACED = {
    table: Layout(
        f"{table.name}_traced",
        table.traced_schema,
        None,
        table.key,
        files_of=table.name,
    )
    for table in TABLES
}

EMAILS = Layout(
    "customer_emails", "email string, batch_date date", bucket_by=("email",)
)

# All quarantined data. `outcome` is rejected, invalid or conflicting for a row, and unreadable
# for a file and for each of its lines that produced no row.
QUARANTINE = Layout(
    "quarantine",
    "table_name string, row_key string, outcome string, reject_reason string, detail string, "
    "raw_values string, batch_date date",
    partition_by="batch_date",
)

# Load audit log, with one row per completed run and table.
LEDGER = Layout(
    "load_runs",
    "batch_date date, table_name string, loaded boolean, refusal string, rows_read bigint, "
    "rows_unreadable bigint, rows_rejected bigint, rows_invalid bigint, rows_skipped bigint, "
    "rows_conflicting bigint, rows_inserted bigint, rows_stored bigint, finished_at timestamp",
)

# Orders dropped because they reference an unknown customer. `state` is released or waiting.
ORPHAN_ORDERS = Layout(
    "orphan_orders",
    f"batch_date date, {ORDERS.schema}, resolution string, release_date date, state string",
    partition_by="state",
)

# The latest version of each order. `batch_date` is null for rows that no batch has updated.
LATEST_ORDERS = Layout("latest_orders", ORDERS.traced_schema, bucket_by=ORDERS.key)

CUSTOMER_HISTORY = Layout(
    "customer_history",
    f"{CUSTOMERS.schema}, version_no int, valid_from date, valid_to date",
)

# Per-batch increments to the daily metrics. `batch_date` is null for orders from other sources.
DAILY_CHANGES = Layout(
    "daily_metrics_changes",
    f"date date, batch_date date, orders_count bigint, total_revenue {AMOUNT_SUM_TYPE}",
)

ORDER_DETAILS = Layout(
    "order_details",
    f"{ORDER_ITEMS.schema}, customer_id bigint, order_ts timestamp, status string, "
    "currency string, email string, country_code string, line_revenue decimal(23,2), "
    "order_month string",
    partition_by="order_month",
)
