"""Cleaning rules. Each batch is cleaned independently, with two checks per table applied in order.

The value check validates a row's own columns. The relation check compares rows: a customer must be
the latest signup for its email, and an order or item must have a parent that passed cleaning.
"""

from dataclasses import dataclass

from ordermill.functions.parsing import is_non_positive, typed_value
from ordermill.functions.text import is_valid_email, normalized_email
from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, STATUS_ALLOWED, Table


@dataclass(frozen=True)
class Rejection:
    """A rejection reason and the raw columns involved in the failed check."""

    reason: str
    evidence: tuple[str, ...]


VALUE_REJECTIONS = {
    CUSTOMERS: Rejection("invalid_email", ("email",)),
    ORDERS: Rejection("invalid_status", ("status",)),
    ORDER_ITEMS: Rejection("non_positive_value", ("quantity", "unit_price")),
}

RELATION_REJECTIONS = {
    CUSTOMERS: Rejection("duplicate_email", ("email",)),
    ORDERS: Rejection("unknown_customer", ("customer_id",)),
    ORDER_ITEMS: Rejection("unknown_order", ("order_id",)),
}

# SQL predicates for the value check on raw rows. They must never evaluate to null, or a row would
# be neither kept nor rejected. A missing quantity or price passes here and is caught by validation.
VALID_VALUE_PREDICATES = {
    CUSTOMERS: is_valid_email(normalized_email("email")),
    ORDERS: f"(status IS NOT NULL AND {STATUS_ALLOWED})",
    ORDER_ITEMS: f"(NOT {is_non_positive('quantity')} AND NOT {is_non_positive('unit_price')})",
}

# `batch_date` comes last in composite keys because Spark's fast sort prefix comparison only uses
# the first column.
EMAIL_DEDUP_KEYS = ["email", "batch_date"]

# Nulls sort last. The columns after `signup_date` are tie-breakers for deterministic deduplication.
LATEST_SIGNUP_ORDER = "signup_date DESC, customer_id DESC, full_name DESC, country_code DESC, is_active DESC"


def cleaned_value(table: Table, column: str) -> str:
    """Return the SQL expression that normalises or casts a raw column."""
    return (
        normalized_email(column)
        if column == "email"
        else typed_value(table.field(column))
    )


def cleaned_columns(table: Table) -> list[str]:
    """Return SQL expressions that select `batch_date` and all cleaned columns from a raw feed."""
    return ["batch_date", *(f"{cleaned_value(table, c)} AS {c}" for c in table.columns)]


def get_parent_join_keys(table: Table) -> list[str]:
    """Return the join keys to the parent table. Rows only match within the same batch."""
    return [*table.parent.key, "batch_date"]
