"""Root cause analysis and recovery for rows whose parent is missing or was rejected."""

from pyspark.sql import DataFrame

from ordermill.cleaning.clean import filter_valid_rows, clean, find_orphan_rows
from ordermill.cleaning.rules import EMAIL_DEDUP_KEYS, get_parent_join_keys
from ordermill.cleaning.screening import validate_feed
from ordermill.functions.money import LINE_REVENUE, REVENUE_SUM_TYPE
from ordermill.functions.text import sql_string_array
from ordermill.operators.frames import aggregate
from ordermill.operators.joins import lookup_join
from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, STATUS_ALLOWED, Feeds

# Possible validation outcomes for an item's order and customer, in check order. If a parent key
# has multiple rows, the row that passes the most checks determines the outcome.
_ROOT_CAUSE_ORDER = [
    "order_absent",
    "invalid_status",
    "customer_absent",
    "invalid_email",
    "duplicate_email",
    "kept",
]


def _root_cause_rank(cause_expr: str) -> str:
    return f"int(array_position({sql_string_array(_ROOT_CAUSE_ORDER)}, {cause_expr}))"


def resolve_orphans(feeds: Feeds, stored_customers: DataFrame) -> DataFrame:
    """Return orphan orders with their `resolution` and `release_date`.

    The resolution is `stored` if the customer is already stored, `earlier` or `later` if the
    customer passed cleaning in an earlier or later batch, and `waiting` otherwise.
    """
    customer_records = (
        clean(CUSTOMERS, feeds)
        .selectExpr("customer_id", "batch_date")
        .unionByName(
            stored_customers.selectExpr("customer_id"), allowMissingColumns=True
        )
    )
    known_customers = aggregate(
        customer_records,
        ["customer_id"],
        "any(batch_date IS NULL) AS is_stored",
        "min(batch_date) AS first_kept",
    )
    return lookup_join(
        find_orphan_rows(ORDERS, feeds), known_customers, ["customer_id"]
    ).selectExpr(
        "batch_date",
        *ORDERS.columns,
        """CASE WHEN is_stored THEN 'stored'
            WHEN first_kept < batch_date THEN 'earlier'
            WHEN first_kept > batch_date THEN 'later' ELSE 'waiting' END AS resolution""",
        "IF(is_stored OR first_kept < batch_date, batch_date, first_kept) AS release_date",
    )


def reassign_to_survivors(feeds: Feeds) -> DataFrame:
    """Return orders of customers removed by email deduplication, with the surviving customer ID."""
    survivors = clean(CUSTOMERS, feeds).selectExpr(
        *EMAIL_DEDUP_KEYS, "customer_id AS survivor"
    )
    accounts = aggregate(
        lookup_join(
            filter_valid_rows(CUSTOMERS, feeds[CUSTOMERS]), survivors, EMAIL_DEDUP_KEYS
        ),
        get_parent_join_keys(ORDERS),
        "min(survivor) AS surviving_customer_id",
        "every(survivor <> customer_id) AS displaced",
    )
    id_mapping = accounts.filter("displaced").drop("displaced")
    return lookup_join(
        filter_valid_rows(ORDERS, feeds[ORDERS]),
        id_mapping,
        get_parent_join_keys(ORDERS),
        "inner",
    )


def summarize_orphan_item_causes(feeds: Feeds) -> DataFrame:
    """Count orphan items and sum their lost revenue per batch and root cause."""
    customers = aggregate(
        validate_feed(CUSTOMERS, feeds[CUSTOMERS], None).fillna(
            {"reject_reason": "kept"}
        ),
        get_parent_join_keys(ORDERS),
        f"max({_root_cause_rank('reject_reason')}) AS step",
    )
    absent_rank = _root_cause_rank("'customer_absent'")
    invalid_rank = _root_cause_rank("'invalid_status'")
    orders = aggregate(
        lookup_join(feeds[ORDERS], customers, get_parent_join_keys(ORDERS)),
        get_parent_join_keys(ORDER_ITEMS),
        f"max(IF({STATUS_ALLOWED}, coalesce(step, {absent_rank}), {invalid_rank})) AS step",
    )
    items = lookup_join(
        filter_valid_rows(ORDER_ITEMS, feeds[ORDER_ITEMS]),
        orders,
        get_parent_join_keys(ORDER_ITEMS),
    )
    return aggregate(
        items,
        [
            "batch_date",
            f"element_at({sql_string_array(_ROOT_CAUSE_ORDER)}, coalesce(step, 1)) AS root_cause",
        ],
        "count(*) AS item_rows",
        f"CAST(coalesce(sum({LINE_REVENUE}), 0) AS {REVENUE_SUM_TYPE}) AS lost_revenue",
    ).filter("root_cause <> 'kept'")
