"""Audits for data quality issues in orders that constraints cannot detect."""

from pyspark.sql import DataFrame

from ordermill.functions.dates import utc_day
from ordermill.functions.money import LINE_REVENUE
from ordermill.functions.parsing import as_timestamp
from ordermill.functions.text import sql_string_array
from ordermill.operators.frames import aggregate
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import first_per_key, lower_medians
from ordermill.operators.sequences import with_previous
from ordermill.schema import ORDER_STATUSES, ORDERS, STATUS_ALLOWED
from ordermill.storage.scratch import materialize


def find_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders that have no line items or whose total differs from the sum of their items."""
    item_totals = aggregate(
        items, ["order_id"], "count(*) AS lines", f"sum({LINE_REVENUE}) AS value"
    )
    return (
        orders.join(item_totals, "order_id", "left")
        .filter("NOT total_amount <=> value")
        .selectExpr(
            "order_id",
            "status",
            "total_amount",
            "coalesce(lines, 0) AS line_count",
            "coalesce(value, 0) AS items_total",
            "total_amount - items_total AS difference",
        )
    )


def find_line_gaps(items: DataFrame) -> DataFrame:
    """Find orders with gaps in their line numbers, which are expected to start at 1."""
    line_counts = aggregate(
        items.filter("line_no > 0"),
        ["order_id"],
        "count(*) AS line_count",
        "max(line_no) - count(*) AS missing_lines",
    )
    return line_counts.filter("missing_lines > 0")


def find_sku_variants(items: DataFrame) -> DataFrame:
    """Find SKUs that differ from a more frequent one only in case or padding, with their sales."""
    sku_stats = materialize(
        aggregate(
            items,
            ["sku"],
            "upper(trim(sku)) AS product",
            "count(*) AS line_count",
            f"sum({LINE_REVENUE}) AS total_revenue",
        )
    )
    canonical_skus = aggregate(
        sku_stats, ["product"], "min(struct(-line_count, sku)).sku AS usual_sku"
    )
    return (
        lookup_join(sku_stats, canonical_skus, ["product"])
        .filter("sku <> usual_sku")
        .selectExpr("sku", "usual_sku", "line_count", "total_revenue")
    )


def find_price_outliers(
    items: DataFrame, factor: int = 10, min_lines: int = 5
) -> DataFrame:
    """Find line items priced at least `factor` times above or below their SKU's median price.

    SKUs with fewer than `min_lines` line items are ignored.
    """
    medians = lower_medians(items, "unit_price", ["sku"]).filter(
        f"group_size >= {min_lines}"
    )
    return (
        items.join(materialize(medians), "sku")
        .filter(f"unit_price >= {factor} * median OR {factor} * unit_price <= median")
        .selectExpr(
            "order_id", "line_no", "sku", "unit_price", "median AS median_price"
        )
    )


def find_double_submissions(orders: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Find orders placed shortly after another with the same customer, amount and currency."""
    orders_with_micros = orders.selectExpr("*", "unix_micros(order_ts) AS micros")
    return (
        with_previous(
            orders_with_micros,
            ["customer_id", "total_amount", "currency"],
            ["micros", "order_id"],
        )
        .selectExpr(
            "order_id",
            "previous_order_id",
            "customer_id",
            "total_amount",
            "micros - previous_micros AS gap_micros",
        )
        .filter(f"gap_micros <= {within_seconds * 1_000_000}")
    )


def find_ignored_changes(
    incoming_orders: DataFrame, stored_orders: DataFrame
) -> DataFrame:
    """Find valid incoming orders that differ from their stored version, which a load would skip."""
    value_columns = [column for column in ORDERS.columns if column not in ORDERS.key]
    change_exprs = ", ".join(
        f"IF({column} <=> old.{column}, NULL, '{column}')" for column in value_columns
    )
    return (
        incoming_orders.join(
            stored_orders.selectExpr(
                "order_id", f"struct({', '.join(value_columns)}) AS old"
            ),
            "order_id",
        )
        .selectExpr(
            "batch_date",
            "order_id",
            f"concat_ws(',', {change_exprs}) AS changed_columns",
            "old.status AS stored_status",
            "status AS sent_status",
            "total_amount - old.total_amount AS amount_change",
        )
        .filter("changed_columns <> ''")
    )


def count_status_transitions(
    raw_orders: DataFrame, stored_orders: DataFrame
) -> DataFrame:
    """Count order status transitions per batch, starting from each order's stored status.

    An order is ignored in any batch that has conflicting statuses for it. Rows are deduplicated
    first, so an order's window partition holds at most one row per batch.
    """
    status_array = sql_string_array(ORDER_STATUSES)
    status_index = f"int(array_position({status_array}, status))"
    batch_statuses = aggregate(
        raw_orders.filter(f"order_id IS NOT NULL AND {STATUS_ALLOWED}"),
        ["order_id", "batch_date"],
        f"IF(min({status_index}) = max({status_index}), element_at({status_array}, min({status_index})), NULL) AS to_status",
    )
    transitions = (
        batch_statuses.filter("to_status IS NOT NULL")
        .selectExpr(
            "*",
            "lag(to_status) OVER (PARTITION BY order_id ORDER BY batch_date) AS sent",
        )
        .join(stored_orders, "order_id", "left")
    )
    return aggregate(
        transitions,
        ["batch_date", "coalesce(sent, status) AS from_status", "to_status"],
        "count(*) AS orders_count",
    ).filter("from_status IS NOT NULL")


def summarise_late_arrivals(
    raw_orders: DataFrame, stored_orders: DataFrame
) -> DataFrame:
    """Return the new order count, maximum delay and cumulative share per order month and batch."""
    order_dates = raw_orders.selectExpr(
        "order_id", "batch_date", f"{utc_day(as_timestamp('order_ts'))} AS day"
    )
    first_arrivals = first_per_key(
        order_dates.dropna(), ["order_id"], "batch_date, day"
    )
    monthly_arrivals = aggregate(
        first_arrivals.join(stored_orders, "order_id", "left_anti"),
        ["trunc(day, 'month') AS order_month", "batch_date"],
        "count(*) AS new_orders",
        "max(datediff(batch_date, day)) AS max_delay_days",
    )
    return monthly_arrivals.selectExpr(
        "*",
        """sum(new_orders) OVER (PARTITION BY order_month ORDER BY batch_date)
            / sum(new_orders) OVER (PARTITION BY order_month) AS share_arrived""",
    )
