"""Running totals over the deduplicated order and order-item streams."""

from pyspark.sql import DataFrame

from ordermill.analytics import views
from ordermill.cleaning.clean import filter_valid_rows
from ordermill.functions.dates import ORDER_DAY
from ordermill.functions.money import (
    AMOUNT_SUM_TYPE,
    LINE_REVENUE,
    REVENUE_SUM_TYPE,
    mean_amount,
)
from ordermill.operators.frames import aggregate
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import first_per_key
from ordermill.quality.validation import has_violation
from ordermill.schema import CUSTOMERS, MONEY, ORDER_ITEMS, ORDERS
from ordermill.storage.keyed import KeyedTable, add_to_stored
from ordermill.storage.warehouse import Layout, Warehouse
from ordermill.streaming.job import StreamJob, insert_new_keys, first_seen_layout


class DailyMetricsStream(StreamJob):
    """Maintains `live_daily_metrics`. Late-arriving orders count toward their order date."""

    name = "live_daily_metrics"
    _COUNTED = first_seen_layout(
        f"{name}_orders",
        f"order_id bigint, order_ts timestamp, total_amount {MONEY}",
        ORDERS.key,
    )
    _DAYS = Layout(
        name,
        f"date date, orders_count bigint, total_revenue {AMOUNT_SUM_TYPE}, average_order_value {MONEY}",
        bucket_by=("date",),
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._days = KeyedTable(warehouse, self._DAYS)

    def prepare(self, orders: DataFrame) -> DataFrame:
        required_cols = ["order_id", "order_ts", "total_amount"]
        return (
            filter_valid_rows(ORDERS, orders)
            .selectExpr("batch_date", *required_cols)
            .dropna()
        )

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        deduplicated = first_per_key(
            batch, ORDERS.key, "batch_date, order_ts, total_amount"
        )
        daily_totals = aggregate(
            insert_new_keys(self.warehouse, self._COUNTED, deduplicated, batch_no),
            [f"{ORDER_DAY} AS date"],
            "count(*) AS orders_count",
            "sum(total_amount) AS total_revenue",
        )
        count = add_to_stored("orders_count")
        revenue = add_to_stored("total_revenue")
        mean = f"{mean_amount(revenue, count)} AS average_order_value"
        self._days.merge(
            daily_totals,
            batch_no,
            f"{count} orders_count",
            f"{revenue} total_revenue",
            mean,
        )

    def result(self) -> DataFrame:
        return self._days.read()


class TopSkusStream(StreamJob):
    """Maintains sales totals per SKU and category, which back the `live_top_skus` view."""

    name = "live_top_skus"
    _COUNTED = first_seen_layout(f"{name}_lines", ORDER_ITEMS.schema, ORDER_ITEMS.key)
    _SALES = Layout(
        "live_sku_sales",
        f"sku string, category string, total_units_sold bigint, total_revenue {REVENUE_SUM_TYPE}",
        bucket_by=("sku", "category"),
    )
    _TOP = views.build_top_n_sql(
        "TABLE {sales}", "total_revenue", "sku, category", "revenue_rank"
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._sales = KeyedTable(warehouse, self._SALES)
        sales_table = warehouse.qualified(self._SALES.name)
        warehouse.create_view(self.name, self._TOP.format(sales=sales_table))

    def prepare(self, items: DataFrame) -> DataFrame:
        return filter_valid_rows(ORDER_ITEMS, items).filter(
            f"NOT {has_violation(ORDER_ITEMS)}"
        )

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        order_by = "batch_date, sku, category, quantity, unit_price"
        deduplicated = first_per_key(batch, ORDER_ITEMS.key, order_by)
        sales = aggregate(
            insert_new_keys(self.warehouse, self._COUNTED, deduplicated, batch_no),
            ["sku", "category"],
            "sum(quantity) AS total_units_sold",
            f"sum({LINE_REVENUE}) AS total_revenue",
        )
        self._sales.add(sales, batch_no)

    def result(self) -> DataFrame:
        return self.warehouse.table(self.name)


class CustomerSpendStream(StreamJob):
    """Maintains `live_customer_spend` by adding new streamed orders to historical spend.

    Historical customers and order ids are copied into bucketed tables once, on the first run.
    """

    name = "live_customer_spend"
    _COUNTED = first_seen_layout(
        f"{name}_orders",
        f"order_id bigint, customer_id bigint, total_amount {MONEY}",
        ORDERS.key,
    )
    _SPEND = Layout(
        name,
        f"customer_id bigint, lifetime_spend {AMOUNT_SUM_TYPE}, total_orders bigint, "
        "streamed_orders bigint",
        bucket_by=CUSTOMERS.key,
    )
    _BUYERS = Layout(
        f"{name}_buyers", "customer_id bigint, email string", bucket_by=CUSTOMERS.key
    )

    def __init__(self, warehouse: Warehouse, customers: DataFrame, orders: DataFrame):
        super().__init__(warehouse)
        self._spend = KeyedTable(warehouse, self._SPEND)
        historical_spend = views.run(
            views.CUSTOMER_SPEND, customers=customers, orders=orders
        )
        self._spend.start_from(historical_spend.selectExpr("*", "0 AS streamed_orders"))
        warehouse.fill_once(self._BUYERS, customers)
        warehouse.fill_once(self._COUNTED, orders.selectExpr("*", "0L AS batch_no"))

    def prepare(self, orders: DataFrame) -> DataFrame:
        required_cols = ["order_id", "customer_id", "total_amount"]
        return (
            filter_valid_rows(ORDERS, orders)
            .selectExpr("batch_date", *required_cols)
            .dropna()
        )

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        customer_ids = self.warehouse.aligned(
            self._BUYERS, batch.select("customer_id").distinct()
        )
        known_customers = customer_ids.join(
            self.warehouse.read(self._BUYERS), "customer_id"
        )
        matched_orders = lookup_join(
            batch, known_customers, ["customer_id"], "left_semi"
        )
        deduplicated = first_per_key(
            matched_orders, ORDERS.key, "batch_date, customer_id, total_amount"
        )
        spend = aggregate(
            insert_new_keys(self.warehouse, self._COUNTED, deduplicated, batch_no),
            ["customer_id"],
            "sum(total_amount) AS lifetime_spend",
            "count(*) AS total_orders",
            "count(*) AS streamed_orders",
        )
        self._spend.add(spend, batch_no)

    def result(self) -> DataFrame:
        return (
            self._spend.read()
            .join(self.warehouse.read(self._BUYERS), "customer_id")
            .selectExpr(
                "customer_id",
                "email",
                "lifetime_spend",
                "total_orders",
                "streamed_orders",
            )
        )
