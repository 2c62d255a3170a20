"""Daily metrics maintained incrementally after each load."""

from datetime import date

from pyspark.sql import DataFrame

from ordermill.functions.dates import ORDER_DAY
from ordermill.functions.money import AMOUNT_SUM_TYPE, mean_amount
from ordermill.operators.frames import aggregate
from ordermill.plans.deliveries import Delivery
from ordermill.schema import ORDERS, Table
from ordermill.storage.layouts import DAILY_CHANGES, TRACED
from ordermill.storage.warehouse import Warehouse

_VIEW = "daily_metrics"
_BACKFILL_MARKER = f"_filled_{DAILY_CHANGES.name}"
_DAYS = f"""
    SELECT date, sum(orders) AS orders_count, CAST(sum(revenue) AS {AMOUNT_SUM_TYPE}) AS total_revenue,
        {mean_amount("sum(revenue)", "sum(orders)")} AS average_order_value,
        max(batch_date) AS last_changed
    FROM (
        SELECT date, batch_date, sum(orders_count) AS orders, sum(total_revenue) AS revenue
        FROM {{changes}} GROUP BY date, batch_date HAVING orders > 0
    ) GROUP BY date"""


class DailyMetrics:
    """Maintains the `daily_metrics` view. Pass `refresh` as a pipeline's `after_write` callback.

    The `daily_metrics_changes` table stores deltas per delivery and day, which the view sums.
    A refresh reads only the delivery's orders and appends any deltas not yet recorded. Other days
    are not rewritten, and refreshes are idempotent: interruptions and reruns never double-count.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        warehouse.create(DAILY_CHANGES)
        warehouse.create_view(
            _VIEW, _DAYS.format(changes=warehouse.qualified(DAILY_CHANGES.name))
        )
        if not (warehouse.folder / _BACKFILL_MARKER).exists():
            self._restate("true")
            warehouse.folder.mark(_BACKFILL_MARKER)

    def refresh(self, table: Table, delivery: Delivery) -> None:
        """Update the metrics for the days affected by the delivery's orders."""
        if table is ORDERS:
            self._restate(f"batch_date = '{delivery.batch_date}'")

    def restate_since(self, batch_date: date) -> None:
        """Recompute metrics for deliveries on or after `batch_date`. Required after a rollback."""
        self._restate(f"batch_date >= '{batch_date}'")

    def result(self) -> DataFrame:
        return self._warehouse.table(_VIEW)

    def _restate(self, batch_filter: str) -> None:
        orders, recorded_deltas = (
            self._warehouse.read(t) for t in (TRACED[ORDERS], DAILY_CHANGES)
        )
        signed_amounts = orders.selectExpr(
            f"{ORDER_DAY} AS date",
            "batch_date",
            "1 AS orders",
            "total_amount AS revenue",
        ).union(
            recorded_deltas.selectExpr(
                "date", "batch_date", "-orders_count", "-total_revenue"
            )
        )
        new_deltas = aggregate(
            signed_amounts.filter(batch_filter),
            ["date", "batch_date"],
            "sum(orders) AS orders_count",
            "sum(revenue) AS total_revenue",
        ).filter("orders_count <> 0 OR total_revenue <> 0")
        self._warehouse.append(DAILY_CHANGES, new_deltas)
