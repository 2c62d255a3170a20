"""Matches streamed order items with orders that arrive in earlier or later batches."""

from pyspark.sql import DataFrame

from ordermill.operators.frames import aggregate, all_not_null
from ordermill.operators.joins import lookup_join
from ordermill.schema import ORDER_ITEMS, STATUS_ALLOWED
from ordermill.storage.scratch import materialized
from ordermill.storage.snapshots import Snapshot
from ordermill.storage.warehouse import Layout, Warehouse
from ordermill.streaming.job import StreamJob, append_once

# Both feeds are unioned into one stream with this schema. Order rows have a null line number.
_EVENT = "order_id bigint, line_no int, batch_date date"
_IS_ORDER = "line_no IS NULL"


class ItemMatchStream(StreamJob):
    """Writes each item to `live_item_matches` with its order's earliest in-window batch date.

    An item stays in state until it is matched or the order feed advances past its match window.
    An order stays until the item feed advances past its window, so either feed can lag behind the
    other. State is deduplicated, so re-sent rows do not increase its size.
    """

    name = "live_item_matches"
    _SETTLED = Layout(
        name,
        f"{_EVENT}, order_batch_date date, batch_no bigint",
        partition_by="batch_no",
    )
    _OPEN = Layout(f"{name}_open", _EVENT)

    def __init__(self, warehouse: Warehouse, window_days: int = 31):
        super().__init__(warehouse)
        self._within_days = window_days
        self._open = Snapshot(warehouse, self._OPEN)

    def prepare(self, orders: DataFrame, items: DataFrame) -> DataFrame:
        orders = orders.filter(f"order_id IS NOT NULL AND {STATUS_ALLOWED}")
        return (
            items.filter(all_not_null(ORDER_ITEMS.key))
            .selectExpr("order_id", "line_no", "batch_date")
            .union(orders.selectExpr("order_id", "NULL", "batch_date"))
        )

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        if self._open.version >= batch_no:
            return
        events = self._open.read().union(batch)
        with materialized(self._resolved(events)) as resolved:
            finalized_items = resolved.filter(f"closed AND NOT {_IS_ORDER}")
            append_once(self.warehouse, self._SETTLED, finalized_items, batch_no)
            self._open.publish(resolved.filter("NOT closed"), batch_no)

    def _resolved(self, events: DataFrame) -> DataFrame:
        """Deduplicate events, match items to orders and flag matched or expired rows `closed`."""
        order_watermark, item_watermark = events.selectExpr(
            f"string(max(batch_date) FILTER (WHERE {_IS_ORDER}))",
            f"string(max(batch_date) FILTER (WHERE NOT {_IS_ORDER}))",
        ).first()
        watermarks = (
            f"DATE '{day}'" if day else "date(NULL)"
            for day in (item_watermark, order_watermark)
        )
        is_expired = f"datediff(IF({_IS_ORDER}, {', '.join(watermarks)}), batch_date) >= {self._within_days}"

        orders = aggregate(
            events.filter(_IS_ORDER), ["order_id"], "collect_set(batch_date) AS sent"
        )
        dates_in_window = f"filter(sent, day -> abs(datediff(day, batch_date)) <= {self._within_days})"
        return lookup_join(events.distinct(), orders, ["order_id"]).selectExpr(
            *events.columns,
            f"IF({_IS_ORDER}, NULL, array_min({dates_in_window})) AS order_batch_date",
            f"order_batch_date IS NOT NULL OR ({is_expired}) IS TRUE AS closed",
        )

    def result(self) -> DataFrame:
        """Return all items received so far. Pending items appear as unmatched."""
        pending = self._open.read().filter(f"NOT {_IS_ORDER}")
        items = self.warehouse.read(self._SETTLED).unionByName(
            pending, allowMissingColumns=True
        )
        wait_days = "IF(order_batch_date < batch_date, 0, datediff(order_batch_date, batch_date))"
        return items.drop("batch_no").selectExpr("*", f"{wait_days} AS wait_days")
