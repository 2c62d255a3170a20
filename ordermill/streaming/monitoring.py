"""Streaming data quality metrics for the input feeds."""

from pyspark.sql import DataFrame

from ordermill.cleaning.rules import VALID_VALUE_PREDICATES
from ordermill.operators.frames import aggregate, union_all
from ordermill.schema import TABLES
from ordermill.storage.keyed import KeyedTable, add_to_stored
from ordermill.storage.warehouse import Layout, Warehouse
from ordermill.streaming.job import StreamJob


class RejectRateStream(StreamJob):
    """Maintains `live_reject_rates`: the value rule failure rate per table and batch date."""

    name = "live_reject_rates"
    _RATES = Layout(
        name,
        "table_name string, batch_date date, rows_read bigint, rows_failed bigint, "
        "fail_rate double",
        bucket_by=("table_name", "batch_date"),
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._rates = KeyedTable(warehouse, self._RATES)

    def prepare(
        self, customers: DataFrame, orders: DataFrame, items: DataFrame
    ) -> DataFrame:
        return union_all(
            df.selectExpr(
                f"'{table.name}' AS table_name",
                "batch_date",
                f"{VALID_VALUE_PREDICATES[table]} AS passes",
            )
            for table, df in zip(TABLES, (customers, orders, items))
        )

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        agg_exprs = ("count(*) AS rows_read", "count_if(NOT passes) AS rows_failed")
        counts = aggregate(batch, self._RATES.bucket_by, *agg_exprs)
        rows_read = add_to_stored("rows_read")
        rows_failed = add_to_stored("rows_failed")
        fail_rate = f"{rows_failed} / {rows_read} AS fail_rate"
        self._rates.merge(
            counts,
            batch_no,
            f"{rows_read} rows_read",
            f"{rows_failed} rows_failed",
            fail_rate,
        )

    def result(self) -> DataFrame:
        return self._rates.read()
