"""Test that streaming jobs produce the same results after recovering from mid-batch failures."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.cleaning.clean import filter_valid_rows
from ordermill.crosscheck import build_crosscheck_sql
from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS
from ordermill.sources.dataset import Dataset
from ordermill.storage.keyed import KeyedTable
from ordermill.storage.snapshots import Snapshot
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.loading import LatestCustomersStream, OrderLoadStream
from ordermill.streaming.matching import ItemMatchStream
from ordermill.streaming.monitoring import RejectRateStream
from ordermill.streaming.replay import replay
from ordermill.streaming.totals import (
    CustomerSpendStream,
    DailyMetricsStream,
    TopSkusStream,
)
from tests.support.datasets import DELIVERIES
from tests.support.results import assert_same_rows, duckdb_result

JOBS = {
    "stream_load_orders": lambda dataset: (OrderLoadStream, [dataset.lines(ORDERS)]),
    "stream_daily_metrics": lambda dataset: (DailyMetricsStream, [dataset.raw(ORDERS)]),
    "stream_latest_customers": lambda dataset: (
        LatestCustomersStream,
        [dataset.raw(CUSTOMERS)],
    ),
    "stream_top_skus": lambda dataset: (TopSkusStream, [dataset.raw(ORDER_ITEMS)]),
    "stream_reject_rates": lambda dataset: (
        RejectRateStream,
        list(dataset.feeds().values()),
    ),
    "stream_match_items_to_orders": lambda dataset: (
        ItemMatchStream,
        [dataset.raw(ORDERS), dataset.raw(ORDER_ITEMS)],
    ),
    "stream_customer_spend": lambda dataset: (
        partial(
            CustomerSpendStream,
            customers=dataset.stored(CUSTOMERS),
            orders=dataset.stored(ORDERS),
        ),
        [dataset.raw(ORDERS)],
    ),
}


class Inbox:
    def __init__(self, feed_df, folder):
        folder.mkdir()
        self._feed, self._path = feed_df, str(folder)
        self.stream = feed_df.sparkSession.readStream.schema(feed_df.schema).parquet(
            self._path
        )

    def receive(self, batch_dates) -> None:
        self._feed.filter(self._feed.batch_date.isin(batch_dates)).write.parquet(
            self._path, "append"
        )


@pytest.fixture
def caught_up(warehouse, tmp_path):
    """Return a helper that runs a job on all deliveries of a feed at once."""

    def run_job(job_factory, feed_df):
        inbox = Inbox(feed_df, tmp_path / "inbox")
        job = job_factory(warehouse)
        inbox.receive(DELIVERIES)
        job.start(inbox.stream).awaitTermination()
        return job

    return run_job


@pytest.fixture
def outages(monkeypatch):
    """Return a queue of failures to inject, each given as a group of method names.

    The next call to any method in the first group completes, dequeues the group and raises OSError.
    """
    pending_failures = []

    def fail_after(cls, method_name):
        original_method = getattr(cls, method_name)

        def call_and_maybe_fail(*args, **kwargs):
            original_method(*args, **kwargs)
            if pending_failures and method_name in pending_failures[0]:
                raise OSError(f"a made-up outage after {pending_failures.pop(0)}")

        monkeypatch.setattr(cls, method_name, call_and_maybe_fail)

    fail_after(Warehouse, "append")
    fail_after(Snapshot, "publish")
    fail_after(KeyedTable, "merge")
    return pending_failures


@pytest.mark.parametrize("name", JOBS)
def test_rows_are_processed_exactly_once_despite_failures_after_writes(
    spark, awkward, warehouse, tmp_path, outages, name
):
    job_factory, feeds = JOBS[name](Dataset(spark, awkward))
    inboxes = [Inbox(feed_df, tmp_path / str(n)) for n, feed_df in enumerate(feeds)]
    failure_count = 0
    for batch_dates, failing_methods in (
        (DELIVERIES[:2], ()),
        (DELIVERIES[2:5], ("append",)),
        (DELIVERIES[5:], ("publish", "merge")),
        ([], ()),
    ):
        for inbox in inboxes:
            inbox.receive(batch_dates)
        outages.clear()
        job = job_factory(warehouse.reopened())
        outages.append(failing_methods)
        try:
            job.start(*(inbox.stream for inbox in inboxes)).awaitTermination()
        except StreamingQueryException as error:
            assert "made-up outage" in str(error)
            failure_count += 1

    assert failure_count
    assert_same_rows(job.result(), duckdb_result(awkward, build_crosscheck_sql(name)))


@pytest.mark.parametrize("ahead", [0, 1])
def test_item_matching_tolerates_lagging_feed(
    spark, awkward, warehouse, tmp_path, ahead
):
    _, feeds = JOBS["stream_match_items_to_orders"](Dataset(spark, awkward))
    inboxes = [Inbox(feed_df, tmp_path / str(n)) for n, feed_df in enumerate(feeds)]
    job = ItemMatchStream(warehouse)
    query = job.start(*(inbox.stream for inbox in inboxes), every="0 seconds")
    try:
        for feed_index, batch_dates in (
            (ahead, DELIVERIES),
            (1 - ahead, DELIVERIES[:3]),
            (1 - ahead, DELIVERIES[3:]),
        ):
            inboxes[feed_index].receive(batch_dates)
            query.processAllAvailable()
    finally:
        query.stop()

    assert_same_rows(
        job.result(),
        duckdb_result(awkward, build_crosscheck_sql("stream_match_items_to_orders")),
    )
    pending_dates_df = (
        warehouse.table("live_item_matches_open").select("batch_date").distinct()
    )
    assert_same_rows(
        pending_dates_df, [(batch_date,) for batch_date in DELIVERIES[-2:]]
    )


def test_invalid_lines_are_quarantined_individually(spark, awkward, caught_up):
    quarantine_df = caught_up(
        OrderLoadStream, Dataset(spark, awkward).lines(ORDERS)
    ).quarantine()

    malformed_df = quarantine_df.filter("reject_reason = 'malformed_line'").select(
        "file_name", "file_line"
    )
    expected = duckdb_result(awkward, build_crosscheck_sql("malformed_order_lines"))
    assert_same_rows(malformed_df, expected.select(["file_name", "file_line"]))
    reasons = {row.reject_reason for row in quarantine_df.collect()}
    assert reasons >= {"bad_values: order_ts", "broken_rules: status"}


def test_replay_writes_one_incremental_batch_per_delivery(spark, awkward):
    feed_df = (
        Dataset(spark, awkward)
        .raw(CUSTOMERS)
        .filter(f"batch_date <= '{DELIVERIES[2]}'")
    )

    job = replay(LatestCustomersStream, [feed_df])

    valid_rows = set(
        filter_valid_rows(CUSTOMERS, feed_df).select("email", "batch_date").collect()
    )
    assert_same_rows(
        job.warehouse.table("live_customers_changes").select("email", "batch_no"),
        [(email, DELIVERIES.index(batch_date) + 1) for email, batch_date in valid_rows],
    )
