"""Test that approximate queries meet their error bounds and frequent itemsets are exact."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from ordermill.analytics import queries
from ordermill.cleaning.queries import sample_rejected_rows
from ordermill.crosscheck import build_crosscheck_sql
from tests.support.datasets import read_rows
from tests.support.results import assert_same_rows, to_multiset, duckdb_result


@pytest.fixture(params=["awkward", "large"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_within_error_bound(spark, folder):
    buyers = defaultdict(list)
    for order in read_rows(folder, "stored_orders"):
        for period in (
            f"{order['order_ts']:%Y-%m-%d}",
            f"{order['order_ts']:%Y-%m}",
            "all",
        ):
            buyers[period].append(order["customer_id"])

    rows = queries.approx_distinct_buyers(spark, folder).collect()

    assert {row.period_label: row.orders_count for row in rows} == {
        label: len(customer_ids) for label, customer_ids in buyers.items()
    }
    for period, _, estimate in rows:
        assert estimate == pytest.approx(len(set(buyers[period])), rel=0.03)


def test_approx_order_value_quantiles_within_error_bound(spark, folder):
    amounts = defaultdict(list)
    for order in sorted(
        read_rows(folder, "stored_orders"), key=lambda row: row["total_amount"]
    ):
        month = order["order_ts"].date().replace(day=1)
        amounts[month, order["currency"]].append(order["total_amount"])

    rows = queries.approx_order_value_quantiles(spark, folder).collect()

    assert {row[:2]: row.orders_count for row in rows} == {
        key: len(values) for key, values in amounts.items()
    }
    for month, currency, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            group = amounts[month, currency]
            assert estimate in group
            assert bisect_right(group, estimate) >= (quantile - 0.001) * n - 1
            assert bisect_left(group, estimate) <= (quantile + 0.001) * n + 1


def test_approx_frequent_skus_within_error_bound(spark, folder):
    lines = [
        (r["batch_date"], r["sku"])
        for r in read_rows(folder, "raw_order_items")
        if r["sku"]
    ]
    counts = Counter(lines)
    totals = Counter(day for day, _ in lines)

    rows = queries.approx_frequent_skus(spark, folder).collect()

    assert {row[:2] for row in rows} >= {
        key for key, n in counts.items() if n >= 0.005 * totals[key[0]]
    }
    for day, sku, estimate, total in rows:
        assert total == totals[day]
        assert counts[day, sku] >= 0.004 * total
        assert abs(estimate - counts[day, sku]) <= 0.001 * total


def test_stored_key_bloom_filter_within_error_and_size_bounds(spark, folder, warehouse):
    stored_ids = {row["order_id"] for row in read_rows(folder, "stored_orders")}
    raw_counts = Counter(row["order_id"] for row in read_rows(folder, "raw_orders"))
    del raw_counts[None]

    rows = queries.approx_stored_key_screen(spark, folder, warehouse).collect()

    assert {row.order_id: row.rows_sent for row in rows} == raw_counts
    candidate_ids = {row.order_id for row in rows if row.maybe_stored}
    assert candidate_ids >= stored_ids & raw_counts.keys()
    assert len(candidate_ids - stored_ids) <= 0.015 * len(
        raw_counts.keys() - stored_ids
    )
    files = Path(warehouse.folder.path.removeprefix("file:")).rglob("*.parquet")
    assert sum(file.stat().st_size for file in files) <= 3.2 * len(stored_ids) + 20_000


def test_rejected_rows_sample_is_stratified(spark, medium):
    keys = ["batch_date", "table_name", "reject_reason"]
    rejected = duckdb_result(medium, build_crosscheck_sql("rejected_rows"))

    sample = sample_rejected_rows(spark, medium).toArrow()

    sizes = to_multiset(rejected.select(keys))
    expected = [
        (*key, n + 1, size) for key, size in sizes.items() for n in range(min(size, 20))
    ]
    assert_same_rows(sample.drop_columns("row_key"), expected)
    assert to_multiset(sample.select([*keys, "row_key"])) <= to_multiset(
        rejected.select([*keys, "row_key"])
    )


@pytest.mark.parametrize("dataset", ["awkward", "medium"])
def test_frequent_sku_sets_are_exact(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    orders_by_sku = defaultdict(set)
    for item in read_rows(folder, "stored_order_items"):
        orders_by_sku[item["sku"]].add(item["order_id"])
    all_orders = set().union(*orders_by_sku.values())

    def mine_itemsets(skus, orders):
        for sku in orders_by_sku:
            common_orders = orders & orders_by_sku[sku]
            if [sku] > skus[-1:] and len(common_orders) >= max(
                5, len(all_orders) / 1000
            ):
                if skus:
                    support = len(common_orders) / len(all_orders)
                    yield ", ".join([*skus, sku]), len(skus) + 1, len(
                        common_orders
                    ), support
                yield from mine_itemsets([*skus, sku], common_orders)

    assert_same_rows(
        queries.frequent_sku_sets(spark, folder), mine_itemsets([], all_orders)
    )
