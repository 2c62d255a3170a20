"""Test the load jobs against the pure-Python reference model."""

from datetime import timezone

import pytest

from ordermill.crosscheck import build_crosscheck_sql
from ordermill.plans.from_files import run_archive
from ordermill.plans.tolerant import TolerantPipeline
from ordermill.schema import ORDERS, TABLES
from ordermill.sources.dataset import Dataset
from tests.support import model
from tests.support.results import assert_same_rows, duckdb_result


def parametrize_datasets(query: str, *datasets: str):
    return pytest.mark.parametrize(
        ("query", "dataset"), [(query, name) for name in datasets]
    )


def crosscheck_rows(folder: str, name: str) -> list[dict]:
    return duckdb_result(folder, build_crosscheck_sql(name)).to_pylist()


def shop_from_files(folder: str, strict: bool) -> model.Shop:
    """Build the reference model from the delivered files.

    Strict mode rejects any delivery with an invalid file; tolerant mode reads every valid line.
    """
    files = crosscheck_rows(folder, "delivered_file_report")
    invalid_batches = {file["batch_date"] for file in files if file["problem"]}
    assert invalid_batches
    orders = [
        {column: line[column] for column in ("batch_date", *ORDERS.columns)}
        | {"total_amount": str(line["total_amount"])}
        for line in crosscheck_rows(folder, "order_lines")
        if not line["malformed"]
    ]
    feeds = (
        crosscheck_rows(folder, "scan_customers_csv"),
        orders,
        crosscheck_rows(folder, "scan_order_items_csv"),
    )
    raw = {
        name: [
            row for row in rows if not (strict and row["batch_date"] in invalid_batches)
        ]
        for name, rows in zip(model.TABLE_NAMES, feeds)
    }
    return model.Shop({}, raw, strict)


@pytest.mark.parametrize("dataset", ["awkward"])
@pytest.mark.parametrize("query", ["load_customers", "load_orders", "load_order_items"])
def test_tolerant_load_matches_reference_model(query, folder, result):
    table = model.Shop.of(folder, strict=False).tables[query.removeprefix("load_")]
    assert_same_rows(result, table.values())


@parametrize_datasets("pipeline_end_to_end", "small")
def test_pipeline_loads_valid_rows_from_files(folder, result):
    metrics = model.daily_metrics(
        shop_from_files(folder, strict=False).tables["orders"].values()
    )
    view_stats = {name: stats for name, *stats in map(dict.values, result.to_pylist())}

    assert view_stats["vw_daily_metrics"] == [
        len(metrics),
        sum(row[2] for row in metrics.values()),
    ]
    assert view_stats["vw_top_customers"][0] == view_stats["vw_top_skus"][0] == 10
    assert (
        view_stats["vw_dq_duplicate_emails"]
        == view_stats["vw_dq_orphan_orders"]
        == [0, 0]
    )


def test_every_input_line_is_loaded_skipped_or_quarantined(spark, medium, warehouse):
    files = crosscheck_rows(medium, "delivered_file_report")

    runs = run_archive(Dataset(spark, medium).archives(), TolerantPipeline(warehouse))

    load_stats = [stats for run in runs for stats in run.tallies.values()]
    quarantine = warehouse.table("quarantine")
    is_file_error = "reject_reason = 'unreadable_file'"
    headers = sum(bool(file["problem"]) for file in files if file["feed"] != "orders")
    total_lines = sum(file["data_lines"] for file in files) + headers
    loaded = sum(warehouse.table(name).count() for name in model.TABLE_NAMES)
    skipped = sum(stats.rows_skipped for stats in load_stats)
    assert sum(stats.rows_read for stats in load_stats) == total_lines
    assert (
        loaded + skipped + quarantine.filter(f"NOT {is_file_error}").count()
        == total_lines
    )
    assert_same_rows(
        quarantine.filter(is_file_error).select("row_key", "detail"),
        [(file["file_name"], file["problem"]) for file in files if file["problem"]],
    )


@parametrize_datasets("compact_tables", "awkward")
def test_compaction_preserves_rows_and_reduces_file_count(folder, result):
    totals = model.totals(model.Shop.of(folder, strict=False).tables)

    assert_same_rows(
        result.select([0, 1, 2]), [(name, *stats) for name, stats in totals.items()]
    )
    assert all(
        0 < row["files_after"] < row["files_before"] for row in result.to_pylist()
    )


@parametrize_datasets("refresh_daily_metrics", "awkward")
def test_daily_metrics_refresh_after_each_load(folder, result):
    shop = model.Shop.of(folder, strict=False)
    orders = shop.tables["orders"]
    refreshed_on = {
        orders[key]["order_ts"].astimezone(timezone.utc).date(): batch_date
        for key, batch_date in shop.inserted_on["orders"].items()
    }
    metrics = model.daily_metrics(orders.values())
    assert_same_rows(
        result, [(*row, refreshed_on.get(day)) for day, row in metrics.items()]
    )


@parametrize_datasets("init_tables", "awkward")
def test_reinitializing_tables_preserves_rows_and_constraints(result):
    rows = {
        (row.pop("table_name"), row.pop("column_name")): row
        for row in result.to_pylist()
    }
    nullable_cols = [name for name, row in rows.items() if not row["required"]]
    key_cols = [name for name, row in rows.items() if row["in_key"]]

    assert list(rows) == [
        (table.name, column) for table in TABLES for column in table.columns
    ]
    assert nullable_cols == [("customers", "country_code")]
    assert key_cols == [
        (table.name, column) for table in TABLES for column in table.key
    ]
    assert list(rows["customers", "signup_date"].values()) == [
        4,
        "date",
        True,
        False,
        30,
    ]
