"""End-to-end CLI tests on a synthetic bicycle shop delivery with hand-computed results."""

import json
import uuid
from datetime import date
from decimal import Decimal

import pytest
from ordermill.cli import main
from ordermill.schema import TABLES
from tests.support.results import assert_same_rows

# Eleven customers each buy five units of one SKU. Customers 9 and 10 tie on spend.
SPEND = dict(enumerate([900, 800, 700, 600, 500, 400, 300, 200, 75, 75, 20], start=1))
TIMES = ["2024/06/14", "2024-06-14T23:30:00-01:00"]

# Three accounts share an email. Two tie on signup date, so deduplication keeps the higher ID.
CUSTOMERS = [
    "email,customer_id,full_name,country_code,signup_date,is_active",
    '" Club@Wheel.test ",40,"Spokes, Chains & Co",NL,2022-05-09T20:00:00,y',
    "club@wheel.test,41,Club Treasurer,NL,2022/05/09,n",
    "club@wheel.test,42,Club Founder,NL,2019-01-01,y",
    *(f"rider{n}@wheel.test,{n},Rider {n},BE,2021-08-{n:02}," for n in SPEND),
    ",50,No Mailbox,BE,2023-03-03,y",
    "courier@depot,51,Half Address,BE,2023-03-04,y",
]
ORDERS = [
    *((700 + n, n, TIMES[n % 2], "shipped", amount) for n, amount in SPEND.items()),
    (780, 41, "2024-06-20 08:00:00", "placed", "100.005"),
    (781, 41, "2024-06-21T05:00:00+09:00", "cancelled", 49.99),
    (790, 1, "2024-06-22", "Shipped", 60),
    (791, 40, "2024-06-22", "placed", 61),
    (792, None, "2024-06-22", "placed", 62),
    (793, 50, "2024-06-22", "stolen", 63),
]
ITEMS = [
    "sku,category,order_id,line_no,unit_price,quantity",
    "JERSEY,Wear,780,1,33.34,3",
    "JERSEY,Wear,781,1,49.99,1",
    *(f"PART-{n:02},Parts,{700 + n},1,{amount // 5},5" for n, amount in SPEND.items()),
    "TRADE-IN,Parts,701,2,80,-1",
    "STICKER,Wear,790,1,0e2,1",
    "HELMET,Wear,790,2,60,1",
    "HELMET,Wear,999,1,60,1",
]
EXPECTED_ROW_COUNTS = [12, 13, 13]


class CliRunner:
    """Runs CLI commands against a test warehouse and reads its tables."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.database = f"shop_{uuid.uuid4().hex}"
        fields = ("order_id", "customer_id", "order_ts", "status", "total_amount")
        orders = (
            json.dumps(dict(zip(fields, order), currency="EUR")) for order in ORDERS
        )
        (folder / "customers").write_text("\n".join(CUSTOMERS))
        (folder / "orders").write_text("\n\n".join(orders))
        (folder / "order-items").write_text("\n".join(ITEMS))

    def run(self, *args: str) -> int:
        return main(
            [*args, f"--warehouse={self.folder}/tables", f"--database={self.database}"]
        )

    def load(self, *args: str) -> int:
        feed_args = (
            f"--{name}={self.folder / name}"
            for name in ("customers", "orders", "order-items")
        )
        return self.run("load", *feed_args, "--batch-date=2024-07-01", *args)

    def table(self, name: str):
        return self.spark.table(f"{self.database}.{name}")

    def sizes(self) -> list[int]:
        return [self.table(table.name).count() for table in TABLES]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    runner = CliRunner(spark, tmp_path_factory.mktemp("delivery"))
    assert runner.load() == 0
    return runner


def test_views_break_top_ten_ties_by_key(loaded):
    def collect_rows(view: str) -> list[tuple]:
        return [tuple(row) for row in loaded.table(view).collect()]

    assert collect_rows("vw_daily_metrics") == [
        (date(2024, 6, 14), 5, 2075, 415),
        (date(2024, 6, 15), 6, 2495, Decimal("415.83")),
        (date(2024, 6, 20), 2, 150, 75),
    ]
    assert collect_rows("vw_top_customers") == [
        *(
            (n, f"Rider {n}", f"rider{n}@wheel.test", SPEND[n], 1, n)
            for n in range(1, 9)
        ),
        (41, "Club Treasurer", "club@wheel.test", 150, 2, 9),
        (9, "Rider 9", "rider9@wheel.test", 75, 1, 10),
    ]
    assert collect_rows("vw_top_skus") == [
        *((f"PART-0{n}", "Parts", 5, SPEND[n], n) for n in range(1, 9)),
        ("JERSEY", "Wear", 4, Decimal("150.01"), 9),
        ("PART-09", "Parts", 5, 75, 10),
    ]
    assert loaded.table("vw_dq_duplicate_emails").isEmpty()
    assert loaded.table("vw_dq_orphan_orders").isEmpty()


def test_rejections_cascade_and_report_first_failed_check(loaded):
    keys_by_reason = {
        "invalid_email": ["50", "51"],
        "duplicate_email": ["40", "42"],
        "invalid_status": ["790", "793"],
        "unknown_customer": ["791", "792"],
        "non_positive_value": ["701/2", "790/1"],
        "unknown_order": ["790/2", "999/1"],
    }
    assert_same_rows(
        loaded.table("quarantine").select("reject_reason", "row_key"),
        [(reason, key) for reason, keys in keys_by_reason.items() for key in keys],
    )


def test_rerun_with_fresh_catalog_is_idempotent(spark, loaded, capsys):
    fresh_runner = CliRunner(spark, loaded.folder)

    assert fresh_runner.load() == 0
    assert fresh_runner.sizes() == EXPECTED_ROW_COUNTS
    assert fresh_runner.table("quarantine").count() == 12
    assert fresh_runner.run("show", "vw_top_skus") == 0
    assert "JERSEY" in capsys.readouterr().out


def test_audit_detects_orphan_rows_written_outside_pipeline(
    spark, loaded, tmp_path, capsys
):
    assert loaded.run("audit") == 0

    runner = CliRunner(spark, tmp_path)
    runner.run("load")
    loaded.table("orders").write.insertInto(f"{runner.database}.orders")

    assert runner.run("audit") == 1
    assert capsys.readouterr().out == "orders missing_parents customer_id 13\n"


def test_compaction_preserves_row_counts(loaded):
    assert (loaded.run("compact", "--target-mb=1"), loaded.sizes()) == (
        0,
        EXPECTED_ROW_COUNTS,
    )


def test_withdraw_aborts_unless_later_deliveries_can_be_reloaded(spark, tmp_path):
    runner = CliRunner(spark, tmp_path)
    (tmp_path / "empty").write_text("")
    assert (
        runner.run(
            "load", f"--customers={tmp_path}/customers", "--batch-date=2024-07-01"
        )
        == 0
    )
    assert runner.load("--batch-date=2024-08-01") == 0
    assert (
        runner.run("load", f"--customers={tmp_path}/empty", "--batch-date=2024-09-01")
        == 1
    )

    assert (runner.run("withdraw", "2024-07-01"), runner.sizes()) == (
        1,
        EXPECTED_ROW_COUNTS,
    )
    assert (runner.run("withdraw", "2024-08-01"), runner.sizes()) == (0, [12, 0, 0])
    batch_dates = runner.table("quarantine").select("batch_date").distinct()
    assert_same_rows(batch_dates, [(date(2024, 7, 1),), (date(2024, 9, 1),)])


def test_invalid_value_fails_load_unless_quarantined(spark, tmp_path):
    runner = CliRunner(spark, tmp_path)
    (tmp_path / "order-items").write_text(
        "\n".join([*ITEMS, "VALVE-CAP,Parts,702,2,0.004,1"])
    )

    assert (runner.load(), runner.sizes()) == (1, [0, 0, 0])
    assert (runner.load("--quarantine"), runner.sizes()) == (0, EXPECTED_ROW_COUNTS)


def test_malformed_line_fails_load_and_is_reported_by_lint(spark, tmp_path, capsys):
    runner = CliRunner(spark, tmp_path)
    (tmp_path / "orders").write_text('{"order_id": 1}\n\n{"order_id": 2')

    assert (runner.load(), runner.sizes()) == (1, [0, 0, 0])
    assert "malformed" in runner.table("load_runs").first().refusal
    assert main(["lint", str(tmp_path / "orders")]) == 1
    assert capsys.readouterr().out.endswith('orders:3:{"order_id": 2\n')


def test_empty_file_fails_load_unless_quarantined(spark, tmp_path):
    runner = CliRunner(spark, tmp_path)
    (tmp_path / "order-items").write_text("")
    with open(tmp_path / "orders", "a") as file:
        file.write("\n{cut off")

    assert (runner.load(), runner.sizes()) == (1, [0, 0, 0])
    assert (runner.load("--quarantine"), runner.sizes()) == (0, [12, 13, 0])
    unreadable = runner.table("quarantine").filter("outcome = 'unreadable'")
    assert_same_rows(
        unreadable.select("row_key", "reject_reason", "raw_values"),
        [
            (f"file:{tmp_path}/order-items", "unreadable_file", None),
            (f"file:{tmp_path}/orders", "unreadable_file", None),
            (f"file:{tmp_path}/orders", "unreadable_line", "{cut off"),
        ],
    )


def test_feed_without_files_is_treated_as_empty(spark, tmp_path):
    runner = CliRunner(spark, tmp_path)
    assert runner.run("load") == 0
    assert runner.run("load", f"--customers={tmp_path / 'customers'}") == 0
    assert runner.sizes() == [12, 0, 0]


def test_query_command_writes_parquet_output(spark, small, tmp_path):
    assert main(["query", "vw_top_skus", small, f"--output={tmp_path}/top"]) == 0
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10
