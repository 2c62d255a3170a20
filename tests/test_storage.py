"""Test scratch directories, warehouses, snapshots, exports and databases."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill.cleaning.queries import rejected_rows, replay_orphan_orders
from ordermill.plans.queries import export_order_details, upsert_orders
from ordermill.storage import scratch
from ordermill.storage.files import Folder
from ordermill.storage.keyed import KeyedTable
from ordermill.storage.maintenance import group_by_bucket, compact, data_files
from ordermill.storage.snapshots import Snapshot
from ordermill.storage.warehouse import Layout, Warehouse
from tests.support.results import assert_same_rows, to_multiset

NUMBERS = Layout("numbers", "id bigint")
COUNTS = Layout("counts", "id bigint, n bigint", bucket_by=("id",))


def local(folder: Folder) -> Path:
    return Path(folder.path.removeprefix("file:"))


def make_synthetic_orders(spark, start, end):
    """Generate orders at ten-minute intervals spanning the end of US daylight saving time."""
    return spark.range(start, end).selectExpr(
        "id AS order_id",
        "1L AS customer_id",
        "timestamp_micros(1730600000123456 + id * 600000000) AS order_ts",
        "'placed' AS status",
        "-9999999999.99 AS total_amount",
        "'\U0001f600€ ' AS currency",
    )


def test_scratch_table_uses_checkpoint_dir_and_is_removed_on_exit(spark):
    with scratch.materialized(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert file.is_relative_to(local(Folder(spark, checkpoint_dir)))
        assert df.count() == 3
    assert not file.parent.exists()


def test_discard_preserves_preexisting_folder(spark, tmp_path):
    Folder(spark, tmp_path).make().discard()
    assert tmp_path.exists()


def test_warehouse_bucket_count_and_location_are_fixed(spark, tmp_path):
    original = Warehouse.temporary(spark, buckets=5)

    assert (
        Warehouse(
            spark, original.folder.path, f"{original.database}_b", buckets=9
        ).buckets
        == 5
    )
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, tmp_path, original.database)


def test_compaction_recovers_from_failures_without_deleting_files(
    spark, warehouse, monkeypatch
):
    df = spark.range(30_000).selectExpr("id", "nullif(xxhash64(id), xxhash64(1L)) AS n")
    for predicate in (
        "id >= 30",
        "id < 10",
        "id BETWEEN 10 AND 19",
        "id BETWEEN 20 AND 29",
    ):
        warehouse.append(COUNTS, df.filter(predicate))
    before = dict(data_files(warehouse, COUNTS).collect())
    original_move_to = Folder.move_to

    def move_and_fail(self, target):
        original_move_to(self, target)
        raise OSError("a made-up outage")

    monkeypatch.setattr(Folder, "move_to", move_and_fail)
    for failure_count in count():
        try:
            compact(warehouse, COUNTS, target_bytes=50_000)
            break
        except OSError:
            continue

    after = dict(data_files(warehouse, COUNTS).collect())
    assert failure_count > 8
    assert [len(files) for files in group_by_bucket(list(after))] == [2, 2]
    assert {
        name for name, size in before.items() if size > 25_000
    } == before.keys() & after.keys()
    assert (
        len(list(local(warehouse.folder).glob("_swaps/*/retired/counts/*.parquet")))
        == 6
    )
    assert_same_rows(warehouse.read(COUNTS), df)
    assert warehouse.new_keys(COUNTS, df).isEmpty()


def test_keyed_table_writes_are_incremental_and_idempotent(spark, warehouse):
    table = KeyedTable(warehouse, COUNTS)
    for _ in range(2):
        table.start_from(spark.range(100).selectExpr("id", "1L AS n"))
        table.add(spark.range(99, 101).selectExpr("id", "5L AS n"), batch_no=1)
    expected = [*((n, 1) for n in range(99)), (99, 6), (100, 5)]

    assert_same_rows(table.read(), expected)
    assert warehouse.read(table.changes).count() == 102
    table.compact()
    assert_same_rows(warehouse.read(table.changes).drop("batch_no"), expected)
    assert table.next_batch_no() == 2


def test_append_missing_completes_partial_write_with_duplicate_rows(spark, warehouse):
    df = spark.range(5).selectExpr("id % 2 AS id")
    warehouse.append_missing(NUMBERS, df.limit(2))
    for _ in range(2):
        warehouse.append_missing(NUMBERS, df)

    assert_same_rows(warehouse.read(NUMBERS), df)


def test_failed_publish_preserves_previous_snapshot(spark, warehouse):
    snapshot = Snapshot(warehouse, NUMBERS)
    snapshot.publish(spark.range(3))
    with pytest.raises(Exception, match="outage"):
        snapshot.publish(
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('made-up outage')) AS id"
            )
        )

    reopened = Snapshot(warehouse.reopened(), NUMBERS)
    assert (reopened.version, reopened.read().count()) == (0, 3)


def test_snapshot_expires_only_versions_written_by_same_instance(spark, warehouse):
    Snapshot(warehouse, NUMBERS).publish(spark.range(1))
    snapshot = Snapshot(warehouse, NUMBERS)
    for _ in range(4):
        snapshot.publish(snapshot.read().selectExpr("id + 1 AS id"))
    snapshot.publish(spark.range(9), version=4)

    assert_same_rows(snapshot.read(), [(4,)])
    versions = sorted(
        int(path.name[:10]) for path in local(warehouse.folder / "numbers").iterdir()
    )
    assert versions == [0, 3, 4]


@pytest.mark.parametrize(
    "job", [rejected_rows, replay_orphan_orders, upsert_orders, export_order_details]
)
def test_job_is_idempotent(spark, awkward, warehouse, job):
    first_result = to_multiset(job(spark, awkward, warehouse))
    assert (
        first_result
        and to_multiset(job(spark, awkward, warehouse.reopened())) == first_result
    )


def test_export_overwrites_output_with_sorted_monthly_partitions(
    spark, awkward, small, warehouse
):
    for _ in range(2):
        export_order_details(spark, awkward, warehouse.reopened())
    months = {
        row.order_month
        for row in export_order_details(spark, small, warehouse).collect()
    }

    folder = warehouse.folder / "order_details"
    assert_same_rows(
        spark.read.parquet(folder.path), export_order_details(spark, small)
    )
    files = list(local(folder).rglob("*.parquet"))
    assert {file.parent.name for file in files} == {
        f"order_month={month}" for month in months
    }
    for file in files:
        table = pq.ParquetFile(file).read(["order_ts", "order_id", "line_no"])
        assert table == table.sort_by(
            [(name, "ascending") for name in table.column_names]
        )
