"""Test that physical plans scale to large and skewed datasets."""

import re
from math import ceil

import pytest
from pyspark.sql import DataFrameWriter

from ordermill.analytics import queries as analytics
from ordermill.analytics.basics import orders_by_amount
from ordermill.cleaning import queries as cleaning
from ordermill.cleaning.clean import filter_valid_rows
from ordermill.operators.frames import aggregate
from ordermill.operators.joins import mark_matched, matched, unmatched
from ordermill.operators.ranking import mark_first_per_key
from ordermill.operators.sequences import with_previous
from ordermill.plans.tables import populate_tables, create_working_copy
from ordermill.plans.tolerant import TolerantPipeline
from ordermill.quality.queries import feed_column_profile
from ordermill.schema import CUSTOMERS, ORDERS, TABLES
from ordermill.sources.dataset import Dataset
from ordermill.storage import maintenance
from ordermill.storage.warehouse import Layout
from ordermill.streaming.totals import CustomerSpendStream
from tests.support.datasets import DELIVERIES
from tests.support.results import assert_same_rows, executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

NUMBERS = Layout("numbers", "id bigint", bucket_by=("id",))


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 240_000, 1, 24).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )


def largest_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition. The hash prevents column pruning."""
    tagged_df = df.selectExpr("spark_partition_id() AS task", "hash(*) AS content")
    partition_stats_df = aggregate(tagged_df, ["task"], "count(*) AS n", "max(content)")
    counts = [row.n for row in partition_stats_df.collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    "join", [matched, unmatched, lambda *args: mark_matched(*args, "found")]
)
def test_join_splits_skewed_partition(configure, skewed, join):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    assert "skew=true" in executed_plan(
        join(skewed, skewed, ["k"]).selectExpr("max(hash(*))")
    )


def test_window_operators_distribute_skewed_key(configure, skewed):
    configure({"spark.sql.shuffle.partitions": "32"})
    assert (
        largest_partition_fraction(
            mark_first_per_key(skewed.drop("v"), ["k"], "k", "first")
        )
        < 0.1
    )
    assert largest_partition_fraction(with_previous(skewed, ["k"], ["v"])) < 0.2


def test_cleaning_deduplicates_emails_before_shuffle_and_stays_in_jvm(spark, small):
    plan = executed_plan(cleaning.clean_order_items(spark, small))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_top_customers_limits_before_ranking_and_prunes_columns(spark, small):
    plan = executed_plan(analytics.vw_top_customers(spark, small))
    assert plan.index("Window") < plan.index("TakeOrderedAndProject(limit=10")
    assert "struct<customer_id:bigint,total_amount:decimal(12,2)>" in plan


def test_status_filter_is_pushed_down(spark, small):
    assert "In(status" in executed_plan(
        filter_valid_rows(ORDERS, Dataset(spark, small).raw(ORDERS))
    )


def test_orders_by_amount_is_globally_sorted(spark, awkward):
    orders = orders_by_amount(spark, awkward).collect()
    sort_keys = [(-order.total_amount, order.order_id) for order in orders]
    assert len(sort_keys) > 100 and sort_keys == sorted(sort_keys)


def shuffled_scans(plan: str) -> set[str]:
    """Return the `table.column` shuffle key of each scan that is shuffled before any join."""
    shuffle_pattern = (
        r"Exchange hashpartitioning\((\w+)#.*\n(?:(?!.*(?:Join|Scan)).*\n)*?"
    )
    matches = re.findall(
        rf"{shuffle_pattern}.*FileScan parquet spark_catalog\.\w+\.(\w+)", plan
    )
    return {f"{table}.{column}" for column, table in matches}


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to a table or directory."""
    captured_plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(self, df):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(self, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return captured_plans


@pytest.mark.parametrize("policy", [TolerantPipeline])
def test_load_does_not_shuffle_stored_keys(spark, awkward, warehouse, plans, policy):
    dataset = Dataset(spark, awkward)
    populate_tables(warehouse, {table: dataset.stored(table) for table in TABLES})

    assert policy(warehouse).run_delivery(dataset.feeds(), DELIVERIES[1]).loaded

    for name in ("customers", "customer_emails", "orders", "order_items"):
        assert any(f"{warehouse.database}.{name}[" in plan for plan in plans)
    # Stored rows are shuffled only to populate the email table.
    assert set().union(*map(shuffled_scans, plans)) == {"customers_traced.email"}


def test_single_row_batch_does_not_shuffle_or_rewrite_tables(
    spark, awkward, warehouse, plans
):
    dataset = Dataset(spark, awkward)
    job = CustomerSpendStream(
        warehouse, dataset.stored(CUSTOMERS), dataset.stored(ORDERS)
    )
    batch_rows = [(900, 1, "2024-01-01", "placed", "5", "EUR", DELIVERIES[0])]
    count_before = warehouse.table("live_customer_spend_changes").count()
    plans.clear()

    job.apply(
        job.prepare(spark.createDataFrame(batch_rows, ORDERS.feed_schema)), batch_no=1
    )

    assert warehouse.table("live_customer_spend_changes").count() == count_before + 1
    keys_plan, totals_plan = plans
    assert "live_customer_spend_buyers[" in keys_plan and not shuffled_scans(keys_plan)
    # Only the current batch is shuffled, after being read back from its partition.
    assert shuffled_scans(totals_plan) == {"live_customer_spend_orders.customer_id"}
    assert re.search(r"PartitionFilters: .*batch_no#\d+L = 1", totals_plan)


def test_deleting_all_rows_in_file_skips_rewrite(spark, warehouse, plans):
    for start in (0, 100):
        warehouse.append(NUMBERS, spark.range(start, start + 100))
    plans.clear()

    maintenance.delete_rows(warehouse, NUMBERS, "id >= 100")
    assert not plans
    maintenance.delete_rows(warehouse, NUMBERS, "nullif(id, 99) >= 50")

    assert_same_rows(warehouse.read(NUMBERS), [(n,) for n in (*range(50), 99)])


def test_lookups_skip_aggregation_for_unique_keys(spark, awkward, warehouse, plans):
    TolerantPipeline(warehouse).run_delivery(
        Dataset(spark, awkward).feeds(), DELIVERIES[1]
    )

    lookup_plans = [plan for plan in plans if "AS is_stored" in plan]
    assert len(lookup_plans) == 3 and not any(
        "Aggregate" in plan for plan in lookup_plans
    )


def test_bucket_count_scales_with_stored_row_count(spark, small, monkeypatch):
    dataset = Dataset(spark, small)
    monkeypatch.setattr("ordermill.plans.tables.BUCKET_ROWS", 500)

    row_count = sum(dataset.stored(table).count() for table in TABLES)
    assert 250 < row_count / create_working_copy(dataset).buckets <= 500


def shuffle_partition_counts(plans: list[str]) -> set[int]:
    """Return the distinct partition counts of the hash shuffles in the plans."""
    return {
        int(n)
        for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", "".join(plans))
    }


def test_column_profile_partitions_scale_with_value_count(
    spark, small, plans, monkeypatch
):
    expected = feed_column_profile(spark, small).collect()
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr("ordermill.session.TASK_ROWS", 1000)
    plans.clear()

    assert_same_rows(feed_column_profile(spark, small), expected)

    assert shuffle_partition_counts(plans) == {
        ceil(sum(row.row_count for row in expected) / 1000)
    }
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes


@pytest.mark.parametrize("job", [cleaning.sample_rejected_rows, cleaning.rejected_rows])
def test_rejected_rows_partitions_scale_with_row_count(
    spark, small, plans, monkeypatch, job
):
    expected = job(spark, small).collect()
    row_count = sum(raw_df.count() for raw_df in Dataset(spark, small).feeds().values())
    monkeypatch.setattr("ordermill.session.TASK_ROWS", 200)
    plans.clear()

    assert_same_rows(job(spark, small), expected)

    assert shuffle_partition_counts(plans) == {ceil(row_count / 200)}


def test_compaction_sorts_each_bucket_without_a_shuffle(spark, warehouse, plans):
    for start in range(3):
        warehouse.append(NUMBERS, spark.range(start, 300, 3))
    plans.clear()

    maintenance.compact(warehouse, NUMBERS)

    assert plans and not any("Exchange" in plan for plan in plans)
    files = [
        spark.read.parquet(file).collect()
        for file in warehouse.read(NUMBERS).inputFiles()
    ]
    assert len(files) == 2 and all(rows == sorted(rows) for rows in files)
    assert_same_rows(warehouse.read(NUMBERS), spark.range(300))
