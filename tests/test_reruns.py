"""Tests for rejected, interrupted and repeated loads."""

from itertools import count

import pytest
from ordermill.plans.daily_metrics import DailyMetrics
from ordermill.plans.tables import populate_tables, create_working_copy
from ordermill.plans.tolerant import TolerantPipeline
from ordermill.sources.dataset import Dataset
from ordermill.storage.layouts import TRACED
from ordermill.storage.maintenance import compact
from tests.support import model
from tests.support.datasets import DELIVERIES
from tests.support.results import to_multiset


@pytest.mark.parametrize(("policy", "number"), [(TolerantPipeline, 0)])
def test_reloading_delivery_is_idempotent(spark, awkward, policy, number):
    data = Dataset(spark, awkward)
    warehouse = create_working_copy(data)
    pipeline = policy(warehouse, after_write=DailyMetrics(warehouse).refresh)

    def snapshot_tables():
        return [
            to_multiset(warehouse.table(name))
            for name in (*model.TABLE_NAMES, "quarantine", "daily_metrics")
        ]

    first_run = pipeline.run_delivery(data.feeds(), DELIVERIES[number])
    before = snapshot_tables()
    rerun = pipeline.run_delivery(data.feeds(), DELIVERIES[number])

    assert all(stats.rows_inserted for stats in first_run.tallies.values())
    assert rerun.loaded and not any(
        stats.rows_inserted for stats in rerun.tallies.values()
    )
    assert snapshot_tables() == before
