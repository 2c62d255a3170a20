"""Backfills a streaming job from historical batches."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from ordermill.concurrency import run_concurrently
from ordermill.operators.frames import union_all
from ordermill.storage.scratch import scratch_folder
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.job import StreamJob


def replay(
    job_factory: Callable[[Warehouse], StreamJob], feeds: Sequence[DataFrame]
) -> StreamJob:
    """Replay the feeds in batch date order through a job backed by a temporary warehouse.

    Each date's rows are written to landing directories and processed as one micro-batch. As in a
    scheduled run, a new job instance resumes from persisted state, processes the new data and stops.
    """
    spark = feeds[0].sparkSession
    warehouse = Warehouse.temporary(spark)
    landing_dirs = [scratch_folder(spark, "inbox").path for _ in feeds]
    streams = [
        spark.readStream.schema(f.schema).parquet(path)
        for f, path in zip(feeds, landing_dirs)
    ]

    date_rows = (
        union_all(feed.selectExpr("batch_date") for feed in feeds).distinct().collect()
    )
    for batch_date in sorted(row.batch_date for row in date_rows):
        write_tasks = (
            partial(
                feed.filter(f"batch_date = '{batch_date}'").write.parquet,
                path,
                mode="append",
            )
            for feed, path in zip(feeds, landing_dirs)
        )
        run_concurrently(spark, *write_tasks)
        job_factory(warehouse.reopened()).start(*streams).awaitTermination()
    return job_factory(warehouse)
