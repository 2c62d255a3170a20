"""End-to-end ingestion job for deliveries of raw files."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ordermill.concurrency import run_concurrently
from ordermill.operators.frames import create_literal_df, union_all
from ordermill.plans.ledger import Run
from ordermill.plans.pipeline import Pipeline
from ordermill.schema import TABLES, Table
from ordermill.sources.feed_files import ReadOptions, read_feed, restore_feed
from ordermill.sources.lines import FileScan, ReadErrorSummary
from ordermill.storage.layouts import QUARANTINE
from ordermill.storage.scratch import scratch_tables


def run_from_files(
    customers: str | None,
    orders: str | None,
    order_items: str | None,
    pipeline: Pipeline,
    batch_date: date,
    options: ReadOptions = ReadOptions(),
) -> Run:
    """Read, clean, validate and load one delivery into the pipeline's warehouse.

    Each path is a file, directory or glob, or None for a feed with no files. Unreadable files are
    always recorded in the quarantine table. A tolerant pipeline also quarantines unparseable
    lines and loads the rest, including the well-formed lines of a corrupt order file. A strict
    pipeline rejects the delivery, since rows in other files that reference the unreadable
    records would be dropped.
    """
    spark = pipeline.warehouse.spark
    paths = {
        table: path
        for table, path in zip(TABLES, (customers, orders, order_items))
        if path
    }
    with scratch_tables() as store:

        def scan_feed(table: Table, path: str) -> tuple[FileScan, ReadErrorSummary]:
            scan = read_feed(
                spark, path, table, batch_date, options, pipeline.tolerant, store
            )
            return scan, scan.losses()

        scans = run_concurrently(
            spark, *(partial(scan_feed, *feed) for feed in paths.items())
        )
        return _run_scanned(dict(zip(paths, scans)), pipeline, batch_date)


def _run_scanned(
    scans: Mapping[Table, tuple[FileScan, ReadErrorSummary]],
    pipeline: Pipeline,
    batch_date: date,
) -> Run:
    spark = pipeline.warehouse.spark
    failed_scans = {
        table: scan for table, (scan, errors) in scans.items() if errors.files
    }
    unreadable_counts = {table: errors.lines for table, (_, errors) in scans.items()}
    if failed_scans:
        quarantine_filter = f"batch_date = '{batch_date}' AND outcome = 'unreadable'"
        quarantine_df = union_all(
            _set_aside(table, scan, pipeline.tolerant)
            for table, scan in failed_scans.items()
        )
        pipeline.warehouse.append_missing(QUARANTINE, quarantine_df, quarantine_filter)
    if failed_scans and not pipeline.tolerant:
        reject_reason = "; ".join(
            f"{table.name}: {scans[table][1]}" for table in failed_scans
        )
        return pipeline.record_unread(batch_date, reject_reason, unreadable_counts)

    feeds = {table: create_literal_df(spark, [], table.feed_schema) for table in TABLES}
    feeds |= {table: scan.records for table, (scan, _) in scans.items()}
    return pipeline.run_delivery(feeds, batch_date, unreadable_counts)


def _set_aside(table: Table, scan: FileScan, include_lines: bool) -> DataFrame:
    """Build quarantine records for unreadable files and, optionally, unparseable lines."""
    bad_files = scan.files.filter("problem IS NOT NULL").select(
        "file_name", "batch_date", "problem"
    )
    bad_lines = scan.lost_lines if include_lines else scan.lost_lines.limit(0)
    return bad_files.unionByName(bad_lines, allowMissingColumns=True).selectExpr(
        "batch_date",
        f"'{table.name}' AS table_name",
        "file_name AS row_key",
        "'unreadable' AS outcome",
        "IF(line_text IS NULL, 'unreadable_file', 'unreadable_line') AS reject_reason",
        "problem AS detail",
        "line_text AS raw_values",
    )


def run_archive(
    archived_lines: Mapping[Table, DataFrame],
    pipeline: Pipeline,
    options: ReadOptions = ReadOptions(),
) -> list[Run]:
    """Restore the archived files of all three feeds and replay each delivery, oldest first."""
    restore_tasks = (partial(restore_feed, archived_lines[table]) for table in TABLES)
    folders = run_concurrently(pipeline.warehouse.spark, *restore_tasks)
    runs = []
    for partition in sorted(
        {name for folder in folders for name in folder.find("batch_date=*")}
    ):
        feeds = [folder / partition for folder in folders]
        paths = [feed.path if feed.exists() else None for feed in feeds]
        batch_date = date.fromisoformat(partition.removeprefix("batch_date="))
        runs.append(run_from_files(*paths, pipeline, batch_date, options))
    return runs
