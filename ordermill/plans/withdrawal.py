"""Rolls back a batch that was loaded into the insert-only tables by mistake."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.plans import ledger
from ordermill.plans.ledger import REOPENED, WITHDRAWN, Book, Run, Tally
from ordermill.plans.pipeline import Pipeline
from ordermill.schema import Feeds, Table
from ordermill.storage.layouts import EMAILS, QUARANTINE, TRACED
from ordermill.storage.maintenance import delete_partitions, delete_rows


class MissingFeedsError(ValueError):
    """Raised when a rollback would delete rows of later batches that it cannot reload."""


def roll_back_delivery(pipeline: Pipeline, feeds: Feeds, batch_date: date) -> list[Run]:
    """Roll back a batch, leaving the warehouse as if the pipeline had never received it.

    Deletes the rows of this batch and all later ones, child tables first, then replays the later
    batches from `feeds` and returns those runs. Their outcomes can change: a skipped version may
    now be inserted, an email may be available or a parent may be missing. If `feeds` lacks any
    later batch, `MissingFeedsError` is raised before anything is modified. Rolling back the
    latest batch requires no feeds.

    An unknown or already rolled back batch is a no-op. If interrupted, call this again before
    loading anything else. Only `run_delivery` reloads a rolled back batch.
    """
    warehouse = pipeline.warehouse
    warehouse.recover()
    run_history = Book(warehouse)
    needs_rollback = run_history.refusals.get(batch_date, WITHDRAWN) != WITHDRAWN
    required_feeds = {
        (day, table_name)
        for day, table_name in run_history.feeds_read()
        if run_history.refusals[day] == REOPENED
        or (needs_rollback and day > batch_date)
    }
    replay_dates = sorted({day for day, _ in required_feeds})
    replay_feeds = {
        table: raw.filter(col("batch_date").isin(replay_dates))
        for table, raw in feeds.items()
    }
    _require_feeds(replay_feeds, required_feeds)

    if needs_rollback:
        for layout in [
            *(TRACED[table] for table in reversed(run_history.tables)),
            EMAILS,
        ]:
            delete_rows(warehouse, layout, f"batch_date >= '{batch_date}'")
        delete_partitions(warehouse, QUARANTINE, [batch_date, *replay_dates])
        ledger.record(
            warehouse, _build_reversal_entries(run_history, batch_date, replay_dates)
        )
    return pipeline.run_pending(replay_feeds) if replay_dates else []


def _require_feeds(feeds: Feeds, required_feeds: set[tuple[date, str]]) -> None:
    available_feeds = {
        (day, table.name)
        for table, raw in feeds.items()
        for (day,) in raw.select("batch_date").distinct().collect()
    }
    if missing_feeds := sorted(required_feeds - available_feeds):
        details = ", ".join(
            f"{table_name} of {day}" for day, table_name in missing_feeds
        )
        raise MissingFeedsError(
            f"Later deliveries must be loaded again, but the feeds lack {details}."
        )


def _build_reversal_entries(
    run_history: Book, batch_date: date, replay_dates: list[date]
) -> list[Run]:
    """Build the ledger entries that reverse the batches from `batch_date` onward, latest first."""
    row_counts = {table: run_history.size(table) for table in run_history.tables}
    runs = []
    for day in reversed([batch_date, *replay_dates]):
        table_stats = {}
        for table in run_history.tables:
            deleted_count = run_history.inserted(table, day)
            row_counts[table] -= deleted_count
            table_stats[table] = Tally(
                rows_inserted=-deleted_count, rows_stored=row_counts[table]
            )
        runs.append(Run(day, table_stats, WITHDRAWN if day == batch_date else REOPENED))
    return runs


def changed_rows(table: Table, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the keys of removed, added and replaced rows, with their old and new batch dates."""
    row_struct = f"struct({', '.join(table.columns)})"
    old_df, new_df = (
        df.selectExpr(
            *table.key, f"{row_struct} AS {alias}", f"batch_date AS {alias}_batch_date"
        )
        for alias, df in (("old", before_df), ("new", after_df))
    )
    return (
        old_df.join(new_df, list(table.key), "full")
        .filter("NOT old <=> new")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.row_key} AS row_key",
            "IF(new IS NULL, 'removed', IF(old IS NULL, 'added', 'replaced')) AS change",
            "old_batch_date",
            "new_batch_date",
        )
    )
