"""Filters raw feeds to cleaned rows. Use `screening` instead to also get the rejected rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermill.cleaning.rules import (
    LATEST_SIGNUP_ORDER,
    EMAIL_DEDUP_KEYS,
    VALID_VALUE_PREDICATES,
    cleaned_columns,
    get_parent_join_keys,
)
from ordermill.operators.joins import matched, unmatched
from ordermill.operators.ranking import first_per_key
from ordermill.schema import Feeds, Table


def filter_valid_rows(table: Table, raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that pass the value check, cast to the table's types."""
    return raw_df.filter(VALID_VALUE_PREDICATES[table]).selectExpr(
        *cleaned_columns(table)
    )


def clean(table: Table, feeds: Feeds) -> DataFrame:
    """Return a table's cleaned rows. `feeds` must hold its raw feed and those of its ancestors."""
    parent_df = clean(table.parent, feeds) if table.parent else None
    return clean_feed_with_parents(table, feeds[table], parent_df)


def clean_feeds(
    feeds: Feeds, persist: Callable[[DataFrame], DataFrame] | None = None
) -> Feeds:
    """Clean all feeds, optionally calling `persist` on the results that child feeds reuse."""
    cleaned: Feeds = {}
    parent_tables = {table.parent for table in feeds}
    for table, raw_df in feeds.items():
        cleaned_df = clean_feed_with_parents(table, raw_df, cleaned.get(table.parent))
        cleaned[table] = (
            persist(cleaned_df) if persist and table in parent_tables else cleaned_df
        )
    return cleaned


def clean_feed_with_parents(
    table: Table, raw_df: DataFrame, parent_df: DataFrame | None
) -> DataFrame:
    """Clean one feed, checking foreign keys against `parent_df` if the table has a parent."""
    valid_df = filter_valid_rows(table, raw_df)
    if table.parent:
        return matched(valid_df, parent_df, get_parent_join_keys(table))
    return first_per_key(valid_df, EMAIL_DEDUP_KEYS, LATEST_SIGNUP_ORDER)


def find_orphan_rows(table: Table, feeds: Feeds) -> DataFrame:
    """Return otherwise valid typed rows with a null foreign key or a missing or rejected parent."""
    valid_df = filter_valid_rows(table, feeds[table])
    return unmatched(valid_df, clean(table.parent, feeds), get_parent_join_keys(table))
