"""Row-level validation that casts and labels every raw row without dropping any.

A validated row has `batch_date`, the cleaned columns, a `raw` struct with the original text of
values that cleaning may have changed, and the `reject_reason` of the first check it fails (null
for accepted rows).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ordermill.cleaning.rules import (
    RELATION_REJECTIONS,
    VALUE_REJECTIONS,
    LATEST_SIGNUP_ORDER,
    EMAIL_DEDUP_KEYS,
    VALID_VALUE_PREDICATES,
    cleaned_columns,
    cleaned_value,
    get_parent_join_keys,
)
from ordermill.operators.frames import union_all
from ordermill.operators.joins import mark_matched
from ordermill.operators.ranking import mark_first_per_key
from ordermill.schema import Feeds, Field, Table

IS_ACCEPTED = "reject_reason IS NULL"


def _changed_raw_values_struct(table: Table) -> str:
    """Return SQL for a raw row's `raw` struct. Unchanged text is null to avoid storing it twice."""
    field_exprs = []
    for field in table.fields:
        name = field.name
        if field.parsed:
            field_exprs.append(name)
        elif not field.identifier:
            field_exprs.append(
                f"IF({cleaned_value(table, name)} = {name}, NULL, {name}) AS {name}"
            )
    return f"struct({', '.join(field_exprs)})"


def validate_feed(
    table: Table, raw_df: DataFrame, validated_parent_df: DataFrame | None
) -> DataFrame:
    """Validate one feed, using its already validated parent feed for the foreign key check."""
    df = raw_df.selectExpr("*", f"{VALID_VALUE_PREDICATES[table]} AS values_pass")
    typed_exprs = [
        *cleaned_columns(table),
        f"{_changed_raw_values_struct(table)} AS raw",
        "values_pass",
    ]
    if table.parent:
        # Cast after the join to avoid shuffling both the raw and the typed form of each value.
        df = mark_matched(
            df,
            validated_parent_df.filter(IS_ACCEPTED),
            get_parent_join_keys(table),
            "related",
        )
        df = df.selectExpr(*typed_exprs, "related")
    else:
        df = df.selectExpr(*typed_exprs)
        df = mark_first_per_key(
            df, EMAIL_DEDUP_KEYS, f"{LATEST_SIGNUP_ORDER}, raw", "related"
        )
    reason_expr = f"""CASE WHEN NOT values_pass THEN '{VALUE_REJECTIONS[table].reason}'
        WHEN related IS NOT TRUE THEN '{RELATION_REJECTIONS[table].reason}' END"""
    return df.selectExpr(
        "batch_date", *table.columns, "raw", f"{reason_expr} AS reject_reason"
    )


def validate_feeds(
    feeds: Feeds, stage: Callable[[DataFrame], DataFrame] | None = None
) -> Feeds:
    """Validate the feeds, parents first. `stage` can persist each result before child feeds use it."""
    validated_feeds: Feeds = {}
    for table, raw_df in feeds.items():
        df = validate_feed(table, raw_df, validated_feeds.get(table.parent))
        validated_feeds[table] = stage(df) if stage else df
    return validated_feeds


def raw_json(table: Table, columns: Sequence[str]) -> str:
    """Return SQL that serializes a validated row's raw values for `columns` as a JSON object."""

    def build_raw_expr(field: Field) -> str:
        if field.identifier:
            return field.name
        return (
            f"raw.{field.name}"
            if field.parsed
            else f"coalesce(raw.{field.name}, {field.name})"
        )

    values = ", ".join(
        f"{build_raw_expr(table.field(column))} AS {column}" for column in columns
    )
    return f"to_json(struct({values}), map('ignoreNullFields', 'false'))"


def to_quarantine_rows(
    table: Table, df: DataFrame, outcome: str, reason: str, detail: str
) -> DataFrame:
    """Project validated rows to the quarantine schema shared by all tables.

    `outcome`, `reason` and `detail` are SQL expressions.
    """
    return df.selectExpr(
        "batch_date",
        f"'{table.name}' AS table_name",
        f"{table.row_key} AS row_key",
        f"{outcome} AS outcome",
        f"{reason} AS reject_reason",
        f"{detail} AS detail",
        f"{raw_json(table, table.columns)} AS raw_values",
    )


def rejection_detail(table: Table) -> str:
    """Return SQL for the raw values that caused a validated row's rejection; null if accepted."""
    cases = (
        f"WHEN '{rejection.reason}' THEN {raw_json(table, rejection.evidence)}"
        for rejection in (VALUE_REJECTIONS[table], RELATION_REJECTIONS[table])
    )
    return f"CASE reject_reason {' '.join(cases)} END"


def get_rejected_rows(validated_feeds: Feeds) -> DataFrame:
    """Return the rejected rows of all feeds in the schema of `to_quarantine_rows`."""
    return union_all(
        to_quarantine_rows(
            table,
            df.filter(f"NOT {IS_ACCEPTED}"),
            "'rejected'",
            "reject_reason",
            rejection_detail(table),
        )
        for table, df in validated_feeds.items()
    )
