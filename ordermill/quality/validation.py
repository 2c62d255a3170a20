"""Pre-load validation of the constraints that cleaning does not already enforce."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from ordermill.functions.text import code_length, fixed_width, sql_string_array
from ordermill.operators.frames import aggregate, all_not_null, union_all
from ordermill.operators.ranking import top_per_key
from ordermill.schema import CUSTOMERS, TABLES, Feeds, Table

VIOLATION_KINDS = (
    "bad_values",
    "repeated_keys",
    "too_wide",
    "broken_rules",
    "taken_emails",
)


class RowCheck(NamedTuple):
    """A row-level check on one column. `test` is a SQL predicate that matches violating rows."""

    kind: str
    column: str
    test: str


def get_row_checks(table: Table) -> list[RowCheck]:
    """Return the table's row-level checks: required values, column widths and rules."""
    required = [field.name for field in table.fields if field.required]
    widths = {field.name: field.width for field in table.fields if field.width}
    return [
        *(RowCheck("bad_values", column, f"{column} IS NULL") for column in required),
        *(
            RowCheck("too_wide", name, f"{code_length(name)} > {n}")
            for name, n in widths.items()
        ),
        *(
            RowCheck("broken_rules", rule.column, f"NOT ({rule.holds()})")
            for rule in table.rules
        ),
    ]


def has_violation(table: Table, kind: str | None = None) -> str:
    """Build a SQL predicate for a violation of `kind` (any kind by default). It is never null."""
    predicates = [
        check.test for check in get_row_checks(table) if kind in (None, check.kind)
    ]
    return f"coalesce({' OR '.join(predicates)}, false)"


def stored_columns(table: Table) -> list[str]:
    """Build the SQL expressions that convert a valid row to the table's stored format."""
    return [
        (
            f"{fixed_width(field.name, field.width)} AS {field.name}"
            if field.width
            else field.name
        )
        for field in table.fields
    ]


def filter_unique_keys(table: Table, cleaned: DataFrame) -> DataFrame:
    """Keep the rows whose key has no nulls and occurs exactly once in their delivery.

    Two rows are enough to detect a duplicate, so each task shuffles at most two per key.
    """
    key = [*table.key, "batch_date"]
    top_rows = top_per_key(
        cleaned.filter(all_not_null(table.key)), key, "batch_date", 2
    )
    counted = top_rows.selectExpr(
        "*", f"count(*) OVER (PARTITION BY {', '.join(key)}) AS copies"
    )
    return counted.filter("copies = 1").drop("place", "copies")


def valid_rows(table: Table, cleaned: DataFrame) -> DataFrame:
    """Return the cleaned rows with no violation or duplicate key, in the table's stored format."""
    valid = filter_unique_keys(table, cleaned).filter(f"NOT {has_violation(table)}")
    return valid.selectExpr("batch_date", *stored_columns(table))


def taken_emails(customers: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the cleaned customers with a new id whose email belongs to a stored customer."""
    stored_emails = stored.selectExpr("email", "customer_id AS stored_customer_id")
    return (
        customers.filter("customer_id IS NOT NULL")
        .join(stored.selectExpr("customer_id"), "customer_id", "left_anti")
        .join(stored_emails, "email")
        .selectExpr("batch_date", "email", "customer_id", "stored_customer_id")
    )


def _select_counts(table: Table, df: DataFrame, *count_exprs: str) -> DataFrame:
    return df.selectExpr(
        "batch_date", f"{TABLES.index(table)} AS table_no", *count_exprs
    )


def _sum_counts(count_dfs: list[DataFrame]) -> DataFrame:
    """Sum counts per delivery and table, with zeros for tables missing from a delivery."""
    df = union_all(count_dfs, fill=True)
    count_columns = df.columns[2:]
    sums = ", ".join(f"sum({column}) AS {column}" for column in count_columns)
    totals = aggregate(df, ["batch_date", "table_no"], f"struct({sums}) AS sums")
    table_names = sql_string_array([table.name for table in TABLES])
    return (
        aggregate(
            totals,
            ["batch_date"],
            "map_from_entries(collect_list((table_no, sums))) AS sums",
        )
        .selectExpr("*", f"posexplode({table_names}) AS (table_no, table_name)")
        .selectExpr(
            "batch_date",
            "table_name",
            *(
                f"coalesce(sums[table_no].{column}, 0) AS {column}"
                for column in count_columns
            ),
        )
    )


def _raw_row_counts(feeds: Feeds) -> list[DataFrame]:
    return [_select_counts(table, df, "1 AS rows_read") for table, df in feeds.items()]


def _count_table_violations(table: Table, cleaned: DataFrame) -> DataFrame:
    kinds = sorted({check.kind for check in get_row_checks(table)})
    key_counts = aggregate(
        cleaned,
        [*table.key, "batch_date"],
        "count(*) AS rows_kept",
        *(f"sum(int({has_violation(table, kind)})) AS {kind}" for kind in kinds),
    )
    duplicates = f"IF(rows_kept > 1 AND {all_not_null(table.key)}, rows_kept, 0) AS repeated_keys"
    return _select_counts(table, key_counts, "rows_kept", duplicates, *kinds)


def row_counts(feeds: Feeds, cleaned: Feeds) -> DataFrame:
    """Count the rows read, kept and rejected per delivery and table."""
    kept_counts = [
        _select_counts(table, df, "1 AS rows_kept") for table, df in cleaned.items()
    ]
    return _sum_counts(_raw_row_counts(feeds) + kept_counts).selectExpr(
        "*", "rows_read - rows_kept AS rows_rejected"
    )


def count_violations(
    feeds: Feeds, cleaned: Feeds, *extra_counts: DataFrame
) -> DataFrame:
    """Count rows read, rows kept and violations within each delivery, per table."""
    violation_counts = [
        _count_table_violations(table, df) for table, df in cleaned.items()
    ]
    return _sum_counts([*_raw_row_counts(feeds), *violation_counts, *extra_counts])


def validate(feeds: Feeds, cleaned: Feeds, stored_customers: DataFrame) -> DataFrame:
    """Count violating rows by kind per delivery and table, and flag the deliveries with none."""
    conflicts = taken_emails(cleaned[CUSTOMERS], stored_customers)
    return count_violations(
        feeds, cleaned, _select_counts(CUSTOMERS, conflicts, "1 AS taken_emails")
    ).selectExpr(
        "batch_date",
        "table_name",
        *VIOLATION_KINDS,
        f"sum({' + '.join(VIOLATION_KINDS)}) OVER (PARTITION BY batch_date) = 0 AS delivery_passes",
    )
