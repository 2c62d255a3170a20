"""Checks that report violations of the declared constraints in the raw feeds."""

from pyspark.sql import DataFrame

from ordermill.functions.parsing import is_missing, typed_value
from ordermill.functions.text import code_length, fixed_width
from ordermill.operators.frames import aggregate, all_not_null
from ordermill.quality.validation import RowCheck
from ordermill.schema import Field, Table


def _find_violations(table: Table, raw: DataFrame, checks: list[RowCheck]) -> DataFrame:
    """Return one row per raw row and failed check, with `kind`, `column_name` and `raw_value`."""
    violation_exprs = ", ".join(
        f"IF({condition}, ('{kind}' AS kind, '{column}' AS column, string({column}) AS text), NULL)"
        for kind, column, condition in checks
    )
    return (
        raw.filter(" OR ".join(f"({check.test})" for check in checks))
        .selectExpr(
            "batch_date",
            f"'{table.name}' AS table_name",
            f"{table.row_key} AS row_key",
            f"inline(array({violation_exprs})) AS (kind, column_name, raw_value)",
        )
        .filter("kind IS NOT NULL")
    )


def missing_values(table: Table, raw: DataFrame) -> DataFrame:
    """Find missing values in required columns. Columns with a default are exempt."""
    checks = [
        RowCheck("missing", field.name, is_missing(field))
        for field in table.fields
        if field.required and not field.default
    ]
    return _find_violations(table, raw, checks).drop("kind", "raw_value")


def unreadable_values(table: Table, raw: DataFrame) -> DataFrame:
    """Find values that are present but cannot be parsed as their column's type."""
    checks = [
        RowCheck(
            "unreadable",
            field.name,
            f"{typed_value(field)} IS NULL AND NOT {is_missing(field)}",
        )
        for field in table.fields
        if field.parsed
    ]
    return _find_violations(table, raw, checks).drop("kind")


def broken_rules(table: Table, raw: DataFrame) -> DataFrame:
    """Find violations of the table's row-level rules, ignoring missing and unparseable values."""
    checks = [
        RowCheck(
            rule.name,
            rule.column,
            f"NOT ({rule.holds(typed_value(table.field(rule.column)))})",
        )
        for rule in table.rules
    ]
    return (
        _find_violations(table, raw, checks)
        .withColumnRenamed("kind", "rule_name")
        .drop("column_name")
    )


def repeated_keys(table: Table, raw: DataFrame) -> DataFrame:
    """Find duplicate primary keys within each batch, with their total and distinct row counts."""
    keyed_df = raw.filter(all_not_null(table.key))
    key_counts = aggregate(
        aggregate(keyed_df, [*table.columns, "batch_date"], "count(*) AS copies"),
        [*table.key, "batch_date"],
        "sum(copies) AS row_count",
        "count(*) AS distinct_rows",
    )
    return key_counts.filter("row_count > 1").selectExpr(
        "batch_date",
        f"'{table.name}' AS table_name",
        f"{table.row_key} AS row_key",
        "row_count",
        "distinct_rows",
    )


def missing_parents(
    table: Table, raw: DataFrame, raw_parents: DataFrame, stored_parents: DataFrame
) -> DataFrame:
    """Find foreign keys whose parent row is neither stored nor in the same batch."""
    (foreign_key,) = table.parent.key
    keys_df = raw.selectExpr("batch_date", foreign_key, "true AS is_child").unionByName(
        raw_parents.selectExpr("batch_date", foreign_key, "false AS is_child")
    )
    key_counts = aggregate(
        keys_df.filter(f"{foreign_key} IS NOT NULL"),
        ["batch_date", foreign_key],
        "count(*) AS child_rows",
        "every(is_child) AS undelivered",
    )
    return (
        key_counts.filter("undelivered")
        .join(stored_parents, foreign_key, "left_anti")
        .selectExpr(
            "batch_date",
            f"'{table.name}' AS table_name",
            f"{foreign_key} AS parent_id",
            "child_rows",
        )
    )


def find_width_violations(field: Field, raw: DataFrame) -> DataFrame:
    """Find values that are too long for a fixed-width column or would be padded."""
    column = field.name
    length = code_length(field.name)
    return aggregate(
        raw.filter(f"{column} <> '' AND {length} <> {field.width}"),
        [
            "batch_date",
            f"'{column}' AS column_name",
            f"{column} AS raw_value",
            f"{length} > {field.width} AS too_long",
            f"IF({length} > {field.width}, NULL, {fixed_width(column, field.width)}) AS stored_as",
        ],
        "count(*) AS row_count",
    )
