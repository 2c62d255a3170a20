"""Schema drift detection: compares the fields in delivered files with those a feed expects."""

from pyspark.sql import DataFrame

from ordermill.functions.text import sql_string_array
from ordermill.operators.frames import aggregate
from ordermill.schema import Table
from ordermill.sources.csv_files import IS_NON_BLANK, header_names
from ordermill.sources.jsonl_files import flag_malformed_lines
from ordermill.storage.scratch import materialize


def csv_drift(lines: DataFrame, table: Table) -> DataFrame:
    """Report the missing and unexpected columns in each file's header."""
    header_positions = aggregate(
        lines.filter(IS_NON_BLANK),
        ["file_name"],
        "min(file_line) AS file_line",
        "count(*) - 1 AS data_lines",
    )
    headers = lines.join(
        materialize(header_positions.filter("data_lines > 0")),
        ["file_name", "file_line"],
    )
    return _detect_drift(
        headers.selectExpr("*", f"{header_names('line_text')} AS names"), table
    )


def json_drift(lines: DataFrame, table: Table) -> DataFrame:
    """Report the missing and unexpected top-level keys in each file's JSON objects."""
    keys = "IF(NOT malformed, coalesce(map_keys(large_fields), json_object_keys(line_text)), NULL)"
    observed_schemas = aggregate(
        flag_malformed_lines(lines),
        ["file_name", f"{keys} AS names"],
        "count(*) AS data_lines",
    )
    return _detect_drift(observed_schemas, table)


def _detect_drift(observed_schemas: DataFrame, table: Table) -> DataFrame:
    expected = sql_string_array(table.columns)
    drifted = f"array_except({expected}, names) || array_except(names, {expected})"
    return aggregate(
        observed_schemas.selectExpr(
            "file_name", "data_lines", f"explode({drifted}) AS field_name"
        ),
        [
            f"'{table.name}' AS feed",
            "file_name",
            "field_name",
            f"IF(array_contains({expected}, field_name), 'missing', 'unexpected') AS problem",
        ],
        "sum(data_lines) AS lines_affected",
    )
