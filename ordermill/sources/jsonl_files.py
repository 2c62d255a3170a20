"""Strict JSON Lines reader that requires exactly one standard JSON object per line."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from ordermill.functions.parsing import feed_value
from ordermill.operators.frames import aggregate
from ordermill.operators.joins import lookup_join
from ordermill.schema import Table
from ordermill.sources.large_json import SAFE_LENGTH, fields_of_lines
from ordermill.sources.lines import (
    UNREADABLE_LINE_COLUMNS,
    FileScan,
    read_lines,
    with_decoded_file_names,
)
from ordermill.storage.scratch import materialize

HAS_TEXT = r"btrim(line_text, ' \t') <> ''"

# Spark stops parsing after the first value. To detect trailing content, parse the line once
# wrapped in an object and once wrapped in an array: no trailing text is valid in both.
_IS_SMALL_OBJECT = r"""(line_text RLIKE r'^\s*\{'
    AND json_array_length('[' || line_text || ']') <=> 1
    AND from_json('{"line":' || line_text || '}', 'line struct<unused string>, error string', map(
        'allowSingleQuotes', 'false',
        'allowNonNumericNumbers', 'false',
        'columnNameOfCorruptRecord', 'error')).error IS NULL)"""

# Captures the end of a key and its numeric value.
_NUMBER_VALUE = r'(\w"\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'


def flag_malformed_lines(lines: DataFrame) -> DataFrame:
    """Add a `malformed` flag to each line. The flag is null for blank lines.

    Spark's parser also rejects valid objects that exceed its limits, so long rejected lines are
    retried with a fallback parser that has none. Lines it accepts get a `large_fields` map.
    """
    retry_text = expr(
        f"IF(NOT is_small AND length(line_text) > {SAFE_LENGTH}, line_text, NULL)"
    )
    malformed = (
        f"IF({HAS_TEXT}, NOT is_small AND large_fields IS NULL, NULL) AS malformed"
    )
    # `explode` stops the optimiser from inlining the expensive check at each of its uses.
    return (
        lines.selectExpr("*", f"explode(array({_IS_SMALL_OBJECT})) AS is_small")
        .withColumn(
            "large_fields", arrow_udf(fields_of_lines, "map<string,string>")(retry_text)
        )
        .selectExpr(*lines.columns, "large_fields", malformed)
    )


def parse_json_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Add the raw feed's columns and the `malformed` flag from `flag_malformed_lines`.

    Numbers are quoted first, because `from_json` would lose precision by reading them as doubles.
    """
    quoted_json = f"""regexp_replace(line_text, r'{_NUMBER_VALUE}', '$1"$2"')"""
    schema = ", ".join(f"{column} string" for column in table.columns)
    large_fields = ", ".join(
        f"large_fields['{column}'] AS {column}" for column in table.columns
    )
    record = f"""CASE WHEN large_fields IS NOT NULL THEN struct({large_fields})
        WHEN NOT malformed THEN from_json({quoted_json}, '{schema}') END AS record"""
    values = (f"{feed_value(f, f'record.{f.name}')} AS {f.name}" for f in table.fields)
    parsed = flag_malformed_lines(lines).selectExpr("*", record)
    return parsed.selectExpr(*lines.columns, "malformed", *values)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their line numbers, flagging the first in each file."""
    malformed = materialize(
        flag_malformed_lines(lines).filter("malformed").drop("large_fields")
    )
    first_errors = aggregate(malformed, ["file_name"], "min(file_line) AS first_line")
    return lookup_join(malformed, first_errors, ["file_name"]).selectExpr(
        "file_name",
        "file_line",
        "batch_date",
        "line_text",
        "file_line = first_line AS first_in_file",
    )


def summarise_files(flagged_lines: DataFrame) -> DataFrame:
    """Return each file's `data_lines` count and the `problem` that makes it unreadable, if any.

    Rows with a null `malformed` flag are not counted, but their file still appears in the result.
    """
    return aggregate(
        flagged_lines,
        ["file_name", "batch_date"],
        "count(malformed) AS data_lines",
        "count_if(malformed) AS malformed",
    ).selectExpr(
        "*", "IF(malformed > 0, 'malformed lines: ' || malformed, NULL) AS problem"
    )


def read_jsonl(
    spark: SparkSession,
    path: str,
    table: Table,
    batch_date: date | None = None,
    drop_malformed: bool = False,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> FileScan:
    """Read a JSON Lines file, folder or glob as a raw feed, in a single pass over its text.

    A file with any malformed line is rejected, unless `drop_malformed` is set to keep its valid
    lines. An empty file is readable and has no records. `persist` materializes the parsed lines.
    """
    lines = read_lines(spark, path, batch_date)
    malformed_text = expr("IF(malformed, line_text, NULL)")
    parsed = persist(
        parse_json_lines(lines, table).withColumn("line_text", malformed_text)
    )
    rejected_count = (
        "malformed" if drop_malformed else "IF(malformed > 0, data_lines, 0)"
    )
    file_stats = persist(
        summarise_files(parsed).selectExpr("*", f"{rejected_count} AS lost_lines")
    )
    file_errors = file_stats.filter("problem IS NOT NULL").select(
        "file_name", "problem"
    )
    records = parsed.filter("NOT malformed")
    rejected = parsed.filter("malformed")
    if not drop_malformed:
        records = records.join(file_errors, "file_name", "left_anti")
        rejected = lines.filter(HAS_TEXT)
    return FileScan(
        records.select("batch_date", *table.columns),
        with_decoded_file_names(file_stats),
        with_decoded_file_names(
            rejected.join(file_errors, "file_name").select(*UNREADABLE_LINE_COLUMNS)
        ),
    )
