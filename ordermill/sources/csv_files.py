"""CSV reader that maps each file to a feed's columns using that file's own header.

Spark's CSV source uses one header for all files and maps columns by position, which misaligns
values when a delivery's files differ in column order. Instead, files are read as text lines, which
still splits large files across tasks, and each line is joined to the layout of its file.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.parsing import feed_value
from ordermill.functions.text import sql_string_array
from ordermill.operators.frames import aggregate
from ordermill.schema import Table
from ordermill.sources.lines import (
    UNREADABLE_LINE_COLUMNS,
    FileScan,
    number_lines,
    read_lines,
    with_decoded_file_names,
)
from ordermill.sources.multiline import join_quoted_lines
from ordermill.storage.scratch import materialize

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_COPIES_PER_ARRAY = 1024

IS_NON_BLANK = "trim(line_text) <> ''"


def _split_fields(line: str) -> str:
    """Build SQL that splits a line into an array of fields, preserving their quotes."""
    return f"""IF(contains({line}, '"'),
        regexp_extract_all({line} || ',', '({_QUOTED_FIELD_PATTERN}|[^,]*+),'), split({line}, ','))"""


def _is_misquoted(line: str) -> str:
    """Build a SQL predicate for lines where a quoted field does not end in its closing quote."""
    fields_pattern = f'(?:(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+),)*+'
    return rf"""(contains({line}, '"') AND {line} || ',' NOT RLIKE r'^{fields_pattern}\z')"""


def _unquote(cell: str) -> str:
    inner = f"substring({cell}, 2, length({cell}) - 2)"
    return f"""IF({cell} LIKE '"%"', replace({inner}, '""', '"'), {cell})"""


def header_names(line: str) -> str:
    """Build SQL that extracts the column names from a header line."""
    cells = _split_fields(rf"regexp_replace({line}, '^\uFEFF', '')")
    return f"transform({cells}, cell -> {_unquote('cell')})"


def file_layouts(lines: DataFrame, table: Table) -> DataFrame:
    """Return one layout row per file, using a single hash aggregation pass to avoid sorting lines.

    Each row has the `header` line and its `names`, the number of `data_lines`, how many of those
    are `header_repeats`, and the `problem` that makes the file unreadable, if any. Text is kept
    only for lines containing an expected column name, since no other line can be a useful header.
    """
    has_column_name = " OR ".join(
        f"contains(line_text, '{column}')" for column in table.columns
    )
    header_regex = rf"""r'(^\uFEFF?|,)"?({"|".join(table.columns)})"?(,|$)'"""
    line_groups = aggregate(
        lines,
        [
            "file_name",
            "batch_date",
            "block" if "block" in lines.columns else "0L AS block",
            f"{IS_NON_BLANK} AS filled",
            f"IF(({has_column_name}) AND line_text RLIKE {header_regex}, line_text, '') AS text",
        ],
        "min(file_line) AS first",
        "count(*) AS lines",
        f"max(size({_split_fields('line_text')})) AS width",
        f"any({_is_misquoted('line_text')}) AS misquoted",
    )
    counted = line_groups.repartition("file_name").selectExpr(
        "*", "sum(lines) OVER (PARTITION BY file_name, text) AS copies"
    )
    file_stats = aggregate(
        counted,
        ["file_name", "batch_date"],
        "min(struct(block, first, text, copies)) FILTER (WHERE filled) AS top",
        "coalesce(sum(lines) FILTER (WHERE filled), 0) AS lines",
        "max(width) AS width",
        "any(misquoted) AS misquoted",
    )
    missing = f"array_except({sql_string_array(table.columns)}, names)"
    return file_stats.selectExpr(
        "file_name",
        "batch_date",
        "greatest(lines - 1, 0) AS data_lines",
        "top.text AS header",
        "top.copies - 1 AS header_repeats",
        f"{header_names('top.text')} AS names",
        f"""CASE WHEN names IS NULL THEN 'it has no header'
            WHEN size({missing}) > 0 THEN 'its header lacks ' || array_join({missing}, ', ')
            WHEN misquoted THEN 'a quoted field does not end in its closing quote'
            WHEN width > size(names) THEN 'a line has more fields than the header'
        END AS problem""",
        "IF(problem IS NULL, 0, lines) AS lost_lines",
    )


def _parse(lines: DataFrame, table: Table, null_words: Sequence[str] = ()) -> FileScan:
    """Parse CSV lines into a raw feed. Only empty fields and `null_words` are read as null."""
    layouts = materialize(file_layouts(lines, table))
    readable = layouts.filter("problem IS NULL")
    positions = f"transform({sql_string_array(table.columns)}, c -> int(array_position(names, c))) AS at"

    # Identify the header by its text, because its position is not stable across scans.
    data_lines = (
        lines.filter(IS_NON_BLANK)
        .join(readable.selectExpr("file_name", "header", positions), "file_name")
        .filter("line_text <> header")
        .selectExpr("batch_date", "at", "line_text")
    )
    header_copies = f"array_repeat(header, int(least(remaining, {_COPIES_PER_ARRAY})))"
    repeated_headers = (
        readable.filter("header_repeats > 0")
        .selectExpr(
            "*",
            f"explode(sequence(header_repeats, 1, -{_COPIES_PER_ARRAY})) AS remaining",
        )
        .selectExpr("batch_date", positions, f"explode({header_copies}) AS line_text")
    )
    parsed = (
        data_lines.unionByName(repeated_headers)
        .selectExpr("batch_date", "at", f"{_split_fields('line_text')} AS cells")
        .selectExpr(
            "batch_date",
            *(
                f"{_unquote(f'get(cells, at[{i}] - 1)')} AS {column}"
                for i, column in enumerate(table.columns)
            ),
        )
    )
    if null_words:
        parsed = parsed.replace(list(null_words), None, table.columns)
    values = (
        f"{feed_value(field, field.name)} AS {field.name}" for field in table.fields
    )
    file_errors = layouts.filter("problem IS NOT NULL").select("file_name", "problem")
    rejected = (
        lines.filter(IS_NON_BLANK)
        .join(file_errors, "file_name")
        .select(*UNREADABLE_LINE_COLUMNS)
    )
    return FileScan(
        parsed.selectExpr("batch_date", *values),
        with_decoded_file_names(layouts),
        with_decoded_file_names(rejected),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    batch_date: date | None = None,
    null_words: Sequence[str] = (),
    multiline: bool = False,
) -> FileScan:
    """Read a CSV file, folder or glob as a raw feed.

    With `multiline`, quoted fields may contain line breaks. A file without a header is unreadable.
    """
    lines = read_lines(spark, path, batch_date)
    if multiline:
        lines = join_quoted_lines(number_lines(lines))
    return _parse(lines, table, null_words)
