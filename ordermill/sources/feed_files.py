"""Reads each feed in its source format: JSON Lines for orders, CSV for the others."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermill.functions.parsing import normalize_timestamp_text
from ordermill.schema import ORDERS, Table
from ordermill.sources import csv_files, jsonl_files
from ordermill.sources.lines import FileScan, restore_files
from ordermill.sources.multiline import join_quoted_lines
from ordermill.storage.files import Folder
from ordermill.storage.scratch import materialize, scratch_folder


@dataclass(frozen=True)
class ReadOptions:
    """Source-specific parsing options.

    - `null_words`: CSV values to read as null, in addition to the empty string.
    - `multiline`: whether quoted CSV fields may contain line breaks.
    - `time_formats`: fallback Spark datetime patterns for non-standard dates and timestamps.
    """

    null_words: Sequence[str] = ()
    multiline: bool = False
    time_formats: Sequence[str] = ()


def read_feed(
    spark: SparkSession,
    path: str,
    table: Table,
    batch_date: date | None = None,
    options: ReadOptions = ReadOptions(),
    drop_malformed: bool = False,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> FileScan:
    """Read a feed's file, folder or glob. See `read_jsonl` for `drop_malformed` and `persist`."""
    if table is ORDERS:
        scan = jsonl_files.read_jsonl(
            spark, path, table, batch_date, drop_malformed, persist
        )
    else:
        scan = csv_files.read_csv(
            spark, path, table, batch_date, options.null_words, options.multiline
        )
    if not options.time_formats:
        return scan
    datetime_columns = {
        field.name: expr(normalize_timestamp_text(field.name, options.time_formats))
        for field in table.fields
        if field.type in ("date", "timestamp")
    }
    return scan._replace(records=scan.records.withColumns(datetime_columns))


def file_report(lines: DataFrame, table: Table, multiline: bool = False) -> DataFrame:
    """Return one row per file with its number of data lines and its `problem`, if any."""
    if table is ORDERS:
        files = jsonl_files.summarise_files(jsonl_files.flag_malformed_lines(lines))
    else:
        files = csv_files.file_layouts(
            join_quoted_lines(lines) if multiline else lines, table
        )
    return files.selectExpr(
        f"'{table.name}' AS feed", "file_name", "batch_date", "data_lines", "problem"
    )


def restore_feed(lines: DataFrame) -> Folder:
    """Restore a feed's archived files into a scratch folder, with a subfolder per delivery."""
    folder = scratch_folder(lines.sparkSession, "files")
    restore_files(lines, folder.path)
    return folder
