"""Reads text files as one row per line, and writes those rows back to files.

Files under a `batch_date=<day>/` folder belong to that delivery. Within it, files named
`name=<percent-encoded name>@part=<n>` are the consecutive parts of one archived file.
"""

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from ordermill.operators.frames import aggregate, union_all
from ordermill.operators.joins import lookup_join
from ordermill.sources.listing import feed_glob, hidden_paths, listed_paths
from ordermill.sources.task_files import list_ranges, read_ranges, write_files
from ordermill.storage.files import Folder
from ordermill.storage.scratch import materialize

log = logging.getLogger(__name__)

LINES_PER_PART = 200_000
UNREADABLE_LINE_COLUMNS = ("file_name", "batch_date", "problem", "line_text")

_PATH = "url_decode(replace(file_name, '+', '%2B'))"
_ARCHIVE_PATH_PATTERN = "/batch_date=[^/]*/name=(.*)"
_DECODED_FILE_NAME = f"""IF({_PATH} RLIKE '{_ARCHIVE_PATH_PATTERN}',
    url_decode(replace(regexp_extract({_PATH}, '{_ARCHIVE_PATH_PATTERN}'), '/name=', '')), {_PATH})"""


class ReadErrorSummary(NamedTuple):
    """Counts of unreadable `files` and their rejected `lines`, with one `example` error."""

    files: int
    lines: int
    example: str | None

    def __str__(self) -> str:
        return f"unreadable files: {self.files}, such as {self.example}"


class FileScan(NamedTuple):
    """A read result: parsed `records`, all `files` with any `problem`, and rejected `lost_lines`."""

    records: DataFrame
    files: DataFrame
    lost_lines: DataFrame

    def losses(self) -> ReadErrorSummary:
        """Summarise and log read errors. See `files` for per-file details."""
        totals = self.files.filter("problem IS NOT NULL").selectExpr(
            "count(*)",
            "coalesce(sum(lost_lines), 0)",
            "min(file_name || ': ' || problem)",
        )
        summary = ReadErrorSummary(*totals.first())
        if summary.files:
            log.warning("Skipped %s", summary)
        return summary


def read_lines(
    spark: SparkSession, path: str, batch_date: date | None = None
) -> DataFrame:
    """Recursively read the lines of a file, folder or glob, including hidden files.

    Returns `file_name` (see `with_decoded_file_names`), `batch_date`, `line_text` and the line's
    position. Large files are split across tasks, so `block` and `file_line` only order lines within
    one scan; use `number_lines` for line numbers. Each file also gets a placeholder row with null
    `line_text`, which does not represent a line.
    """
    glob = feed_glob(spark, path)
    source = spark.read.text(glob, recursiveFileLookup=True)
    dfs = [
        source.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS start",
            "monotonically_increasing_id() AS file_line",
            "value AS line_text",
        ),
        listed_paths(source).coalesce(1),
    ]
    if hidden := list(hidden_paths(spark, glob)):
        dfs.append(_read_hidden_lines(union_all(hidden)))
    folder_date = "substring_index(substring_index(path, '/batch_date=', -1), '/', 1)"
    part_no = "coalesce(try_cast(substring_index(path, '@part=', -1) AS bigint), 0)"
    return union_all(dfs, fill=True).selectExpr(
        "substring_index(path, '@part=', 1) AS file_name",
        (
            f"DATE '{batch_date}' AS batch_date"
            if batch_date
            else f"IF(contains(path, '/batch_date='), date({folder_date}), NULL) AS batch_date"
        ),
        f"IF(contains(path, '@part='), shiftleft({part_no}, 44), 0) + coalesce(start, 0) AS block",
        "file_line",
        "line_text",
    )


def _read_hidden_lines(paths: DataFrame) -> DataFrame:
    """Read the lines of files at or under `hidden_paths`, distributing byte ranges across tasks."""
    spark = paths.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, sql_conf.numShufflePartitions()
    )
    split_files = partial(list_ranges, sql_conf.filesMaxPartitionBytes())
    return (
        paths.mapInArrow(split_files, "path string, start long, end long")
        .repartition(num_partitions)
        .mapInArrow(
            read_ranges, "path string, start long, file_line long, line_text string"
        )
    )


def with_decoded_file_names(df: DataFrame) -> DataFrame:
    """Decode the `file_name` from `read_lines` to the file's path or its name in the archive."""
    return df.withColumn("file_name", expr(_DECODED_FILE_NAME))


def number_lines(lines: DataFrame) -> DataFrame:
    """Renumber `file_line` from 1 per file in the output of `read_lines`, and drop `block`."""
    block_key = ["file_name", "block"]
    snapshot = materialize(lines)
    block_sizes = aggregate(
        snapshot.filter("line_text IS NOT NULL"),
        block_key,
        "min(file_line) AS first",
        "count(*) AS size",
    )
    offsets = block_sizes.selectExpr(
        *block_key,
        "sum(size) OVER (PARTITION BY file_name ORDER BY block) - size - first + 1 AS shift",
    )
    return lookup_join(snapshot, offsets, block_key).selectExpr(
        "file_name", "file_line + shift AS file_line", "line_text", "batch_date"
    )


def restore_files(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write numbered lines back out as text files. A long file's parts are written in parallel."""
    partition_key = ["file_name", "part", "batch_date"]
    (
        lines.selectExpr("*", f"floor(file_line / {lines_per_part}) AS part")
        .repartition(*partition_key)
        .sortWithinPartitions(xxhash64(*partition_key), *partition_key, "file_line")
        .mapInArrow(
            partial(write_files, Folder(lines.sparkSession, folder).make().uri),
            "none int",
        )
        .write.format("noop")
        .save(mode="append")
    )
