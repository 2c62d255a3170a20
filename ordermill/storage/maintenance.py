"""Table maintenance: small-file compaction and copy-on-write deletes."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ordermill.concurrency import run_concurrently
from ordermill.operators.frames import aggregate
from ordermill.storage.files import escape_glob
from ordermill.storage.swaps import Swap
from ordermill.storage.warehouse import Layout, Warehouse

TARGET_BYTES = 128 << 20

# Spark derives a file's bucket ID from its name suffix.
_BUCKET = re.compile(r"_\d+(?=\.)")


def data_files(warehouse: Warehouse, layout: Layout) -> DataFrame:
    """Return the `name` and `length` of a table's data files without opening them."""
    warehouse.create(layout)
    table_path = escape_glob((warehouse.folder / layout.folder_name).path)
    files_df = warehouse.spark.read.format("binaryFile").load(table_path)
    return files_df.selectExpr("substring_index(path, '/', -1) AS name", "length")


def compact(
    warehouse: Warehouse, layout: Layout, target_bytes: int = TARGET_BYTES
) -> None:
    """Compact an unpartitioned table until no bucket has two files under half the target size.

    The data is unchanged, and larger files are not rewritten. Safe to rerun after an interruption.
    """
    warehouse.recover()
    while True:
        small_files_df = data_files(warehouse, layout).filter(
            f"2 * length < {target_bytes}"
        )
        sizes = dict(small_files_df.collect())
        groups = [
            group
            for bucket_files in group_by_bucket(sorted(sizes))
            for group in _group_by_target_size(target_bytes, bucket_files, sizes)
            if len(group) > 1
        ]
        if not groups:
            return
        rewrite_files(warehouse, layout, groups)


def delete_rows(warehouse: Warehouse, layout: Layout, condition: str) -> None:
    """Delete the rows that match a SQL condition from an unpartitioned table.

    Files in which every row matches are archived. Only partially matching files are rewritten.
    """
    keep_expr = f"({condition}) IS NOT TRUE"
    flagged_df = warehouse.read(layout).selectExpr(
        "_metadata.file_name AS name", f"{keep_expr} AS stays"
    )
    files_df = aggregate(
        flagged_df, ["name"], "any(stays) AS mixed", "every(stays) AS untouched"
    )
    affected_files = files_df.filter("NOT untouched").collect()
    if archive_paths := [
        f"{layout.folder_name}/{f.name}" for f in affected_files if not f.mixed
    ]:
        warehouse.commit(layout, Swap(warehouse.folder), archive_paths, {})
    groups = [[f.name] for f in affected_files if f.mixed]
    rewrite_files(warehouse, layout, groups, lambda df: df.filter(keep_expr))


def delete_partitions(
    warehouse: Warehouse, layout: Layout, dates: Sequence[date]
) -> None:
    """Drop a table's partitions for the given dates."""
    partitions = warehouse.folder.find(f"{layout.folder_name}/{layout.partition_by}=*")
    to_drop = [
        path for path in partitions if date.fromisoformat(path.split("=")[-1]) in dates
    ]
    warehouse.commit(layout, Swap(warehouse.folder), to_drop, {})


def group_by_bucket(file_names: Sequence[str]) -> list[list[str]]:
    """Group a table's file names by bucket ID."""
    buckets = defaultdict(list)
    for name in file_names:
        buckets[_bucket_of(name)].append(name)
    return list(buckets.values())


def rewrite_files(
    warehouse: Warehouse,
    layout: Layout,
    groups: Sequence[Sequence[str]],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Rewrite each group of same-bucket files as one sorted file, applying `transform` to its rows.

    A group's rows already share a bucket, so each group is rewritten by one task without a shuffle.
    """
    if not groups:
        return
    spark = warehouse.spark
    folder = layout.folder_name
    swap = Swap(warehouse.folder)

    def rewrite_group(group_id: int, group: Sequence[str]) -> None:
        paths = (
            escape_glob(f"{warehouse.folder.path}/{folder}/{name}") for name in group
        )
        df = transform(spark.read.schema(layout.columns).parquet(*paths).coalesce(1))
        sorted_df = (
            df.sortWithinPartitions(*layout.bucket_by) if layout.bucket_by else df
        )
        sorted_df.write.parquet(f"{swap.staged.path}/target={group_id}")

    tasks = (
        partial(rewrite_group, group_id, group) for group_id, group in enumerate(groups)
    )
    run_concurrently(spark, *tasks, at_once=spark.sparkContext.defaultParallelism)
    moves = {}
    for i, staged_path in enumerate(swap.staged.find("target=*/*.parquet")):
        group = groups[int(re.search(r"\d+", staged_path)[0])]
        moves[staged_path] = (
            f"{folder}/part-{i}-{swap.id}{_bucket_of(group[0])}.parquet"
        )
    warehouse.commit(
        layout, swap, [f"{folder}/{name}" for group in groups for name in group], moves
    )


def _bucket_of(file_name: str) -> str:
    return "".join(_BUCKET.findall(file_name)[-1:])


def _group_by_target_size(
    target_bytes: int, names: Sequence[str], sizes: dict[str, int]
) -> Iterator[list[str]]:
    group, group_bytes = [], 0
    for name in names:
        if group_bytes + sizes[name] > target_bytes:
            yield group
            group, group_bytes = [], 0
        group.append(name)
        group_bytes += sizes[name]
    yield group
