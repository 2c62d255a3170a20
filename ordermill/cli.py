"""Command-line interface: `python -m ordermill <command> ...`."""

import argparse
import logging
import os
import time
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from ordermill.catalog import discover_queries
from ordermill.plans.from_files import run_from_files
from ordermill.plans.pipeline import Pipeline
from ordermill.plans.strict import StrictPipeline
from ordermill.plans.tables import create_tables, create_views
from ordermill.plans.tolerant import TolerantPipeline
from ordermill.plans.withdrawal import MissingFeedsError, roll_back_delivery
from ordermill.quality.integrity import audit_tables
from ordermill.session import build_session
from ordermill.sources.dataset import Dataset
from ordermill.sources.feed_files import ReadOptions
from ordermill.sources.jsonl_files import malformed_lines
from ordermill.sources.lines import number_lines, read_lines, with_decoded_file_names
from ordermill.storage.jdbc import Database
from ordermill.storage.layouts import CURATED, EMAILS, LEDGER, QUARANTINE, TRACED
from ordermill.storage.maintenance import TARGET_BYTES, compact
from ordermill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Read credentials from environment variables to keep them out of other users' process listings.
_JDBC_CREDENTIALS = {
    "user": "ORDERMILL_JDBC_USER",
    "password": "ORDERMILL_JDBC_PASSWORD",
}


def _open(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database, args.buckets)


def _build_pipeline(spark: SparkSession, args: argparse.Namespace) -> Pipeline:
    pipeline_cls = TolerantPipeline if args.quarantine else StrictPipeline
    return pipeline_cls(_open(spark, args))


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    options = ReadOptions(args.null_word, args.multiline, args.time_format)
    paths = (args.customers, args.orders, args.order_items)
    run = run_from_files(*paths, _build_pipeline(spark, args), args.batch_date, options)
    return 0 if run.loaded else 1


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> int:
    feeds = Dataset(spark, args.dataset).feeds() if args.dataset else {}
    try:
        runs = roll_back_delivery(_build_pipeline(spark, args), feeds, args.batch_date)
    except MissingFeedsError as error:
        log.error("Nothing was changed. %s", error)
        return 1
    return 0 if all(run.loaded for run in runs) else 1


def _show(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _open(spark, args)
    create_tables(warehouse)
    create_views(warehouse)
    warehouse.create(LEDGER)
    warehouse.create(QUARANTINE)
    warehouse.table(args.name).show(args.rows, truncate=False)
    return 0


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _open(spark, args)
    tables = {table: warehouse.read(layout) for table, layout in CURATED.items()}
    violations = audit_tables(tables).filter("row_count > 0").collect()
    for violation in violations:
        print(*violation)
    return 1 if violations else 0


def _lint(spark: SparkSession, args: argparse.Namespace) -> int:
    malformed_df = with_decoded_file_names(
        malformed_lines(number_lines(read_lines(spark, args.orders)))
    )
    report_df = malformed_df.orderBy("file_name", "file_line").select(
        "file_name", "file_line", "line_text"
    )
    for line in report_df.toLocalIterator():
        print(*line, sep=":")
    return 0 if malformed_df.isEmpty() else 1


def _compact(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _open(spark, args)
    create_tables(warehouse)
    for layout in [*TRACED.values(), EMAILS, LEDGER]:
        compact(warehouse, layout, args.target_mb << 20)
    return 0


def _mirror(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _open(spark, args)
    properties = dict(option.split("=", 1) for option in args.jdbc_option)
    for option, env_var in _JDBC_CREDENTIALS.items():
        if env_var in os.environ:
            properties[option] = os.environ[env_var]
    database = Database(spark, args.jdbc_url, properties, args.connections)
    database.set_up()
    tables = {table: warehouse.read(layout) for table, layout in CURATED.items()}
    database.deliver(
        {table: database.missing(table, df) for table, df in tables.items()}
    )
    return 0


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    result_df = discover_queries()[args.name](spark, args.dataset)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    warehouse_options = argparse.ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    warehouse_options.add_argument(
        "--database", default="shop", help="its name in the catalog"
    )
    warehouse_options.add_argument(
        "--buckets", type=int, help="per table, if it is new; default: one a core"
    )
    pipeline_options = argparse.ArgumentParser(
        add_help=False, parents=[warehouse_options]
    )
    pipeline_options.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad rows aside instead of refusing them all",
    )

    parser = argparse.ArgumentParser(prog="ordermill")
    commands = parser.add_subparsers(required=True, metavar="command")

    load_parser = commands.add_parser(
        "load", parents=[pipeline_options], help="clean and load one delivery"
    )
    load_parser.add_argument("--customers", help="a CSV file, folder or glob")
    load_parser.add_argument("--orders", help="a JSON Lines file, folder or glob")
    load_parser.add_argument("--order-items", help="a CSV file, folder or glob")
    load_parser.add_argument(
        "--batch-date",
        type=date.fromisoformat,
        default=datetime.now(timezone.utc).date(),
        help="the delivery's date; today by default",
    )
    load_parser.add_argument(
        "--null-word",
        action="append",
        default=[],
        help="CSV text that means a missing value",
    )
    load_parser.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="a further pattern for dates and times",
    )
    load_parser.add_argument(
        "--multiline", action="store_true", help="allow line breaks in CSV fields"
    )
    load_parser.set_defaults(command=_load)

    withdraw_parser = commands.add_parser(
        "withdraw", parents=[pipeline_options], help="take a delivery back"
    )
    withdraw_parser.add_argument("batch_date", type=date.fromisoformat)
    withdraw_parser.add_argument(
        "--dataset", help="a folder whose raw feeds hold any later deliveries"
    )
    withdraw_parser.set_defaults(command=_withdraw)

    show_parser = commands.add_parser(
        "show", parents=[warehouse_options], help="print a table or view"
    )
    show_parser.add_argument("name")
    show_parser.add_argument("--rows", type=int, default=50)
    show_parser.set_defaults(command=_show)

    audit_parser = commands.add_parser(
        "audit", parents=[warehouse_options], help="print the broken constraints"
    )
    audit_parser.set_defaults(command=_audit)

    lint_parser = commands.add_parser(
        "lint", help="print the malformed lines of order files"
    )
    lint_parser.add_argument("orders", help="a JSON Lines file, folder or glob")
    lint_parser.set_defaults(command=_lint)

    compact_parser = commands.add_parser(
        "compact", parents=[warehouse_options], help="merge the tables' small files"
    )
    compact_parser.add_argument("--target-mb", type=int, default=TARGET_BYTES >> 20)
    compact_parser.set_defaults(command=_compact)

    mirror_parser = commands.add_parser(
        "mirror", parents=[warehouse_options], help="copy new rows to a database"
    )
    mirror_parser.add_argument("--jdbc-url", required=True)
    mirror_parser.add_argument(
        "--jdbc-option", action="append", default=[], metavar="NAME=VALUE"
    )
    mirror_parser.add_argument("--connections", type=int, default=8)
    mirror_parser.set_defaults(command=_mirror)

    summaries = (
        f"{name}: {query.__doc__}" for name, query in discover_queries().items()
    )
    query_parser = commands.add_parser(
        "query",
        help="run a ready-made query on a dataset",
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of those below"
    )
    query_parser.add_argument("dataset", help="a folder of Parquet tables")
    query_parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    query_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print otherwise"
    )
    query_parser.set_defaults(command=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a delivery is rejected or a check fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    spark = build_session()
    start_time = time.monotonic()
    exit_code = args.command(spark, args)
    log.info("Finished in %.1f s", time.monotonic() - start_time)
    return exit_code
