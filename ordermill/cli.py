"""Load a shop's daily order exports into analyst tables, and analyse them."""

from __future__ import annotations

import argparse
import logging
import os
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics.audits import control_totals
from ordermill.loading import maintenance
from ordermill.loading.archives import load_whole_archives
from ordermill.loading.database import load_into_database
from ordermill.loading.database_import import ImportMismatch, import_database
from ordermill.loading.incremental import load_history, load_orders
from ordermill.plans.catalogue import all_jobs
from ordermill.plans.workspace import WORK_DIR_SETTING
from ordermill.session import build_session
from ordermill.sources.archives import archive_documents
from ordermill.sources.documents import validate_documents, parse_json_documents
from ordermill.sources.downloads import fetch_archives
from ordermill.sources.files import read_folder
from ordermill.storage import views
from ordermill.storage.database import Database
from ordermill.storage.scratch import create_scratch_folder
from ordermill.storage.store import ConcurrentWriteError, Store
from ordermill.streaming.loads import stream_archives

# Read database credentials from the environment to keep them out of process listings.
_DB_CREDENTIAL_ENV_VARS = {
    "user": "ORDERMILL_DB_USER",
    "password": "ORDERMILL_DB_PASSWORD",
}
_URL_SCHEMES = ("http://", "https://")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ordermill.plans").setLevel(logging.INFO)
    try:
        args.command(args)
    except (AnalysisException, ConcurrentWriteError, ImportMismatch) as error:
        raise SystemExit(str(error).strip().splitlines()[0]) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, requires_store: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, error=subparser.error)
        if requires_store:
            subparser.add_argument(
                "--store", required=True, help="folder of the Parquet tables"
            )
        return subparser

    load = add_command("load", _cmd_load, requires_store=False)
    load.add_argument(
        "sources", nargs="+", metavar="SOURCE", help="URLs, or one file or folder"
    )
    load.add_argument(
        "--json", action="store_true", help="the files are loose JSON, not ZIP"
    )
    load.add_argument(
        "--strict", action="store_true", help="refuse a file for any fault in it"
    )
    target = load.add_mutually_exclusive_group(required=True)
    target.add_argument("--store", help="folder of the Parquet tables")
    jdbc_help = f"login from {' and '.join(_DB_CREDENTIAL_ENV_VARS.values())}"
    target.add_argument("--jdbc-url", help=jdbc_help)
    add_command("import", _cmd_import).add_argument(
        "--jdbc-url", required=True, help=jdbc_help
    )

    watch = add_command("watch", _cmd_watch)
    watch.add_argument("folder")
    watch.add_argument(
        "--every", help="such as '10 minutes'; without it, stop when caught up"
    )

    sql = add_command("sql", _cmd_sql)
    sql.add_argument("text")
    add_command("status", _cmd_status)
    add_command("compact", _cmd_compact)
    add_command("repair", _cmd_repair)
    unreferenced = add_command("unreferenced", _cmd_unreferenced)
    unreferenced.add_argument(
        "--keep", type=int, default=10, help="how many commits stay readable"
    )
    add_command("jobs", _cmd_jobs, requires_store=False)

    run = add_command("run", _cmd_run, requires_store=False)
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the dataset")
    run.add_argument(
        "--work-dir", help="keep the job's store, export or model below this folder"
    )
    for command in (sql, run):
        command.add_argument(
            "--output", help="new Parquet folder for the result; else it is shown"
        )
    return parser


def _cmd_load(args: argparse.Namespace) -> None:
    """Load archives or daily files into a store or a database, skipping already loaded data."""
    are_urls = all(source.startswith(_URL_SCHEMES) for source in args.sources)
    if len(args.sources) > 1 and not are_urls:
        args.error("give either URLs, or one file or folder")
    if args.strict and args.jdbc_url:
        args.error("--strict needs --store")

    spark = build_session()
    input_path, failed_count = (
        _download_archives(spark, args.sources) if are_urls else (args.sources[0], 0)
    )
    files = read_folder(spark, input_path)
    validated = validate_documents(
        parse_json_documents(files) if args.json else archive_documents(files)
    )
    if args.store:
        load = load_whole_archives if args.strict else load_orders
        report = load(Store(spark, args.store), validated)
    else:
        report = load_into_database(_open_database(spark, args.jdbc_url), validated)
    _print_metrics(asdict(report))
    if failed_count:
        raise SystemExit(
            f"{failed_count} of the downloads failed; the others are loaded."
        )


def _cmd_import(args: argparse.Namespace) -> None:
    """Copy the order, line and user tables of a database into a new store."""
    store = _open_store(args)
    snapshot = import_database(_open_database(store.spark, args.jdbc_url), store)
    _save_or_show(control_totals(snapshot.read).orderBy("table_name"))


def _cmd_unreferenced(args: argparse.Namespace) -> None:
    """List the folders that the latest commits no longer reference. Nothing is deleted."""
    for folder in _open_store(args).unreferenced(args.keep):
        print(folder)


def _cmd_watch(args: argparse.Namespace) -> None:
    """Load each archive that appears in a folder exactly once."""
    stream_archives(_open_store(args), args.folder, args.every).awaitTermination()


def _cmd_sql(args: argparse.Namespace) -> None:
    """Run SQL on orders, orders__YYYY_MM, order_line_item_mapping, user_stats and other views."""
    _save_or_show(views.run_query(_open_store(args).snapshot(), args.text), args.output)


def _cmd_status(args: argparse.Namespace) -> None:
    """Show the latest loads and each table's control totals."""
    store = _open_store(args)
    _save_or_show(load_history(store).orderBy("version", ascending=False))
    _save_or_show(control_totals(store.snapshot().read).orderBy("table_name"))


def _cmd_compact(args: argparse.Namespace) -> None:
    """Compact orders and line items into fewer files, deduplicating by key."""
    _save_or_show(
        control_totals(maintenance.compact(_open_store(args)).read).orderBy(
            "table_name"
        )
    )


def _cmd_repair(args: argparse.Namespace) -> None:
    """Correct the users' running totals from the stored orders."""
    _save_or_show(maintenance.repair_users(_open_store(args)).groupBy("action").count())


def _cmd_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    _print_metrics(
        {name: job.__doc__.splitlines()[0] for name, job in all_jobs().items()}
    )


def _cmd_run(args: argparse.Namespace) -> None:
    """Run a built-in job on a dataset."""
    spark = build_session()
    if args.work_dir:
        spark.conf.set(WORK_DIR_SETTING, args.work_dir)
    _save_or_show(all_jobs()[args.job](spark, args.data), args.output)


def _open_store(args: argparse.Namespace) -> Store:
    return Store(build_session(), args.store)


def _open_database(spark: SparkSession, url: str) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in _DB_CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, url, credentials)


def _download_archives(spark: SparkSession, urls: Sequence[str]) -> tuple[str, int]:
    """Download the archives and return the download folder and the number of failures.

    Archive ids start at the current timestamp so that they keep increasing across runs.
    """
    indexed_urls = list(enumerate(urls, start=time.time_ns() // 1_000))
    folder = create_scratch_folder(spark, "downloads")
    download_log = fetch_archives(
        spark.createDataFrame(indexed_urls, "archive_id bigint, url string"), folder
    )
    failures = download_log.where("NOT fetched").select("url", "error")
    if failed_count := failures.count():
        _save_or_show(failures)
    return folder, failed_count


def _save_or_show(result: DataFrame, output: str | None = None) -> None:
    if output:
        print(
            f"Saved {views.save_query_result(result, output).count()} rows to {output}"
        )
    else:
        result.show(100, truncate=60)


def _print_metrics(metrics: Mapping[str, object]) -> None:
    flattened = {}
    for name, metric in metrics.items():
        entries = metric if isinstance(metric, Mapping) else {"": metric}
        flattened |= {f"{name} {key}": value for key, value in entries.items()}
    width = max(map(len, flattened))
    for name, value in flattened.items():
        print(f"{name:<{width}}  {value}")
