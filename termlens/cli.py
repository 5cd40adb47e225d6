"""Load, validate and analyse the activity logs of a learning portal.

A command that fails exits with a non-zero status, so a scheduler can retry it.
"""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from termlens.explore.inspection import run_sql
from termlens.explore.queries import run_sql_report
from termlens.feed import merging
from termlens.ingest.loading import load_csv, migrate_table
from termlens.mart.history import (
    HISTORY_TABLE,
    count_column_changes,
    publish_activity_history,
)
from termlens.named_queries import discover_queries, parse_options
from termlens.plans.deployment import deploy
from termlens.plans.nightly import (
    MART_TABLE,
    backfill_mart,
    run_mart,
    run_mart_in_database,
    run_mart_incrementally,
)
from termlens.plans.publishing import publish_chart_datasets, publish_reports
from termlens.schemas import FEED, LOGS, MART, WEEK_KEY
from termlens.session import build_session
from termlens.sources.jdbc import Database, fetch_table
from termlens.sources.tables import SCHEMAS
from termlens.sources.warehouse import Warehouse
from termlens.streaming import intake, live
from termlens.streaming.job import MAX_FILES_PER_BATCH

_MERGE_STRATEGIES = {
    "insert": merging.insert_new_weeks,
    "upsert": merging.upsert_weeks,
    "grades": merging.correct_grades,
}
_STREAMING_JOBS = (
    "csv",
    "feed",
    "weekly-activity",
    "inactivity-alerts",
    "department-hours",
    "mart-totals",
)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace)


def _read_source(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    """Read a table from its Parquet path if one was given, otherwise from the warehouse."""
    path = getattr(args, table)
    if path:
        return spark.read.schema(SCHEMAS[table]).parquet(path)
    warehouse = _get_warehouse(spark, args)
    if table not in warehouse.table_names():
        raise SystemExit(
            f"{args.warehouse} has no table {table}; load it first or give its path"
        )
    return warehouse.table(table, SCHEMAS[table]).read()


def _read_logs_with_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    logs = _read_source(spark, args, "user_logs")
    return (
        merging.logs_with_feed(logs, _read_source(spark, args, "log_feed"))
        if args.log_feed
        else logs
    )


def _get_database(args: Namespace) -> Database:
    lines = Path(args.properties).read_text().splitlines() if args.properties else []
    return Database(
        args.url, dict(_parse_setting(line) for line in lines if line), args.connections
    )


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of portal tables."""
    query = discover_queries()[args.name]
    return query(spark, args.data, **parse_options(query, dict(args.set)))


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL against a folder's user_logs and departments, or against all warehouse tables."""
    if args.data:
        return run_sql_report(spark, args.data, args.statement)
    warehouse = Warehouse(spark, args.warehouse)
    return run_sql(spark, args.statement, warehouse.read_all(warehouse.table_names()))


def _load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Idempotently append a folder of CSV exports to a table and show the rejected exports."""
    warehouse = _get_warehouse(spark, args)
    table = args.table or args.layout
    return load_csv(
        warehouse,
        args.folder,
        table,
        SCHEMAS[args.layout],
        args.multipart,
        load_id=args.load_id,
    ).rejected


def _load_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite a warehouse table with the contents of a database table."""
    source_df = fetch_table(
        spark, _get_database(args), args.source, args.split_on, args.dates
    )
    return _get_warehouse(spark, args).publish(args.table, source_df)


def _migrate_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Idempotently append a loosely typed database log to the typed log and show the quarantined rows."""
    warehouse = _get_warehouse(spark, args)
    database = _get_database(args)
    result = migrate_table(
        warehouse,
        database,
        args.source,
        args.table,
        LOGS,
        args.split_on,
        args.dates,
        args.load_id,
    )
    return result.rejected


def _merge_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge feed messages into the warehouse's log table."""
    return _MERGE_STRATEGIES[args.mode](
        _get_warehouse(spark, args), _read_source(spark, args, "log_feed")
    )


def _refresh_mart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the student mart, or refresh it if it already exists."""
    logs = _read_logs_with_feed(spark, args)
    departments = _read_source(spark, args, "departments")
    return run_mart(
        _get_warehouse(spark, args), logs, departments, args.run_time, args.rebuild
    )


def _refresh_database_mart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build or refresh the mart as a keyed table in a database."""
    logs = _read_logs_with_feed(spark, args)
    departments = _read_source(spark, args, "departments")
    return run_mart_in_database(
        _get_warehouse(spark, args),
        _get_database(args),
        args.table,
        logs,
        departments,
        args.run_time,
    )


def _count_mart_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count changed rows per column between two mart snapshots."""
    snapshot_paths = (
        args.states
        or _get_warehouse(spark, args).table(MART_TABLE, MART).versions()[-2:]
    )
    if len(snapshot_paths) < 2:
        raise SystemExit("the mart has not been refreshed yet")
    return count_column_changes(
        *[spark.read.schema(MART).parquet(path) for path in snapshot_paths]
    )


def _build_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the weekly history of each enrolment's activity metrics and category."""
    return publish_activity_history(
        _get_warehouse(spark, args), _read_source(spark, args, "user_logs"), args.table
    )


def _refresh_mart_incrementally(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build or refresh the mart, reading only the feed files that have landed since the last run."""
    logs = _read_source(spark, args, "user_logs")
    departments = _read_source(spark, args, "departments")
    return run_mart_incrementally(
        _get_warehouse(spark, args), logs, args.landing, departments, args.run_time
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missed mart runs, using only the messages sent before each run time."""
    logs, feed, departments = (
        _read_source(spark, args, table)
        for table in ("user_logs", "log_feed", "departments")
    )
    return backfill_mart(
        _get_warehouse(spark, args), logs, feed, departments, args.run_times
    )


def _deploy(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the log and the department directory from CSV, then build the mart."""
    return deploy(
        _get_warehouse(spark, args),
        args.log_folder,
        args.directory_folder,
        args.run_time,
        args.multipart,
    )


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish all reports or all chart datasets as tables."""
    publish = publish_reports if args.what == "reports" else publish_chart_datasets
    return publish(
        _get_warehouse(spark, args),
        _read_source(spark, args, "user_logs"),
        _read_source(spark, args, "departments"),
    )


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job over the files in a landing folder."""
    job_dir = f"{_get_warehouse(spark, args).folder}/streams/{args.job}"
    reader = spark.readStream.option("maxFilesPerTrigger", args.files_per_batch)
    match args.job:
        case "csv":
            job = intake.ingest_csv(spark, args.landing, job_dir, args.files_per_batch)
        case "feed":
            job = intake.store_feed(reader.schema(FEED).parquet(args.landing), job_dir)
        case "weekly-activity":
            job = live.weekly_activity(
                reader.schema(LOGS).parquet(args.landing), job_dir
            )
        case "inactivity-alerts":
            job = live.inactivity_alerts(
                reader.schema(LOGS).parquet(args.landing), job_dir
            )
        case "department-hours":
            departments = _read_source(spark, args, "departments")
            job = live.department_hours(
                reader.schema(FEED).parquet(args.landing), departments, job_dir
            )
        case _:
            logs = _read_source(spark, args, "user_logs")
            job = live.mart_totals(
                logs, reader.schema(FEED).parquet(args.landing), job_dir
            )
    if not args.read_only:
        job.start(args.every).awaitTermination()
    return job.read()


def _list_obsolete_versions(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of superseded and abandoned table versions without deleting them."""
    for folder in _get_warehouse(spark, args).obsolete_folders(args.keep):
        print(folder)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("a setting must be written KEY=VALUE")
    return key, value


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand except ``list`` stores its handler as ``run``."""
    common_options = ArgumentParser(add_help=False)
    common_options.add_argument(
        "--master", help="Spark master; by default spark-submit's"
    )
    common_options.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    common_options.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    common_options.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )
    table_options = ArgumentParser(add_help=False)
    location_group = table_options.add_mutually_exclusive_group(required=True)
    location_group.add_argument("--data", help="folder of NAME.parquet tables")
    location_group.add_argument(
        "--warehouse", help="folder that holds the stored tables"
    )
    warehouse_options = ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--warehouse", required=True, help="folder that holds the stored tables"
    )
    warehouse_options.add_argument(
        "--namespace", default="termlens", help="their namespace in the catalog"
    )
    source_options = ArgumentParser(add_help=False)
    source_options.add_argument(
        "--logs", dest="user_logs", help="Parquet log; by default the warehouse's"
    )
    source_options.add_argument(
        "--departments", help="Parquet directory; by default the warehouse's"
    )
    run_time_options = ArgumentParser(add_help=False)
    run_time_options.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="by default now",
    )
    csv_options = ArgumentParser(add_help=False)
    csv_options.add_argument(
        "--multipart",
        action="store_true",
        help="accept or refuse subfolders rather than files",
    )
    idempotency_options = ArgumentParser(add_help=False)
    idempotency_options.add_argument(
        "--load-id",
        help="a load of this id takes effect once; by default it stands for the input",
    )
    jdbc_options = ArgumentParser(add_help=False)
    jdbc_options.add_argument("url", help="JDBC URL")
    jdbc_options.add_argument(
        "--properties",
        metavar="FILE",
        help="KEY=VALUE lines, such as user and password",
    )
    jdbc_options.add_argument("--connections", type=int, default=Database.connections)
    fetch_options = ArgumentParser(add_help=False, parents=[jdbc_options])
    fetch_options.add_argument("source", help="table in the database")
    fetch_options.add_argument("--table", default="user_logs", help="target table")
    fetch_options.add_argument(
        "--split-on",
        nargs="+",
        default=WEEK_KEY,
        metavar="COLUMN",
        help="integers to spread rows by",
    )
    fetch_options.add_argument(
        "--dates",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="columns of day.month.year text",
    )

    parser = ArgumentParser(prog="termlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, handler: Callable, *parents: ArgumentParser) -> Callable:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[*parents, common_options],
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_argument = add_command("query", _run_query)
    add_argument("--data", required=True, help="folder of NAME.parquet tables")
    add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="such as seed=7",
    )
    add_argument = add_command("sql", _run_sql, table_options)
    add_argument("statement")
    add_argument = add_command(
        "load-csv", _load_csv, warehouse_options, csv_options, idempotency_options
    )
    add_argument("folder")
    add_argument(
        "--layout",
        choices=("user_logs", "user_logs_loose", "departments"),
        default="user_logs",
    )
    add_argument("--table", help="target table; by default named after the layout")
    add_command("load-database", _load_database, warehouse_options, fetch_options)
    add_command(
        "migrate-database",
        _migrate_database,
        warehouse_options,
        fetch_options,
        idempotency_options,
    )
    add_argument = add_command("merge-feed", _merge_feed, warehouse_options)
    add_argument("mode", choices=_MERGE_STRATEGIES)
    add_argument("log_feed", help="Parquet feed")
    add_argument = add_command(
        "mart", _refresh_mart, warehouse_options, source_options, run_time_options
    )
    add_argument("--feed", dest="log_feed", help="Parquet feed to add to the log")
    add_argument("--rebuild", action="store_true", help="ignore the stored mart")
    add_argument = add_command(
        "mart-database",
        _refresh_database_mart,
        warehouse_options,
        jdbc_options,
        source_options,
        run_time_options,
    )
    add_argument("table", help="such as portal.student_performance")
    add_argument("--feed", dest="log_feed", help="Parquet feed to add to the log")
    add_argument = add_command("mart-changes", _count_mart_changes, warehouse_options)
    add_argument(
        "--states",
        nargs=2,
        metavar="FOLDER",
        help="earlier and later Parquet mart; by default the last two versions",
    )
    add_argument = add_command(
        "history", _build_history, warehouse_options, source_options
    )
    add_argument("--table", default=HISTORY_TABLE, help="target table")
    add_argument = add_command(
        "mart-incremental",
        _refresh_mart_incrementally,
        warehouse_options,
        source_options,
        run_time_options,
    )
    add_argument("landing", help="folder in which Parquet feed files land")
    add_argument = add_command("backfill", _backfill, warehouse_options, source_options)
    add_argument("log_feed", help="Parquet feed")
    add_argument(
        "run_times", nargs="+", type=datetime.fromisoformat, metavar="run_time"
    )
    add_argument = add_command(
        "deploy", _deploy, warehouse_options, csv_options, run_time_options
    )
    add_argument("log_folder")
    add_argument("directory_folder")
    add_argument = add_command("publish", _publish, warehouse_options, source_options)
    add_argument("what", choices=("reports", "charts"))
    add_argument = add_command("stream", _run_stream, warehouse_options, source_options)
    add_argument("job", choices=_STREAMING_JOBS)
    add_argument("landing", help="folder in which CSV or Parquet files land")
    add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; by default stop once caught up",
    )
    add_argument(
        "--read-only",
        action="store_true",
        help="give the job's output so far without running it",
    )
    add_argument("--files-per-batch", type=int, default=MAX_FILES_PER_BATCH)
    add_argument = add_command("obsolete", _list_obsolete_versions, warehouse_options)
    add_argument(
        "--keep",
        type=int,
        default=2,
        metavar="VERSIONS",
        help="how many of each table's versions to keep",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:36}{query.__doc__}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("termlens").setLevel(logging.INFO)
    result = args.run(build_session(args.master, dict(args.conf)), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
