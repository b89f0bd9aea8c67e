"""Load, build, validate and query the crude production, pump price and Brent data marts."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from barrelmart import catalogue
from barrelmart.models.graph import STAGING_MODELS, BuildFailed, build_models
from barrelmart.plans.exports import MONTHLY_MARTS
from barrelmart.plans.key_checks import (
    CHECKED_KEYS,
    ChecksFailed,
    check_mart_keys,
    record_key_checks,
    require_passed,
)
from barrelmart.plans.publication import publish
from barrelmart.plans.refresh import require_latest_run, weekday_refresh
from barrelmart.session import build_session
from barrelmart.sources.csv_files import LoadFailed
from barrelmart.sources.deliveries import DeliveryLog
from barrelmart.sources.loads import backfill_history, load_csv
from barrelmart.sources.schemas import LINE_TABLE_BY_SOURCE
from barrelmart.sources.warehouse import NoSuchTable, Warehouse
from barrelmart.streaming.runner import HistoryReplaced

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def describe_jobs(args: Arguments) -> None:
    """List all jobs or describe a single job."""
    if args.job:
        print(inspect.getdoc(catalogue.JOBS[args.job]))
    elif args.markdown:
        print(catalogue.render_markdown())
    else:
        for group, jobs in catalogue.GROUPS.items():
            print(group)
            for job in jobs:
                print(f"  {job.__name__:33}{catalogue.get_job_summary(job)}")


def run_job(args: Arguments) -> None:
    """Run a single job."""
    spark = build_session()
    job = catalogue.JOBS[args.job]
    job_kwargs = (
        {"warehouse_dir": args.warehouse} if catalogue.writes_tables(job) else {}
    )
    if job_kwargs and not args.warehouse:
        log.warning(
            "no --warehouse is given, so this trial run writes to a scratch folder"
        )
    result = job(spark, args.data_dir, **job_kwargs)
    sort_by_month = "periodo" in result.columns and not args.output
    _output_result(result.orderBy("periodo") if sort_by_month else result, args)
    if job is check_mart_keys:
        require_passed(result)
    elif job is weekday_refresh:
        require_latest_run(result, DeliveryLog(spark, args.data_dir))


def load_file(args: Arguments) -> None:
    """Overwrite a raw table with the contents of a CSV file."""
    print(load_csv(_open_warehouse(args), args.table, args.path))


def backfill(args: Arguments) -> None:
    """Run the one-off price history backfill from a CSV dump and show control totals."""
    totals = backfill_history(_open_warehouse(args), args.path)
    _output_result(totals.orderBy("anio", "mes"), args)


def check_keys(args: Arguments) -> None:
    """Validate the keys of the stored marts."""
    warehouse = _open_warehouse(args)
    results = record_key_checks(
        {name: warehouse.read(name) for name in CHECKED_KEYS}, warehouse
    )
    _output_result(results.orderBy("model", "test_name"), args)
    require_passed(results)


def publish_stored_marts(args: Arguments) -> None:
    """Publish the stored marts to the Spark catalog under the same names."""
    publish(_open_warehouse(args))


def show_months(args: Arguments) -> None:
    """Show all months of a stored monthly mart, oldest first."""
    mart = _open_warehouse(args).read(args.mart)
    mart.orderBy("periodo").show(mart.count(), truncate=False)


def list_tables(args: Arguments) -> None:
    """List the stored tables and their Parquet directories."""
    warehouse = _open_warehouse(args)
    for table in warehouse.tables():
        active_paths = map(warehouse.folder.path, warehouse.current(table).folders)
        for path in warehouse.unused_folders(table) if args.unused else active_paths:
            print(table, path, sep="\t")


def compact_tables(args: Arguments) -> None:
    """Compact the small files appended by streaming jobs. Stop the streams first."""
    warehouse = _open_warehouse(args)
    for keyed_table in catalogue.KEYED_TABLES:
        if warehouse.has(keyed_table.name):
            keyed_table.compact(warehouse)
    for table in warehouse.tables():
        warehouse.compact(table)


def run_sql(args: Arguments) -> None:
    """Run SQL against the stored tables and, if --data-dir is set, the staging views."""
    warehouse = _open_warehouse(args)
    for table in warehouse.tables():
        reader = catalogue.TABLE_READERS.get(table)
        (
            reader(warehouse) if reader else warehouse.read(table)
        ).createOrReplaceTempView(table)
    if args.data_dir:
        build_models(warehouse, args.data_dir, STAGING_MODELS)
    _output_result(warehouse.spark.sql(args.statement), args)


def _open_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _output_result(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _job_name(name: str) -> str:
    if name not in catalogue.JOBS:
        raise argparse.ArgumentTypeError(
            f"there is no job {name}; see the command jobs"
        )
    return name


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    warehouse_opts = argparse.ArgumentParser(add_help=False)
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    csv_opts = argparse.ArgumentParser(add_help=False)
    csv_opts.add_argument("path", help="a CSV file with a header, or a folder of them")

    parser = argparse.ArgumentParser(prog="barrelmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        doc = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=doc, description=doc
        )
        subparser.set_defaults(handler=handler)
        return subparser

    jobs_parser = add_command("jobs", describe_jobs)
    jobs_parser.add_argument("job", nargs="?", type=_job_name)
    jobs_parser.add_argument(
        "--markdown", action="store_true", help="describe all jobs as one page"
    )
    run_parser = add_command("run", run_job, output_opts)
    run_parser.add_argument("job", type=_job_name)
    run_parser.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    run_parser.add_argument(
        "--warehouse", help="folder for the tables that the job writes"
    )
    add_command("load", load_file, csv_opts, warehouse_opts).add_argument(
        "--table", required=True, choices=LINE_TABLE_BY_SOURCE
    )
    add_command("backfill", backfill, csv_opts, warehouse_opts, output_opts)
    add_command("check", check_keys, warehouse_opts, output_opts)
    add_command("publish", publish_stored_marts, warehouse_opts)
    add_command("months", show_months, warehouse_opts).add_argument(
        "mart", choices=MONTHLY_MARTS
    )
    tables_parser = add_command("tables", list_tables, warehouse_opts)
    tables_parser.add_argument(
        "--unused", action="store_true", help="list superseded folders instead"
    )
    add_command("compact", compact_tables, warehouse_opts)
    sql_parser = add_command("sql", run_sql, warehouse_opts, output_opts)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--data-dir", help="folder of the input tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a load, model or check fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barrelmart").setLevel(logging.INFO)
    try:
        args.handler(args)
    except (LoadFailed, BuildFailed, ChecksFailed, HistoryReplaced, NoSuchTable) as exc:
        log.error("%s: %s", type(exc).__name__, exc)
        return 1
    return 0
