"""Run the warehouse's jobs. The exit status is 0 on success and 1 if a job or a data check fails."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import DEFAULT_THREADS
from starloom.incremental.corrections import correct_orders
from starloom.incremental.fact import (
    INCREMENTAL_FACT_TABLE,
    merge_sales_fact,
    restate_rates,
)
from starloom.incremental.loads import OVERLAP
from starloom.incremental.rates import rate_history_upsert
from starloom.incremental.snapshots import TRACKED_COLUMNS, snapshot_dimension
from starloom.incremental.summary import MONTHLY_SALES_TABLE, upsert_monthly_sales
from starloom.jobs import REPORTS, STREAMING_JOBS
from starloom.models.graph import (
    FACT_TABLE,
    ModelOptions,
    get_last_build_pricing,
    read_stored_models,
    get_model_definitions,
)
from starloom.models.rates import SALES_CURRENCY, Pricing
from starloom.operators.diff import compare_tables
from starloom.operators.profile import table_sizes
from starloom.plans.build import BuildError, build_models
from starloom.plans.extract import (
    Sources,
    extract_sources,
    fetch_missing_rates,
    load_rates,
)
from starloom.plans.refresh import CHECK_RESULTS_TABLE, check_warehouse, full_refresh
from starloom.quality.checks import ERROR
from starloom.quality.suites import ALL_CHECKS
from starloom.session import build_session
from starloom.sources.catalog import CatalogError, load_raw_tables
from starloom.sources.database import JdbcDatabase, ParquetExport
from starloom.sources.rate_feed import RateFeedError
from starloom.sources.reviews import ReviewFiles
from starloom.streaming.runtime import read_stream
from starloom.warehouse import WAREHOUSE_SETTING, MissingTableError, Table, Warehouse

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

# The database login comes from the environment, so that it does not show in the list of processes.
JDBC_CREDENTIAL_ENV_VARS = {
    "user": "STARLOOM_JDBC_USER",
    "password": "STARLOOM_JDBC_PASSWORD",
}

# A report's parameters of these types become its options.
OPTION_TYPES = {
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
}


def _show(result: DataFrame, arguments: Arguments) -> None:
    result.show(arguments.rows, truncate=60)


def _build_model_options(arguments: Arguments) -> ModelOptions:
    return ModelOptions(
        **{
            option.name: getattr(arguments, option.name)
            for option in fields(ModelOptions)
        }
    )


def _resolve_pricing(
    warehouse: Warehouse, fact: Table, arguments: Arguments
) -> Pricing | None:
    """What was asked for. Otherwise a stored fact keeps its own pricing, and a new one takes that of the build."""
    if arguments.currency:
        return Pricing(arguments.currency, arguments.ignore_case)
    return None if fact.progress() else get_last_build_pricing(warehouse)


def _build_sources(spark: SparkSession, arguments: Arguments) -> Sources:
    if arguments.jdbc_url:
        login = {
            option: os.environ[name]
            for option, name in JDBC_CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        database = JdbcDatabase(arguments.jdbc_url, login, arguments.connections)
    else:
        database = ParquetExport(arguments.export)
    reviews = ReviewFiles(
        arguments.reviews,
        arguments.review_pattern,
        arguments.multiline,
        arguments.reviews_by_header,
    )
    return Sources(
        database, reviews, load_raw_tables(spark, arguments.raw)["rate_response"]
    )


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter for parameter in parameters if parameter.annotation in OPTION_TYPES
    ]


def _show_failed_checks(warehouse: Warehouse) -> int:
    failed = warehouse.read(CHECK_RESULTS_TABLE).filter(f"status = '{ERROR}'")
    if failed.isEmpty():
        return 0
    failed.show(len(ALL_CHECKS), truncate=False)
    return 1


def fetch_rates(warehouse: Warehouse, arguments: Arguments) -> None:
    """Ask the rate service for the days that are still missing, and land its answers."""
    periods = [
        (currency, arguments.start, arguments.end) for currency in arguments.currencies
    ]
    wanted = warehouse.spark.createDataFrame(
        periods, "currency string, start_date date, end_date date"
    )
    _show(
        fetch_missing_rates(warehouse, wanted, arguments.url)
        .groupBy("currency", "http_status")
        .count(),
        arguments,
    )


def extract_rates(warehouse: Warehouse, arguments: Arguments) -> None:
    """Replace the raw rate table with the rates in the landed answers."""
    responses = load_raw_tables(warehouse.spark, arguments.raw)["rate_response"]
    _show(
        load_rates(warehouse, responses, arguments.strict).groupBy("currency").count(),
        arguments,
    )


def extract(warehouse: Warehouse, arguments: Arguments) -> None:
    """Replace the eleven raw tables from the database, the review files and the landed rate answers."""
    _show(
        extract_sources(
            warehouse, _build_sources(warehouse.spark, arguments), arguments.strict
        ),
        arguments,
    )


def build(warehouse: Warehouse, arguments: Arguments) -> None:
    """Build the staging tables and the star schema."""
    models = {
        name: model
        for name, model in get_model_definitions(
            _build_model_options(arguments)
        ).items()
        if name in arguments.select
    }
    raw = load_raw_tables(warehouse.spark, arguments.raw, verify_files=True)
    _show(build_models(warehouse, raw, models, arguments.threads), arguments)


def check(warehouse: Warehouse, arguments: Arguments) -> int:
    """Run the declared data checks on the built models."""
    check_warehouse(
        warehouse,
        [declared for declared in ALL_CHECKS if declared.model in arguments.select],
    )
    return _show_failed_checks(warehouse)


def refresh(warehouse: Warehouse, arguments: Arguments) -> int:
    """Extract, build and check in one run."""
    _show(
        full_refresh(
            warehouse,
            _build_sources(warehouse.spark, arguments),
            _build_model_options(arguments),
        ),
        arguments,
    )
    return _show_failed_checks(warehouse)


def merge(warehouse: Warehouse, arguments: Arguments) -> None:
    """Merge what has changed since the last run into an incremental table."""
    raw = load_raw_tables(warehouse.spark, arguments.raw)
    overlap = timedelta(days=arguments.overlap_days)
    if arguments.target == "fact":
        fact = warehouse.table(INCREMENTAL_FACT_TABLE)
        merge_sales_fact(
            fact,
            raw,
            arguments.until,
            overlap,
            _resolve_pricing(warehouse, fact, arguments),
        )
    elif arguments.target == "monthly-sales":
        upsert_monthly_sales(
            warehouse.table(MONTHLY_SALES_TABLE), raw, arguments.until, overlap
        )
    else:
        _show(
            rate_history_upsert(warehouse.spark, arguments.raw, warehouse)
            .groupBy("merge_action")
            .count(),
            arguments,
        )


def correct(warehouse: Warehouse, arguments: Arguments) -> None:
    """Carry cancelled, deleted, re-dated and newly shipped orders of the current extract into a stored fact."""
    changes = correct_orders(
        warehouse.table(arguments.table),
        load_raw_tables(warehouse.spark, arguments.raw),
    )
    _show(changes.groupBy("change_type").count(), arguments)


def restate(warehouse: Warehouse, arguments: Arguments) -> None:
    """Correct the PLN amounts of a stored fact after the rates have changed."""
    rates = load_raw_tables(warehouse.spark, arguments.raw)["currency_rate_data"]
    _show(restate_rates(warehouse.table(arguments.table), rates), arguments)


def snapshot(warehouse: Warehouse, arguments: Arguments) -> None:
    """Record what has changed in the built dimensions in their histories, in the namespace `history`."""
    models = read_stored_models(warehouse)
    day = arguments.as_of or date.today()
    histories = [
        (name, snapshot_dimension(warehouse, name, models[name], day))
        for name in arguments.select
    ]
    _show(table_sizes(histories, ["dimension"]), arguments)


def stream(warehouse: Warehouse, arguments: Arguments) -> None:
    """Keep a table in the namespace `live` current from the files that arrive in <inbox>/<raw table>."""
    spark = warehouse.spark
    job = STREAMING_JOBS[arguments.table]
    inbox = arguments.inbox
    streams = [
        read_stream(spark, f"{inbox}/{name}", name, arguments.files_per_batch)
        for name in job.streamed
    ]
    static = [load_raw_tables(spark, arguments.raw)[name] for name in job.static]
    target = warehouse.table(f"live.{arguments.table}")
    settings = (
        {"pricing": _resolve_pricing(warehouse, target, arguments)}
        if job.converts_currency
        else {}
    )
    job.start(*streams, *static, target, arguments.every, **settings).awaitTermination()


def report(warehouse: Warehouse, arguments: Arguments) -> None:
    """Run a report, audit or prediction."""
    chosen = {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_cli_parameters(arguments.job)
    }
    result = arguments.job(warehouse.spark, arguments.raw, **chosen)
    _show(
        warehouse.replace(arguments.save_as, result) if arguments.save_as else result,
        arguments,
    )


def sql(warehouse: Warehouse, arguments: Arguments) -> None:
    """Query the warehouse's tables with Spark SQL."""
    register(warehouse, arguments)
    _show(warehouse.spark.sql(arguments.statement), arguments)


def register(warehouse: Warehouse, arguments: Arguments) -> None:
    """Name every table in Spark's catalog, as a build does for the star schema. The names then stay current."""
    warehouse.register_views()


def tables(warehouse: Warehouse, arguments: Arguments) -> None:
    """List the warehouse's tables with their sizes."""
    if stored := [(table.name, table.read()) for table in warehouse.tables()]:
        table_sizes(stored, ["table_name"]).show(len(stored), truncate=False)


def diff(warehouse: Warehouse, arguments: Arguments) -> None:
    """Count, per column, the keys whose values differ between two tables."""
    old = warehouse.read(arguments.old)
    new = warehouse.read(arguments.new)
    compare_tables(old, new, arguments.key).show(len(old.columns), truncate=False)


def compact(warehouse: Warehouse, arguments: Arguments) -> None:
    """Merge the folders that appends have left, and print those that no table needs any more."""
    for table in (
        map(warehouse.table, arguments.tables)
        if arguments.tables
        else warehouse.tables()
    ):
        table.compact()
        for folder in table.superseded_folders():
            print(folder)


def _common_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="the root folder of the warehouse"
    )
    command.add_argument(
        "--raw",
        help="a folder of <table>.parquet to read in place of the extract namespace",
    )
    command.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    command.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def _source_options(command: argparse.ArgumentParser) -> None:
    database = command.add_mutually_exclusive_group(required=True)
    database.add_argument(
        "--jdbc-url",
        help=f"the database; log in with {' and '.join(JDBC_CREDENTIAL_ENV_VARS.values())}",
    )
    database.add_argument(
        "--export", help="a Parquet export of the database, as <schema>/<table>"
    )
    command.add_argument(
        "--connections",
        type=int,
        default=JdbcDatabase.connections,
        help="per large database table",
    )
    command.add_argument(
        "--reviews", required=True, help="the folder of the review files"
    )
    command.add_argument("--review-pattern", default="*.csv")
    command.add_argument(
        "--reviews-by-header",
        action="store_true",
        help="let the files' header name the columns",
    )
    command.add_argument(
        "--one-line-reviews",
        dest="multiline",
        action="store_false",
        help="no review spans lines, so split large files",
    )


def _strict_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail on unusable rate answers and product sizes",
    )


def _model_options(command: argparse.ArgumentParser) -> None:
    _strict_option(command)
    command.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="when open offers end; today by default",
    )
    command.add_argument(
        "--currency",
        default=SALES_CURRENCY,
        help="the currency that sales are priced in",
    )
    command.add_argument(
        "--ignore-case",
        action="store_true",
        help="match currency and person type in any case",
    )
    command.add_argument(
        "--partition-fact", action="store_true", help="store the fact by order month"
    )


def _pricing_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--currency",
        help="the currency of the sales in a new fact; by default that of the build",
    )
    command.add_argument(
        "--ignore-case", action="store_true", help="match that currency in any case"
    )


def _select_option(command: argparse.ArgumentParser) -> None:
    models = list(get_model_definitions())
    command.add_argument(
        "--select", nargs="+", choices=models, default=models, metavar="MODEL"
    )


def _add_job_subcommand(commands, name: str, job: Callable) -> argparse.ArgumentParser:
    """A subcommand whose help is the job's docstring."""
    description = inspect.getdoc(job)
    return commands.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )


def _add_report_subcommands(commands) -> None:
    reports = _add_job_subcommand(commands, "report", report).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, job in REPORTS.items():
        command = _add_job_subcommand(reports, name, job)
        command.set_defaults(run=report, job=job)
        _common_options(command)
        command.add_argument(
            "--save-as",
            metavar="TABLE",
            help="store the result, for example as reports.growth",
        )
        for parameter in _get_cli_parameters(job):
            flag = f"--{parameter.name.replace('_', '-')}"
            kind = OPTION_TYPES[parameter.annotation]
            default = date.today() if kind == date.fromisoformat else parameter.default
            command.add_argument(
                flag, type=kind, default=default, help="default: %(default)s"
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(job: Callable, *shared_options: Callable) -> argparse.ArgumentParser:
        command = _add_job_subcommand(commands, job.__name__.replace("_", "-"), job)
        command.set_defaults(run=job)
        for add_options in (_common_options, *shared_options):
            add_options(command)
        return command

    command = add(fetch_rates)
    command.add_argument(
        "--url",
        required=True,
        help="a template with {currency}, {start_date} and {end_date}",
    )
    command.add_argument("--currencies", nargs="+", default=[SALES_CURRENCY])
    command.add_argument("--start", type=date.fromisoformat, required=True)
    command.add_argument("--end", type=date.fromisoformat, required=True)

    add(extract_rates, _strict_option)
    add(extract, _source_options, _strict_option)
    add(build, _model_options, _select_option).add_argument(
        "--threads", type=int, default=DEFAULT_THREADS
    )
    add(check, _select_option)
    add(refresh, _source_options, _model_options)

    command = add(merge, _pricing_options)
    command.add_argument("target", choices=["fact", "monthly-sales", "rates"])
    command.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="load only sales modified before this moment",
    )
    command.add_argument(
        "--overlap-days",
        type=float,
        default=OVERLAP.days,
        help="how far to look behind the last run",
    )
    add(correct).add_argument("--table", default=FACT_TABLE)
    add(restate).add_argument("--table", default=INCREMENTAL_FACT_TABLE)

    command, dimensions = add(snapshot), list(TRACKED_COLUMNS)
    command.add_argument(
        "--select",
        nargs="+",
        choices=dimensions,
        default=dimensions,
        metavar="DIMENSION",
    )
    command.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="when the changes take effect; today by default",
    )

    command = add(stream, _pricing_options)
    command.add_argument("table", choices=STREAMING_JOBS)
    command.add_argument("--inbox", required=True)
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute'; by default, catch up and end",
    )

    _add_report_subcommands(commands)
    add(sql).add_argument("statement")
    add(register)
    add(tables)

    command = add(diff)
    command.add_argument("old")
    command.add_argument("new")
    command.add_argument(
        "--key", required=True, help="the column that identifies a row"
    )

    add(compact).add_argument(
        "tables", nargs="*", help="all by default; none may be written to meanwhile"
    )
    return parser


def parse_args(argv: Sequence[str] | None = None) -> Arguments:
    arguments = _build_parser().parse_args(argv)
    arguments.raw = arguments.raw or arguments.warehouse
    return arguments


def run(spark: SparkSession, arguments: Arguments) -> int:
    """Run a parsed command on a session and return its exit status."""
    spark.conf.set(WAREHOUSE_SETTING, arguments.warehouse)
    try:
        return arguments.run(Warehouse(spark, arguments.warehouse), arguments) or 0
    except (
        BuildError,
        CatalogError,
        FileNotFoundError,
        MissingTableError,
        RateFeedError,
    ) as error:
        log.error("%s", error)
        return 1


def main(argv: Sequence[str] | None = None) -> int:
    arguments = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    return run(
        build_session(
            settings=dict(setting.split("=", 1) for setting in arguments.conf)
        ),
        arguments,
    )
