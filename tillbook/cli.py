"""The command line: `python -m tillbook <command>`. Exits with 1 if data is refused."""

import argparse
import dataclasses
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.generate.dataset import DEFAULT_SEED, Sizes
from tillbook.jobs import customers, dashboards, datasets, maintenance, orders, privacy
from tillbook.plans import discover_queries
from tillbook.reports import diffs
from tillbook.session import build_session
from tillbook.sources import catalog, csv, database
from tillbook.sources.parquet import open_tables, read_tables, scan_dataset
from tillbook.sources.warehouse import (
    FilledTarget,
    MissingTable,
    SecondWriter,
    Warehouse,
)
from tillbook.streaming import ingest, sales, status
from tillbook.streaming.runner import read_messages

log = logging.getLogger(__name__)

# Jobs on a warehouse, with the message tables that each takes from an inbox.
JOBS = {
    "load-customers": (customers.load_customers, ["new_customers"]),
    "load-orders": (orders.load_orders, ["new_orders"]),
    "load-order-items": (orders.load_order_items, ["new_orders", "new_order_items"]),
    "load-batch": (orders.load_all_or_nothing, ["new_orders", "new_order_items"]),
    "upsert-orders": (orders.upsert_orders, ["new_orders"]),
    "update-orders": (maintenance.update_orders, ["order_updates"]),
    "delete": (maintenance.apply_delete_requests, ["delete_requests"]),
    "erase": (privacy.erase_customers, ["delete_requests"]),
    "refresh-totals": (maintenance.refresh_order_totals, []),
    "build-summary": (dashboards.build_daily_summary, []),
    "refresh-summary": (dashboards.refresh_daily_summary, ["order_updates"]),
}

# Streaming jobs, with their message streams and the stored tables that they consult.
STREAMS = {
    "load-orders": (ingest.load_orders, ["new_orders"], []),
    "mask-signups": (ingest.mask_signups, ["new_customers"], []),
    "order-status": (status.order_status, ["order_updates"], []),
    "overdue-orders": (status.overdue_orders, ["new_orders", "order_updates"], []),
    "hourly-orders": (sales.hourly_orders, ["new_orders"], []),
    "revenue-by-store": (sales.revenue_by_store, ["new_orders", "new_order_items"], []),
    "popular-items": (sales.popular_items, ["new_order_items"], ["menu_items"]),
    "ingredient-usage": (
        sales.ingredient_usage,
        ["new_order_items"],
        ["item_ingredients", "ingredients"],
    ),
}

_OPTION_TYPES = {int: int, float: float, str: str, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master, dict(args.conf)), args)
    except datasets.DatasetRefused as refusal:
        log.error("%s", refusal)
        refusal.violations.show(truncate=False)
        return 1
    except (MissingTable, FilledTarget, SecondWriter) as obstacle:
        log.error("%s", *obstacle.args)
        return 2
    return 0


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables, which it leaves unchanged."""
    options = {name: getattr(args, name) for name in args.options}
    _write_or_show(args.function(spark, args.folder, **options), args)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query on a folder's tables, including those that jobs and streams keep there."""
    tables = open_tables(spark, args.folder)
    catalog.register_views({name: tables[name] for name in tables.present()})
    _write_or_show(spark.sql(args.statement), args)


def populate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill a warehouse with an invented data set."""
    warehouse = Warehouse(spark, args.warehouse)
    datasets.populate(
        warehouse, _sizes_from_args(args), args.seed, args.clock, args.overwrite
    ).show()


def extend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add invented rows to all seven tables of a warehouse."""
    datasets.extend(
        Warehouse(spark, args.warehouse), _sizes_from_args(args), args.seed, args.clock
    ).show()


def pseudonymize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill a warehouse with a copy in which customers have new keys, names and contacts."""
    secret = Path(args.secret_file).read_text(encoding="utf-8").strip()
    privacy.pseudonymize(
        Warehouse(spark, args.warehouse), scan_dataset(spark, args.folder), secret
    )


def diff(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count, and list, the rows in which two versions of the seven tables differ."""
    versions = scan_dataset(spark, args.old), scan_dataset(spark, args.new)
    diffs.count_changes(*versions).show()
    _write_or_show(diffs.diff_datasets(*versions), args)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the seven tables of a source and make them a warehouse's content, or refuse them."""
    if args.format == "database":
        tables = database.read_dataset(_database_from_config(spark, args.source))
    else:
        tables = (csv.restore_dataset if args.format == "csv" else scan_dataset)(
            spark, args.source
        )
    datasets.load_dataset(Warehouse(spark, args.warehouse), tables, args.overwrite)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the stored tables as CSV, to a database or the catalog, or as a dashboard extract."""
    tables = open_tables(spark, args.folder)
    if args.format == "csv":
        csv.dump_dataset(tables, args.target)
    elif args.format == "catalog":
        catalog.rebuild_tables(tables, args.namespace, args.target)
    elif args.format == "clustered":
        catalog.write_clustered(tables, args.namespace, args.target)
    elif args.format == "extract":
        dashboards.publish_line_extract(Warehouse(spark, args.target), tables)
    else:
        target = _database_from_config(spark, args.target)
        if args.create_tables:
            database.create_tables(target)
        database.write_dataset(target, tables)


def sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill a warehouse with a consistent sample of the stored tables."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = open_tables(spark, args.folder)
    datasets.sample_dataset(warehouse, tables, args.rate, args.seed, args.overwrite)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply an inbox's new message files to a warehouse, once or continuously."""
    make, messages, stored = STREAMS[args.job]
    limit = {"maxFilesPerTrigger": args.files_per_batch} if args.files_per_batch else {}
    streams = [read_messages(spark, args.inbox, name, **limit) for name in messages]
    job = make(*streams, *read_tables(spark, args.tables or args.warehouse, *stored))
    job.start(Warehouse(spark, args.warehouse), args.every).awaitTermination()


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders and files that a warehouse no longer needs. Nothing is removed."""
    for path in Warehouse(spark, args.warehouse).unused_parts():
        print(path)


def _sizes_from_args(args: argparse.Namespace) -> Sizes:
    return Sizes(
        **{size.name: getattr(args, size.name) for size in dataclasses.fields(Sizes)}
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job, messages = JOBS[args.command]
    warehouse = Warehouse(spark, args.warehouse)
    batch = read_tables(spark, args.inbox, *messages) if messages else []
    if job(warehouse, *batch) is False:
        raise datasets.DatasetRefused(warehouse.snapshot()[orders.BATCH_VIOLATIONS])


def _database_from_config(spark: SparkSession, settings_file: str) -> database.Database:
    """Settings are TOML, or YAML if PyYAML is installed."""
    path = Path(settings_file)
    parse = (
        import_module("yaml").safe_load
        if path.suffix in (".yaml", ".yml")
        else tomllib.loads
    )
    return database.Database.from_settings(
        spark, parse(path.read_text(encoding="utf-8")) or {}
    )


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _utc(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting: name=value",
    )
    commands = parser.add_subparsers(dest="command", metavar="command", required=True)

    def command(run: Callable, *positional: str) -> argparse.ArgumentParser:
        return _add_subcommand(commands, run.__name__, run, positional, run=run)

    def filling(run: Callable, *positional: str) -> argparse.ArgumentParser:
        options = command(run, *positional, "warehouse")
        options.add_argument(
            "--overwrite", action="store_true", help="replace the tables there"
        )
        return options

    _add_query_subcommands(command(query))
    _add_output_args(command(sql, "folder", "statement"))
    _add_output_args(command(diff, "old", "new"))
    _add_generation_args(filling(populate))
    _add_generation_args(command(extend, "warehouse"))
    command(pseudonymize, "folder", "warehouse", "secret_file")

    options = filling(load, "source")
    options.add_argument(
        "--format", choices=["parquet", "csv", "database"], default="parquet"
    )

    options = command(export, "folder", "target")
    formats = ["csv", "database", "catalog", "clustered", "extract"]
    options.add_argument("--format", choices=formats, default="csv")
    options.add_argument(
        "--namespace", default="tillbook", help="for catalog and clustered tables"
    )
    options.add_argument(
        "--create-tables", action="store_true", help="in the database, first"
    )

    options = filling(sample, "folder")
    options.add_argument("--rate", type=float, default=0.10)
    options.add_argument("--seed", type=int, default=DEFAULT_SEED)

    options = command(stream)
    options.add_argument("job", choices=STREAMS)
    options.add_argument("inbox")
    options.add_argument("warehouse")
    options.add_argument(
        "--every", help="keep running, with a batch every so often: '1 minute'"
    )
    options.add_argument("--files-per-batch", type=int)
    options.add_argument(
        "--tables", help="where menu and recipes are, if not in the warehouse"
    )

    command(unused, "warehouse")

    for name, (job, messages) in JOBS.items():
        positional = ["inbox", "warehouse"] if messages else ["warehouse"]
        _add_subcommand(commands, name, job, positional, run=_run_job)
    return parser


def _add_query_subcommands(parser: argparse.ArgumentParser) -> None:
    """A subcommand for each query, with an option for each of its simple parameters."""
    names = parser.add_subparsers(metavar="name", required=True)
    for name, function in sorted(discover_queries().items()):
        parameters = list(inspect.signature(function).parameters.values())[2:]
        simple = {p.name: p for p in parameters if p.annotation in _OPTION_TYPES}
        options = _add_subcommand(
            names, name, function, ["folder"], function=function, options=simple
        )
        for option, parameter in simple.items():
            parse = _OPTION_TYPES[parameter.annotation]
            options.add_argument(f"--{option}", type=parse, default=parameter.default)
        _add_output_args(options)


def _add_generation_args(parser: argparse.ArgumentParser) -> None:
    for size in dataclasses.fields(Sizes):
        parser.add_argument(
            f"--{size.name.replace('_', '-')}", type=int, default=size.default
        )
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    now = datetime.now(UTC).isoformat(timespec="seconds")
    parser.add_argument(
        "--clock", type=_utc, default=now, help="the time that counts as now"
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=30, help="otherwise, print this many rows"
    )


def _add_subcommand(
    commands, name: str, documented: Callable, positional: Sequence[str], **defaults
) -> argparse.ArgumentParser:
    text = inspect.getdoc(documented)
    parser = commands.add_parser(name, help=text.splitlines()[0], description=text)
    for argument in positional:
        parser.add_argument(argument)
    parser.set_defaults(**defaults)
    return parser
