"""The command line: ``python -m waitmart --help``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waitmart import plans, streaming
from waitmart.plans.loading import (
    build_warehouse,
    load_folder,
    replace_redelivered_months,
)
from waitmart.plans.mart import WarehouseLike, Mart
from waitmart.plans.raw_checks import check_raw_folder
from waitmart.plans.refresh import refresh
from waitmart.plans.regions import reload_lookup_file
from waitmart.rules import MIN_PATIENTS
from waitmart.session import create_small_df, start_session
from waitmart.settings import Settings
from waitmart.sources.extracts import CsvExtracts
from waitmart.sources.landing import read_lookup_file
from waitmart.sources.store import ConcurrentChange
from waitmart.sources.warehouse import Warehouse

_LOCATION_PARAMETERS = ("warehouse", "source", "feed")
_MART_OPTIONS = ("part_types", "as_of", "min_patients")
_QUERY_OPTIONS = ("warehouse", "output")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and print or export its result."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32} {_get_doc_summary(query)}")
        return 0
    if options.command == "run" and (problem := _check_run_options(options)):
        parser.error(problem)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("waitmart").setLevel(logging.INFO)
    try:
        result = options.action(start_session(f"waitmart {options.command}"), options)
    except (FileNotFoundError, FileExistsError, ConcurrentChange) as problem:
        parser.exit(1, f"waitmart: {problem}\n")
    if options.export:
        result.write.save(
            options.export, format=options.format, header=True, escape='"'
        )
    else:
        result.show(options.rows, truncate=False)
    return 0


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The queries and jobs that need nothing but a session and one location."""
    found = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            found.update(
                (name, member) for name, member in members if _is_query(member)
            )
    return dict(sorted(found.items()))


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        not function.__name__.startswith("_")
        and signature.return_annotation is DataFrame
        and any(required == ["spark", location] for location in _LOCATION_PARAMETERS)
    )


def _build(spark: SparkSession, settings: Settings) -> DataFrame:
    """Create a new warehouse from the raw folder and the lookup file."""
    lookup = read_lookup_file(spark, settings.lookup_file, settings.dialect)
    extracts = CsvExtracts(spark, settings.raw_folder, settings.dialect)
    return build_warehouse(Warehouse(spark, settings.warehouse), extracts, lookup)


def _check(spark: SparkSession, settings: Settings) -> DataFrame:
    """Say what is wrong with each file in the raw folder, without loading any."""
    return check_raw_folder(
        spark, settings.raw_folder, settings.warehouse, settings.output
    )


def _load(spark: SparkSession, settings: Settings) -> DataFrame:
    """Load the months in the raw folder that are not stored yet."""
    return load_folder(spark, settings.raw_folder, settings.warehouse, settings.dialect)


def _replace(spark: SparkSession, settings: Settings) -> DataFrame:
    """Replace the stored months whose files in the raw folder have been revised."""
    extracts = CsvExtracts(spark, settings.raw_folder, settings.dialect)
    return replace_redelivered_months(Warehouse(spark, settings.warehouse), extracts)


def _regions(spark: SparkSession, settings: Settings) -> DataFrame:
    """Replace the region tables by the lookup file."""
    return reload_lookup_file(
        spark, settings.lookup_file, settings.warehouse, settings.dialect
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return options.job(spark, Settings.from_file(options.settings))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a query or job by name."""
    query = discover_queries()[options.name]
    location = options.location
    if _accepts_mart(query):
        location = Mart(
            Warehouse(spark, location), **_get_provided_options(options, *_MART_OPTIONS)
        )
    return query(spark, location, **_get_provided_options(options, *_QUERY_OPTIONS))


def _show_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read a stored table of a warehouse or an output location."""
    return Warehouse(spark, options.location).read(options.table)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query over the tables of a warehouse or an output location."""
    Warehouse(spark, options.location).create_views()
    return spark.sql(options.query)


def _unused_folders(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the folders of replaced tables and stopped jobs, which nothing here deletes."""
    paths = Warehouse(spark, options.location).unused_folders()
    return create_small_df(spark, [(path,) for path in paths], "path string")


def _get_provided_options(options: argparse.Namespace, *names: str) -> dict:
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def _accepts_mart(query: Callable) -> bool:
    return inspect.get_annotations(query).get("warehouse") == WarehouseLike


def _check_run_options(options: argparse.Namespace) -> str | None:
    query = discover_queries().get(options.name)
    if query is None:
        return f"there is no query {options.name}; see the list command"
    accepted = list(inspect.signature(query).parameters)[2:]
    accepted += _MART_OPTIONS if _accepts_mart(query) else ()
    unfit = (
        _get_provided_options(options, *_MART_OPTIONS, *_QUERY_OPTIONS).keys()
        - accepted
    )
    return f"{options.name} takes no {' or '.join(sorted(unfit))}" if unfit else None


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="waitmart", description="Waiting-list analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the names that the run command knows.")

    def command(
        name: str, action: Callable, job: Callable | None = None
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=_get_doc_summary(job or action))
        added.set_defaults(action=action, job=job)
        added.add_argument(
            "--rows", type=int, default=50, help="how many result rows to print"
        )
        added.add_argument(
            "--export", help="write the whole result to this new folder instead"
        )
        added.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        return added

    for job in (refresh, _build, _check, _load, _replace, _regions):
        job_command = command(job.__name__.lstrip("_"), _run_job, job)
        job_command.add_argument(
            "settings", help="a TOML file like settings.example.toml"
        )

    run = command("run", _run_query)
    run.add_argument("name")
    run.add_argument(
        "location", help="the warehouse, or the folder of landed or arriving tables"
    )
    run.add_argument("--warehouse", help="the warehouse, where the location is not one")
    run.add_argument("--output", help="where a job stores its tables")
    run.add_argument(
        "--part-types", nargs="+", help="count only these kinds of pathway"
    )
    run.add_argument(
        "--as-of", type=date.fromisoformat, help="hide the months after this date"
    )
    run.add_argument(
        "--min-patients", type=int, help=f"smallest list to rank ({MIN_PATIENTS})"
    )

    show = command("show", _show_table)
    show.add_argument("location")
    show.add_argument("table")
    sql = command("sql", _run_sql)
    sql.add_argument("location")
    sql.add_argument("query")
    command("unused", _unused_folders).add_argument("location")
    return parser
