"""Command-line interface: import CSV files, search or maintain a catalog, or run a built-in job."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from placeloom.jobs import (
    exports,
    geometry,
    import_steps,
    imports,
    learning,
    proximity,
    reports,
    searches,
    streams,
    upkeep,
)
from placeloom.plans.importing import import_csv
from placeloom.plans.maintenance import compact
from placeloom.plans.search import search
from placeloom.plans.withdrawal import withdraw
from placeloom.session import build_session
from placeloom.sources.catalog_store import CatalogStore
from placeloom.sources.tables import write_table

_JOB_MODULES = [
    imports,
    upkeep,
    import_steps,
    searches,
    exports,
    geometry,
    proximity,
    reports,
    streams,
    learning,
]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _open_existing_store(spark: SparkSession, location: str) -> CatalogStore:
    store = CatalogStore(spark, location)
    if not store.version:
        sys.exit(f"there is no catalog at {location}")
    return store


def _import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    store = CatalogStore(spark, arguments.catalog)
    import_csv(arguments.files, store, arguments.batch, arguments.source)
    ledger = store.read("ledger")
    batch_entries = ledger.where(
        (ledger.source == arguments.source) & (ledger.batch_no == arguments.batch)
    )
    for entry in batch_entries.collect():
        print(json.dumps(entry.asDict()))


def _search(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = search(
        _open_existing_store(spark, arguments.catalog).catalog(), arguments.request
    )
    if arguments.show_criteria:
        print(json.dumps(result.criteria.asDict()), file=sys.stderr)
    sys.stdout.writelines(result.response_text())
    print()
    if result.criteria.status == "invalid_request":
        sys.exit("the request isn't a valid JSON object, or has a bad latitude or area")


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    report = compact(_open_existing_store(spark, arguments.catalog))
    print(json.dumps([row.asDict() for row in report.collect()]))


def _withdraw(spark: SparkSession, arguments: argparse.Namespace) -> None:
    withdraw(
        _open_existing_store(spark, arguments.catalog),
        arguments.batch,
        arguments.source,
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    job_kwargs = (
        {"output_dir": f"{arguments.output}/written"} if accepts_output_dir else {}
    )
    write_table(
        job(spark, arguments.data, **job_kwargs), f"{arguments.output}/result"
    ).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placeloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, **kwargs
        )
        subparser.set_defaults(action=handler)
        return subparser

    import_parser = add_command(
        "import", _import, "import the CSV files of one delivery"
    )
    import_parser.add_argument(
        "catalog", help="location of the catalog; a new one starts empty"
    )
    import_parser.add_argument("files", nargs="+")
    import_parser.add_argument(
        "--batch", type=int, required=True, help="a number is imported once"
    )
    import_parser.add_argument(
        "--source", default="csv", help="each source numbers its own batches"
    )

    search_parser = add_command(
        "search", _search, "print the response to a JSON request"
    )
    search_parser.add_argument("catalog")
    search_parser.add_argument(
        "request", nargs="?", help="without one, search the default circle"
    )
    search_parser.add_argument("--show-criteria", action="store_true")

    add_command(
        "compact", _compact, "rewrite a catalog after many imports"
    ).add_argument("catalog")

    withdraw_parser = add_command(
        "withdraw", _withdraw, "take an imported delivery back out of a catalog"
    )
    withdraw_parser.add_argument("catalog")
    withdraw_parser.add_argument("--batch", type=int, required=True)
    withdraw_parser.add_argument("--source", default="csv")

    run_parser = add_command(
        "run",
        _run,
        "run a job over a folder of Parquet tables",
        epilog="\n".join(
            f"{name}: {job.__doc__.splitlines()[0]}"
            for name, job in discover_jobs().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data", help="folder with one <table>.parquet per table")
    run_parser.add_argument(
        "output", help="new folder for the result and whatever the job writes"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.action(build_session(), arguments)
