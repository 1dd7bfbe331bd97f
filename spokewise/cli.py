"""Command-line interface: analyse a folder of CSV files, or list and run the named queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from zoneinfo import available_timezones

from spokewise.errors import InputError
from spokewise.functions.clock import LOCAL_ZONE
from spokewise.functions.geo import SERVICE_AREA, BoundingBox
from spokewise.jobs.full_analysis import run_analysis
from spokewise.jobs.result_sets import ReportThresholds
from spokewise.operators.cleaning import CleaningRules
from spokewise.operators.weather import DEFAULT_MONTH, WeatherMonth
from spokewise.plans.catalog import QUERIES
from spokewise.session import build_session
from spokewise.sources import filesystem
from spokewise.sources.exports import FORMATS, write_export
from spokewise.sources.tables import write_table
from spokewise.sources.workspace import temporary_tables

logger = logging.getLogger(__name__)


def _analyse(arguments: argparse.Namespace) -> None:
    analysis = run_analysis(
        build_session(),
        arguments.trips,
        arguments.weather,
        arguments.output_dir,
        month=WeatherMonth(arguments.month.year, arguments.month.month, arguments.zone),
        rules=CleaningRules(
            area=BoundingBox(*arguments.area) if arguments.area else SERVICE_AREA
        ),
        thresholds=ReportThresholds(
            arguments.min_station_rides, arguments.min_route_rides
        ),
        file_format=arguments.format,
        preview_rows=arguments.rows,
        reconcile=arguments.reconcile,
    )
    analysis.manifest().orderBy("result_set").show(truncate=False)
    if analysis.accounts is not None:
        analysis.accounts.orderBy("result_set").show(truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.query]
    options = {"output_dir": arguments.output_dir} if arguments.output_dir else {}
    if options and "output_dir" not in inspect.signature(query).parameters:
        raise InputError(
            f"{arguments.query} writes no files of its own; use --save for its result"
        )

    spark = build_session()
    if arguments.save and filesystem.exists(spark, arguments.save):
        raise InputError(f"{arguments.save} exists already; --save needs a new folder")
    with temporary_tables(spark):
        result = query(spark, arguments.data_dir, **options)
        if not arguments.save:
            result.show(arguments.rows, truncate=False)
        elif arguments.format == "parquet":
            write_table(result, arguments.save)
        else:
            write_export(result, arguments.save, arguments.format)


def _parse_month(text: str) -> datetime:
    try:
        return datetime.strptime(text, "%Y-%m")
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a month such as 2024-10"
        ) from None


def _validate_timezone(name: str) -> str:
    if name not in available_timezones():
        raise argparse.ArgumentTypeError(
            f"{name!r} is not a time zone such as {LOCAL_ZONE}"
        )
    return name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "spokewise", description="Bike-share analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    analyse_parser = subparsers.add_parser(
        "analyse", help="turn CSV files into the nine result sets"
    )
    analyse_parser.add_argument(
        "--trips", required=True, help="folder of trip *.csv files"
    )
    analyse_parser.add_argument(
        "--weather", required=True, help="hourly weather CSV file"
    )
    analyse_parser.add_argument(
        "--output-dir", required=True, help="folder for the result sets"
    )
    analyse_parser.add_argument(
        "--month",
        type=_parse_month,
        default=f"{DEFAULT_MONTH.first_day:%Y-%m}",
        help="month of the weather reports (default: %(default)s)",
    )
    analyse_parser.add_argument(
        "--zone",
        type=_validate_timezone,
        default=LOCAL_ZONE,
        help="time zone of the trips",
    )
    analyse_parser.add_argument(
        "--area",
        type=float,
        nargs=4,
        metavar=("SOUTH", "NORTH", "WEST", "EAST"),
        help="edges in degrees of the area in which clean trips start (default: New York)",
    )
    min_rides = {
        "station": ReportThresholds.station_rides,
        "route": ReportThresholds.route_rides,
    }
    for entity, default in min_rides.items():
        analyse_parser.add_argument(
            f"--min-{entity}-rides",
            type=int,
            default=default,
            help=f"rides that a {entity} needs to be reported (default: %(default)s)",
        )
    analyse_parser.add_argument(
        "--rows", type=int, default=10, help="rows of each result set to preview"
    )
    analyse_parser.add_argument(
        "--reconcile",
        action="store_true",
        help="account for the rides each report leaves out",
    )
    analyse_parser.add_argument("--format", choices=FORMATS, default="csv")
    analyse_parser.set_defaults(command=_analyse)

    list_parser = subparsers.add_parser("list", help="list the named queries")
    list_parser.set_defaults(command=_list_queries)

    run_parser = subparsers.add_parser(
        "run", help="run a named query on a folder of Parquet tables"
    )
    run_parser.add_argument("query", choices=QUERIES, metavar="query")
    run_parser.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    run_parser.add_argument(
        "--output-dir", help="folder for what the query writes; streams resume there"
    )
    run_parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    run_parser.add_argument(
        "--format", choices=("parquet", *FORMATS), default="parquet"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    run_parser.set_defaults(command=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 for invalid input."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokewise").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except InputError as error:
        logger.error("%s", error)
        return 1
    return 0
