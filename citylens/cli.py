"""Command-line interface with one subcommand per job."""

import argparse
import datetime as dt
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from citylens import schemas, tables
from citylens.analytics import forecasts
from citylens.model.daily import get_latest_history, latest_snapshots
from citylens.operators.reconcile import descending, has_key
from citylens.plans.csv_tables import (
    MERGED_TABLES,
    CsvStar,
    export_tables,
    merge_and_export,
    build_star_from_csv,
)
from citylens.plans.extract import Extraction, rebuild_history
from citylens.plans.fetch import to_response_log, fetch_payloads
from citylens.plans.merge import merge_and_analyse
from citylens.plans.publish import load_history, get_star_paths, write_merged_star
from citylens.plans.refresh import (
    DailyInputs,
    LandingFolders,
    daily_refresh,
    extract_all_sources,
)
from citylens.plans.report import ClimateReport, climate_report
from citylens.plans.validate import InvalidOutput, validate_outputs
from citylens.queries.catalog import QUERIES
from citylens.session import build_session
from citylens.sources.csv_export import export_csv, read_csv
from citylens.sources.dataset import load
from citylens.sources.lock import RunInProgress, exclusive_run
from citylens.sources.services import ARCHIVE, CURRENT, FREE_TIER_RATES, HttpTransport
from citylens.sources.warehouse import Warehouse
from citylens.streaming.history import stream_history_upsert
from citylens.streaming.inbox import ParquetInbox, TextInbox
from citylens.streaming.landing import record_unscanned_files, stream_merge_current

API_KEY_ENV_VAR = "CITYLENS_API_KEY"
EXPORTED_TABLES = (*MERGED_TABLES, *tables.STAR_SCHEMA_TABLES)


def _print_locations(locations: dict) -> None:
    for name, paths in locations.items():
        print(name, *([paths] if isinstance(paths, str) else paths), sep="\n  ")


def _require_successful_extractions(extractions: dict[str, Extraction]) -> None:
    if failed_sources := [
        source for source, result in extractions.items() if not result.succeeded
    ]:
        sys.exit(f"no usable response for any city from: {', '.join(failed_sources)}")


def _export_study(
    spark: SparkSession, climate_report: ClimateReport, output_dir: str
) -> None:
    results = vars(climate_report) | {
        "overview": climate_report.overview(),
        "conclusions": climate_report.conclusions(),
    }
    _print_locations(export_csv(spark, output_dir, results))


def _fetch_live_inputs(spark: SparkSession, args: argparse.Namespace) -> DailyInputs:
    api_key = os.environ.get(API_KEY_ENV_VAR)
    if not api_key:
        sys.exit(f"--live needs the service key in {API_KEY_ENV_VAR}")
    city_tables = load(spark, args.data, "city_list"), load(
        spark, args.data, "city_locations"
    )
    rate_limits = {CURRENT: args.current_rate, ARCHIVE: args.archive_rate}
    warehouse = Warehouse(spark, args.warehouse)
    with exclusive_run(warehouse):
        payloads = fetch_payloads(
            warehouse, *city_tables, HttpTransport(api_key), args.run_time, rate_limits
        )
    return DailyInputs(
        *city_tables,
        to_response_log(payloads, CURRENT),
        to_response_log(payloads, ARCHIVE),
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily job, from the data folder's response logs or from the live services."""
    inputs = (
        _fetch_live_inputs(spark, args)
        if args.live
        else DailyInputs.from_folder(spark, args.data)
    )
    folders = args.landing and LandingFolders(
        f"{args.landing}/current", f"{args.landing}/historical"
    )
    result = daily_refresh(
        Warehouse(spark, args.warehouse), inputs, args.run_time, folders
    )
    _print_locations(result.star)
    _require_successful_extractions(result.extractions)


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the data folder's responses and write them as CSV landing files."""
    warehouse = Warehouse(spark, args.warehouse)
    inputs = DailyInputs.from_folder(spark, args.data)
    with exclusive_run(warehouse), warehouse.update() as transaction:
        extractions = extract_all_sources(
            transaction,
            inputs,
            LandingFolders(args.current_folder, args.history_folder),
        )
    _require_successful_extractions(extractions)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge two folders of CSV landing files and rebuild the analysis table."""
    warehouse = Warehouse(spark, args.warehouse)
    folders = (args.current_folder, args.history_folder)
    with exclusive_run(warehouse):
        if args.export:
            _print_locations(
                merge_and_export(warehouse, *folders, args.run_time, args.export)
            )
        else:
            merge_and_analyse(warehouse, *folders, args.run_time)


def import_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert accumulated history from a single CSV table."""
    warehouse = Warehouse(spark, args.warehouse)
    history = read_csv(spark, args.csv, schemas.HISTORY)
    if not history.filter(~has_key(schemas.DAY_KEY)).isEmpty():
        sys.exit(f"{args.csv} has rows without a city or a date")
    with exclusive_run(warehouse), warehouse.update() as transaction:
        transaction.upsert(tables.HISTORICAL_GLOBAL, history, descending("date_import"))


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the accumulated history from the data folder's archive responses."""
    warehouse = Warehouse(spark, args.warehouse)
    with exclusive_run(warehouse), warehouse.update() as transaction:
        rebuild_history(transaction, load(spark, args.data, "archive_responses"))


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new history rows (Parquet) or snapshot files (CSV) into their merged table."""
    warehouse = Warehouse(spark, args.warehouse)
    with exclusive_run(warehouse):
        if args.feed == "history":
            history_stream = ParquetInbox(
                spark, args.inbox, schemas.HISTORY_ROWS
            ).stream
            stream_history_upsert(
                warehouse, history_stream, args.interval
            ).awaitTermination()
        else:
            inbox = TextInbox(spark, args.inbox)
            record_unscanned_files(warehouse, args.inbox)
            stream_merge_current(warehouse, inbox, args.interval).awaitTermination()


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of superseded and failed writes, for a retention policy to expire."""
    warehouse = Warehouse(spark, args.warehouse)
    with exclusive_run(warehouse):
        print(*warehouse.unused_folders(), sep="\n")


def star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build, validate and publish the star schema from the merged tables."""
    warehouse = Warehouse(spark, args.warehouse)
    with exclusive_run(warehouse), warehouse.update() as transaction:
        write_merged_star(transaction, load(spark, args.data, "city_locations"))
        validate_outputs(transaction, strict=True)
    _print_locations(get_star_paths(transaction))


def load_star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the data folder's history rows into the published star schema, preserving its city ids."""
    warehouse = Warehouse(spark, args.warehouse)
    history_rows = load(spark, args.data, "history_rows")
    locations = load(spark, args.data, "city_locations")
    with exclusive_run(warehouse):
        load_history(warehouse, history_rows, locations).groupBy(
            "change"
        ).count().show()


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail unless all four star schema tables exist and are non-empty."""
    validate_outputs(Warehouse(spark, args.warehouse).latest(), strict=True).show()


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the climate report from the published star schema and export its tables as CSV."""
    version = Warehouse(spark, args.warehouse).latest()
    validate_outputs(version, strict=True)
    _export_study(spark, climate_report(version), args.out)


def study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the star schema and climate report from two merged CSV tables, and export both as CSV."""
    warehouse = Warehouse(spark, args.warehouse)
    locations = load(spark, args.data, "city_locations")
    with exclusive_run(warehouse):
        paths = build_star_from_csv(
            warehouse, args.current_csv, args.history_csv, locations, args.out
        )
    _print_locations(paths)
    _export_study(spark, CsvStar(spark, paths).report(), args.out)


def backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the three models on data before a cutoff date, and print their test errors from that date onward."""
    history = get_latest_history(load(spark, args.data, "history_rows"))
    snapshots = latest_snapshots(load(spark, args.data, "current_readings"))
    for result in (
        forecasts.forecast_next_day(history, args.test_from),
        forecasts.predict_rain_tomorrow(history, args.test_from),
        forecasts.estimate_daily_mean(snapshots, history, args.test_from),
    ):
        print(
            f"{result.measure}: model {result.model_error}, baseline {result.baseline_error}"
        )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the merged tables, the analysis table and the star schema as CSV."""
    version = Warehouse(spark, args.warehouse).latest()
    existing_tables = [table for table in EXPORTED_TABLES if version.has(table.name)]
    if not existing_tables:
        sys.exit(f"{args.warehouse} holds no table to export")
    _print_locations(export_tables(version, existing_tables, args.out))


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data folder; write the result as Parquet, or show the first few rows."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.parquet:
        result_df.write.parquet(args.parquet)
    else:
        result_df.show()
    for field in result_df.schema:
        if "measure" in field.metadata:
            print(
                "{measure}: model {model_error}, baseline {baseline_error}".format_map(
                    field.metadata
                )
            )


def _build_parser() -> argparse.ArgumentParser:
    today = dt.datetime.combine(dt.date.today(), dt.time())
    options = {
        "name": dict(
            choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
        ),
        "feed": dict(choices=("history", "snapshots")),
        "--inbox": dict(required=True, help="folder that the files arrive in"),
        "--interval": dict(
            help="keep running, with a batch this often, such as '5 minutes'"
        ),
        "--data": dict(required=True, help="folder of the input tables"),
        "--warehouse": dict(required=True, help="folder of the published tables"),
        "--run-time": dict(
            type=dt.datetime.fromisoformat,
            default=today,
            help="names the run; repeating one sends only the requests that failed; default: today at 00:00",
        ),
        "--live": dict(
            action="store_true",
            help=f"call the services, with the key in {API_KEY_ENV_VAR}",
        ),
        "--current-rate": dict(
            type=float, default=FREE_TIER_RATES[CURRENT], help="requests per second"
        ),
        "--archive-rate": dict(
            type=float, default=FREE_TIER_RATES[ARCHIVE], help="requests per second"
        ),
        "--current-folder": dict(
            required=True, help="folder of <day>_<city>.csv files"
        ),
        "--history-folder": dict(
            required=True, help="folder of <slug>_historical.csv files"
        ),
        "--landing": dict(
            help="go through CSV landing files in this folder's current/ and historical/"
        ),
        "--export": dict(
            help="also export the merged tables and the analysis to this folder as CSV"
        ),
        "--current-csv": dict(
            required=True, help="merged snapshots: a CSV file, or a folder of them"
        ),
        "--history-csv": dict(
            required=True, help="merged history: a CSV file, or a folder of them"
        ),
        "--test-from": dict(
            required=True,
            type=dt.date.fromisoformat,
            help="the first day that is not trained on",
        ),
        "--csv": dict(required=True, help="CSV file, or folder of them"),
        "--out": dict(required=True, help="folder for the CSV exports"),
        "--parquet": dict(help="new folder for all result rows"),
    }
    commands = {
        refresh: [
            "--data",
            "--warehouse",
            "--run-time",
            "--landing",
            "--live",
            "--current-rate",
            "--archive-rate",
        ],
        extract: ["--data", "--current-folder", "--history-folder", "--warehouse"],
        merge: [
            "--current-folder",
            "--history-folder",
            "--warehouse",
            "--run-time",
            "--export",
        ],
        import_history: ["--csv", "--warehouse"],
        rebuild: ["--data", "--warehouse"],
        watch: ["feed", "--inbox", "--warehouse", "--interval"],
        unused: ["--warehouse"],
        star: ["--data", "--warehouse"],
        load_star: ["--data", "--warehouse"],
        validate: ["--warehouse"],
        report: ["--warehouse", "--out"],
        study: ["--current-csv", "--history-csv", "--data", "--warehouse", "--out"],
        backtest: ["--data", "--test-from"],
        export: ["--warehouse", "--out"],
        query: ["name", "--data", "--parquet"],
    }
    parser = argparse.ArgumentParser(
        prog="citylens", description="Compare the climate of cities with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in commands.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(option, **options[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("citylens").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except (FileExistsError, InvalidOutput, RunInProgress) as error:
        sys.exit(str(error))
