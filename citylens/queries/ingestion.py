"""Queries that build API requests, fetch responses and extract them into landing tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens import schemas, tables
from citylens.analytics import quality
from citylens.functions.dates import timestamp_ntz_literal
from citylens.model import cities, requests
from citylens.plans import extract
from citylens.plans.fetch import to_response_log, fetch_payloads, summarise_requests
from citylens.plans.refresh import DailyInputs, extract_all_sources
from citylens.queries import inputs
from citylens.session import spread
from citylens.sources.dataset import load
from citylens.sources.responses import parse_archive, parse_current, filter_rejected
from citylens.sources.services import ARCHIVE, CURRENT, RecordedTransport
from citylens.sources.warehouse import Table


def _load_cities_and_locations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "city_list"), inputs.locations(spark, data_dir)


def _load_response_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "current_responses"), load(
        spark, data_dir, "archive_responses"
    )


def _quarantine_and_read(
    parsed_responses: DataFrame, quarantine_table: Table
) -> DataFrame:
    with inputs.create_warehouse(parsed_responses.sparkSession).update() as draft:
        draft.append_new(quarantine_table, filter_rejected(parsed_responses))
    return draft.read(quarantine_table).drop("body")


def current_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a current-weather request for each listed city, using metric units and French."""
    return requests.current_requests(load(spark, data_dir, "city_list"))


def archive_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a three-year archive request for each listed city that has coordinates."""
    return requests.build_archive_requests(
        *_load_cities_and_locations(spark, data_dir), inputs.LAST_RUN_DAY
    )


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build archive requests for only the date ranges missing from the last three years of history."""
    history = inputs.history(spark, data_dir)
    return requests.backfill_requests(
        *_load_cities_and_locations(spark, data_dir), history, inputs.LAST_RUN_DAY
    )


def unlocated_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed cities whose history cannot be requested because they have no coordinates."""
    return cities.unlocated_cities(*_load_cities_and_locations(spark, data_dir))


def fetch_recorded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fetch stage against the response logs instead of the network and return the stored responses."""
    transport = RecordedTransport(*_load_response_logs(spark, data_dir))
    warehouse = inputs.create_warehouse(spark)
    responses = fetch_payloads(
        warehouse,
        *_load_cities_and_locations(spark, data_dir),
        transport,
        inputs.RUN_TIME,
        rates=None
    )
    return responses.select("source", "ville", "outcome", "http_status", "body")


def same_day_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's call count and effective response after two same-day runs with one retry each."""
    warehouse = inputs.create_warehouse(spark)
    city_tables = _load_cities_and_locations(spark, data_dir)
    response_logs = _load_response_logs(spark, data_dir)
    morning, evening = (
        dt.datetime.combine(inputs.LAST_RUN_DAY, dt.time(hour)) for hour in (6, 18)
    )
    for run_time, attempts in ((morning, (1, 2)), (evening, (3, 4))):
        for attempt in attempts:
            responses = fetch_payloads(
                warehouse,
                *city_tables,
                RecordedTransport(*response_logs, attempt),
                run_time,
                rates=None
            )
        with warehouse.update() as draft:
            extract_all_sources(
                draft,
                DailyInputs(
                    *city_tables,
                    to_response_log(responses, CURRENT),
                    to_response_log(responses, ARCHIVE)
                ),
            )
    attempt_of_day = F.col("attempt") + F.when(
        F.col("fetched_at") == timestamp_ntz_literal(evening), 2
    ).otherwise(0)
    return (
        summarise_requests(warehouse.read(tables.PAYLOADS))
        .withColumn("attempt", attempt_of_day)
        .drop("fetched_at")
    )


def current_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined current-weather responses with their rejection reasons."""
    return _quarantine_and_read(
        parse_current(spread(load(spark, data_dir, "current_responses"))),
        tables.REJECTED_CURRENT,
    )


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined archive responses with the reason each was rejected in full."""
    return _quarantine_and_read(
        parse_archive(spread(load(spark, data_dir, "archive_responses"))),
        tables.REJECTED_ARCHIVE,
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise extraction results per source and day."""
    return quality.ingest_summary(*map(spread, _load_response_logs(spark, data_dir)))


def extract_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract current-weather responses and return the landed snapshots, one per city and run day."""
    with inputs.create_warehouse(spark).update() as draft:
        extract.extract_current(draft, load(spark, data_dir, "current_responses"))
    return draft.read(tables.CURRENT_LANDING)


def extract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily records landed from archive responses, with one extract and one landing file per slug."""
    responses = load(spark, data_dir, "archive_responses")
    warehouse = inputs.create_warehouse(spark)
    with warehouse.update() as draft:
        extract.extract_history(
            draft,
            responses,
            *_load_cities_and_locations(spark, data_dir),
            warehouse.path("historical")
        )
    return extract.read_landed_history(draft).select(
        "slug", "day_index", *schemas.HISTORY_FILE.names
    )


def history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history table from all stored archive responses, including each row's source response ID."""
    with inputs.create_warehouse(spark).update() as draft:
        extract.rebuild_history(draft, load(spark, data_dir, "archive_responses"))
    history_table = tables.HISTORICAL_GLOBAL
    return (
        draft.read_with_lineage(history_table)
        .select(*history_table.schema.names, "seq")
        .withColumnRenamed("seq", "response_id")
    )
