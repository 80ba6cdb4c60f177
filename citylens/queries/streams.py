"""Queries that replay a stored table through a streaming job and return the resulting table.

Rows are replayed in several micro-batches, in arrival order. The job stops after each batch and resumes
from its checkpoint for the next.
"""

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citylens import tables
from citylens.functions.dates import ntz_to_epoch_seconds
from citylens.queries import inputs
from citylens.session import new_scratch_path
from citylens.sources.dataset import load
from citylens.sources.warehouse import Version, Warehouse
from citylens.streaming import daily, history, landing, monitoring
from citylens.streaming.inbox import ParquetInbox, TextInbox, split_into_batches, replay

NUM_MICRO_BATCHES = 3
RECORDS_BEFORE = dt.date(2025, 6, 1)

# The column that defines each table's arrival order.
_ARRIVAL_ORDER_COLUMNS = {
    "current_readings": "seq",
    "history_rows": "seq",
    "current_responses": "response_id",
}


def _replay_tables(
    warehouse: Warehouse, job: Callable[..., StreamingQuery], data_dir: str, *names: str
) -> Version:
    """Replay each named table as an input stream of ``job`` and return the latest warehouse version."""
    spark = warehouse.spark
    feeds = []
    for name in names:
        df = load(spark, data_dir, name)
        inbox = ParquetInbox(spark, new_scratch_path(spark, name), df.schema)
        feeds.append(
            (
                inbox,
                split_into_batches(
                    df, F.col(_ARRIVAL_ORDER_COLUMNS[name]), NUM_MICRO_BATCHES
                ),
            )
        )
    replay(spark, lambda: job(warehouse, *[inbox.stream for inbox, _ in feeds]), *feeds)
    return warehouse.latest()


def _replay_readings(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery]
) -> Version:
    return _replay_tables(
        inputs.create_warehouse(spark), job, data_dir, "current_readings"
    )


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table after upserting every streamed batch into it."""
    warehouse = inputs.create_warehouse_with_history(spark, data_dir)
    version = _replay_tables(
        warehouse, history.stream_history_upsert, data_dir, "history_rows"
    )
    return version.read(tables.HISTORICAL_GLOBAL)


def stream_city_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's variability and stability, updated incrementally from new and revised history rows."""
    version = _replay_tables(
        inputs.create_warehouse(spark),
        history.stream_city_stability,
        data_dir,
        "history_rows",
    )
    return version.read(history.CITY_STABILITY)


def stream_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unified daily table maintained from the snapshot and history streams."""
    warehouse = inputs.create_warehouse(spark)
    version = _replay_tables(
        warehouse, daily.stream_daily_fact, data_dir, "current_readings", "history_rows"
    )
    return version.read(daily.UNIFIED_DAILY).select(
        "ville",
        "date",
        "temperature",
        "temp_min",
        "temp_max",
        "precipitation",
        "climat_id",
        "source_type",
    )


def stream_merge_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged snapshot table after ingesting the landing files in arrival order."""
    warehouse = inputs.create_warehouse(spark)
    inbox = TextInbox(spark, new_scratch_path(spark, "current_files"))
    files_df = load(spark, data_dir, "current_files")
    batches = split_into_batches(
        files_df, ntz_to_epoch_seconds(F.col("modified_at")), NUM_MICRO_BATCHES
    )
    replay(
        spark, lambda: landing.stream_merge_current(warehouse, inbox), (inbox, batches)
    )
    landing.record_unscanned_files(warehouse, inbox.folder)
    return warehouse.read(tables.CURRENT_GLOBAL)


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted current-weather responses, parsed on arrival and deduplicated."""
    warehouse = inputs.create_warehouse(spark)
    version = _replay_tables(
        warehouse, landing.stream_response_ingest, data_dir, "current_responses"
    )
    return version.read(landing.ACCEPTED_RESPONSES)


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each city."""
    version = _replay_readings(spark, data_dir, monitoring.stream_latest_conditions)
    return version.read(monitoring.LATEST_CONDITIONS)


def stream_country_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature by country over 24-hour windows that slide every six hours."""
    version = _replay_readings(spark, data_dir, monitoring.stream_country_windows)
    return version.read(monitoring.COUNTRY_WINDOWS)


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a reading broke its city's record for the month."""
    extremes_df = monitoring.compute_monthly_extremes(
        inputs.history(spark, data_dir), RECORDS_BEFORE
    )
    job = functools.partial(monitoring.stream_record_alerts, records=extremes_df)
    return _replay_readings(spark, data_dir, job).read(monitoring.RECORD_ALERTS)


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps of more than 36 hours in each city's readings."""
    return monitoring.read_feed_outages(
        _replay_readings(spark, data_dir, monitoring.stream_feed_outages)
    )
