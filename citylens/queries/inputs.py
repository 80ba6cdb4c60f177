"""Shared settings, input loaders and setup helpers for queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from citylens.model import daily
from citylens.session import new_scratch_path
from citylens.sources.dataset import load
from citylens.sources.folders import write_files
from citylens.sources.warehouse import Warehouse
from citylens.tables import HISTORICAL_GLOBAL

# Use a fixed run date and time so query results are reproducible.
LAST_RUN_DAY = dt.date(2025, 8, 31)
RUN_TIME = dt.datetime(2025, 9, 1)


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest reading per city and run day."""
    return daily.latest_snapshots(load(spark, data_dir, "current_readings"))


def history(spark: SparkSession, data_dir: str, copies_per_row: int = 1) -> DataFrame:
    """Load the latest archive row per city and date, for a query that holds ``copies_per_row`` copies in memory."""
    return daily.get_latest_history(
        load(spark, data_dir, "history_rows"), copies_per_row
    )


def days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine snapshots and archive records into one row per city and date."""
    return daily.unified_daily(
        load_snapshots(spark, data_dir), load(spark, data_dir, "history_rows")
    )


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup table of each city's country and coordinates."""
    return load(spark, data_dir, "city_locations")


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with its history table seeded from ``history_store`` in ``data_dir``."""
    warehouse = create_warehouse(spark)
    with warehouse.update() as draft:
        draft.overwrite(HISTORICAL_GLOBAL, load(spark, data_dir, "history_store"))
    return warehouse


def unpack_landing_folder(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write each row of a table as a file in a new landing folder and return the folder's path."""
    folder = new_scratch_path(spark, table_name)
    write_files(load(spark, data_dir, table_name), folder)
    return folder
