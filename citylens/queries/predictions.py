"""Queries that train a model on a time-based train/test split and return its test set predictions.

Error metrics for the model and its baseline are stored in the metadata of the last column.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from citylens.analytics import forecasts
from citylens.queries import inputs

ARCHIVE_TEST_FROM = dt.date(2025, 1, 1)
SNAPSHOT_TEST_FROM = dt.date(2025, 8, 1)


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day temperature forecasts with the actual and previous-day values."""
    return forecasts.forecast_next_day(
        inputs.history(spark, data_dir), ARCHIVE_TEST_FROM
    ).annotated()


def predict_rain_tomorrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's predicted rain probability with the observed outcome."""
    return forecasts.predict_rain_tomorrow(
        inputs.history(spark, data_dir), ARCHIVE_TEST_FROM
    ).annotated()


def estimate_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily mean temperature from each snapshot."""
    snapshots = inputs.load_snapshots(spark, data_dir)
    history = inputs.history(spark, data_dir)
    return forecasts.estimate_daily_mean(
        snapshots, history, SNAPSHOT_TEST_FROM
    ).annotated()
