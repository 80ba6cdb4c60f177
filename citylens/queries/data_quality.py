"""Queries that measure the validity, completeness and consistency of landed data."""

from pyspark.sql import DataFrame, SparkSession

from citylens.analytics import quality, sketches
from citylens.model import daily
from citylens.queries import inputs
from citylens.sources.dataset import load


def _load_landed_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "current_readings"), load(
        spark, data_dir, "history_rows"
    )


def landed_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys, duplicates and invalid values per source and run day."""
    return quality.compute_landed_data_quality(*_load_landed_tables(spark, data_dir))


def city_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely match for each observed city name that is missing from the lookup table."""
    return quality.city_name_matches(
        *_load_landed_tables(spark, data_dir), inputs.locations(spark, data_dir)
    )


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-city discrepancies between snapshots and the archive records they override."""
    return quality.source_disagreement(
        inputs.load_snapshots(spark, data_dir), inputs.history(spark, data_dir)
    )


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all readings by city and local date."""
    return quality.local_day_summary(load(spark, data_dir, "current_readings"))


def suspect_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier days in the archive where a city's anomaly far exceeds that of the rest of its country."""
    return quality.suspect_days(
        inputs.history(spark, data_dir), inputs.locations(spark, data_dir)
    )


def history_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archive revision per city and date, with its validity period."""
    return daily.build_revision_history(load(spark, data_dir, "history_rows"))


def approx_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct cities and city-days covered as of each import day."""
    return sketches.estimate_history_coverage(load(spark, data_dir, "history_rows"))
