"""Queries on historical time series: climate normals, extremes, trends and city similarity."""

from pyspark.sql import DataFrame, SparkSession

from citylens.analytics import cycles, geography, series, sketches, trends
from citylens.queries import inputs


def rolling_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-, 30- and 365-day rolling weather aggregates per city."""
    return series.rolling_weather(
        inputs.history(spark, data_dir, series.ROLLING_COPIES)
    )


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous daily temperature series per city, interpolating gaps of up to three days."""
    return series.fill_short_gaps(inputs.history(spark, data_dir))


def daily_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normal temperature and rain probability per city and day of year."""
    return series.daily_normals(inputs.history(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive days above the city's 90th percentile temperature."""
    return series.heat_waves(inputs.history(spark, data_dir))


def wet_and_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest wet and dry spells per city and year."""
    return series.wet_and_dry_spells(
        inputs.history(spark, data_dir, series.SPELL_COPIES)
    )


def hottest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hottest days per city and year."""
    return series.hottest_days(inputs.history(spark, data_dir))


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's Theil-Sen warming trend: the median slope between the same month in different years."""
    return trends.robust_trend(inputs.history(spark, data_dir))


def seasonal_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model per city that separates the warming trend from annual seasonality."""
    return trends.seasonal_trend_model(inputs.history(spark, data_dir))


def country_anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature anomalies per country and month, robust to changes in city coverage."""
    return trends.compute_country_anomalies(
        inputs.history(spark, data_dir), inputs.locations(spark, data_dir)
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of daily temperature per country and year."""
    return sketches.estimate_temperature_quantiles(
        inputs.history(spark, data_dir), inputs.locations(spark, data_dir)
    )


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest cities with historical data for each geocoded city."""
    return geography.find_nearest_cities(
        inputs.history(spark, data_dir), inputs.locations(spark, data_dir)
    )


def climate_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of neighbouring cities with similar temperatures."""
    return geography.climate_regions(
        inputs.history(spark, data_dir), inputs.locations(spark, data_dir)
    )


def approx_climate_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's five approximate nearest neighbours by annual cycle, regardless of location."""
    return cycles.find_similar_climates(inputs.history(spark, data_dir))


def climate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each city's annual cycle onto the first two principal components."""
    return cycles.climate_components(inputs.history(spark, data_dir))


def city_climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each city's climate from its full annual cycle, based on the main Koeppen groups."""
    return cycles.classify_climate_zones(inputs.history(spark, data_dir))
