"""Queries that rank and profile the cities."""

from pyspark.sql import DataFrame, SparkSession

from citylens.analytics import profiles, rankings, statistics
from citylens.queries import inputs
from citylens.sources.dataset import load

STUDY_YEARS = range(2017, 2026)


def city_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time statistics and the stability score for every city with history."""
    return statistics.city_statistics(inputs.history(spark, data_dir))


def analysis_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot to its city's statistics as of the time the snapshot was taken."""
    return statistics.analysis_as_of(
        inputs.load_snapshots(spark, data_dir), load(spark, data_dir, "history_rows")
    )


def current_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's temperature anomaly for its city and month."""
    return statistics.current_anomalies(
        inputs.load_snapshots(spark, data_dir), inputs.history(spark, data_dir)
    )


def stability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by daily temperature variability, most stable first."""
    return rankings.rank_by_stability(
        rankings.summarise_by_city(inputs.days(spark, data_dir))
    )


def heat_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities from coolest to warmest by the mean of their annual means."""
    return rankings.rank_by_temperature(
        rankings.summarise_by_city_year(inputs.days(spark, data_dir))
    )


def warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by their linear trend in degrees per year, fastest warming first."""
    return rankings.rank_by_warming_trend(
        rankings.summarise_by_city(inputs.days(spark, data_dir))
    )


def interannual_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by the year-to-year stability of their annual mean temperature."""
    return rankings.rank_by_interannual_stability(
        rankings.summarise_by_city_year(inputs.days(spark, data_dir))
    )


def amplitude_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean daily temperature range and include their seasonal amplitude."""
    return rankings.rank_by_amplitude(inputs.days(spark, data_dir))


def humidity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by humidity and include their pressure, wind, cloud cover and most common conditions."""
    return rankings.rank_by_humidity(inputs.load_snapshots(spark, data_dir))


def annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's annual mean temperature, its change, and its rank among cities."""
    return rankings.annual_means(
        rankings.summarise_by_city_year(inputs.days(spark, data_dir))
    )


def annual_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean temperature to one row per city and one column per year."""
    return rankings.pivot_annual_means(inputs.days(spark, data_dir), STUDY_YEARS)


def annual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual means of the seven warmest cities, in columns for a line chart."""
    return rankings.annual_series(
        rankings.summarise_by_city_year(inputs.days(spark, data_dir))
    )


def climate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city with mean temperature, amplitude, precipitation and their z-scores."""
    return profiles.climate_profile(
        rankings.summarise_by_city(inputs.days(spark, data_dir))
    )


def climate_profile_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the climate profiles to one row per city and metric, for a radar chart."""
    return profiles.unpivot_profile(climate_profile(spark, data_dir))


def distinctive_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by how unusual their profile is and include each one's most distinctive trait."""
    return profiles.rank_by_distinctiveness(climate_profile(spark, data_dir))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the city profiles into five climate classes."""
    return profiles.climate_clusters(
        rankings.summarise_by_city(inputs.days(spark, data_dir))
    )


def temp_precip_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily temperature and precipitation, per city and overall."""
    return profiles.correlate_temperature_precipitation(inputs.days(spark, data_dir))
