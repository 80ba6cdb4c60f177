"""Queries that feed the dashboard's charts, filters and map."""

from pyspark.sql import DataFrame, SparkSession

from citylens import tables
from citylens.analytics import dashboard
from citylens.queries import inputs


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature and total precipitation per city, year and month."""
    return dashboard.compute_monthly_weather(inputs.days(spark, data_dir))


def rainy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days with precipitation, rain and snow per city and year."""
    return dashboard.rainy_days(inputs.days(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and precipitation by city and season."""
    return dashboard.compute_seasonal_profile(inputs.days(spark, data_dir))


def climate_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per city in each of the five climate categories."""
    return dashboard.count_days_by_climate_category(inputs.days(spark, data_dir))


def metric_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperature, precipitation and humidity per city for hot days in June to August, 2023 to 2025."""
    return dashboard.metric_slice(
        inputs.days(spark, data_dir),
        months=(6, 7, 8),
        years=(2023, 2024, 2025),
        categories=("Tropical", "Sec"),
        metrics=("temperature", "precipitation", "humidite"),
    )


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comparison metrics for all cities, with coordinates for mapping."""
    return dashboard.compare_cities(
        inputs.days(spark, data_dir), inputs.locations(spark, data_dir)
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the indicator cube over country, year, month and category."""
    cube = dashboard.dashboard_cube(
        inputs.days(spark, data_dir), inputs.locations(spark, data_dir)
    )
    with inputs.create_warehouse(spark).update() as draft:
        draft.overwrite(tables.DASHBOARD_CUBE, cube)
    return draft.read(tables.DASHBOARD_CUBE)


def map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate annual temperature and precipitation on a five-degree grid."""
    return dashboard.map_grid(
        inputs.days(spark, data_dir), inputs.locations(spark, data_dir)
    )
