"""Queries that build, load, validate and read the star schema."""

from pyspark.sql import DataFrame, SparkSession

from citylens import schemas, tables
from citylens.analytics import rankings
from citylens.functions.dates import date_key
from citylens.model import daily, star
from citylens.plans import csv_tables, publish, report, validate
from citylens.queries import inputs
from citylens.session import (
    run_concurrently,
    materialise,
    create_empty_df,
    new_scratch_path,
    stage,
)
from citylens.sources.csv_export import read_export
from citylens.sources.dataset import load
from citylens.sources.warehouse import Version

# Per-source fact tables that legacy consumers expect but the unified star schema does not include.
SPLIT_FACT_NAMES = ("fact_current", "fact_historical")


def _publish_star(spark: SparkSession, data_dir: str) -> Version:
    warehouse = inputs.create_warehouse(spark)
    readings = load(spark, data_dir, "current_readings")
    history_rows = load(spark, data_dir, "history_rows")
    publish.build_star(
        warehouse, readings, history_rows, inputs.locations(spark, data_dir)
    )
    return warehouse.latest()


def _load_observed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.get_observed_keys(
        inputs.load_snapshots(spark, data_dir), load(spark, data_dir, "history_rows")
    )


def unified_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one classified row per city and date, with snapshots taking precedence over archive records."""
    return inputs.days(spark, data_dir)


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city dimension with a surrogate key, country and coordinates for every observed city."""
    return star.build_city_dimension(
        _load_observed_keys(spark, data_dir), inputs.locations(spark, data_dir)
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the observed dates."""
    return star.build_date_dimension(_load_observed_keys(spark, data_dir))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new star schema and return its fact table."""
    return _publish_star(spark, data_dir).read(tables.FACT)


def validate_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and report whether each table expected by consumers exists and is non-empty."""
    return validate.validate_outputs(
        _publish_star(spark, data_dir), validate.STAR_TABLE_NAMES + SPLIT_FACT_NAMES
    )


def fact_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table against a city dimension limited to the lookup table; unmatched cities get key -1."""
    locations = inputs.locations(spark, data_dir)
    fact = star.with_dimension_keys(
        inputs.days(spark, data_dir), star.build_city_dimension(locations, locations)
    )
    return fact.select(
        "ville",
        *star.FACT_KEY,
        "climat_id",
        "temperature",
        "precipitation",
        "source_type",
    )


def weather_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalised view for analysts: the fact table joined to its dimensions."""
    measures = "temperature", "temp_min", "temp_max", "precipitation"
    daily_weather = stage(
        inputs.days(spark, data_dir).select(*schemas.DAY_KEY, *measures, "source_type")
    )
    city_dimension, date_dimension = run_concurrently(
        spark,
        lambda: star.build_city_dimension(
            daily_weather, inputs.locations(spark, data_dir)
        ),
        lambda: materialise(star.build_date_dimension(daily_weather)),
    )
    return star.weather_view(
        daily_weather.withColumn("date_id", date_key("date")).drop("date"),
        city_dimension,
        date_dimension,
        "ville",
    ).select(
        *schemas.DAY_KEY,
        *("ville_id", "pays", "latitude", "longitude", "annee", "mois", "mois_nom"),
        *(*measures, "amplitude_thermique", "source_type"),
    )


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed batches into a star schema built from stored history and return fact rows with their change type."""
    warehouse = inputs.create_warehouse(spark)
    locations = inputs.locations(spark, data_dir)
    with warehouse.update() as draft:
        stored_history = load(spark, data_dir, "history_store")
        publish.write_star(
            draft, create_empty_df(spark, schemas.READINGS), stored_history, locations
        )
    changes = publish.load_history(
        warehouse, load(spark, data_dir, "history_rows"), locations
    )
    return changes.select(
        *star.FACT_KEY,
        "ville",
        "climat_id",
        "temperature",
        *schemas.HISTORY_MEASURES,
        "change",
    )


def climate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's profile and ranked stability, heat and warming metrics from a published star schema."""
    return report.climate_report(_publish_star(spark, data_dir)).overview()


def study_conclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cities for each question in the climate report."""
    return report.build_report_from_summaries(
        rankings.rollup_city_years(inputs.days(spark, data_dir))
    ).conclusions()


def star_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all four star schema tables as gzipped CSV and read the fact table back as a dashboard would."""
    export_folder = new_scratch_path(spark, "exports")
    paths = csv_tables.export_tables(
        _publish_star(spark, data_dir),
        tables.STAR_SCHEMA_TABLES,
        export_folder,
        gzip=True,
    )
    return read_export(spark, paths[tables.FACT.name], schemas.FACT)
