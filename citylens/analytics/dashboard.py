"""Dashboard metrics, computed from one row per city and day."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.analytics.rankings import summarise_by_city_year
from citylens.functions.climate import CATEGORY_IDS
from citylens.functions.dates import season
from citylens.functions.numbers import total
from citylens.model.cities import COORDINATES, filter_valid_coordinates, with_location
from citylens.model.star import build_climate_dimension
from citylens.operators.skew import join_lookup
from citylens.schemas import DAILY_MEASURES
from citylens.session import materialise


def count_days_above(measure: str, threshold: float = 0.0) -> Column:
    """Return an aggregate expression counting the days on which ``measure`` exceeds ``threshold``."""
    return F.count_if(F.col(measure) > threshold)


def _year_and_month() -> list[Column]:
    return [F.year("date").alias("annee"), F.month("date").alias("mois")]


def compute_monthly_weather(days: DataFrame) -> DataFrame:
    """Compute mean temperature and total precipitation per city, year and month."""
    return days.groupBy("ville", *_year_and_month()).agg(
        F.count("*").alias("n_days"),
        F.avg("temperature").alias("temperature_mean"),
        total("precipitation").alias("precipitation_total"),
    )


def rainy_days(days: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Count days above ``threshold`` per city and year, separately for total precipitation, rain and snow."""
    counts = days.groupBy("ville", F.year("date").alias("annee")).agg(
        F.count("precipitation").alias("n_measured"),
        count_days_above("precipitation", threshold).alias("rainy_days"),
        count_days_above("pluie", threshold).alias("liquid_days"),
        count_days_above("neige", threshold).alias("snow_days"),
    )
    return counts.withColumn("rainy_share", F.try_divide("rainy_days", "n_measured"))


def compute_seasonal_profile(days: DataFrame) -> DataFrame:
    """Aggregate temperature and precipitation by city and season across all years."""
    return days.groupBy("ville", season("date").alias("saison")).agg(
        F.count("temperature").alias("n_days"),
        F.avg("temperature").alias("temperature_mean"),
        F.stddev_samp("temperature").alias("temperature_std"),
        F.avg("precipitation").alias("precipitation_mean"),
    )


def count_days_by_climate_category(days: DataFrame) -> DataFrame:
    """Compute the count and share of each city's days per climate category, and flag the dominant category."""
    climate_dim = build_climate_dimension(days.sparkSession)
    city_window = Window.partitionBy("ville")
    counts = days.groupBy("ville", "climat_id").agg(F.count("*").alias("n_days"))
    return counts.join(F.broadcast(climate_dim), "climat_id").select(
        "ville",
        *climate_dim.columns,
        "n_days",
        (F.col("n_days") / F.sum("n_days").over(city_window)).alias("share"),
        (
            F.row_number().over(city_window.orderBy(F.desc("n_days"), "climat_id")) == 1
        ).alias("dominant"),
    )


def metric_slice(
    days: DataFrame,
    *,
    cities: Collection[str] | None = None,
    months: Collection[int] | None = None,
    years: Collection[int] | None = None,
    categories: Collection[str] | None = None,
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the count, mean, minimum and maximum per city and metric over the filtered days.

    An omitted filter selects everything. ``categories`` are names such as 'Tropical'.
    """
    metrics = list(dict.fromkeys(metrics or DAILY_MEASURES))
    if unknown := (set(metrics) - set(DAILY_MEASURES)) | (
        set(categories or ()) - set(CATEGORY_IDS)
    ):
        raise ValueError(
            f"no such metric or climate category: {', '.join(sorted(unknown))}"
        )

    category_ids = (
        None if categories is None else [CATEGORY_IDS[name] for name in categories]
    )
    filters = [
        (F.col("ville"), cities),
        (F.month("date"), months),
        (F.year("date"), years),
        (F.col("climat_id"), category_ids),
    ]
    for column, allowed_values in filters:
        if allowed_values is not None:
            days = days.filter(column.isin(list(allowed_values)))
    if years:
        # Add a date range for predicate pushdown: Parquet cannot skip row groups on a function of the date.
        days = days.filter(
            F.col("date").between(f"{min(years):04d}-01-01", f"{max(years):04d}-12-31")
        )

    metric_stats = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("n_values"),
            F.avg(metric).alias("mean_value"),
            F.min(metric).alias("min_value"),
            F.max(metric).alias("max_value"),
        )
        for metric in metrics
    ]
    return (
        days.groupBy("ville")
        .agg(F.array(metric_stats).alias("figures"))
        .select("ville", F.inline("figures"))
    )


def compare_cities(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Summarise each city and compare its temperature with the unweighted mean of its country's cities."""
    city_stats = days.groupBy("ville").agg(
        F.count("*").alias("n_days"),
        F.avg("temperature").alias("temperature_mean"),
        F.stddev_samp("temperature").alias("temperature_std"),
        count_days_above("precipitation").alias("rainy_days"),
    )
    cities = materialise(with_location(city_stats, locations))
    country_means = cities.groupBy("pays").agg(
        F.avg("temperature_mean").alias("country_mean")
    )
    return join_lookup(cities, country_means, ["pays"]).select(
        "ville",
        "pays",
        *COORDINATES,
        *city_stats.columns[1:],
        (F.col("temperature_mean") - F.col("country_mean")).alias("vs_country"),
    )


def dashboard_cube(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Build a cube of metrics by country, year, month and category. A null dimension means all values.

    Days are pre-aggregated per city at the finest grain before the cube expands the rows. Cubing within
    each city then yields one row per city and cell, so a row count is an exact distinct count of cities.
    """
    additive_measures = ("n_days", "n_temperatures", "temperature_sum", "rainy_days")
    sum_exprs = [F.sum(name).alias(name) for name in additive_measures]
    dimensions = ["annee", "mois", "climat_id"]

    cells = days.groupBy("ville", *_year_and_month(), "climat_id").agg(
        F.count("*").alias("n_days"),
        F.count("temperature").alias("n_temperatures"),
        F.sum("temperature").alias("temperature_sum"),
        count_days_above("precipitation").alias("rainy_days"),
    )
    # Unlike `cube`, `explode` preserves the partitioning by city, which avoids an extra shuffle.
    for dimension in dimensions:
        cells = cells.withColumn(dimension, F.explode(F.array(dimension, F.lit(None))))
    per_city = cells.groupBy("ville", *dimensions).agg(*sum_exprs)
    per_country = (
        with_location(per_city, locations)
        .groupBy("pays", *dimensions)
        .agg(*sum_exprs, F.count("*").alias("n_cities"))
    )
    return per_country.groupingSets(
        [["pays", *dimensions], dimensions], "pays", *dimensions
    ).agg(
        F.sum("n_days").alias("n_days"),
        F.sum("n_cities").alias("n_cities"),
        F.try_divide(F.sum("temperature_sum"), F.sum("n_temperatures")).alias(
            "temperature_mean"
        ),
        F.sum("rainy_days").alias("rainy_days"),
    )


def map_grid(days: DataFrame, locations: DataFrame, cell_degrees: int = 5) -> DataFrame:
    """Aggregate annual means onto a latitude-longitude grid, weighting cities equally."""
    cell_corners = [
        (F.floor(F.col(coordinate) / cell_degrees) * cell_degrees)
        .cast("int")
        .alias(name)
        for coordinate, name in zip(COORDINATES, ("cell_lat", "cell_lon"))
    ]
    city_years = summarise_by_city_year(days).join(
        filter_valid_coordinates(locations), "ville"
    )
    return city_years.groupBy(*cell_corners, "annee").agg(
        F.count("*").alias("n_cities"),
        F.avg("temperature_mean").alias("temperature_mean"),
        F.avg("precipitation_mean").alias("precipitation_mean"),
    )
