"""Rank cities by stability, temperature, warming trend and humidity, and compare them year over year.

``days`` has one row per city and day: either the unified daily series or the view over a published star schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.functions.climate import amplitude
from citylens.functions.numbers import has_multiple_values
from citylens.operators.numbering import RANK_DECIMALS, rank_cities
from citylens.session import materialise

TREND_DECIMALS = 3

# Round away floating-point summation error in the slope first, so half-even rounding applies to exact ties.
_SLOPE_DECIMALS = 10


def _summary_aggregates() -> list[Column]:
    """Return the aggregate expressions used by rankings and profiles. Spark prunes any that are not selected."""
    year = F.when(F.isnotnull("temperature"), F.year("date"))
    slope = F.when(has_multiple_values(year), F.regr_slope("temperature", year))
    return [
        F.count("temperature").alias("n_days"),
        F.avg("temperature").alias("temperature_mean"),
        F.stddev_samp("temperature").alias("temperature_std"),
        F.avg(amplitude()).alias("amplitude_mean"),
        F.avg("precipitation").alias("precipitation_mean"),
        F.bround(F.round(slope, _SLOPE_DECIMALS), TREND_DECIMALS).alias("trend"),
    ]


def summarise_by_city(days: DataFrame) -> DataFrame:
    """Compute means, temperature standard deviation and warming trend per city."""
    return days.groupBy("ville").agg(*_summary_aggregates())


def summarise_by_city_year(days: DataFrame) -> DataFrame:
    """Compute means and temperature standard deviation per city and calendar year."""
    return (
        days.groupBy("ville", F.year("date").alias("annee"))
        .agg(*_summary_aggregates())
        .drop("trend")
    )


def rollup_city_years(
    days: DataFrame, city_col: str = "ville", extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute city and city-year summaries in one pass, keyed by ``city_col``. City rows have a null ``annee``.

    ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    grouped = days.withColumn("annee", F.year("date")).groupingSets(
        [[city_col], [city_col, "annee"]], city_col, "annee"
    )
    return grouped.agg(*_summary_aggregates(), *extra_aggs)


def summarise_annual_means(annual_summary: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each city's annual means, without weighting years by day count."""
    return annual_summary.groupBy("ville").agg(
        F.count("temperature_mean").cast("int").alias("n_years"),
        F.avg("temperature_mean").alias("heat"),
        F.stddev_samp("temperature_mean").alias("annual_std"),
    )


def rank_by_stability(summary: DataFrame) -> DataFrame:
    """Rank cities in ``summarise_by_city`` output by standard deviation of daily temperature, lowest first."""
    city_stats = summary.select(
        "ville", "n_days", "temperature_mean", "temperature_std", "amplitude_mean"
    )
    return rank_cities(city_stats, "temperature_std", highest_first=False)


def rank_by_warming_trend(summary: DataFrame) -> DataFrame:
    """Rank cities in ``summarise_by_city`` output by the slope of daily temperature on year, highest first."""
    return rank_cities(
        summary.select("ville", "n_days", "trend"), "trend", highest_first=True
    )


def rank_by_temperature(annual_summary: DataFrame) -> DataFrame:
    """Rank cities in ``summarise_by_city_year`` output by the mean of their annual means, coolest first."""
    return rank_cities(
        summarise_annual_means(annual_summary).drop("annual_std"),
        "heat",
        highest_first=False,
    )


def rank_by_interannual_stability(annual_summary: DataFrame) -> DataFrame:
    """Rank cities in ``summarise_by_city_year`` output by standard deviation of annual means, lowest first."""
    return rank_cities(
        summarise_annual_means(annual_summary).drop("heat"),
        "annual_std",
        highest_first=False,
    )


def annual_means(annual_summary: DataFrame) -> DataFrame:
    """Compute each city's year-over-year temperature change and annual rank from ``summarise_by_city_year`` output."""
    prior_year_window = (
        Window.partitionBy("ville").orderBy("annee").rangeBetween(-1, -1)
    )
    yoy_change = F.col("temperature_mean") - F.max("temperature_mean").over(
        prior_year_window
    )
    changes = annual_summary.select(
        "ville", "annee", "n_days", "temperature_mean", yoy_change.alias("change")
    )
    return rank_cities(
        changes, "temperature_mean", highest_first=True, within=["annee"]
    )


def pivot_annual_means(days: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot mean temperature to one row per city, with a ``y<year>`` column for each of ``years``."""
    year_columns = [
        F.avg(F.when(F.col("annee") == year, F.col("temperature"))).alias(f"y{year}")
        for year in years
    ]
    return days.withColumn("annee", F.year("date")).groupBy("ville").agg(*year_columns)


def annual_series(annual_summary: DataFrame, n_cities: int = 7) -> DataFrame:
    """Pivot the annual summary to one row per year, with name and temperature columns for the warmest cities."""
    annual_summary = materialise(annual_summary)
    city_means = summarise_annual_means(annual_summary).filter(F.isnotnull("heat"))
    warmest = city_means.orderBy(F.round("heat", RANK_DECIMALS).desc(), "ville").take(
        n_cities
    )
    names = [row.ville for row in warmest] + [None] * (n_cities - len(warmest))
    columns = []
    for rank, name in enumerate(names, start=1):
        city = F.lit(name).cast("string")
        mean = F.max(F.when(F.col("ville") == city, F.col("temperature_mean")))
        columns += [city.alias(f"ville_{rank}"), mean.alias(f"temperature_{rank}")]
    return annual_summary.groupBy("annee").agg(*columns)


def rank_by_amplitude(days: DataFrame) -> DataFrame:
    """Rank cities by mean daily temperature range, widest first, and include the range of their monthly means."""
    monthly = days.groupBy("ville", F.month("date")).agg(
        F.count(amplitude()).alias("n_days"),
        F.sum(amplitude()).alias("amplitude_sum"),
        F.avg("temperature").alias("temperature_mean"),
    )
    city_stats = monthly.groupBy("ville").agg(
        F.sum("n_days").alias("n_days"),
        F.try_divide(F.sum("amplitude_sum"), F.sum("n_days")).alias("amplitude_mean"),
        (F.max("temperature_mean") - F.min("temperature_mean")).alias("seasonal_range"),
    )
    return rank_cities(city_stats, "amplitude_mean", highest_first=True)


def rank_by_humidity(snapshots: DataFrame) -> DataFrame:
    """Rank cities by mean humidity, highest first, and include the other snapshot-only measures."""
    measures = ("humidite", "pression", "vent_vitesse", "couverture_nuageuse")
    city_stats = snapshots.groupBy("ville").agg(
        F.count("*").alias("n_snapshots"),
        *[F.avg(name).alias(f"{name}_mean") for name in measures],
        F.mode(F.nullif("conditions", F.lit("")), deterministic=True).alias(
            "usual_conditions"
        ),
    )
    return rank_cities(city_stats, "humidite_mean", highest_first=True)
