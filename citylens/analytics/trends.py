"""Warming trend estimates that are robust to seasonality, outliers and partial years."""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.model.cities import with_location
from citylens.model.daily import with_temperature

MIN_DAYS_PER_MONTH = 20
DAYS_PER_YEAR = 365.25
MODEL_ORIGIN = dt.date(2020, 1, 1)


def _compute_monthly_means(history: DataFrame, min_days: int) -> DataFrame:
    """Compute mean temperature per city, year and month; ``mean`` is null with fewer than ``min_days`` readings."""
    return (
        with_temperature(history)
        .groupBy("ville", F.year("date").alias("annee"), F.month("date").alias("mois"))
        .agg(
            F.when(F.count("temperature") >= min_days, F.avg("temperature")).alias(
                "mean"
            )
        )
    )


def robust_trend(history: DataFrame, min_days: int = MIN_DAYS_PER_MONTH) -> DataFrame:
    """Compute each city's seasonal Theil-Sen slope: the median pairwise slope of same-month means across years.

    A calendar month has one mean per year, so its pairwise slopes are computed within one small array.
    """

    def compute_pairwise_slopes(earlier: Column, index: Column) -> Column:
        return F.transform(
            F.slice("means", index + 2, F.size("means")),
            lambda later: (later["mean"] - earlier["mean"])
            / (later["annee"] - earlier["annee"]),
        )

    means_by_year = F.sort_array(
        F.collect_list(F.when(F.isnotnull("mean"), F.struct("annee", "mean")))
    )
    return (
        _compute_monthly_means(history, min_days)
        .groupBy("ville", "mois")
        .agg(means_by_year.alias("means"))
        .select(
            "ville",
            F.explode_outer(
                F.flatten(F.transform("means", compute_pairwise_slopes))
            ).alias("slope"),
        )
        .groupBy("ville")
        .agg(F.count("slope").alias("n_pairs"), F.median("slope").alias("trend"))
    )


def compute_country_anomalies(
    history: DataFrame, locations: DataFrame, min_days: int = MIN_DAYS_PER_MONTH
) -> DataFrame:
    """Aggregate temperature anomalies per country, year and month, relative to each city's monthly normal."""
    city_month_window = Window.partitionBy("ville", "mois")
    normal = F.when(
        F.count("mean").over(city_month_window) >= 2,
        F.avg("mean").over(city_month_window),
    )
    anomalies = (
        _compute_monthly_means(history, min_days)
        .withColumn("anomaly", F.col("mean") - normal)
        .filter(F.isnotnull("anomaly"))
    )
    return (
        with_location(anomalies, locations)
        .groupBy("pays", "annee", "mois")
        .agg(
            F.count("*").alias("n_cities"),
            F.avg("anomaly").alias("anomaly_mean"),
            F.min("anomaly").alias("anomaly_min"),
            F.max("anomaly").alias("anomaly_max"),
        )
    )


def seasonal_trend_model(
    history: DataFrame, min_days: int = 730, origin: dt.date = MODEL_ORIGIN
) -> DataFrame:
    """Fit y = level + trend t + a cos(2 pi t) + b sin(2 pi t) per city by least squares, with t in years.

    A single aggregation computes the covariances of t, c (cosine), s (sine) and y. The normal equations are
    then solved in closed form: eliminating t leaves two equations for a and b.
    """
    t = F.datediff("date", F.lit(origin)) / DAYS_PER_YEAR
    terms = {
        "t": t,
        "c": F.cos(2 * math.pi * t),
        "s": F.sin(2 * math.pi * t),
        "y": F.col("temperature"),
    }
    covariance_pairs = ("tt", "tc", "ts", "ty", "cc", "cs", "cy", "ss", "sy", "yy")
    moments = (
        with_temperature(history)
        .filter(F.isnotnull("temperature"))
        .withColumns(terms)
        .groupBy("ville")
        .agg(
            F.count("*").alias("n_days"),
            *[F.avg(term).alias(f"mean_{term}") for term in terms],
            *[F.covar_pop(*pair).alias(pair) for pair in covariance_pairs],
        )
        .filter(F.col("n_days") >= min_days)
    )
    partial_covariances = {
        u + v: F.expr(f"{u}{v} - try_divide(t{u} * t{v}, tt)")
        for u, v in covariance_pairs
        if u != "t"
    }
    seasonal_coefficients = {
        "a": F.expr("try_divide(cy * ss - sy * cs, cc * ss - cs * cs)"),
        "b": F.expr("try_divide(sy * cc - cy * cs, cc * ss - cs * cs)"),
    }
    return (
        moments.withColumns(partial_covariances)
        .withColumns(seasonal_coefficients)
        .withColumn("trend", F.expr("try_divide(ty - a * tc - b * ts, tt)"))
        .selectExpr(
            "ville",
            "n_days",
            "mean_y - trend * mean_t - a * mean_c - b * mean_s AS level",
            "trend",
            "hypot(a, b) AS seasonal_amplitude",
            "sqrt(abs(yy - a * cy - b * sy)) AS rmse",
        )
    )
