"""Compare cities by annual cycle: twelve monthly means each of temperature and precipitation."""

import calendar

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.functions.climate import CATEGORY_IDS
from citylens.model.daily import with_temperature
from citylens.operators.inverted_lists import IVFIndex
from citylens.operators.neighbours import nearest_neighbours
from citylens.operators.numbering import RANK_DECIMALS
from citylens.operators.reconcile import has_key
from citylens.operators.standardise import with_zscores
from citylens.schemas import TEXT, doubles, struct
from citylens.session import materialise, create_empty_df

CLIMATE_MAP = struct(struct(ville=TEXT), doubles("pc1", "pc2", "share1", "share2"))
MIN_CITIES_FOR_MAP = 3


def build_annual_cycle_vectors(history: DataFrame) -> DataFrame:
    """Return ``ville`` and a ``vector`` of 24 z-scored monthly means, excluding cities with missing means."""
    mean_exprs = {
        f"{measure}_{month}": f"avg(IF(mois = {month}, {measure}, NULL))"
        for measure in ("temperature", "precipitation")
        for month in range(1, 13)
    }
    monthly_means = (
        with_temperature(history)
        .withColumn("mois", F.month("date"))
        .groupBy("ville")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in mean_exprs.items()])
    )
    complete_cycles = materialise(monthly_means.filter(has_key(list(mean_exprs))))
    zscores = with_zscores(
        complete_cycles, {name: name for name in mean_exprs}, if_constant=0.0
    )
    return zscores.select("ville", F.array(*mean_exprs).alias("vector"))


def find_similar_climates(
    history: DataFrame, n_neighbours: int = 5, recall: float = 0.97
) -> DataFrame:
    """Find each city's approximate nearest neighbours by annual cycle, targeting the given ``recall``."""
    cycles = build_annual_cycle_vectors(history)
    neighbours = nearest_neighbours(
        cycles, cycles, n_neighbours, index=IVFIndex(recall)
    )
    return neighbours.withColumnRenamed("neighbour", "twin")


def climate_components(history: DataFrame) -> DataFrame:
    """Project each city's annual cycle onto the first two principal components, with explained variance ratios."""
    cycles = build_annual_cycle_vectors(history).withColumn(
        "features", array_to_vector(F.col("vector"))
    )
    if cycles.count() < MIN_CITIES_FOR_MAP:
        return create_empty_df(history.sparkSession, CLIMATE_MAP)

    model = PCA(k=2, inputCol="features", outputCol="projection").fit(cycles)
    variance_ratios = np.nan_to_num(model.explainedVariance.toArray()).tolist()
    projection = vector_to_array(F.col("projection"))
    projected = model.transform(cycles).select(
        "ville", projection[0], projection[1], *map(F.lit, variance_ratios)
    )
    return projected.toDF(*CLIMATE_MAP.names)


def classify_climate_zones(history: DataFrame) -> DataFrame:
    """Classify cities by main Koppen climate group. Both means are required for all twelve months.

    ``dry_limit`` is the aridity threshold: the annual precipitation below which a city is classed as dry. It
    increases with mean temperature and with the share of precipitation in the warmer half of the year.
    """

    def exceeds(left: Column, right: Column | int) -> Column:
        return F.round(left, RANK_DECIMALS) > F.round(F.lit(right), RANK_DECIMALS)

    month = F.col("mois")
    temp = F.col("heat")
    precip = F.col("fall")
    monthly = with_temperature(history).groupBy("ville", F.month("date").alias("mois"))
    monthly = monthly.agg(
        F.avg("temperature").alias("heat"), F.avg("precipitation").alias("fall")
    )
    monthly = monthly.filter(has_key(["heat", "fall"])).withColumn(
        "fall", precip * F.lit(calendar.mdays)[month]
    )
    half_years = month.between(4, 9), ~month.between(4, 9)
    apr_sep_temp, oct_mar_temp = (
        F.avg(F.when(half_year, temp)) for half_year in half_years
    )
    apr_sep_precip, oct_mar_precip = (
        F.sum(F.when(half_year, precip)) for half_year in half_years
    )
    summer_precip = F.when(
        exceeds(oct_mar_temp, apr_sep_temp), oct_mar_precip
    ).otherwise(apr_sep_precip)
    offset = F.when(~exceeds(0.7 * F.sum(precip), summer_precip), 280).when(
        exceeds(summer_precip, 0.3 * F.sum(precip)), 140
    )
    city_stats = monthly.groupBy("ville").agg(
        F.count("*").alias("n_months"),
        F.avg(temp).alias("temperature_mean"),
        F.min(temp).alias("coldest"),
        F.max(temp).alias("warmest"),
        F.sum(precip).alias("precipitation_year"),
        (20 * F.avg(temp) + offset.otherwise(0)).alias("dry_limit"),
    )
    climate_type = (
        F.when(exceeds(F.lit(10), F.col("warmest")), "Polaire")
        .when(exceeds(F.col("dry_limit"), F.col("precipitation_year")), "Sec")
        .when(~exceeds(F.lit(18), F.col("coldest")), "Tropical")
        .when(exceeds(F.col("coldest"), 0), "Tempéré")
        .otherwise("Continental")
    )
    ids = F.map_from_arrays(
        F.lit(list(CATEGORY_IDS)), F.lit(list(CATEGORY_IDS.values()))
    )
    return (
        city_stats.filter("n_months = 12")
        .drop("n_months")
        .withColumns({"climat_id": ids[climate_type], "type": climate_type})
    )
