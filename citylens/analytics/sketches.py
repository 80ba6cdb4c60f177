"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylens.model.cities import with_location
from citylens.model.daily import with_temperature
from citylens.operators.reconcile import has_key
from citylens.schemas import DAY_KEY

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_temperature_quantiles(
    history: DataFrame, locations: DataFrame, accuracy: int = 500
) -> DataFrame:
    """Estimate daily temperature quantiles per country and year, with a relative rank error of 1/``accuracy``."""
    daily_df = with_location(
        with_temperature(history).filter(F.isnotnull("temperature")), locations
    )
    estimates = F.percentile_approx("temperature", list(QUANTILES.values()), accuracy)
    return daily_df.groupBy("pays", F.year("date").alias("annee")).agg(
        F.count("*").alias("n_days"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
    )


def estimate_history_coverage(
    history_rows: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimate distinct city-days per import day, plus cumulative distinct city-days and cities.

    The default HyperLogLog sketch size gives a standard error of 0.8%. The cumulative union processes
    one sketch per calendar day rather than raw rows.
    """
    sketches = (
        history_rows.filter(has_key(DAY_KEY))
        .groupBy(F.col("date_import").cast("date").alias("run_day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*DAY_KEY), lg_config_k).alias("days"),
            F.hll_sketch_agg(F.xxhash64("ville"), lg_config_k).alias("cities"),
        )
    )
    cumulative_window = Window.orderBy("run_day")
    return sketches.select(
        "run_day",
        "n_rows",
        F.hll_sketch_estimate("days").alias("city_days"),
        F.hll_sketch_estimate(F.hll_union_agg("days").over(cumulative_window)).alias(
            "city_days_so_far"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("cities").over(cumulative_window)).alias(
            "cities_so_far"
        ),
    )
