"""Climate profiles: each city's temperature, amplitude and precipitation, standardised across cities."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.numbers import has_multiple_values
from citylens.operators.clustering import k_means, squared_distance
from citylens.operators.numbering import RANK_DECIMALS, rank_cities
from citylens.operators.reconcile import has_key
from citylens.operators.standardise import with_zscores
from citylens.session import materialise

# Ordered profile axes, each as (metric, mean column in the city summary, z-score column).
PROFILE_AXES = (
    ("temperature", "temperature_mean", "z_temperature"),
    ("amplitude_thermique", "amplitude_mean", "z_amplitude"),
    ("precipitation", "precipitation_mean", "z_precipitation"),
)
MEAN_COLUMNS = [mean_col for _, mean_col, _ in PROFILE_AXES]
Z_SCORE_COLUMNS = [zscore_col for _, _, zscore_col in PROFILE_AXES]


def climate_profile(summary: DataFrame) -> DataFrame:
    """Select the three means from ``summarise_by_city`` output and add z-scores across cities, ignoring nulls."""
    return with_zscores(
        materialise(summary.select("ville", *MEAN_COLUMNS)),
        dict(zip(MEAN_COLUMNS, Z_SCORE_COLUMNS)),
    )


def unpivot_profile(profile: DataFrame) -> DataFrame:
    """Unpivot ``climate_profile`` output to one row per city and axis, for use in a radar chart."""
    axes = [
        F.struct(
            F.lit(axis).alias("axis"),
            F.lit(metric).alias("metric"),
            F.col(mean_col).alias("mean_value"),
            F.col(zscore_col).alias("zscore"),
        )
        for axis, (metric, mean_col, zscore_col) in enumerate(PROFILE_AXES, start=1)
    ]
    return profile.select("ville", F.inline(F.array(axes)))


def compute_distinctiveness(profile: DataFrame) -> DataFrame:
    """Return each complete profile's distance from the mean and its metric with the largest absolute z-score."""
    traits = [
        F.struct(
            F.round(F.abs(zscore_col), RANK_DECIMALS).alias("strength"),
            F.lit(-axis).alias("priority"),
            F.lit(metric).alias("trait"),
            F.col(zscore_col).alias("trait_zscore"),
        )
        for axis, (metric, _, zscore_col) in enumerate(PROFILE_AXES)
    ]
    distance = F.sqrt(squared_distance(Z_SCORE_COLUMNS, [0.0] * len(Z_SCORE_COLUMNS)))
    return (
        profile.filter(has_key(Z_SCORE_COLUMNS))
        .select(
            "ville", distance.alias("distance"), F.greatest(*traits).alias("strongest")
        )
        .select("ville", "distance", "strongest.trait", "strongest.trait_zscore")
    )


def rank_by_distinctiveness(profile: DataFrame) -> DataFrame:
    """Rank cities in ``climate_profile`` output by distance from the mean profile, largest first."""
    return rank_cities(compute_distinctiveness(profile), "distance", highest_first=True)


def climate_clusters(summary: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Run k-means on the complete profiles in ``summarise_by_city`` output. Cluster 1 is the warmest."""
    complete_profiles = materialise(
        summary.select("ville", *MEAN_COLUMNS).filter(has_key(MEAN_COLUMNS))
    )
    zscores = with_zscores(
        complete_profiles, dict(zip(MEAN_COLUMNS, Z_SCORE_COLUMNS)), if_constant=0.0
    ).select("ville", *Z_SCORE_COLUMNS)
    cluster_index, centroids = k_means(zscores, "ville", Z_SCORE_COLUMNS, n_clusters)

    cluster_labels = np.argsort(np.argsort(-centroids[:, 0], kind="stable")) + 1
    distances = F.array(
        [F.sqrt(squared_distance(Z_SCORE_COLUMNS, centroid)) for centroid in centroids]
    )
    return zscores.withColumn("group", cluster_index).select(
        *zscores.columns,
        F.get(F.lit(cluster_labels.tolist()), "group").cast("int").alias("cluster"),
        F.get(distances, "group").cast("double").alias("distance"),
    )


def correlate_temperature_precipitation(days: DataFrame) -> DataFrame:
    """Compute Pearson's r over days with both measures, per city and pooled across cities (``r_all``)."""
    has_both = has_key(["temperature", "precipitation"])
    pairs = days.select(
        "ville",
        F.when(has_both, F.col("temperature")).alias("x"),
        F.when(has_both, F.col("precipitation")).alias("y"),
    )
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    correlations = materialise(
        pairs.rollup("ville").agg(
            F.count("x").alias("n_pairs"),
            F.when(has_multiple_values("x") & has_multiple_values("y"), r).alias("r"),
        )
    )
    pooled_r = correlations.filter(F.isnull("ville")).agg(F.max("r")).scalar()
    return correlations.filter(F.isnotnull("ville")).withColumn("r_all", pooled_r)
