"""Compare cities with their geographic neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.geo import chord_to_km, unit_vector
from citylens.model.cities import filter_valid_coordinates
from citylens.model.daily import with_temperature
from citylens.operators.components import connected_components
from citylens.operators.neighbours import Metric, nearest_neighbours
from citylens.operators.numbering import RANK_DECIMALS
from citylens.operators.skew import join_lookup
from citylens.session import materialise

GREAT_CIRCLE_KM = Metric(chord_to_km, RANK_DECIMALS)


def _build_city_vectors(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the unit ``vector`` and nullable mean temperature of each city with valid coordinates."""
    means = (
        with_temperature(history)
        .groupBy("ville")
        .agg(F.avg("temperature").alias("temperature_mean"))
    )
    points = filter_valid_coordinates(locations).select(
        "ville", unit_vector("latitude", "longitude").alias("vector")
    )
    return materialise(points.join(means, "ville", "left"))


def _find_neighbours_with_history(
    city_vectors: DataFrame, n_neighbours: int
) -> DataFrame:
    candidates = city_vectors.filter(F.isnotnull("temperature_mean"))
    neighbour_means = candidates.selectExpr(
        "ville AS neighbour", "temperature_mean AS neighbour_temperature_mean"
    )
    pairs = nearest_neighbours(city_vectors, candidates, n_neighbours, GREAT_CIRCLE_KM)
    return (
        join_lookup(pairs, neighbour_means, ["neighbour"])
        .withColumnRenamed("distance", "distance_km")
        .join(city_vectors, "ville")
        .select(
            "ville",
            "rank",
            "neighbour",
            "distance_km",
            "temperature_mean",
            "neighbour_temperature_mean",
        )
    )


def find_nearest_cities(
    history: DataFrame, locations: DataFrame, n_neighbours: int = 3
) -> DataFrame:
    """For each city with valid coordinates, find the nearest cities with temperature data, at any distance."""
    return _find_neighbours_with_history(
        _build_city_vectors(history, locations), n_neighbours
    )


def climate_regions(
    history: DataFrame,
    locations: DataFrame,
    n_neighbours: int = 3,
    max_temp_diff: float = 2.0,
) -> DataFrame:
    """Find connected components of neighbouring cities whose mean temperatures are within ``max_temp_diff``.

    Each component is a region, named after its first city in code-point order.
    """
    cities = _build_city_vectors(history, locations).filter(
        F.isnotnull("temperature_mean")
    )
    is_similar = (
        F.abs(F.col("temperature_mean") - F.col("neighbour_temperature_mean"))
        <= max_temp_diff
    )
    edges = _find_neighbours_with_history(cities, n_neighbours).filter(is_similar)
    components = connected_components(edges, "ville", "neighbour").withColumnRenamed(
        "node", "ville"
    )
    members = cities.join(components, "ville", "left").select(
        "ville", "temperature_mean", F.coalesce("component", "ville").alias("region")
    )
    region_sizes = members.groupBy("region").agg(F.count("*").alias("n_cities"))
    return join_lookup(members, region_sizes, ["region"]).select(
        *members.columns, "n_cities"
    )
