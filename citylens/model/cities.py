"""Geocode the list of tracked cities using the location lookup table. Joins use exact city name matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.climate import country_or_unknown
from citylens.operators.reconcile import has_key

COORDINATES = ("latitude", "longitude")


def get_geocoded_cities(city_list: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the distinct cities in ``city_list`` that have both latitude and longitude in the lookup."""
    distinct_cities = city_list.select("ville").distinct()
    return (
        locations.filter(has_key(COORDINATES))
        .join(distinct_cities, "ville")
        .select("ville", *COORDINATES)
    )


def unlocated_cities(city_list: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each city in ``city_list`` with a missing coordinate, its entry count and whether it is in the lookup."""
    city_counts = city_list.groupBy("ville").agg(F.count("*").alias("n_entries"))
    return (
        city_counts.join(locations.withColumn("found", F.lit(True)), "ville", "left")
        .filter(~has_key(COORDINATES))
        .select("ville", "n_entries", F.isnotnull("found").alias("in_lookup"))
    )


def with_location(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add country and coordinates. Cities missing from the lookup are kept, with their country set to unknown."""
    return df.join(locations, "ville", "left").withColumn("pays", country_or_unknown())


def filter_valid_coordinates(locations: DataFrame) -> DataFrame:
    """Return the lookup rows whose latitude and longitude are within the valid ranges."""
    return locations.filter(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
