"""Climate categories and metrics shared by all tables and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_COUNTRY = "Inconnu"

# Climate categories as (id, name, display range, description). The ranges are for display only;
# `climate_category` defines the classification thresholds.
CLIMATE_CATEGORIES = (
    (1, "Tropical", "25-35°C", "Chaud et humide"),
    (2, "Sec", "20-40°C", "Chaud et sec"),
    (3, "Tempéré", "10-25°C", "Doux"),
    (4, "Continental", "-10-30°C", "Variations saisonnières"),
    (5, "Polaire", "-40-10°C", "Froid"),
)
CATEGORY_IDS = {name: category_id for category_id, name, _, _ in CLIMATE_CATEGORIES}

# Valid air temperature range in degrees Celsius. Readings outside it are considered faulty.
PLAUSIBLE_TEMPERATURES = (-90.0, 60.0)


def climate_category(temperature: Column) -> Column:
    """Map a finite daily temperature to its climate category id. Null maps to Continental."""
    return (
        F.when(temperature >= 30, CATEGORY_IDS["Tropical"])
        .when(temperature > 20, CATEGORY_IDS["Sec"])
        .when(temperature > 10, CATEGORY_IDS["Tempéré"])
        .when(temperature <= 0, CATEGORY_IDS["Polaire"])
        .otherwise(CATEGORY_IDS["Continental"])
    )


def midpoint_temperature() -> Column:
    """Return a historical day's temperature as the midpoint of ``temp_max`` and ``temp_min``."""
    return (F.col("temp_max") + F.col("temp_min")) / 2


def amplitude() -> Column:
    """Return the daily temperature range, which is negative if ``temp_min`` exceeds ``temp_max``."""
    return F.col("temp_max") - F.col("temp_min")


def country_or_unknown() -> Column:
    """Return the ``pays`` column with nulls replaced by ``UNKNOWN_COUNTRY``."""
    return F.coalesce("pays", F.lit(UNKNOWN_COUNTRY))


def stability_scores() -> dict[str, Column]:
    """Compute variability and stability from ``temp_max_std`` and ``temp_min_std``, treating nulls as 0."""
    variability = F.coalesce("temp_max_std", F.lit(0.0)) + F.coalesce(
        "temp_min_std", F.lit(0.0)
    )
    return {
        "variabilite_climatique": variability,
        "stabilite_climatique": 1 / (1 + variability),
    }
