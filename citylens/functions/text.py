"""Slugs and normalised forms of city names. The original names are always compared exactly."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def slugify(name: Column | str) -> Column:
    """Return the slug for a city's history extract: lowercase, spaces replaced by underscores, accents preserved."""
    return F.translate(F.lower(name), " ", "_")


def _normalise_nfd(names: pd.Series) -> pd.Series:
    """Apply Unicode canonical decomposition (NFD), for which Spark has no built-in function."""
    return names.str.normalize("NFD")


def normalise_name(name: Column | str) -> Column:
    """Lowercase a name, strip accents, and collapse and trim whitespace. Punctuation is preserved."""
    unaccented = F.regexp_replace(
        F.pandas_udf(_normalise_nfd, "string")(name), r"\p{M}+", ""
    )
    return F.trim(F.regexp_replace(F.lower(unaccented), r"\s+", " "))
