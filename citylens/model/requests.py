"""Build request plans for the two weather APIs. Plans never contain API keys."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.model.cities import COORDINATES, get_geocoded_cities
from citylens.operators.reconcile import has_key
from citylens.sources.responses import ARCHIVE_VARIABLES
from citylens.sources.services import ARCHIVE, CURRENT

LOOKBACK_DAYS = 1095
TIMEOUT_SECONDS = {CURRENT: 10, ARCHIVE: 30}


def _build_query_string(**parameters: str) -> Column:
    """Build a URL-encoded query string from a mapping of parameter names to column names."""
    pairs = [
        F.concat(F.lit(f"{parameter}="), F.url_encode(F.col(column).cast("string")))
        for parameter, column in parameters.items()
    ]
    return F.replace(F.concat_ws("&", *pairs), F.lit("+"), F.lit("%20")).alias(
        "query_string"
    )


def current_requests(
    city_list: DataFrame, units: str = "metric", lang: str = "fr"
) -> DataFrame:
    """Build one current-weather request per distinct city name."""
    settings = {
        "units": F.lit(units),
        "lang": F.lit(lang),
        "timeout_s": F.lit(TIMEOUT_SECONDS[CURRENT]),
    }
    cities = city_list.groupBy("ville").agg(F.min("entry_id").alias("entry_id"))
    return cities.withColumns(settings).select(
        "*", _build_query_string(q="ville", units="units", lang="lang")
    )


def build_archive_requests(
    city_list: DataFrame,
    locations: DataFrame,
    as_of: dt.date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build one archive request per geocoded city, for dates up to ``as_of`` in its local time zone."""
    return get_geocoded_cities(city_list, locations).withColumns(
        {
            "start_date": F.lit(as_of - dt.timedelta(days=lookback_days)),
            "end_date": F.lit(as_of),
            "daily": F.lit(",".join(ARCHIVE_VARIABLES)),
            "timezone": F.lit("auto"),
            "timeout_s": F.lit(TIMEOUT_SECONDS[ARCHIVE]),
        }
    )


def build_daily_requests(
    city_list: DataFrame, locations: DataFrame, as_of: dt.date
) -> DataFrame:
    """Build a daily run's requests to both APIs, with columns source, ville, timeout_s and query_string."""
    parameters = (*COORDINATES, "start_date", "end_date", "daily", "timezone")
    current = current_requests(city_list).select(
        F.lit(CURRENT).alias("source"), "ville", "timeout_s", "query_string"
    )
    # As doubles, coordinates near zero would be formatted in scientific notation.
    decimal_coords = {
        name: F.col(name).try_cast("decimal(9, 6)") for name in COORDINATES
    }
    archive = (
        build_archive_requests(city_list, locations, as_of)
        .withColumns(decimal_coords)
        .select(
            F.lit(ARCHIVE).alias("source"),
            "ville",
            "timeout_s",
            _build_query_string(**{p: p for p in parameters}),
        )
    )
    return current.unionByName(archive)


def backfill_requests(
    city_list: DataFrame,
    locations: DataFrame,
    history: DataFrame,
    as_of: dt.date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build one request per gap in the lookback window where a geocoded city lacks a min or max temperature.

    Gaps are found between consecutive complete days, so no date spine is generated. A sentinel date
    just after the window closes the last gap.
    """
    window_start = as_of - dt.timedelta(days=lookback_days)
    cities = get_geocoded_cities(city_list, locations)
    complete_days = history.filter(
        F.col("date").between(window_start, as_of) & has_key(["temp_max", "temp_min"])
    )
    sentinels = cities.select(
        "ville", F.lit(as_of + dt.timedelta(days=1)).alias("date")
    )
    gap_start = F.date_add(
        F.lag("date").over(Window.partitionBy("ville").orderBy("date")), 1
    )
    gaps = (
        complete_days.select("ville", "date")
        .unionByName(sentinels)
        .select(
            "ville",
            F.coalesce(gap_start, F.lit(window_start)).alias("start_date"),
            F.date_sub("date", 1).alias("end_date"),
        )
        .withColumn("n_days", F.datediff("end_date", "start_date") + 1)
    )
    return gaps.filter(F.col("n_days") > 0).join(cities, "ville")
