"""The star schema: a daily weather fact table with city, date and climate dimensions."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens import schemas
from citylens.functions.climate import (
    CLIMATE_CATEGORIES,
    amplitude,
    climate_category,
    midpoint_temperature,
)
from citylens.functions.dates import date_key, month_name, season, weekday_name
from citylens.model.cities import with_location
from citylens.model.daily import FROM_HISTORY
from citylens.operators.numbering import with_row_number
from citylens.operators.reconcile import SortOrder
from citylens.operators.shuffles import shuffle
from citylens.operators.skew import broadcast_if_small, join_lookup
from citylens.session import materialise

FACT_KEY = ("ville_id", "date_id")
UNKNOWN_KEY = -1
UNCHANGED = "unchanged"


def count_city_and_date_rows(days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``n_rows`` per ``ville`` and per ``date`` in a single pass. ``days`` must have non-null keys."""
    grouped = days.groupingSets([["ville"], ["date"]], "ville", "date")
    counts = materialise(grouped.agg(F.count("*").alias("n_rows")))
    return (
        counts.select("ville", "n_rows").dropna(),
        counts.select("date", "n_rows").dropna(),
    )


def build_city_dimension(
    days: DataFrame, locations: DataFrame, after: int = 0
) -> DataFrame:
    """Build the city dimension, assigning surrogate keys from ``after`` + 1 by name in code-point order."""
    cities = with_location(days.select("ville").distinct(), locations)
    numbered = with_row_number(cities, ["ville"], "number")
    return numbered.withColumn(
        "ville_id", (F.col("number") + after).cast("int")
    ).select(schemas.DIM_CITY.names)


def build_date_dimension(days: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct dates in ``days``. Missing dates are not filled in."""
    dates = days.select("date").distinct()
    return dates.select(
        date_key("date").alias("date_id"),
        "date",
        F.dayofmonth("date").alias("jour"),
        F.month("date").alias("mois"),
        month_name("date").alias("mois_nom"),
        F.year("date").alias("annee"),
        season("date").alias("saison"),
        weekday_name("date").alias("jour_semaine"),
    )


def build_climate_dimension(spark: SparkSession) -> DataFrame:
    """Build the climate dimension with its five categories."""
    columns = dict(zip(schemas.DIM_CLIMATE.names, zip(*CLIMATE_CATEGORIES)))
    return spark.createDataFrame(pa.table(columns), schemas.DIM_CLIMATE)


def with_dimension_keys(days: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the city and date keys to ``days``. Rows whose city is not in the dimension are kept with key -1.

    The city dimension grows with the data, so its measured size decides whether it is broadcast. The
    date key is derived from the date and needs no join.
    """
    return days.join(
        broadcast_if_small(cities.select("ville", "ville_id")), "ville", "left"
    ).withColumns(
        {
            "ville_id": F.coalesce("ville_id", F.lit(UNKNOWN_KEY)),
            "date_id": date_key("date"),
        }
    )


def weather_view(
    fact: DataFrame, cities: DataFrame, dates: DataFrame, city_key: str = "ville_id"
) -> DataFrame:
    """Join the fact to the city and date dimensions and add the temperature range, dropping unmatched cities."""
    fact_with_city = fact.join(cities, city_key)
    return join_lookup(fact_with_city, dates, ["date_id"]).withColumn(
        "amplitude_thermique", amplitude()
    )


def upsert_fact(
    stored: DataFrame, incoming: DataFrame, order: SortOrder, n_incoming: int = 0
) -> DataFrame:
    """Upsert the first ``incoming`` row per key, by ``order``, into ``stored`` with a single shuffle by city.

    ``incoming`` has about ``n_incoming`` archive rows with the fact's keys; their missing columns are derived
    after the shuffle. ``change`` is set to 'inserted', 'updated' (an archive measure differs) or 'unchanged'.
    """
    is_new = F.col("is_new")
    measures = F.struct(*schemas.HISTORY_MEASURES)
    shared_cols = *FACT_KEY, *schemas.HISTORY_MEASURES
    other_cols = [name for name in stored.columns if name not in shared_cols]
    combined = stored.select(
        *shared_cols, F.struct(*other_cols).alias("others")
    ).unionByName(incoming, allowMissingColumns=True)
    key_window = Window.partitionBy(*FACT_KEY).orderBy(is_new, *order)
    previous = F.lag(measures).over(key_window)
    # A null change marks rows to drop: superseded stored rows, and incoming rows after the first for their key.
    change = F.when(
        ~is_new, F.when(F.isnull(F.lead(is_new).over(key_window)), UNCHANGED)
    ).when(
        ~F.lag(is_new, 1, False).over(key_window),
        F.when(previous.isNull(), "inserted")
        .when(previous.eqNullSafe(measures), UNCHANGED)
        .otherwise("updated"),
    )
    by_city = shuffle(combined, stored.count() + n_incoming, "ville_id").withColumn(
        "is_new", F.isnull("others")
    )
    merged = by_city.withColumn("change", change).filter(F.isnotnull("change"))
    provided = {name: F.col(name) for name in incoming.columns}
    temperature = provided.get("temperature", midpoint_temperature())
    derived = {
        "temperature": temperature,
        "climat_id": climate_category(temperature),
        "source_type": FROM_HISTORY,
    }
    values = {
        name: F.when(is_new, (derived | provided).get(name)).otherwise(
            F.col("others")[name]
        )
        for name in other_cols
    }
    return merged.withColumns(values).select(*stored.columns, "change")
