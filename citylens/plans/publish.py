"""Publish, incrementally load and read the star schema."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens import tables
from citylens.functions.dates import date_key
from citylens.model import daily, star
from citylens.operators.reconcile import deduplicate_by_key, descending, has_key
from citylens.plans.quarantine import quarantine_history_rows, quarantine_readings
from citylens.schemas import DAY_KEY
from citylens.session import run_concurrently, materialise
from citylens.sources.parquet import stage_in_splits
from citylens.sources.warehouse import Draft, Version, Warehouse
from citylens.tables import DIM_CITY, DIM_CLIMATE, DIM_DATE, FACT


def write_star(
    draft: Draft,
    snapshots: DataFrame,
    history: DataFrame,
    locations: DataFrame,
    first_by: str = "seq",
    unify: Callable[[DataFrame, DataFrame, str], DataFrame] | None = None,
) -> None:
    """Overwrite the fact table and its three dimensions. ``unify`` optionally overrides ``daily.unified_daily``.

    The dimensions and row count come from a single pass over the input key columns. Daily records are
    reconciled only once, when the fact table is written.
    """
    cities, dates = star.count_city_and_date_rows(
        daily.get_observed_keys(snapshots, history)
    )
    undated_snapshots = daily.get_null_key_rows(
        snapshots.withColumn("date", daily.observation_day()), ["date"]
    )

    def build_daily_records() -> DataFrame:
        if unify:
            return unify(snapshots, history, first_by)
        return daily.unified_daily(
            snapshots, history, first_by, dates.agg(F.sum("n_rows")).first()[0] or 0
        )

    def write_city_dimension_and_fact() -> None:
        daily_records, _ = run_concurrently(
            draft.spark,
            build_daily_records,
            lambda: draft.overwrite(
                DIM_CITY, star.build_city_dimension(cities, locations)
            ),
        )
        draft.overwrite(
            FACT, star.with_dimension_keys(daily_records, draft.read(DIM_CITY))
        )

    run_concurrently(
        draft.spark,
        write_city_dimension_and_fact,
        lambda: draft.overwrite(DIM_DATE, star.build_date_dimension(dates)),
        lambda: draft.overwrite(DIM_CLIMATE, star.build_climate_dimension(draft.spark)),
        lambda: draft.overwrite(tables.UNDATED_SNAPSHOTS, undated_snapshots),
    )


def write_merged_star(draft: Draft, locations: DataFrame) -> None:
    """Rebuild the star schema from the two merged tables. For same-day snapshots, the earliest run takes precedence."""
    snapshots = draft.read(tables.CURRENT_GLOBAL)
    history = draft.read(tables.HISTORICAL_GLOBAL)
    write_star(draft, snapshots, history, locations, first_by="date_donnees")


def get_star_paths(version: Version) -> dict[str, list[str]]:
    """Return the Parquet folders for each of the four star schema tables."""
    return {
        table.name: version.locations(table.name) for table in tables.STAR_SCHEMA_TABLES
    }


def build_star(
    warehouse: Warehouse,
    readings: DataFrame,
    history_rows: DataFrame,
    locations: DataFrame,
) -> dict[str, list[str]]:
    """Build the star schema from landed rows, publish all four tables atomically, and return their paths."""
    with warehouse.update() as draft:
        run_concurrently(
            warehouse.spark,
            lambda: write_star(
                draft, daily.latest_snapshots(readings), history_rows, locations
            ),
            lambda: quarantine_readings(draft, readings),
            lambda: quarantine_history_rows(draft, history_rows),
        )
    return get_star_paths(draft)


def _append_cities(draft: Draft, keys: DataFrame, locations: DataFrame) -> None:
    existing_cities = draft.read(DIM_CITY)
    max_id = existing_cities.agg(F.max("ville_id")).first()[0] or 0
    # An anti join would be pushed below the distinct and shuffle every raw row by city.
    new_cities = (
        keys.select("ville")
        .distinct()
        .join(existing_cities, "ville", "left")
        .filter(F.isnull("ville_id"))
    )
    draft.append(
        DIM_CITY, star.build_city_dimension(new_cities, locations, after=max_id)
    )


def _append_dates(draft: Draft, keys: DataFrame) -> list[str]:
    """Append new dates to the date dimension and return the fact table partitions covering all input dates."""
    dates = materialise(star.build_date_dimension(keys))
    draft.append_new(DIM_DATE, dates)
    return draft.partitions_of(FACT, dates)


def load_history(
    warehouse: Warehouse, history_rows: DataFrame, locations: DataFrame
) -> DataFrame:
    """Upsert history into the published star schema and return the fact table with ``ville`` and ``change``.

    Existing cities keep their surrogate keys and new cities continue the sequence. Unaffected year partitions are
    neither compared nor rewritten.
    """
    valid_rows = history_rows.filter(has_key(DAY_KEY))
    with warehouse.update() as draft:
        daily_records, years, *_ = run_concurrently(
            warehouse.spark,
            lambda: daily.conform_history_minimal(
                daily.deduplicate_hot_cities(valid_rows), keep=daily.REVISION_ORDER
            ),
            lambda: _append_dates(draft, valid_rows),
            lambda: _append_cities(draft, valid_rows, locations),
            lambda: draft.append_new(
                DIM_CLIMATE, star.build_climate_dimension(draft.spark)
            ),
            lambda: quarantine_history_rows(draft, history_rows),
        )
        cities = draft.read(DIM_CITY).select("ville_id", "ville")
        incoming = star.with_dimension_keys(daily_records, cities).drop("ville", "date")
        newest_first = descending(*daily.REVISION_ORDER)
        merged = star.upsert_fact(
            draft.read(FACT, years), incoming, newest_first, history_rows.count()
        )
        changes = stage_in_splits(merged.join(cities, "ville_id", "left"))
        unchanged = draft.read(FACT, draft.partitions(FACT) - set(years)).withColumn(
            "change", F.lit(star.UNCHANGED)
        )
        draft.replace(FACT, changes, years)
    return changes.unionByName(unchanged.join(cities, "ville_id", "left"))


def read_fact_with_source_files(version: Version) -> DataFrame:
    """Read a fact table built from the merged tables, adding ``ville`` and each row's source landing file, if any."""
    snapshots = daily.conform_snapshots(
        version.read_with_lineage(tables.CURRENT_GLOBAL), ["date_donnees", "file_name"]
    )
    history = version.read_with_lineage(tables.HISTORICAL_GLOBAL).withColumn(
        "source_type", F.lit(daily.FROM_HISTORY)
    )
    columns = "ville", date_key("date").alias("date_id"), "source_type", "file_name"
    lineage = (
        deduplicate_by_key(snapshots, DAY_KEY, ["date_donnees"])
        .select(*columns)
        .union(history.select(*columns))
    )
    fact_with_city = version.read(FACT).join(
        version.read(DIM_CITY).select("ville_id", "ville"), "ville_id"
    )
    joined = fact_with_city.join(
        lineage.filter(F.isnotnull("file_name")),
        ["ville", "date_id", "source_type"],
        "left",
    )
    return joined.select(*FACT.schema.names, "ville", "file_name")


def read_view(version: Version, years: Collection[int] | None = None) -> DataFrame:
    """Read the denormalised daily view at ``version``. If ``years`` is set, only those partitions are scanned."""
    fact = version.read(
        FACT, None if years is None else [f"{year:04d}" for year in years]
    )
    return star.weather_view(fact, version.read(DIM_CITY), version.read(DIM_DATE))


def register_views(version: Version) -> None:
    """Register the four star schema tables and ``weather_view`` as temporary views for ``spark.sql``."""
    for table in tables.STAR_SCHEMA_TABLES:
        version.read(table).createOrReplaceTempView(table.name)
    read_view(version).createOrReplaceTempView("weather_view")
