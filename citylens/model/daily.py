"""Deduplicate raw rows, including reruns and revisions, to one row per city and day.

History is shuffled once, by city, and every later per-city aggregate, window and join reuses that
partitioning. Hot cities (those fetched many times) are first deduplicated by city *and* day, across the
cluster. A city's row count is then bounded by its number of days, which keeps per-city windows safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens import schemas
from citylens.functions.climate import climate_category, midpoint_temperature
from citylens.functions.dates import utc_day
from citylens.operators.overlap import find_blocks_with_duplicates, split_by_overlap
from citylens.operators.reconcile import (
    deduplicate_by_key,
    conform_to_schema,
    descending,
    nullify_non_finite,
    has_key,
)
from citylens.operators.shuffles import shuffle
from citylens.operators.skew import reduce_large_groups
from citylens.operators.versions import collapse_versions
from citylens.schemas import DAY_KEY, SNAPSHOT_KEY
from citylens.session import stage

FROM_SNAPSHOT = "current"
FROM_HISTORY = "historical"

# Sort columns for the revisions of an archive day, oldest first.
REVISION_ORDER = ("date_import", "seq")

# A city with more rows than this has either over 25 years of data or many duplicates.
_HOT_CITY_MIN_ROWS = 10_000


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    return deduplicate_by_key(rows, DAY_KEY, descending(*REVISION_ORDER))


def deduplicate_hot_cities(rows: DataFrame) -> DataFrame:
    """Drop null-key rows and old revisions of hot cities, so history can be shuffled by city without skew."""
    return reduce_large_groups(
        rows.filter(has_key(DAY_KEY)),
        "ville",
        _get_latest_revisions,
        _HOT_CITY_MIN_ROWS,
    )


def latest_snapshots(readings: DataFrame) -> DataFrame:
    """Return the last ingested reading for each city and run date."""
    valid_readings = readings.filter(has_key(SNAPSHOT_KEY))
    return nullify_non_finite(
        deduplicate_by_key(valid_readings, SNAPSHOT_KEY, descending("seq"))
    )


def get_latest_history(rows: DataFrame, copies: int = 1) -> DataFrame:
    """Return the latest revision per city and day, in partitions sized to hold ``copies`` of each row."""
    return nullify_non_finite(
        _get_latest_revisions(
            shuffle(deduplicate_hot_cities(rows), rows.count() * copies, "ville")
        )
    )


def build_revision_history(rows: DataFrame) -> DataFrame:
    """Return every version of each city and day, with its validity period."""
    revisions = nullify_non_finite(rows.filter(has_key(DAY_KEY)))
    return collapse_versions(
        revisions, DAY_KEY, schemas.HISTORY_MEASURES, *REVISION_ORDER
    )


def with_temperature(history: DataFrame) -> DataFrame:
    """Add a ``temperature`` column if it is missing. An existing column is left unchanged, nulls included."""
    if "temperature" in history.columns:
        return history
    return history.withColumn("temperature", midpoint_temperature())


def within_date_range(rows: DataFrame, date_col: Column) -> Column:
    """Build a pushdown-friendly filter for ``date`` between the min and max ``date_col`` of ``rows``."""
    min_day, max_day = rows.agg(
        F.unix_date(F.min(date_col)), F.unix_date(F.max(date_col))
    ).first()
    return F.col("date").between(
        F.date_from_unix_date(F.lit(min_day)), F.date_from_unix_date(F.lit(max_day))
    )


def get_null_key_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any ``key`` column, with a ``reason`` naming those columns."""
    reasons = [F.when(F.isnull(name), f"no {name}") for name in key]
    return rows.filter(~has_key(key)).withColumn("reason", F.concat_ws(", ", *reasons))


def observation_day() -> Column:
    """Return a snapshot's UTC observation date, which may differ from its run date."""
    return utc_day(F.col("timestamp_donnees"))


def _with_source_and_climate(days: DataFrame, source_type: str) -> DataFrame:
    return days.withColumns(
        {
            "source_type": F.lit(source_type),
            "climat_id": climate_category(F.col("temperature")),
        }
    )


def conform_snapshots(snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform dated snapshots to the daily schema. Their one-hour rainfall is used as the daily total."""
    dated = snapshots.withColumn("date", observation_day()).filter(has_key(DAY_KEY))
    days = conform_to_schema(
        dated.withColumnRenamed("conditions", "description"), schemas.DAYS, keep
    )
    return _with_source_and_climate(days, FROM_SNAPSHOT)


def get_first_daily_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the first ingested snapshot for each city and observation date."""
    return deduplicate_by_key(
        conform_snapshots(snapshots, keep=["seq"]), DAY_KEY, ["seq"]
    ).drop("seq")


def conform_history(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform history rows to the daily schema."""
    days = conform_to_schema(history, schemas.DAYS, keep).filter(has_key(DAY_KEY))
    if "temperature" not in history.columns:
        days = days.withColumn("temperature", midpoint_temperature())
    return _with_source_and_climate(days, FROM_HISTORY)


def conform_history_minimal(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``conform_history``, omitting the columns it derives or fills with nulls to reduce shuffle size."""
    days = conform_history(history, keep).drop("source_type", "climat_id")
    return days.select([name for name in days.columns if name in history.columns])


def unified_daily(
    snapshots: DataFrame,
    history: DataFrame,
    first_by: str = "seq",
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per city and day with its climate category, preferring snapshots over history.

    Among snapshots observed on the same day, the one with the lowest ``first_by`` is kept. ``history`` may
    still contain revisions: the shuffle that prioritises snapshots also selects the latest revision. Pass
    ``n_rows``, the row count of both inputs, to skip the count that sizes this shuffle.
    """
    revision_cols = (
        REVISION_ORDER if set(REVISION_ORDER) <= set(history.columns) else ()
    )
    if n_rows is None:
        n_rows = history.count()
    if revision_cols:
        history = deduplicate_hot_cities(history)
    history_days = conform_history_minimal(history, revision_cols)
    value_cols = [name for name in schemas.DAYS.names if name not in DAY_KEY]
    snapshot_days = conform_snapshots(
        snapshots.withColumn("_turn", F.col(first_by)), ["_turn"]
    )
    candidates = snapshot_days.select(
        *DAY_KEY, "_turn", F.struct(*value_cols).alias("_snapshot")
    ).unionByName(history_days, allowMissingColumns=True)
    order = [F.asc_nulls_last("_turn"), *descending(*revision_cols)]
    days = conform_history(
        deduplicate_by_key(shuffle(candidates, n_rows, "ville"), DAY_KEY, order),
        ["_snapshot"],
    )
    snapshot = F.col("_snapshot")
    values = [
        F.when(snapshot.isNull(), F.col(name)).otherwise(snapshot[name]).alias(name)
        for name in value_cols
    ]
    return days.select(*DAY_KEY, *values)


def unified_merged(
    snapshots: DataFrame, history: DataFrame, first_by: str = "seq"
) -> DataFrame:
    """Return the ``unified_daily`` rows, shuffling only possible key conflicts. Suits history with few duplicates.

    Possible conflicts are staged, so counting, sampling and shuffling them does not rescan the whole history.
    """
    valid_history = history.filter(has_key(DAY_KEY))
    overlapping, disjoint = split_by_overlap(
        valid_history,
        get_observed_keys(snapshots, find_blocks_with_duplicates(valid_history)),
    )
    return unified_daily(snapshots, stage(overlapping), first_by).unionByName(
        conform_history(disjoint)
    )


def get_observed_keys(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Return the city and date keys of ``unified_daily``, without the cost of deduplicating them."""
    snapshot_keys = snapshots.select("ville", observation_day().alias("date"))
    return snapshot_keys.unionByName(history.select(*DAY_KEY)).filter(has_key(DAY_KEY))
