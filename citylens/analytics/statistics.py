"""All-time statistics per city, and snapshots enriched with historical statistics."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylens import schemas
from citylens.functions.climate import stability_scores
from citylens.functions.numbers import total, has_multiple_values
from citylens.model.daily import REVISION_ORDER, with_temperature
from citylens.operators.reconcile import (
    deduplicate_by_key,
    descending,
    nullify_non_finite,
    has_key,
)
from citylens.operators.shuffles import shuffle
from citylens.operators.skew import join_lookup, transform_by_key_size
from citylens.schemas import DAY_KEY
from citylens.session import stage

TEMPERATURE_COLUMNS = ("temp_max", "temp_min")
PRECIPITATION_COLUMNS = ("precipitation", "pluie", "neige")

# Skew threshold: a city with more rows than this may have too many imports for a per-row map lookup.
_MANY_IMPORTS_ROWS = 20_000


def city_statistics(history: DataFrame) -> DataFrame:
    """Compute each city's date range, means, standard deviations, totals and stability score."""
    aggregates = [
        F.count("*").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]
    for name in TEMPERATURE_COLUMNS:
        aggregates += [
            F.avg(name).alias(f"{name}_moyenne"),
            F.stddev_samp(name).alias(f"{name}_std"),
        ]
    for name in PRECIPITATION_COLUMNS:
        aggregates += [
            F.avg(name).alias(f"{name}_moyenne"),
            total(name).alias(f"{name}_totale"),
        ]
    return history.groupBy("ville").agg(*aggregates).withColumns(stability_scores())


def climate_analysis(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Join each snapshot to its city's statistics. Cities without history get nulls and a stability of 1."""
    joined = snapshots.join(city_statistics(history), "ville", "left")
    return joined.withColumns(stability_scores()).select(schemas.ANALYSIS.names)


def _match_imports_to_first_snapshot(imports: DataFrame) -> DataFrame:
    """Match each import to the first snapshot time in ``taken`` at or after it, dropping unmatched imports."""
    n_earlier_snapshots = F.size(
        F.filter("taken", lambda snapshot_time: snapshot_time < F.col("date_import"))
    )
    indexed = imports.select(
        "ville",
        "date_import",
        (n_earlier_snapshots + 1).alias("first_turn"),
        F.size("taken").alias("n_turns"),
    )
    return indexed.filter("first_turn <= n_turns")


def _aggregate_validity_intervals(matched_rows: DataFrame) -> DataFrame:
    """Aggregate revisions per city and validity interval (snapshot numbers ``first_turn`` to ``last_turn``)."""
    revisions = nullify_non_finite(
        deduplicate_by_key(
            matched_rows, [*DAY_KEY, "first_turn"], descending(*REVISION_ORDER)
        )
    )
    superseded_at = F.lead("first_turn").over(
        Window.partitionBy(*DAY_KEY).orderBy("first_turn")
    )
    return (
        revisions.withColumn("last_turn", F.coalesce(superseded_at - 1, "n_turns"))
        .groupBy("ville", "first_turn", "last_turn")
        .agg(
            F.count("*").alias("n_days"),
            F.max("date_import").alias("last_import"),
            *[F.sum(name).alias(f"{name}_sum") for name in TEMPERATURE_COLUMNS],
            *[F.count(name).alias(f"{name}_count") for name in TEMPERATURE_COLUMNS],
        )
    )


def _aggregate_intervals_by_city(
    rows: DataFrame, clocks: DataFrame, n_rows: int
) -> DataFrame:
    """Aggregate intervals with one shuffle and one sort, processing each city and its imports in a single task."""
    imports = _match_imports_to_first_snapshot(
        rows.select("ville", "date_import").distinct().join(clocks, "ville")
    )
    snapshot_by_import = F.map_from_entries(
        F.collect_list(F.struct("date_import", "first_turn"))
    )
    city_lookup = imports.groupBy("ville").agg(
        snapshot_by_import.alias("turn_of"), F.max("n_turns").alias("n_turns")
    )
    joined = shuffle(rows, n_rows, "ville").join(
        city_lookup.hint("shuffle_hash"), "ville"
    )
    indexed = joined.withColumn(
        "first_turn", F.try_element_at("turn_of", "date_import")
    ).drop("turn_of")
    return _aggregate_validity_intervals(indexed.filter(F.isnotnull("first_turn")))


def _aggregate_intervals_by_day(rows: DataFrame, clocks: DataFrame) -> DataFrame:
    """Aggregate intervals for skewed cities, distributing days across tasks and reducing before each shuffle."""
    imports = _match_imports_to_first_snapshot(
        join_lookup(rows.select("ville", "date_import").distinct(), clocks, ["ville"])
    )
    return _aggregate_validity_intervals(
        join_lookup(rows, imports, ["ville", "date_import"])
    )


def analysis_as_of(snapshots: DataFrame, history_rows: DataFrame) -> DataFrame:
    """Join each snapshot to its city's point-in-time statistics as of the snapshot's extraction time.

    Each city's snapshots are numbered chronologically (``turn``), and each revision of a day is valid for an
    interval of those numbers. Revisions are pre-aggregated per interval to avoid joining every day to every
    snapshot. Imports between the same two snapshots are deduplicated first, which bounds the row count for
    a frequently fetched day.
    """
    rows = history_rows.filter(has_key(DAY_KEY))
    city_window = Window.partitionBy("ville").orderBy("date_extraction", "date_donnees")
    snapshot_number = F.row_number().over(city_window).alias("turn")
    numbered_snapshots = stage(
        snapshots.select(*schemas.SNAPSHOT_KEY, "date_extraction", snapshot_number)
    )

    snapshot_times = numbered_snapshots.groupBy("ville").agg(
        F.collect_list("date_extraction").alias("taken")
    )
    aggregate_by_city = partial(
        _aggregate_intervals_by_city, clocks=snapshot_times, n_rows=history_rows.count()
    )
    intervals = transform_by_key_size(
        rows,
        ["ville"],
        aggregate_by_city,
        partial(_aggregate_intervals_by_day, clocks=snapshot_times),
        _MANY_IMPORTS_ROWS,
    )
    means = [
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
            f"{name}_moyenne"
        )
        for name in TEMPERATURE_COLUMNS
    ]
    as_of_stats = (
        intervals.withColumn("turn", F.explode(F.sequence("first_turn", "last_turn")))
        .groupBy("ville", "turn")
        .agg(
            F.sum("n_days").alias("n_days"),
            *means,
            F.max("last_import").alias("last_import"),
        )
    )
    return (
        numbered_snapshots.join(as_of_stats, ["ville", "turn"], "left")
        .fillna({"n_days": 0})
        .drop("turn")
    )


def current_anomalies(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each snapshot's temperature anomaly against its city's history for the same calendar month.

    A baseline has at most 31 values per year of history, so it is small enough to collect into an array.
    """
    months = snapshots.agg(F.collect_set(F.month("date_donnees"))).first()[0]
    baselines = (
        with_temperature(history.filter(F.month("date").isin(months)))
        .groupBy("ville", F.month("date").alias("mois"))
        .agg(
            F.collect_list("temperature").alias("baseline"),
            F.avg("temperature").alias("mean"),
            F.when(
                has_multiple_values("temperature"), F.stddev_samp("temperature")
            ).alias("deviation"),
        )
    )
    temperature = F.col("temperature")
    baseline_size = F.coalesce(F.array_size("baseline"), F.lit(0))
    n_at_or_below = F.array_size(
        F.filter("baseline", lambda value: value <= temperature)
    )
    joined = snapshots.withColumn("mois", F.month("date_donnees")).join(
        baselines, ["ville", "mois"], "left"
    )
    return joined.select(
        *schemas.SNAPSHOT_KEY,
        temperature,
        baseline_size.cast("long").alias("n_baseline"),
        (temperature - F.col("mean")).alias("anomaly"),
        F.try_divide(temperature - F.col("mean"), "deviation").alias("zscore"),
        F.when(
            temperature.isNotNull(), F.try_divide(n_at_or_below, baseline_size)
        ).alias("percentile"),
    )
