"""Ingestion monitoring and data quality checks for anomalous values and unmatched city names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.functions.climate import PLAUSIBLE_TEMPERATURES
from citylens.functions.dates import SECONDS_PER_DAY, utc_day
from citylens.functions.text import normalise_name
from citylens.model import daily
from citylens.operators.medians import with_group_median
from citylens.operators.reconcile import (
    deduplicate_by_key,
    descending,
    nullify_non_finite,
    has_key,
)
from citylens.operators.skew import join_lookup
from citylens.schemas import DAY_KEY, SNAPSHOT_KEY
from citylens.session import stage
from citylens.sources.responses import parse_archive, parse_current
from citylens.sources.services import ARCHIVE, CURRENT


def ingest_summary(
    current_responses: DataFrame, archive_responses: DataFrame
) -> DataFrame:
    """Count responses and cities per service and run day. A run succeeds if any city has an accepted response."""

    def get_response_status(source: str, parsed: DataFrame) -> DataFrame:
        return parsed.select(
            F.lit(source).alias("source"),
            F.col("fetched_at").cast("date").alias("run_day"),
            "ville",
            "response_id",
            F.isnull("cause").alias("accepted"),
        )

    responses = get_response_status(CURRENT, parse_current(current_responses)).union(
        get_response_status(ARCHIVE, parse_archive(archive_responses))
    )
    city_counts = (
        responses.distinct()
        .groupBy("source", "run_day", "ville")
        .agg(F.count("*").alias("sent"), F.count_if("accepted").alias("accepted"))
    )
    n_cities_ok = F.count_if(F.col("accepted") > 0)
    return city_counts.groupBy("source", "run_day").agg(
        F.sum("sent").alias("n_responses"),
        F.sum("accepted").alias("n_accepted"),
        (F.sum("sent") - F.sum("accepted")).alias("n_rejected"),
        F.count("*").alias("n_cities"),
        n_cities_ok.alias("n_cities_ok"),
        (n_cities_ok > 0).alias("succeeded"),
    )


def _compute_quality_metrics(
    df: DataFrame, source: str, run_day: Column, key: Sequence[str]
) -> DataFrame:
    """Count quality violations per run day. Aggregating by key first also yields the duplicate count."""
    violations = {
        "n_incomplete": ~has_key(["temp_max", "temp_min", "precipitation"]),
        "n_inverted": F.col("temp_min") > F.col("temp_max"),
        "n_implausible": ~F.col("temp_max").between(*PLAUSIBLE_TEMPERATURES)
        | ~F.col("temp_min").between(*PLAUSIBLE_TEMPERATURES)
        | (F.col("precipitation") < 0),
    }
    key_counts = (
        nullify_non_finite(df)
        .groupBy(run_day.alias("run_day"), *key)
        .agg(
            F.count("*").alias("copies"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ],
        )
    )
    rows_per_key = F.col("copies")
    return key_counts.groupBy(F.lit(source).alias("source"), "run_day").agg(
        F.sum(rows_per_key).alias("n_rows"),
        F.sum(F.when(has_key(key), 0).otherwise(rows_per_key)).alias("n_no_key"),
        F.sum(F.when(has_key(key), rows_per_key - 1).otherwise(0)).alias("n_repeated"),
        *[F.sum(name).alias(name) for name in violations],
    )


def compute_landed_data_quality(
    readings: DataFrame, history_rows: DataFrame
) -> DataFrame:
    """Count raw rows with missing or duplicate keys and missing or implausible values, per source and run day."""
    return _compute_quality_metrics(
        readings, daily.FROM_SNAPSHOT, F.col("date_donnees"), SNAPSHOT_KEY
    ).union(
        _compute_quality_metrics(
            history_rows, daily.FROM_HISTORY, F.col("date_import").cast("date"), DAY_KEY
        )
    )


def source_disagreement(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Compute per-city discrepancies between each day's first snapshot and the archive record it overrides."""
    first_snapshots = daily.get_first_daily_snapshots(snapshots)
    in_snapshot_range = daily.within_date_range(snapshots, daily.observation_day())
    archive_days = daily.with_temperature(history.filter(in_snapshot_range)).select(
        *DAY_KEY,
        F.col("temperature").alias("archived"),
        (F.col("precipitation") > 0).alias("rained"),
    )
    difference = F.col("temperature") - F.col("archived")
    return (
        first_snapshots.join(archive_days, list(DAY_KEY))
        .groupBy("ville")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(difference).alias("bias"),
            F.avg(F.abs(difference)).alias("mean_abs_error"),
            F.count_if(F.col("rained") & (F.zeroifnull("precipitation") <= 0)).alias(
                "missed_rain_days"
            ),
        )
    )


def local_day_summary(readings: DataFrame) -> DataFrame:
    """Aggregate observations by city and local calendar day.

    Missing UTC offsets are forward-filled per city, first within each UTC day and then across days, so
    no window partition has to hold all of a city's readings.
    """
    key = ("ville", "timestamp_donnees")
    timestamp = F.col("timestamp_donnees")
    observations = nullify_non_finite(
        deduplicate_by_key(readings.filter(has_key(key)), key, descending("seq"))
    )
    observations = observations.withColumn("day", F.floor(timestamp / SECONDS_PER_DAY))

    def latest_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.isnotnull(name), timestamp))

    prior_days_window = (
        Window.partitionBy("ville")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_offsets = (
        observations.groupBy("ville", "day")
        .agg(latest_non_null("timezone").alias("closing"))
        .select(
            "ville",
            "day",
            F.last("closing", ignorenulls=True)
            .over(prior_days_window)
            .alias("inherited"),
        )
    )
    same_day_offset = F.last("timezone", ignorenulls=True).over(
        Window.partitionBy("ville", "day").orderBy(timestamp)
    )
    utc_offset = F.coalesce(same_day_offset, "inherited", F.lit(0))
    return (
        observations.join(prior_offsets, ["ville", "day"])
        .withColumn("local_date", utc_day(F.try_add(timestamp, utc_offset)))
        .groupBy("ville", "local_date")
        .agg(
            F.count("*").alias("n_observations"),
            F.min("temperature").alias("temperature_min"),
            F.max("temperature").alias("temperature_max"),
            F.avg("temperature").alias("temperature_mean"),
            latest_non_null("temperature").alias("temperature_last"),
        )
    )


def city_name_matches(
    readings: DataFrame, history_rows: DataFrame, locations: DataFrame
) -> DataFrame:
    """Suggest a match for each city name missing from the lookup table, ignoring case, spaces and accents."""
    observed_names = (
        readings.select("ville")
        .union(history_rows.select("ville"))
        .filter(F.isnotnull("ville"))
    )
    name_counts = observed_names.groupBy("ville").agg(F.count("*").alias("n_rows"))
    # An anti join would be pushed below the aggregation and shuffle every raw row by city.
    joined = name_counts.join(
        locations.select("ville", F.lit(True).alias("known")), "ville", "left"
    )
    unmatched = joined.filter(F.isnull("known")).withColumn(
        "plain", normalise_name("ville")
    )
    candidates = (
        locations.withColumn("plain", normalise_name("ville"))
        .groupBy("plain")
        .agg(
            F.count("*").cast("int").alias("n_candidates"),
            F.min("ville").alias("matched_ville"),
        )
    )
    matched = join_lookup(unmatched, candidates, ["plain"], "left").fillna(
        {"n_candidates": 0}
    )
    return matched.select("ville", "n_rows", "n_candidates", "matched_ville")


def suspect_days(
    history: DataFrame,
    locations: DataFrame,
    threshold: float = 10.0,
    min_cities: int = 3,
) -> DataFrame:
    """Find days when a city's temperature anomaly is over ``threshold`` degrees from its country's median anomaly."""
    monthly_mean = F.avg("temperature").over(
        Window.partitionBy("ville", F.month("date"))
    )
    anomalies = (
        daily.with_temperature(history)
        .filter(F.isnotnull("temperature"))
        .join(locations.filter(F.isnotnull("pays")), "ville")
        .select(
            *DAY_KEY,
            "pays",
            "temperature",
            (F.col("temperature") - monthly_mean).alias("anomaly"),
        )
    )
    with_medians = with_group_median(
        stage(anomalies), ["pays", "date"], "anomaly"
    ).select(
        *anomalies.columns,
        F.col("median").alias("country_anomaly"),
        F.col("n_values").alias("n_cities"),
    )
    is_outlier = F.abs(F.col("anomaly") - F.col("country_anomaly")) > threshold
    return with_medians.filter(is_outlier & (F.col("n_cities") >= min_cities))
