"""Streaming monitoring views over weather readings. Late readings are processed like on-time ones."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citylens import schemas
from citylens.functions.climate import country_or_unknown
from citylens.functions.dates import ntz_to_epoch_seconds
from citylens.operators.reconcile import nullify_non_finite, has_key
from citylens.schemas import TIMESTAMP_NTZ, DATE, DOUBLE, LONG, TEXT, doubles, struct
from citylens.session import cached, materialise
from citylens.sources.warehouse import Draft, Table, Version, Warehouse
from citylens.streaming.sink import start_warehouse_sink

MAX_SILENCE = dt.timedelta(hours=36)

LATEST_CONDITIONS = Table(
    "latest_conditions",
    schemas.READINGS,
    key=("ville",),
    precedence=("timestamp_donnees", "seq"),
    bucket_by="ville",
)
RECORD_ALERTS = Table(
    "record_alerts",
    struct(
        ville=TEXT,
        date_donnees=DATE,
        kind=TEXT,
        temperature=DOUBLE,
        previous_record=DOUBLE,
    ),
    key=("ville", "date_donnees", "kind"),
    partition="trunc(date_donnees, 'month')",
    precedence=("IF(kind = 'high', temperature, -temperature)",),
)
COUNTRY_WINDOWS = Table(
    "country_windows",
    struct(
        struct(pays=TEXT, window_start=LONG, n_observations=LONG),
        doubles("temperature_mean", "temperature_min", "temperature_max"),
    ),
    key=("pays", "window_start"),
    partition="window_start DIV (30 * 86400)",
)

# Observations already included in the window aggregates, partitioned into 30-day periods.
_OBSERVATIONS = Table(
    "counted_observations",
    struct(ville=TEXT, pays=TEXT, timestamp_donnees=LONG, temperature=DOUBLE),
    key=("ville", "pays", "timestamp_donnees", "temperature"),
    partition="timestamp_donnees DIV (30 * 86400)",
)

# Time spans during which each city reported without an outage.
_FEED_SPANS = Table(
    "feed_spans",
    struct(ville=TEXT, first=TIMESTAMP_NTZ, last=TIMESTAMP_NTZ),
    bucket_by="ville",
)


def stream_latest_conditions(
    warehouse: Warehouse, readings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest observation for each city. Streaming state holds one reading per city."""
    valid_df = nullify_non_finite(
        readings.filter(has_key(["ville", "timestamp_donnees"]))
    )
    latest_reading = F.max_by(
        F.struct(*schemas.READINGS.names), F.struct(*LATEST_CONDITIONS.precedence)
    )
    latest_df = (
        valid_df.groupBy("ville")
        .agg(latest_reading.alias("reading"))
        .select("reading.*")
    )

    def process_batch(draft: Draft, updates_df: DataFrame) -> None:
        with cached(updates_df):
            draft.keep_best(LATEST_CONDITIONS, updates_df)

    return start_warehouse_sink(
        warehouse, "latest_conditions", latest_df, process_batch, interval
    )


def compute_monthly_extremes(history_df: DataFrame, cutoff_date: dt.date) -> DataFrame:
    """Return ``high`` and ``low`` per city and calendar month before the cutoff, materialised once for all batches."""
    by_city_month = history_df.filter(F.col("date") < cutoff_date).groupBy(
        "ville", F.month("date").alias("mois")
    )
    return materialise(
        by_city_month.agg(
            F.max("temp_max").alias("high"), F.min("temp_min").alias("low")
        )
    )


def stream_record_alerts(
    warehouse: Warehouse,
    readings: DataFrame,
    records: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert alerts for temperatures that break the ``records`` from ``compute_monthly_extremes``.

    Only the most extreme value is kept per city, run date and kind (high or low).
    """

    def build_alert(kind: str, temp_col: str, is_record: Column) -> Column:
        fields = (
            F.lit(kind).alias("kind"),
            F.col(temp_col).alias("temperature"),
            F.col(kind).alias("previous_record"),
        )
        return F.when(is_record, F.struct(*fields))

    alerts = F.array(
        build_alert("high", "highest", F.col("highest") > F.col("high")),
        build_alert("low", "lowest", F.col("lowest") < F.col("low")),
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        # Pre-aggregate to daily extremes so that a high-volume city cannot skew the join.
        daily_df = batch_df.groupBy(
            *schemas.SNAPSHOT_KEY, F.month("date_donnees").alias("mois")
        ).agg(
            F.max("temperature").alias("highest"), F.min("temperature").alias("lowest")
        )
        alerts_df = daily_df.join(records, ["ville", "mois"]).select(
            "*", F.inline(F.array_compact(alerts))
        )
        with cached(alerts_df):
            draft.keep_best(RECORD_ALERTS, alerts_df)

    temperatures_df = nullify_non_finite(
        readings.select(*schemas.SNAPSHOT_KEY, "temperature")
    )
    return start_warehouse_sink(
        warehouse, "record_alerts", temperatures_df, process_batch, interval
    )


def stream_country_windows(
    warehouse: Warehouse,
    readings: DataFrame,
    interval: str | None = None,
    slide_hours: int = 6,
    slides_per_window: int = 4,
) -> StreamingQuery:
    """Aggregate deduplicated temperature observations per country over sliding event-time windows.

    Only a batch's new observations are aggregated, once per slide interval. These partial aggregates are
    exploded into their windows and merged with the stored aggregates in the affected partitions.
    """
    slide_seconds = slide_hours * 3600
    observations_df = (
        nullify_non_finite(readings)
        .withColumn("pays", country_or_unknown())
        .select(_OBSERVATIONS.schema.names)
        .filter(has_key(_OBSERVATIONS.key))
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        event_ts = F.col("timestamp_donnees")
        n = F.col("n_observations")
        new_df = draft.append_new(_OBSERVATIONS, batch_df)
        slides_df = new_df.groupBy(
            "pays",
            (event_ts - F.pmod(event_ts, F.lit(slide_seconds))).alias("window_start"),
        ).agg(
            F.count("*").alias("n_observations"),
            F.avg("temperature").alias("temperature_mean"),
            F.min("temperature").alias("temperature_min"),
            F.max("temperature").alias("temperature_max"),
        )
        window_starts = F.array(
            [
                F.col("window_start") - i * slide_seconds
                for i in range(slides_per_window)
            ]
        )
        updates_df = materialise(
            slides_df.withColumn("window_start", F.explode(window_starts))
        )
        affected_partitions = draft.touched(COUNTRY_WINDOWS, updates_df)
        partial_aggs_df = draft.read(COUNTRY_WINDOWS, affected_partitions).unionByName(
            updates_df
        )
        windows_df = partial_aggs_df.groupBy(*COUNTRY_WINDOWS.key).agg(
            F.sum(n).alias("n_observations"),
            (F.sum(n * F.col("temperature_mean")) / F.sum(n)).alias("temperature_mean"),
            F.min("temperature_min").alias("temperature_min"),
            F.max("temperature_max").alias("temperature_max"),
        )
        draft.replace(COUNTRY_WINDOWS, windows_df, affected_partitions)

    return start_warehouse_sink(
        warehouse, "country_windows", observations_df, process_batch, interval
    )


def _city_time_window() -> Window:
    return Window.partitionBy("ville").orderBy("first", "last")


def _span_bounds() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last")]


def stream_feed_outages(
    warehouse: Warehouse,
    readings: DataFrame,
    interval: str | None = None,
    max_silence: dt.timedelta = MAX_SILENCE,
) -> StreamingQuery:
    """Sessionise each city's readings into spans with no gap longer than ``max_silence``.

    A late reading can only extend or merge spans, so no other state is needed. Readings in the same time
    bucket of length ``max_silence`` share a span, so they are pre-aggregated before the window functions run.
    """
    timestamps_df = readings.filter(F.isnotnull("ville")).selectExpr(
        "ville", "date_extraction AS first", "date_extraction AS last"
    )
    time_bucket = F.floor(
        ntz_to_epoch_seconds(F.col("first")) / max_silence.total_seconds()
    )
    max_previous_end = F.max("last").over(
        _city_time_window().rowsBetween(Window.unboundedPreceding, -1)
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_spans_df = (
            batch_df.groupBy("ville", time_bucket.alias("slot"))
            .agg(*_span_bounds())
            .drop("slot")
        )
        affected_partitions = draft.touched(_FEED_SPANS, batch_df)
        merged_spans_df = (
            draft.read(_FEED_SPANS, affected_partitions)
            .unionByName(new_spans_df)
            .withColumn(
                "after_outage", F.col("first") > max_previous_end + F.lit(max_silence)
            )
            .withColumn("outages", F.count_if("after_outage").over(_city_time_window()))
            .groupBy("ville", "outages")
            .agg(*_span_bounds())
        )
        draft.replace(_FEED_SPANS, merged_spans_df, affected_partitions)

    return start_warehouse_sink(
        warehouse, "feed_outages", timestamps_df, process_batch, interval
    )


def read_feed_outages(
    version: Version, max_silence: dt.timedelta = MAX_SILENCE
) -> DataFrame:
    """Return each city's feed gaps longer than ``max_silence``. Ongoing outages have a null ``resumed_at``."""
    spans_df = version.read(_FEED_SPANS)
    latest_ts = spans_df.agg(F.max("last")).scalar()
    gaps_df = spans_df.select(
        "ville",
        F.col("last").alias("last_seen"),
        F.lead("first").over(_city_time_window()).alias("resumed_at"),
    )
    return gaps_df.filter(
        F.coalesce("resumed_at", latest_ts) > F.col("last_seen") + F.lit(max_silence)
    )
