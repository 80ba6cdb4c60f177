"""Streaming jobs that process landed history rows.

A revision can arrive arbitrarily late, so no watermark could safely evict a day's state. That state is the
history itself, so it is stored in the warehouse rather than in the executors' state stores.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citylens.analytics.dashboard import count_days_above
from citylens.analytics.statistics import TEMPERATURE_COLUMNS
from citylens.functions.climate import stability_scores
from citylens.functions.numbers import has_multiple_values
from citylens.operators.reconcile import nullify_non_finite, has_key
from citylens.plans.quarantine import quarantine_history_rows
from citylens.schemas import DAY_KEY, DOUBLE, INT, LONG, TEXT, doubles, struct
from citylens.session import run_concurrently
from citylens.sources.warehouse import Draft, Table, Warehouse, bucket_of
from citylens.streaming.sink import start_warehouse_sink
from citylens.tables import HISTORICAL_GLOBAL

CITY_STABILITY = Table(
    "city_stability",
    struct(
        struct(ville=TEXT, n_days=LONG),
        doubles(
            "temp_max_std",
            "temp_min_std",
            "variabilite_climatique",
            "stabilite_climatique",
        ),
        rainy_days=LONG,
    ),
    key=("ville",),
    bucket_by="ville",
)

# Partial aggregates per city and year, so a micro-batch can update scores without rescanning unchanged years.
# Partitioned the same way as the history table.
_MOMENTS_SCHEMA = struct(n=LONG, mean=DOUBLE, variance=DOUBLE)
_CITY_YEAR_MOMENTS = Table(
    "city_year_moments",
    struct(
        ville=TEXT,
        annee=INT,
        n_days=LONG,
        rainy_days=LONG,
        temp_max=_MOMENTS_SCHEMA,
        temp_min=_MOMENTS_SCHEMA,
    ),
    key=("ville", "annee"),
    partition="annee",
    bucket_by="ville",
)

_LAST_SCORED_VERSION_KEY = "version_scored"


def _merge_history_batch(draft: Draft, rows: DataFrame) -> None:
    run_concurrently(
        draft.spark,
        lambda: draft.keep_best(
            HISTORICAL_GLOBAL, nullify_non_finite(rows.filter(has_key(DAY_KEY)))
        ),
        lambda: quarantine_history_rows(draft, rows),
    )


def stream_history_upsert(
    warehouse: Warehouse, rows: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest revision of each day into ``historical_global``, however late it arrives."""
    return start_warehouse_sink(
        warehouse, "history_upsert", rows, _merge_history_batch, interval
    )


def _compute_yearly_moments(history_df: DataFrame) -> DataFrame:
    """Compute moments per city and year. Results for a constant series are exact, regardless of file layout."""

    def compute_moments(name: str) -> Column:
        mean = F.when(has_multiple_values(name), F.avg(name)).otherwise(F.min(name))
        variance = F.when(has_multiple_values(name), F.var_pop(name)).otherwise(0.0)
        return F.struct(
            F.count(name).alias("n"), mean.alias("mean"), variance.alias("variance")
        ).alias(name)

    return history_df.groupBy("ville", F.year("date").alias("annee")).agg(
        F.count("*").alias("n_days"),
        count_days_above("precipitation").alias("rainy_days"),
        *map(compute_moments, TEMPERATURE_COLUMNS),
    )


def _compute_stability_scores(yearly_moments: DataFrame) -> DataFrame:
    """Compute each city's stability scores by combining its within-year and between-year sums of squares."""
    city_window = Window.partitionBy("ville")

    def sum_squared_deviations(name: str) -> Column:
        n, mean, variance = (F.col(name)[moment] for moment in _MOMENTS_SCHEMA.names)
        overall_mean = F.try_divide(
            F.sum(n * mean).over(city_window), F.sum(n).over(city_window)
        )
        means_differ = F.max(mean).over(city_window) > F.min(mean).over(city_window)
        return n * (
            variance + (mean - F.when(means_differ, overall_mean).otherwise(mean)) ** 2
        )

    def compute_sample_stddev(name: str) -> Column:
        return F.sqrt(F.try_divide(F.sum(f"{name}_scatter"), F.sum(f"{name}.n") - 1))

    return (
        yearly_moments.withColumns(
            {
                f"{name}_scatter": sum_squared_deviations(name)
                for name in TEMPERATURE_COLUMNS
            }
        )
        .groupBy("ville")
        .agg(
            F.sum("n_days").alias("n_days"),
            F.sum("rainy_days").alias("rainy_days"),
            *[
                compute_sample_stddev(name).alias(f"{name}_std")
                for name in TEMPERATURE_COLUMNS
            ],
        )
        .withColumns(stability_scores())
    )


def _update_stability_scores(draft: Draft, rows: DataFrame) -> None:
    """Merge the micro-batch, then rescore all history partitions written by any job since the last scored version."""
    _merge_history_batch(draft, rows)
    changed_partitions = draft.changed_since(
        HISTORICAL_GLOBAL, int(draft.marks.get(_LAST_SCORED_VERSION_KEY, 0))
    )
    draft.replace(
        _CITY_YEAR_MOMENTS,
        _compute_yearly_moments(
            nullify_non_finite(draft.read(HISTORICAL_GLOBAL, changed_partitions))
        ),
        changed_partitions,
    )
    buckets = set(map(bucket_of, changed_partitions))
    yearly_moments = draft.read(
        _CITY_YEAR_MOMENTS,
        [
            part
            for part in draft.partitions(_CITY_YEAR_MOMENTS)
            if bucket_of(part) in buckets
        ],
    )
    draft.replace(CITY_STABILITY, _compute_stability_scores(yearly_moments), buckets)
    draft.marks[_LAST_SCORED_VERSION_KEY] = str(draft.number)


def stream_city_stability(
    warehouse: Warehouse, rows: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update the history table and recompute stability scores for the cities affected by each micro-batch."""
    return start_warehouse_sink(
        warehouse, "city_stability", rows, _update_stability_scores, interval
    )
