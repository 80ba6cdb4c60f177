"""Maintain the unified daily table from the snapshot and history streams.

The table has one row per city and day. A rerun can still move a snapshot to another day, so each row retains its
superseded candidates in the lineage columns. A micro-batch reads and rewrites only the affected years and buckets.
Within those, only days close to the incoming ones are shuffled and recomputed; the rest are copied unchanged.

Spark applies neither predicate pushdown nor column pruning to a micro-batch, so each scan reads both streams in full.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from citylens import schemas
from citylens.functions.climate import climate_category, midpoint_temperature
from citylens.model import daily
from citylens.model.daily import FROM_HISTORY, FROM_SNAPSHOT, REVISION_ORDER
from citylens.operators.overlap import count_rows_per_block, split_by_overlap
from citylens.operators.reconcile import nullify_non_finite, has_key
from citylens.plans.quarantine import quarantine_history_rows, quarantine_readings
from citylens.schemas import (
    TIMESTAMP_NTZ,
    DAY_KEY,
    HISTORY_MEASURES,
    LONG,
    SNAPSHOT_KEY,
    doubles,
    struct,
)
from citylens.session import cached, run_concurrently, materialise, stage
from citylens.sources.parquet import scan_in_splits
from citylens.sources.warehouse import Draft, Table, Warehouse
from citylens.streaming.sink import start_warehouse_sink

LATEST_SNAPSHOTS = Table(
    "latest_snapshots",
    schemas.READINGS,
    key=SNAPSHOT_KEY,
    partition="trunc(date_donnees, 'month')",
    precedence=("seq",),
    bucket_by="ville",
)

# Lineage holds the day's archive revision, the archive measures if superseded, and the day's snapshots.
UNIFIED_DAILY = Table(
    "unified_daily",
    schemas.DAYS,
    key=DAY_KEY,
    partition="year(date)",
    lineage=struct(
        date_import=TIMESTAMP_NTZ,
        seq=LONG,
        displaced=doubles(*HISTORY_MEASURES),
        snapshots=ArrayType(schemas.READINGS),
    ),
    bucket_by="ville",
)


def _union_archive_revisions(
    existing_df: DataFrame, history_rows: DataFrame
) -> DataFrame:
    measures = F.coalesce("displaced", F.struct(*HISTORY_MEASURES)).alias("measures")
    archive_df = existing_df.filter(
        F.isnotnull("displaced") | (F.col("source_type") == FROM_HISTORY)
    )
    archive_df = archive_df.select(*DAY_KEY, *REVISION_ORDER, measures).select(
        *DAY_KEY, *REVISION_ORDER, "measures.*"
    )
    return archive_df.unionByName(
        nullify_non_finite(daily.deduplicate_hot_cities(history_rows))
    )


def _group_snapshots_by_day(existing_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Collect each day's ``snapshots`` in arrival order, keeping at most one per run date."""
    snapshots = daily.latest_snapshots(
        existing_df.select(F.inline("snapshots")).unionByName(readings)
    )
    dated_df = snapshots.select(
        "ville", daily.observation_day().alias("date"), F.struct("*").alias("snapshot")
    )
    sorted_snapshots = F.sort_array(F.collect_list("snapshot"))
    return (
        dated_df.filter(has_key(DAY_KEY))
        .groupBy(*DAY_KEY)
        .agg(sorted_snapshots.alias("snapshots"))
    )


def _decided(candidates: DataFrame) -> DataFrame:
    """Return one row per city and day, using its first snapshot or falling back to the latest archive revision."""
    has_snapshot = F.isnotnull("snapshots")
    first_snapshot = F.get("snapshots", 0)
    archive_cols = {name: F.col(name) for name in HISTORY_MEASURES}
    archive_cols |= {"temperature": midpoint_temperature(), "source_type": FROM_HISTORY}
    snapshot_cols = {name: first_snapshot[name] for name in schemas.READINGS.names}
    snapshot_cols |= {
        "description": first_snapshot["conditions"],
        "source_type": FROM_SNAPSHOT,
        "displaced": F.col("displaced"),
    }
    resolved_cols = {
        name: F.when(has_snapshot, snapshot_cols.get(name)).otherwise(
            archive_cols.get(name)
        )
        for name in (*schemas.DAY_VALUES.names, "displaced")
    }
    revision = F.when(
        ~has_snapshot,
        F.struct(*REVISION_ORDER, F.struct(*HISTORY_MEASURES).alias("displaced")),
    )
    aggregated_df = (
        candidates.groupBy(*UNIFIED_DAILY.ranged.key)
        .agg(
            F.max(revision).alias("newest"),
            F.first("snapshots", ignorenulls=True).alias("snapshots"),
        )
        .select(
            *UNIFIED_DAILY.ranged.key, "snapshots", "newest.*", "newest.displaced.*"
        )
    )
    return aggregated_df.withColumns(resolved_cols).withColumn(
        "climat_id", climate_category(F.col("temperature"))
    )


def _split_stored_days(
    draft: Draft, partitions: list[str], block_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored days into those to recompute and those to copy. The former are staged to avoid repeated scans."""
    table = UNIFIED_DAILY
    existing_df = scan_in_splits(
        draft.spark, table.stored_schema, draft.locations(table.name, partitions)
    )
    if not partitions:
        return existing_df, existing_df
    overlapping_df, unchanged_df = split_by_overlap(existing_df, block_counts)
    return (
        stage(
            overlapping_df.select(
                *DAY_KEY, *HISTORY_MEASURES, "source_type", *table.lineage.names
            )
        ),
        unchanged_df,
    )


def _upsert_days(draft: Draft, readings: DataFrame, history_rows: DataFrame) -> None:
    snapshot_partitions = draft.touched(LATEST_SNAPSHOTS, readings)
    incoming_keys = readings.select(*SNAPSHOT_KEY).distinct()
    snapshots = (
        draft.read(LATEST_SNAPSHOTS, snapshot_partitions)
        .join(incoming_keys, list(SNAPSHOT_KEY), "left_semi")
        .unionByName(readings)
    )

    def update_daily_table() -> None:
        table = UNIFIED_DAILY
        block_counts = materialise(
            count_rows_per_block(daily.get_observed_keys(snapshots, history_rows))
        )
        partitions = draft.touched(table, block_counts)
        overlapping_df, unchanged_df = _split_stored_days(
            draft, partitions, block_counts
        )
        candidates = _union_archive_revisions(overlapping_df, history_rows).unionByName(
            _group_snapshots_by_day(overlapping_df, snapshots), allowMissingColumns=True
        )
        n_rows = (
            block_counts.select("n_rows")
            .union(overlapping_df.select(F.lit(1)))
            .agg(F.sum("n_rows"))
            .first()[0]
            or 0
        )
        resolved_df = _decided(draft.warehouse.in_ranges(table, candidates, n_rows))
        passthrough_df = draft.warehouse.with_partition(table, unchanged_df)
        draft.replace(
            table.ranged,
            resolved_df.select(passthrough_df.columns).union(passthrough_df),
            partitions,
        )

    with cached(snapshots):
        run_concurrently(
            draft.spark,
            update_daily_table,
            lambda: draft.keep_best(LATEST_SNAPSHOTS, readings, snapshot_partitions),
        )


def _merge_daily_batch(draft: Draft, batch: DataFrame) -> None:
    is_valid_history = ~F.col("is_reading") & has_key(DAY_KEY)
    history_rows = batch.filter(is_valid_history).select(schemas.HISTORY_ROWS.names)
    with cached(batch.filter(~is_valid_history)) as remaining_df:
        readings = remaining_df.filter("is_reading").select(schemas.READINGS.names)
        invalid_history_rows = remaining_df.filter("NOT is_reading").select(
            schemas.HISTORY_ROWS.names
        )
        run_concurrently(
            draft.spark,
            lambda: _upsert_days(
                draft, readings.filter(has_key(SNAPSHOT_KEY)), history_rows
            ),
            lambda: quarantine_readings(draft, readings),
            lambda: quarantine_history_rows(draft, invalid_history_rows),
        )


def stream_daily_fact(
    warehouse: Warehouse,
    readings: DataFrame,
    history_rows: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one classified row per city and day, matching the batch build's output for the same input."""
    combined_stream = readings.withColumn("is_reading", F.lit(True)).unionByName(
        history_rows.withColumn("is_reading", F.lit(False)), allowMissingColumns=True
    )
    return start_warehouse_sink(
        warehouse, "daily_fact", combined_stream, _merge_daily_batch, interval
    )
