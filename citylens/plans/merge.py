"""Merge stage: build the two merged tables and the analysis table from landed files and rows."""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens import tables
from citylens.analytics.statistics import climate_analysis
from citylens.functions.dates import timestamp_ntz_literal
from citylens.model.daily import get_latest_history, latest_snapshots, get_null_key_rows
from citylens.operators.reconcile import (
    KEPT,
    descending,
    nullify_non_finite,
    has_key,
    upsert_with_changes,
)
from citylens.plans.quarantine import quarantine_history_rows, quarantine_readings
from citylens.session import cached, run_concurrently
from citylens.sources import landing_files
from citylens.sources.folders import TextFolder
from citylens.sources.landing_files import HISTORY_FILES, SNAPSHOT_FILES, FileSpec
from citylens.sources.warehouse import Draft, Warehouse
from citylens.tables import CLIMATE_ANALYSIS, CURRENT_GLOBAL, HISTORICAL_GLOBAL


def _merge_folder(
    draft: Draft, path: str, spec: FileSpec, write_records: Callable[[DataFrame], None]
) -> None:
    """Pass a folder's valid records to ``write_records``, and audit its skipped files and rejected records."""
    folder = TextFolder(draft.spark, path)
    with cached(landing_files.split_files(folder.texts(spec.wanted))) as files:
        records = landing_files.parse_records(files, spec)

        def record_skipped_files() -> None:
            audit = landing_files.audit_files(folder.names(), files, spec)
            draft.overwrite(
                tables.SKIPPED_FILES[spec.label], audit.filter(F.isnotnull("reason"))
            )

        run_concurrently(
            draft.spark,
            lambda: write_records(records.filter(has_key(spec.required))),
            lambda: draft.overwrite(
                tables.REJECTED_RECORDS[spec.label],
                get_null_key_rows(records, spec.required),
            ),
            record_skipped_files,
        )


def merge_current(draft: Draft, folder: str) -> None:
    """Rebuild ``current_global`` from a folder of snapshot files, keeping the last record per city and run date."""

    def write_records(records: DataFrame) -> None:
        draft.overwrite(CURRENT_GLOBAL, CURRENT_GLOBAL.winners(records))

    _merge_folder(draft, folder, SNAPSHOT_FILES, write_records)


def merge_history(draft: Draft, folder: str, run_time: dt.datetime) -> None:
    """Upsert a folder of history files into ``historical_global``. Dates absent from the files are unchanged."""

    def write_records(records: DataFrame) -> None:
        timestamped = records.withColumn("date_import", timestamp_ntz_literal(run_time))
        draft.upsert(
            HISTORICAL_GLOBAL, timestamped, descending("file_name", "position")
        )

    _merge_folder(draft, folder, HISTORY_FILES, write_records)


def upsert_history(draft: Draft, history_rows: DataFrame) -> DataFrame:
    """Upsert landed batches into ``historical_global`` and return the table with a ``change`` column."""
    table = HISTORICAL_GLOBAL

    def upsert_partitions() -> DataFrame:
        affected_partitions = draft.touched(table, history_rows)
        unaffected_partitions = draft.partitions(table) - set(affected_partitions)
        existing = draft.read_with_lineage(table, affected_partitions).drop("change")
        incoming = table.stored_columns(
            nullify_non_finite(table.thinned(history_rows.filter(has_key(table.key))))
        )
        repartition = partial(
            draft.warehouse.in_ranges,
            table,
            n_rows=existing.count() + history_rows.count(),
        )
        merged = upsert_with_changes(
            existing,
            incoming,
            table.ranged.key,
            descending(*table.precedence),
            repartition,
        )
        draft.replace(table.ranged, merged, affected_partitions)
        rewritten = draft.read_with_lineage(
            table, draft.partitions(table) - unaffected_partitions
        )
        unchanged = draft.read(table, unaffected_partitions).withColumn(
            "change", F.lit(KEPT)
        )
        return rewritten.select(unchanged.columns).union(unchanged)

    changes, _ = run_concurrently(
        draft.spark,
        upsert_partitions,
        lambda: quarantine_history_rows(draft, history_rows),
    )
    return changes


def rebuild_analysis(draft: Draft) -> None:
    """Rebuild ``climate_analysis`` from the two stored merged tables."""
    history = nullify_non_finite(draft.read(HISTORICAL_GLOBAL))
    draft.overwrite(
        CLIMATE_ANALYSIS, climate_analysis(draft.read(CURRENT_GLOBAL), history)
    )


def rebuild_analysis_from_landed(
    draft: Draft, readings: DataFrame, history_rows: DataFrame
) -> None:
    """Rebuild ``climate_analysis`` directly from landed rows."""
    analysis = climate_analysis(
        latest_snapshots(readings), get_latest_history(history_rows)
    )
    run_concurrently(
        draft.spark,
        lambda: draft.overwrite(CLIMATE_ANALYSIS, analysis),
        lambda: quarantine_readings(draft, readings),
        lambda: quarantine_history_rows(draft, history_rows),
    )


def merge_folders(
    draft: Draft, current_folder: str, history_folder: str, run_time: dt.datetime
) -> None:
    """Merge both landing folders."""
    run_concurrently(
        draft.spark,
        lambda: merge_current(draft, current_folder),
        lambda: merge_history(draft, history_folder, run_time),
    )


def merge_and_analyse(
    warehouse: Warehouse,
    current_folder: str,
    history_folder: str,
    run_time: dt.datetime,
) -> None:
    """Run the merge stage atomically. If any step fails, the job fails and nothing is published."""
    with warehouse.update() as draft:
        merge_folders(draft, current_folder, history_folder, run_time)
        rebuild_analysis(draft)
