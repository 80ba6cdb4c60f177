"""Queries that merge landed files and rows into the cumulative tables and run the daily job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens import schemas, tables
from citylens.plans import csv_tables, merge, publish, recovery, refresh
from citylens.queries import inputs
from citylens.session import run_concurrently, new_scratch_path
from citylens.sources.control_files import ControlFolder
from citylens.sources.csv_export import export_csv, read_export
from citylens.sources.dataset import load
from citylens.sources.folders import TextFolder
from citylens.sources.landing_files import (
    HISTORY_FILES,
    SNAPSHOT_FILES,
    FileSpec,
    audit_files,
    split_files,
)


def merge_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshot files into one table, skipping unrecognised and corrupt files."""
    with inputs.create_warehouse(spark).update() as draft:
        merge.merge_current(
            draft, inputs.unpack_landing_folder(spark, data_dir, "current_files")
        )
    return draft.read(tables.CURRENT_GLOBAL)


def merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history files into the history table and return the updated table."""
    warehouse, folder = run_concurrently(
        spark,
        lambda: inputs.create_warehouse_with_history(spark, data_dir),
        lambda: inputs.unpack_landing_folder(spark, data_dir, "history_files"),
    )
    with warehouse.update() as draft:
        merge.merge_history(draft, folder, inputs.RUN_TIME)
    return draft.read(tables.HISTORICAL_GLOBAL)


def merge_and_analyse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full merge stage on both landing folders and return the analysis table."""
    warehouse, current_folder, history_folder = run_concurrently(
        spark,
        lambda: inputs.create_warehouse_with_history(spark, data_dir),
        lambda: inputs.unpack_landing_folder(spark, data_dir, "current_files"),
        lambda: inputs.unpack_landing_folder(spark, data_dir, "history_files"),
    )
    merge.merge_and_analyse(warehouse, current_folder, history_folder, inputs.RUN_TIME)
    return warehouse.read(tables.CLIMATE_ANALYSIS)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status (read, ignored or unreadable) and invalid numeric values of each file in both landing folders."""

    def audit_folder(table_name: str, file_spec: FileSpec) -> DataFrame:
        folder = TextFolder(
            spark, inputs.unpack_landing_folder(spark, data_dir, table_name)
        )
        file_audit = audit_files(
            folder.names(), split_files(folder.texts(file_spec.wanted)), file_spec
        )
        return file_audit.select(F.lit(file_spec.label).alias("folder"), "*").drop(
            "reason"
        )

    current_audit, history_audit = run_concurrently(
        spark,
        lambda: audit_folder("current_files", SNAPSHOT_FILES),
        lambda: audit_folder("history_files", HISTORY_FILES),
    )
    return current_audit.union(history_audit)


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed batches and return the history table with each row labelled inserted, replaced or kept."""
    with inputs.create_warehouse_with_history(spark, data_dir).update() as draft:
        changes = merge.upsert_history(draft, load(spark, data_dir, "history_rows"))
    return changes


def climate_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table: daily snapshots joined to each city's all-time statistics and stability."""
    readings = load(spark, data_dir, "current_readings")
    history_rows = load(spark, data_dir, "history_rows")
    with inputs.create_warehouse(spark).update() as draft:
        merge.rebuild_analysis_from_landed(draft, readings, history_rows)
    return draft.read(tables.CLIMATE_ANALYSIS)


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all readings to CSV and read them back."""
    readings = {"current_readings": load(spark, data_dir, "current_readings")}
    paths = export_csv(spark, new_scratch_path(spark, "exports"), readings)
    return read_export(spark, paths["current_readings"], schemas.READINGS)


def merged_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV exports of the merged and analysis tables after an empty run followed by a run with all files."""
    export_folder = new_scratch_path(spark, "exports")
    empty_folder = new_scratch_path(spark, "empty")
    ControlFolder(spark, empty_folder).create()
    warehouse = inputs.create_warehouse_with_history(spark, data_dir)
    _, *landing_folders = run_concurrently(
        spark,
        lambda: csv_tables.merge_and_export(
            warehouse, empty_folder, empty_folder, inputs.RUN_TIME, export_folder
        ),
        lambda: inputs.unpack_landing_folder(spark, data_dir, "current_files"),
        lambda: inputs.unpack_landing_folder(spark, data_dir, "history_files"),
    )
    paths = csv_tables.merge_and_export(
        warehouse, *landing_folders, inputs.RUN_TIME, export_folder
    )
    current, history, analysis = (
        read_export(spark, paths[table.name], table.schema)
        .withColumn("table_name", F.lit(table.name))
        .withColumnRenamed("date_donnees", "date")
        for table in csv_tables.MERGED_TABLES
    )
    records = analysis.unionByName(current, allowMissingColumns=True).unionByName(
        history, allowMissingColumns=True
    )
    key_columns = "table_name", *schemas.DAY_KEY
    return records.select(
        *key_columns, *[name for name in records.columns if name not in key_columns]
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on raw responses and stored history, and return the published fact table."""
    warehouse = inputs.create_warehouse_with_history(spark, data_dir)
    refresh.daily_refresh(
        warehouse, refresh.DailyInputs.from_folder(spark, data_dir), inputs.RUN_TIME
    )
    return warehouse.read(tables.FACT)


def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the daily job during its history write, retry it and return the history table."""
    warehouse = inputs.create_warehouse_with_history(spark, data_dir)
    recovery.run_recovery_drill(
        warehouse, refresh.DailyInputs.from_folder(spark, data_dir), inputs.RUN_TIME
    )
    return warehouse.read(tables.HISTORICAL_GLOBAL)


def landing_files_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job through CSV landing files and return the fact table with each row's source file."""
    warehouse = inputs.create_warehouse_with_history(spark, data_dir)
    folders = refresh.LandingFolders(
        new_scratch_path(spark, "current"), new_scratch_path(spark, "historical")
    )
    refresh.daily_refresh(
        warehouse,
        refresh.DailyInputs.from_folder(spark, data_dir),
        inputs.RUN_TIME,
        folders,
    )
    return publish.read_fact_with_source_files(warehouse.latest())
