"""Jobs that export tables as CSV to fixed paths or read user-supplied CSV tables."""

import datetime as dt
import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citylens import schemas, tables
from citylens.model.daily import unified_merged, get_null_key_rows
from citylens.operators.reconcile import has_key
from citylens.plans.merge import merge_and_analyse
from citylens.plans.publish import write_star
from citylens.plans.report import ClimateReport, summarise_fact, build_star_report
from citylens.schemas import DAY_KEY, SNAPSHOT_KEY
from citylens.session import run_concurrently, materialise
from citylens.sources.csv_export import export_csv, read_csv
from citylens.sources.parquet import stage_in_splits
from citylens.sources.warehouse import Layout, Table, Version, Warehouse
from citylens.tables import DIM_CITY, DIM_DATE, FACT

MERGED_TABLES = (
    tables.CURRENT_GLOBAL,
    tables.HISTORICAL_GLOBAL,
    tables.CLIMATE_ANALYSIS,
)


def export_tables(
    version: Version, selected_tables: Iterable[Table], folder: str, gzip: bool = False
) -> dict[str, str]:
    """Export tables from one version and return their paths. Sorted tables are exported in key order."""

    def read_table(table: Table) -> DataFrame:
        return (
            version.read(table).orderBy(*table.key)
            if table.layout is Layout.SORTED
            else version.read(table)
        )

    return export_csv(
        version.spark,
        folder,
        {table.name: read_table(table) for table in selected_tables},
        gzip,
    )


def merge_and_export(
    warehouse: Warehouse,
    current_folder: str,
    history_folder: str,
    run_time: dt.datetime,
    folder: str,
) -> dict[str, str]:
    """Run the merge stage, export the two merged tables and the analysis to ``folder``, and return their paths."""
    merge_and_analyse(warehouse, current_folder, history_folder, run_time)
    return export_tables(warehouse.latest(), MERGED_TABLES, folder)


def build_star_from_csv(
    warehouse: Warehouse,
    current_csv: str,
    history_csv: str,
    locations: DataFrame,
    folder: str,
    gzip: bool = False,
) -> dict[str, str]:
    """Publish the star schema from two merged CSV tables, export it to ``folder``, and return the four table paths.

    Each table is parsed once. Records missing a city or date are quarantined. ``gzip`` compresses the export.
    """
    spark = warehouse.spark
    with warehouse.update() as draft:

        def load_and_validate(
            path: str, schema: StructType, key: tuple[str, ...], quarantine_table: Table
        ) -> DataFrame:
            records = stage_in_splits(read_csv(spark, path, schema))
            draft.overwrite(quarantine_table, get_null_key_rows(records, key))
            return records.filter(has_key(key))

        snapshots, history = run_concurrently(
            spark,
            lambda: load_and_validate(
                current_csv,
                schemas.SNAPSHOTS,
                SNAPSHOT_KEY,
                tables.REJECTED_CSV_SNAPSHOTS,
            ),
            lambda: load_and_validate(
                history_csv, schemas.HISTORY_ROWS, DAY_KEY, tables.REJECTED_CSV_HISTORY
            ),
        )
        write_star(
            draft,
            snapshots,
            history,
            locations,
            first_by="date_donnees",
            unify=unified_merged,
        )
    return export_tables(draft, tables.STAR_SCHEMA_TABLES, folder, gzip)


class CsvStar:
    """A star schema stored as CSV, with ``paths`` keyed by table name. The fact table is parsed once, on first use."""

    def __init__(self, spark: SparkSession, paths: Mapping[str, str]):
        self._cities, self._dates = (
            read_csv(spark, paths[table.name], table.schema)
            for table in (DIM_CITY, DIM_DATE)
        )
        self._fact = read_csv(spark, paths[FACT.name], FACT.schema)

    @functools.cached_property
    def _summaries(self) -> DataFrame:
        return materialise(summarise_fact(self._fact, self._dates))

    def report(self) -> ClimateReport:
        """Build the climate report tables."""
        return build_star_report(self._fact, self._cities, self._dates, self._summaries)

    def coverage(self) -> DataFrame:
        """Count each city's days in the fact table, in total (``n_days``) and from snapshots (``n_snapshot_days``)."""
        totals = self._summaries.filter("is_total")
        counts = totals.selectExpr(
            "ville_id", "n_rows AS n_days", "n_snapshot_rows AS n_snapshot_days"
        )
        return self._cities.join(counts, "ville_id").select(
            "ville", "n_days", "n_snapshot_days"
        )
