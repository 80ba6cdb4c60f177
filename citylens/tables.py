"""Warehouse table definitions: names, keys and partitioning."""

from pyspark.sql.types import ArrayType, BooleanType

from citylens import schemas
from citylens.model.daily import REVISION_ORDER
from citylens.model.star import FACT_KEY
from citylens.schemas import (
    TIMESTAMP_NTZ,
    DATE,
    DAY_KEY,
    DOUBLE,
    INT,
    LONG,
    SNAPSHOT_KEY,
    TEXT,
    doubles,
    struct,
)
from citylens.sources.landing_files import HISTORY_FILES, SNAPSHOT_FILES
from citylens.sources.services import FETCH_RESULT_SCHEMA
from citylens.sources.warehouse import Layout, Table

# Preserve the version in which an extract first landed, even if its response is reprocessed.
_EARLIEST_LANDING_PRECEDENCE = "-landed_in"


def _month_partition_expr(column: str) -> str:
    return f"trunc(CAST({column} AS DATE), 'month')"


# Raw API responses and landing tables.

PAYLOADS = Table(
    "raw_payloads",
    struct(FETCH_RESULT_SCHEMA, fetched_at=TIMESTAMP_NTZ, attempt=INT),
    key=("source", "ville", "fetched_at", "attempt"),
    partition="CAST(fetched_at AS DATE)",
    layout=Layout.AS_COMPUTED,
)
CURRENT_LANDING = Table(
    "landing_current",
    schemas.SNAPSHOTS,
    key=SNAPSHOT_KEY,
    partition="date_donnees",
    precedence=("date_extraction", "response_id", _EARLIEST_LANDING_PRECEDENCE),
    lineage=struct(response_id=LONG, landed_in=LONG),
)
HISTORY_LANDING = Table(
    "landing_historical",
    struct(
        slug=TEXT,
        ville=TEXT,
        days=ArrayType(
            struct(struct(day_index=INT, date=DATE), doubles(*schemas.HISTORY_MEASURES))
        ),
    ),
    key=("slug",),
    precedence=("fetched_at", "response_id", _EARLIEST_LANDING_PRECEDENCE),
    lineage=struct(fetched_at=TIMESTAMP_NTZ, response_id=LONG, landed_in=LONG),
    bucket_by="slug",
)

# Merged and derived tables.

CURRENT_GLOBAL = Table(
    "current_global",
    schemas.SNAPSHOTS,
    key=SNAPSHOT_KEY,
    partition="date_donnees",
    precedence=("file_name", "position"),
    lineage=struct(file_name=TEXT, position=INT),
)
HISTORICAL_GLOBAL = Table(
    "historical_global",
    schemas.HISTORY,
    key=DAY_KEY,
    partition="year(date)",
    layout=Layout.SORTED,
    precedence=REVISION_ORDER,
    lineage=struct(seq=LONG, file_name=TEXT, change=TEXT),
    bucket_by="ville",
)
CLIMATE_ANALYSIS = Table(
    "climate_analysis", schemas.ANALYSIS, SNAPSHOT_KEY, layout=Layout.AS_COMPUTED
)
DASHBOARD_CUBE = Table(
    "dashboard_cube",
    struct(
        pays=TEXT,
        annee=INT,
        mois=INT,
        climat_id=INT,
        n_days=LONG,
        n_cities=LONG,
        temperature_mean=DOUBLE,
        rainy_days=LONG,
    ),
    layout=Layout.AS_COMPUTED,
)

# The star schema.

DIM_CITY = Table(
    "dim_ville", schemas.DIM_CITY, ("ville_id",), layout=Layout.AS_COMPUTED
)
DIM_DATE = Table("dim_temps", schemas.DIM_DATE, ("date_id",))
DIM_CLIMATE = Table("dim_climat", schemas.DIM_CLIMATE, ("climat_id",))
FACT = Table(
    "fact_weather",
    schemas.FACT,
    FACT_KEY,
    partition="left(date_id, 4)",
    layout=Layout.AS_COMPUTED,
)
STAR_SCHEMA_TABLES = (DIM_CITY, DIM_DATE, DIM_CLIMATE, FACT)

# Quarantine tables: rejected or skipped inputs, with the reason.

UNLOCATED_CITIES = Table(
    "unlocated_cities", struct(ville=TEXT, n_entries=LONG, in_lookup=BooleanType())
)
REJECTED_CURRENT, REJECTED_ARCHIVE = (
    Table(
        name,
        struct(schemas.RESPONSES, cause=TEXT, detail=TEXT),
        ("response_id",),
        _month_partition_expr("fetched_at"),
    )
    for name in ("rejected_current_responses", "rejected_archive_responses")
)
REJECTED_DAYS = Table(
    "rejected_archive_days",
    struct(
        response_id=LONG,
        ville=TEXT,
        fetched_at=TIMESTAMP_NTZ,
        day_index=INT,
        reason=TEXT,
    ),
    key=("response_id", "day_index"),
    partition=_month_partition_expr("fetched_at"),
)
REJECTED_READINGS = Table(
    "rejected_readings",
    struct(schemas.READINGS, reason=TEXT),
    ("seq",),
    _month_partition_expr("date_donnees"),
)
REJECTED_HISTORY_ROWS = Table(
    "rejected_history_rows",
    struct(schemas.HISTORY_ROWS, reason=TEXT),
    ("seq",),
    _month_partition_expr("date_import"),
)
UNDATED_SNAPSHOTS = Table("undated_snapshots", struct(schemas.SNAPSHOTS, reason=TEXT))
REJECTED_CSV_SNAPSHOTS = Table(
    "rejected_csv_snapshots", struct(schemas.SNAPSHOTS, reason=TEXT)
)
REJECTED_CSV_HISTORY = Table(
    "rejected_csv_history", struct(schemas.HISTORY, reason=TEXT)
)
SKIPPED_FILES = {
    kind.label: Table(
        f"skipped_{kind.label}_files",
        struct(file_name=TEXT, status=TEXT, reason=TEXT),
        ("file_name",),
    )
    for kind in (SNAPSHOT_FILES, HISTORY_FILES)
}
REJECTED_RECORDS = {
    kind.label: Table(
        f"rejected_{kind.label}_records",
        struct(file_name=TEXT, position=INT, fields=ArrayType(TEXT), reason=TEXT),
        key=("file_name", "position"),
    )
    for kind in (SNAPSHOT_FILES, HISTORY_FILES)
}
