"""Explicit schemas for the input and published tables. Schema inference is never used.

Column names are French: ville (city), pays (country), pluie (rain), neige (snow), humidite (humidity),
pression (pressure), vent (wind), couverture_nuageuse (cloud cover), date_donnees (run date),
timestamp_donnees (observation time, in epoch seconds), jour, mois, annee (day, month, year).
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def doubles(*names: str) -> StructType:
    """Build a schema of double columns."""
    return struct(**dict.fromkeys(names, DOUBLE))


SNAPSHOT_KEY = ("ville", "date_donnees")
DAY_KEY = ("ville", "date")
HISTORY_MEASURES = ("temp_max", "temp_min", "precipitation", "pluie", "neige")
DAILY_MEASURES = (
    "temperature",
    "temp_min",
    "temp_max",
    "humidite",
    "pression",
    "vent_vitesse",
    "precipitation",
    "pluie",
    "neige",
    "couverture_nuageuse",
)

CITY_LIST = struct(entry_id=LONG, ville=TEXT)
CITY_LOCATIONS = struct(ville=TEXT, pays=TEXT, latitude=DOUBLE, longitude=DOUBLE)
RESPONSES = struct(
    response_id=LONG, ville=TEXT, fetched_at=TIMESTAMP_NTZ, http_status=INT, body=TEXT
)
PACKED_FILES = struct(file_name=TEXT, modified_at=TIMESTAMP_NTZ, content=TEXT)

SNAPSHOT_FILE = struct(
    ville=TEXT,
    pays=TEXT,
    date_extraction=TIMESTAMP_NTZ,
    timestamp_donnees=LONG,
    temperature=DOUBLE,
    temp_min=DOUBLE,
    temp_max=DOUBLE,
    humidite=DOUBLE,
    pression=DOUBLE,
    vent_vitesse=DOUBLE,
    vent_direction=DOUBLE,
    precipitation=DOUBLE,
    couverture_nuageuse=DOUBLE,
    conditions=TEXT,
    timezone=INT,
)
SNAPSHOTS = struct(SNAPSHOT_FILE, date_donnees=DATE)
READINGS = struct(struct(seq=LONG), SNAPSHOTS)

HISTORY_FILE = struct(struct(ville=TEXT, date=DATE), doubles(*HISTORY_MEASURES))
HISTORY = struct(HISTORY_FILE, date_import=TIMESTAMP_NTZ)
HISTORY_ROWS = struct(struct(seq=LONG), HISTORY)

CITY_STATISTICS = doubles(
    "temp_max_moyenne",
    "temp_max_std",
    "temp_min_moyenne",
    "temp_min_std",
    "precipitation_moyenne",
    "precipitation_totale",
    "pluie_moyenne",
    "pluie_totale",
    "neige_moyenne",
    "neige_totale",
    "variabilite_climatique",
    "stabilite_climatique",
)
ANALYSIS = struct(SNAPSHOTS, CITY_STATISTICS)

DAY_VALUES = struct(doubles(*DAILY_MEASURES), description=TEXT, source_type=TEXT)
DAYS = struct(struct(ville=TEXT, date=DATE), DAY_VALUES, climat_id=INT)

DIM_CITY = struct(struct(ville_id=INT), CITY_LOCATIONS)
DIM_DATE = struct(
    date_id=TEXT,
    date=DATE,
    jour=INT,
    mois=INT,
    mois_nom=TEXT,
    annee=INT,
    saison=TEXT,
    jour_semaine=TEXT,
)
DIM_CLIMATE = struct(climat_id=INT, type=TEXT, plage_temp=TEXT, description=TEXT)
FACT = struct(struct(ville_id=INT, date_id=TEXT, climat_id=INT), DAY_VALUES)
