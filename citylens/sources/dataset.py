"""The input tables, each stored as ``<name>.parquet`` (a file or a folder) in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from citylens import schemas

INPUT_TABLES = {
    "city_list": schemas.CITY_LIST,
    "city_locations": schemas.CITY_LOCATIONS,
    "current_responses": schemas.RESPONSES,
    "archive_responses": schemas.RESPONSES,
    "current_files": schemas.PACKED_FILES,
    "history_files": schemas.PACKED_FILES,
    "current_readings": schemas.READINGS,
    "history_rows": schemas.HISTORY_ROWS,
    "history_store": schemas.HISTORY,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
