"""Lossless CSV exports at fixed paths for spreadsheets and dashboards, and a reader for external CSV tables.

A table is exported as the folder ``<name>.csv``, with a header in each part file.
"""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from citylens.operators.reconcile import conform_to_schema
from citylens.session import run_concurrently
from citylens.sources.control_files import ControlFolder

# RFC 4180 in UTF-8. Spark's defaults would trim text, escape with backslashes, and drop NULs and microseconds.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# If the reader auto-detects the line separator, it also normalises line endings inside fields.
LINE_END = "\n"

# Multiline CSV files are not splittable across tasks, so cap their size.
RECORDS_PER_FILE = 1_000_000

# The fastest compression level already reduces the size by about 75%.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Marker file that identifies an export written by this library. CSV readers ignore it.
_EXPORT_MARKER = "_citylens"


def _format_for_csv(rows: DataFrame) -> DataFrame:
    """Convert NaN and empty strings to null, and omit fractional seconds from timestamps when zero."""
    formatted_columns = {}
    for field in rows.schema:
        value = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            formatted_columns[field.name] = F.when(~F.isnan(value), value)
        elif isinstance(field.dataType, StringType):
            formatted_columns[field.name] = F.when(value != "", value)
        elif isinstance(field.dataType, TimestampNTZType):
            formatted_columns[field.name] = value.cast("string")
    return rows.withColumns(formatted_columns)


def _write(rows: DataFrame, path: str, gzip: bool) -> None:
    options = DIALECT | _GZIP if gzip else DIALECT
    _format_for_csv(rows).write.options(
        **options, lineSep=LINE_END, maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path)


def export_csv(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    gzip: bool = False,
) -> dict[str, str]:
    """Export each table to ``<folder>/<name>.csv``, replacing its previous export, and return the paths by name.

    Null, NaN and empty strings become empty fields. All tables are first staged under ``_pending``, so a failed
    write leaves previous exports intact. Replaced exports are moved to ``_superseded``. If a target path holds
    anything other than a previous export, it is left untouched and ``FileExistsError`` is raised. With ``gzip``,
    the part files are compressed as ``.csv.gz``.
    """
    folder, run_id = folder.rstrip("/"), uuid.uuid4().hex
    target = ControlFolder(spark, folder)
    entries = {name: f"{name}.csv" for name in tables}
    for entry in entries.values():
        if target.exists(entry) and not target.exists(f"{entry}/{_EXPORT_MARKER}"):
            raise FileExistsError(f"{folder}/{entry} is not an earlier export")

    temp_path = f"{folder}/_pending/{run_id}"
    run_concurrently(
        spark,
        *[
            partial(_write, tables[name], f"{temp_path}/{entries[name]}", gzip)
            for name in tables
        ],
    )
    for entry in entries.values():
        target.write(f"_pending/{run_id}/{entry}/{_EXPORT_MARKER}", "")
        if target.exists(entry):
            target.rename(entry, f"_superseded/{run_id}/{entry}")
        target.rename(f"_pending/{run_id}/{entry}", entry)
    return {name: f"{folder}/{entry}" for name, entry in entries.items()}


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export losslessly. A header or value that does not match ``schema`` fails the job."""
    strict_options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "lineSep": LINE_END,
    }
    return spark.read.options(**DIALECT, **strict_options).schema(schema).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an external CSV file, or a folder of files with the same header, and conform it to ``schema``.

    Columns are matched by name: extra columns are ignored and missing ones are null. Values that cannot be cast
    become null without dropping the record. Integers may have a zero fractional part, such as ``12.0``.
    """
    first_line = spark.read.text(path, lineSep=LINE_END).first()
    line_sep_options = (
        {} if first_line and first_line.value.endswith("\r") else {"lineSep": LINE_END}
    )
    raw_df = spark.read.options(
        **DIALECT, **line_sep_options, multiLine=True, enforceSchema=False
    ).csv(path)
    int_cols = [
        field.name
        for field in schema
        if isinstance(field.dataType, IntegralType) and field.name in raw_df.columns
    ]
    df = conform_to_schema(
        raw_df.withColumns(
            {name: F.regexp_replace(name, r"\.0*\z", "") for name in int_cols}
        ),
        schema,
    )
    return df.replace("", None)
