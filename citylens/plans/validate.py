"""Validate output tables before downstream consumers read them."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citylens import tables
from citylens.sources.warehouse import Table, Version

STAR_TABLE_NAMES = tuple(table.name for table in tables.STAR_SCHEMA_TABLES)


class InvalidOutput(ValueError):
    """A required table is missing or empty."""


def _count_stored_rows(version: Version, table_name: str) -> DataFrame:
    """Count a table's rows, reading with an empty schema so only the Parquet footers are needed."""
    df = version.read(Table(table_name, StructType()))
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.when(F.lit(version.has(table_name)), F.count("*")).alias("n_rows"),
    )


def validate_outputs(
    version: Version,
    required_tables: Sequence[str] = STAR_TABLE_NAMES,
    strict: bool = False,
) -> DataFrame:
    """Return the row count and ``status`` ('ok', 'empty' or 'missing') of each required table.

    In strict mode, raise ``InvalidOutput`` listing the failing tables if any status is not 'ok'.
    """
    counts = functools.reduce(
        DataFrame.union,
        [_count_stored_rows(version, name) for name in dict.fromkeys(required_tables)],
    )
    status = (
        F.when(F.isnull("n_rows"), "missing")
        .when(F.col("n_rows") == 0, "empty")
        .otherwise("ok")
    )
    report = counts.withColumn("status", status)
    if strict and (failures := report.filter(F.col("status") != "ok").collect()):
        raise InvalidOutput(
            "; ".join(
                f"{failure.table_name} is {failure.status}" for failure in failures
            )
        )
    return report
