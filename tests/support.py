"""Helpers for building small test inputs and comparing results."""

import datetime as dt
import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citylens.queries.definitions import build_sql
from citylens.sources.dataset import INPUT_TABLES

parse_date = dt.date.fromisoformat
parse_datetime = dt.datetime.fromisoformat


def to_epoch_seconds(timestamp: str) -> int:
    return int(parse_datetime(timestamp).replace(tzinfo=dt.UTC).timestamp())


def make_arrow_table(schema: StructType, records: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def make_reading(seq: int, ville: str | None, fetched_at: str, **overrides) -> dict:
    """Build a reading whose observation and fetch times are both ``fetched_at``."""
    time_fields = {
        "date_extraction": parse_datetime(fetched_at),
        "date_donnees": parse_datetime(fetched_at).date(),
        "timestamp_donnees": to_epoch_seconds(fetched_at),
    }
    return {"seq": seq, "ville": ville} | time_fields | overrides


def make_history_row(
    seq: int,
    ville: str | None,
    date: str | None,
    imported: str = "2025-06-01",
    **overrides,
) -> dict:
    return {
        "seq": seq,
        "ville": ville,
        "date": date and parse_date(date),
        "date_import": parse_datetime(imported),
    } | overrides


def make_response(
    response_id: int,
    ville: str,
    body: str | None,
    fetched_at: str = "2025-08-31 08:00",
    status=200,
) -> dict:
    return {
        "response_id": response_id,
        "ville": ville,
        "fetched_at": parse_datetime(fetched_at),
        "http_status": status,
        "body": body,
    }


def make_current_body(temp=20.5, without: str | None = None, **overrides) -> str:
    main = {
        "temp": temp,
        "temp_min": 19,
        "temp_max": 22.25,
        "humidity": 40,
        "pressure": 1013,
    }
    body = {
        "dt": to_epoch_seconds("2025-08-31 07:50"),
        "main": main,
        "wind": {"speed": 3.5},
        "clouds": {"all": 10},
        "weather": [{"description": "ciel dégagé"}],
    }
    return json.dumps(
        {key: value for key, value in (body | overrides).items() if key != without}
    )


def make_archive_body(dates: list, max_temps: list, **overrides) -> str:
    zeros = [0.0] * len(dates)
    defaults = dict.fromkeys(
        ("temperature_2m_min", "precipitation_sum", "rain_sum", "snowfall_sum"), zeros
    )
    return json.dumps(
        {
            "daily": {"time": dates, "temperature_2m_max": max_temps}
            | defaults
            | overrides
        }
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_reference_sql(query_name: str, data_dir: Path) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        return pa.table(connection.sql(build_sql(query_name)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    assert [column.null_count for column in actual.columns] == [
        c.null_count for c in expected.columns
    ]
    pd.testing.assert_frame_equal(
        actual.sort_by(sort_keys).to_pandas(),
        expected.sort_by(sort_keys).to_pandas(),
        rtol=1e-9,
        atol=1e-9,
    )
