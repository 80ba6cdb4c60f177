"""Quarantine landed rows with null keys. Each row is stored once, even if it is ingested repeatedly."""

from pyspark.sql import DataFrame

from citylens import tables
from citylens.model.daily import get_null_key_rows
from citylens.schemas import DAY_KEY, SNAPSHOT_KEY
from citylens.session import cached
from citylens.sources.warehouse import Draft, Table


def _quarantine(draft: Draft, table: Table, rejected_rows: DataFrame) -> None:
    """Append new rejected rows to ``table``, caching this small set so that the full input is scanned only once."""
    with cached(rejected_rows):
        draft.append_new(table, rejected_rows)


def quarantine_readings(draft: Draft, readings: DataFrame) -> None:
    """Quarantine readings missing a city or run date."""
    _quarantine(
        draft, tables.REJECTED_READINGS, get_null_key_rows(readings, SNAPSHOT_KEY)
    )


def quarantine_history_rows(draft: Draft, history_rows: DataFrame) -> None:
    """Quarantine history rows missing a city or date."""
    _quarantine(
        draft, tables.REJECTED_HISTORY_ROWS, get_null_key_rows(history_rows, DAY_KEY)
    )
