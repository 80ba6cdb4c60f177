"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from citylens.queries import (
    climatology,
    data_quality,
    indicators,
    ingestion,
    merging,
    predictions,
    star_schema,
    streams,
    study,
)

_MODULES = (
    ingestion,
    merging,
    star_schema,
    study,
    indicators,
    climatology,
    data_quality,
    predictions,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
