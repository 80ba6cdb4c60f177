"""Extract stage: parse raw responses into the snapshot and history landing tables and quarantine rejected data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens import tables
from citylens.functions.text import slugify
from citylens.model.cities import get_geocoded_cities, unlocated_cities
from citylens.operators.reconcile import deduplicate_by_key, descending
from citylens.operators.skew import join_lookup
from citylens.session import cached, run_concurrently, spread
from citylens.sources.folders import write_files
from citylens.sources.landing_files import render_history_files, render_snapshot_files
from citylens.sources.responses import (
    filter_accepted,
    explode_archive_days,
    parse_archive,
    parse_current,
    filter_rejected,
)
from citylens.sources.warehouse import Draft, Table, Version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Extraction:
    """The result of extracting one service's responses."""

    n_cities: int

    @property
    def succeeded(self) -> bool:
        """Whether data was extracted for at least one city."""
        return self.n_cities > 0


def _summarise_extraction(label: str, accepted: DataFrame) -> Extraction:
    result = Extraction(accepted.select("ville").distinct().count())
    log.log(
        logging.INFO if result.succeeded else logging.ERROR,
        "%s: %d cities",
        label,
        result.n_cities,
    )
    return result


def _upsert_landing_table(draft: Draft, table: Table, extracts: DataFrame) -> DataFrame:
    """Upsert ``extracts`` into a landing table and return the resulting rows for their keys."""
    draft.keep_best(
        table, extracts.withColumn("landed_in", F.lit(draft.number).cast("long"))
    )
    landed = draft.read(table, draft.changed_since(table, draft.number - 1))
    return landed.join(extracts.select(*table.key).distinct(), list(table.key))


def read_landed_after(version: Version, table: Table, after_version: int) -> DataFrame:
    """Read the landing table rows ingested in versions later than ``after_version``."""
    df = version.read_with_lineage(table, version.changed_since(table, after_version))
    return df.filter(F.col("landed_in") > after_version).select(table.schema.names)


def extract_current(
    draft: Draft, responses: DataFrame, csv_folder: str | None = None
) -> Extraction:
    """Upsert the latest accepted response per city and run date. Other cities' snapshots are unchanged.

    If ``csv_folder`` is set, each extracted snapshot is also written there as ``<run date>_<ville>.csv``.
    """
    with cached(parse_current(spread(responses))) as parsed:
        accepted = filter_accepted(parsed)

        def write_landing() -> None:
            landed = _upsert_landing_table(draft, tables.CURRENT_LANDING, accepted)
            if csv_folder:
                write_files(render_snapshot_files(landed), csv_folder)

        result, *_ = run_concurrently(
            draft.spark,
            lambda: _summarise_extraction("current weather extracted", accepted),
            write_landing,
            lambda: draft.append_new(tables.REJECTED_CURRENT, filter_rejected(parsed)),
        )
    return result


def _get_invalid_date_rows(extracts: DataFrame) -> DataFrame:
    invalid_days = F.filter("days", lambda day: day["date"].isNull())
    return extracts.select(
        "response_id", "ville", "fetched_at", F.inline(invalid_days)
    ).withColumn("reason", F.format_string("%s is not a date", "bad_date"))


def extract_history(
    draft: Draft,
    responses: DataFrame,
    city_list: DataFrame,
    locations: DataFrame,
    csv_folder: str | None = None,
) -> Extraction:
    """Upsert the latest accepted archive response for each geocoded city in ``city_list``, one extract per slug.

    An extract fully replaces the slug's previous one, even if it is shorter or empty. Other slugs are unchanged.
    If ``csv_folder`` is set, each extract is also written there as ``<slug>_historical.csv``.
    """
    matched = join_lookup(
        spread(responses),
        get_geocoded_cities(city_list, locations).select("ville"),
        ["ville"],
    )
    valid_days = F.filter("days", lambda day: day["date"].isNotNull())
    with cached(parse_archive(matched)) as parsed:
        extracts = filter_accepted(parsed).withColumns(
            {
                "slug": slugify("ville"),
                "days": F.transform(valid_days, lambda day: day.dropFields("bad_date")),
            }
        )

        def write_landing() -> None:
            landed = _upsert_landing_table(draft, tables.HISTORY_LANDING, extracts)
            if csv_folder:
                write_files(render_history_files(landed), csv_folder)

        result, *_ = run_concurrently(
            draft.spark,
            lambda: _summarise_extraction("history extracted", extracts),
            write_landing,
            lambda: draft.append_new(tables.REJECTED_ARCHIVE, filter_rejected(parsed)),
            lambda: draft.append_new(
                tables.REJECTED_DAYS, _get_invalid_date_rows(filter_accepted(parsed))
            ),
            lambda: draft.overwrite(
                tables.UNLOCATED_CITIES, unlocated_cities(city_list, locations)
            ),
        )
    return result


def read_landed_history(version: Version) -> DataFrame:
    """Explode the landed extracts into one row per day: slug, ville, day_index, date and the measures."""
    return version.read(tables.HISTORY_LANDING).select(
        "slug", "ville", F.inline("days")
    )


def rebuild_history(draft: Draft, responses: DataFrame) -> None:
    """Rebuild the history table from stored responses, keeping the latest record per city and date.

    Each record's import time is its response's fetch time, and its ``seq`` is the response ID.
    """
    table = tables.HISTORICAL_GLOBAL
    daily_records = explode_archive_days(
        filter_accepted(parse_archive(spread(responses)))
    ).withColumnsRenamed({"fetched_at": "date_import", "response_id": "seq"})
    draft.overwrite(
        table,
        deduplicate_by_key(
            daily_records, table.key, descending(*table.precedence, "day_index")
        ),
    )
