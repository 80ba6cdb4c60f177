"""Fetch stage: call both weather services for every listed city and store the raw responses."""

import datetime as dt
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens import schemas
from citylens.functions.dates import timestamp_ntz_literal
from citylens.model.requests import build_daily_requests
from citylens.operators.reconcile import deduplicate_by_key, descending
from citylens.session import materialise
from citylens.sources.responses import filter_accepted, parse_archive, parse_current
from citylens.sources.services import (
    ARCHIVE,
    CURRENT,
    FREE_TIER_RATES,
    Transport,
    fetch,
)
from citylens.sources.warehouse import Warehouse
from citylens.tables import PAYLOADS

# Commit responses at roughly this interval when rate limited, or after this many requests otherwise.
CHUNK_SECONDS = 600
UNLIMITED_CHUNK_REQUESTS = 1_000_000

_REQUEST_KEY = ["source", "ville"]


def fetch_payloads(
    warehouse: Warehouse,
    city_list: DataFrame,
    locations: DataFrame,
    transport: Transport,
    run_time: dt.datetime,
    rates: Mapping[str, float] | None = FREE_TIER_RATES,
    connections: int | None = None,
    chunk_requests: int | None = None,
) -> DataFrame:
    """Send the run's requests that have not yet succeeded and return the latest stored response per request.

    A new ``run_time`` sends every request, while reusing one retries only those without a valid response. Responses
    are committed every ``chunk_requests`` requests, so an interruption loses at most one chunk. ``rates`` sets
    the maximum requests per second for each service; None disables rate limiting.
    """
    run_timestamp = timestamp_ntz_literal(run_time)

    def read_payloads() -> DataFrame:
        daily_payloads = warehouse.latest().read(
            PAYLOADS, [run_time.date().isoformat()]
        )
        return daily_payloads.filter(F.col("fetched_at") == run_timestamp)

    pending = build_daily_requests(city_list, locations, run_time.date())
    attempt = 1
    if last_attempt := read_payloads().agg(F.max("attempt")).first()[0]:
        pending = pending.join(
            _get_successful_responses(read_payloads()), _REQUEST_KEY, "left_anti"
        )
        attempt = last_attempt + 1
    pending = materialise(pending)
    chunk_requests = chunk_requests or (
        sum(rates.values()) * CHUNK_SECONDS if rates else UNLIMITED_CHUNK_REQUESTS
    )
    n_chunks = math.ceil(pending.count() / chunk_requests)
    for chunk in range(n_chunks):
        requests = pending.filter(
            F.pmod(F.xxhash64(*_REQUEST_KEY), F.lit(n_chunks)) == chunk
        )
        responses = fetch(requests, transport, rates, connections)
        with warehouse.update() as draft:
            draft.append(
                PAYLOADS,
                responses.withColumns(
                    {"fetched_at": run_timestamp, "attempt": F.lit(attempt)}
                ),
            )
    return (
        read_payloads()
        if attempt == 1
        else deduplicate_by_key(read_payloads(), _REQUEST_KEY, descending("attempt"))
    )


def _with_response_id(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("response_id", F.xxhash64(*PAYLOADS.key))


def to_response_log(payloads: DataFrame, source: str) -> DataFrame:
    """Convert one service's stored payloads to the response log read by the extract stage."""
    return (
        _with_response_id(payloads)
        .filter(F.col("source") == source)
        .select(schemas.RESPONSES.names)
    )


def _get_successful_responses(payloads: DataFrame) -> DataFrame:
    """Return the request key and ``response_id`` of each response that the extract stage would accept."""
    current, archive = (
        filter_accepted(parse(to_response_log(payloads, source))).select(
            F.lit(source).alias("source"), "ville", "response_id"
        )
        for source, parse in ((CURRENT, parse_current), (ARCHIVE, parse_archive))
    )
    return current.union(archive)


def summarise_requests(payloads: DataFrame) -> DataFrame:
    """Return each request's call and failure counts and its latest successful ``fetched_at``, ``attempt`` and ``body``."""
    successes = _get_successful_responses(payloads).withColumn("succeeded", F.lit(True))
    calls = _with_response_id(payloads).join(
        successes, [*_REQUEST_KEY, "response_id"], "left"
    )
    summary = calls.groupBy(_REQUEST_KEY).agg(
        F.count("*").cast("int").alias("n_calls"),
        F.count_if(F.isnull("succeeded")).cast("int").alias("n_failed"),
        F.max(
            F.when(F.col("succeeded"), F.struct("fetched_at", "attempt", "body"))
        ).alias("standing"),
    )
    return summary.select(*_REQUEST_KEY, "n_calls", "n_failed", "standing.*")
