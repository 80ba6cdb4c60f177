"""Call the weather APIs from the executors, with rate limiting."""

import math
import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from citylens.operators.reconcile import deduplicate_by_key, descending, top_n_per_key
from citylens.schemas import INT, TEXT, struct
from citylens.sources.responses import FIRST_ERROR_STATUS

CURRENT, ARCHIVE = "current", "archive"

# Public API endpoints and their free-tier rate limits, in requests per second.
ENDPOINTS = {
    CURRENT: "https://api.openweathermap.org/data/2.5/weather",
    ARCHIVE: "https://archive-api.open-meteo.com/v1/archive",
}
FREE_TIER_RATES = {CURRENT: 1.0, ARCHIVE: 0.5}

FETCH_RESULT_SCHEMA = struct(
    source=TEXT, ville=TEXT, outcome=TEXT, http_status=INT, body=TEXT, error=TEXT
)
_RESPONSES_PER_BATCH = 256
_TYPICAL_LATENCY_SECONDS = 2

Request = Mapping[str, Any]


class Transport(Protocol):
    """Interface for sending requests to a weather API."""

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Add any columns that ``send`` needs to the requests."""

    def send(self, request: Request) -> tuple[int, str | None]:
        """Return the response status and body, or raise ``TimeoutError``. Runs on the executors."""


@dataclass(frozen=True)
class HttpTransport:
    """Transport for the live APIs. The API key is added only at send time and is never stored in a column."""

    api_key: str = field(repr=False)
    endpoints: Mapping[str, str] = field(default_factory=ENDPOINTS.copy)

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Return the requests unchanged."""
        return requests

    def send(self, request: Request) -> tuple[int, str | None]:
        """Send a single GET request."""
        url = f"{self.endpoints[request['source']]}?{request['query_string']}"
        if request["source"] == CURRENT:
            url += "&" + urlencode({"appid": self.api_key})
        try:
            with urllib.request.urlopen(url, timeout=request["timeout_s"]) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, None
        except urllib.error.URLError as error:
            if isinstance(error.reason, OSError):
                raise error.reason from None
            raise


@dataclass(frozen=True)
class RecordedTransport:
    """Transport that replays each city's latest logged response, or the one at position ``turn`` (1-based).

    The logs are joined to the requests rather than collected to the driver.
    """

    current_responses: DataFrame
    archive_responses: DataFrame
    turn: int | None = None

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Join each request to its recorded response."""
        log_df = self.current_responses.withColumn(
            "source", F.lit(CURRENT)
        ).unionByName(
            self.archive_responses.withColumn("source", F.lit(ARCHIVE)),
            allowMissingColumns=True,
        )
        join_keys = ["source", "ville"]
        if self.turn:
            ranked_df = top_n_per_key(
                log_df.select(*join_keys, "response_id").distinct(),
                join_keys,
                ["response_id"],
                self.turn,
            )
            log_df = log_df.join(
                ranked_df.where(F.col("rank") == self.turn),
                [*join_keys, "response_id"],
                "left_semi",
            )
        responses = deduplicate_by_key(log_df, join_keys, descending("response_id"))
        return requests.join(
            responses.select(*join_keys, "http_status", "body"), join_keys, "left"
        )

    @staticmethod
    def send(request: Request) -> tuple[int, str | None]:
        """Return the recorded response, or raise ``TimeoutError`` if there is none."""
        if request["http_status"] is None:
            raise TimeoutError
        return request["http_status"], request["body"]


class RateLimiter:
    """Enforces a minimum interval between one task's requests to each API."""

    def __init__(self, min_interval_seconds: Mapping[str, float]):
        self._seconds_between = min_interval_seconds
        self._last = dict.fromkeys(min_interval_seconds, time.monotonic())

    def wait(self, source: str) -> None:
        """Block until the next request is allowed. The first request also waits, to avoid a burst on task retry."""
        if source in self._seconds_between:
            time.sleep(
                max(
                    0.0,
                    self._last[source]
                    + self._seconds_between[source]
                    - time.monotonic(),
                )
            )
            self._last[source] = time.monotonic()


def estimate_connections(rates: Mapping[str, float] | None, cores: int) -> int:
    """Estimate the connections needed to reach the rate limits. More would only increase the wait per connection."""
    return (
        min(cores, math.ceil(sum(rates.values()) * _TYPICAL_LATENCY_SECONDS))
        if rates
        else cores
    )


def fetch(
    requests: DataFrame,
    transport: Transport,
    rates: Mapping[str, float] | None = None,
    connections: int | None = None,
) -> DataFrame:
    """Return one result row per request, with an ``outcome`` of 'ok', 'http_error', 'timeout' or 'error'.

    ``rates`` caps the requests per second to each API across all ``connections``. A failure affects only its
    own row, which records just the exception type because error messages can contain the URL and API key.
    Every evaluation resends the requests, so materialise the result before using it.
    """
    connections = connections or estimate_connections(
        rates, requests.sparkSession.sparkContext.defaultParallelism
    )
    min_interval_seconds = {
        source: connections / rate for source, rate in (rates or {}).items()
    }
    send = transport.send
    arrow_schema = to_arrow_schema(FETCH_RESULT_SCHEMA)

    def fetch_one(request: Request, limiter: RateLimiter) -> dict[str, Any]:
        row = {"source": request["source"], "ville": request["ville"]}
        limiter.wait(request["source"])
        try:
            status, body = send(request)
        except TimeoutError:
            return row | {"outcome": "timeout"}
        except Exception as error:
            return row | {"outcome": "error", "error": type(error).__name__}
        if status >= FIRST_ERROR_STATUS:
            return row | {"outcome": "http_error", "http_status": status}
        return row | {"outcome": "ok", "http_status": status, "body": body}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limiter = RateLimiter(min_interval_seconds)
        for batch in batches:
            for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                chunk = batch.slice(start, _RESPONSES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [fetch_one(request, limiter) for request in chunk], arrow_schema
                )

    return (
        transport.prepare(requests)
        .repartition(connections)
        .mapInArrow(fetch_partition, FETCH_RESULT_SCHEMA)
    )
