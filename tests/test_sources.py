"""Tests for response and landing file parsing, CSV export and fetching. Malformed inputs and API keys are synthetic."""

import csv
import hashlib
import io
import itertools
import json
import math
import re
import time
import urllib.error
import urllib.request
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from citylens import schemas
from citylens.plans.fetch import to_response_log, fetch_payloads, summarise_requests
from citylens.sources import services
from citylens.sources.csv_export import export_csv, read_csv, read_export
from citylens.sources.landing_files import (
    HISTORY_FILES,
    SNAPSHOT_FILES,
    render_snapshot_files,
    split_files,
    parse_records,
)
from citylens.sources.responses import (
    explode_archive_days,
    parse_archive,
    parse_current,
)
from citylens.sources.services import ARCHIVE, CURRENT, HttpTransport
from citylens.sources.warehouse import Draft
from citylens.tables import PAYLOADS
from tests.support import (
    make_archive_body,
    parse_datetime,
    make_current_body,
    parse_date,
    make_df,
    make_reading,
    make_response,
    values,
)

SPECIAL_CHAR_TEXT = st.text('a,"\r\n \\é#', max_size=6)


def enumerate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(1, max_length + 1)
        for chars in itertools.product(alphabet, repeat=n)
    ]


def parse_bodies(spark, parse_fn, *bodies):
    responses = [
        make_response(response_id, "Oslo", body)
        for response_id, body in enumerate(bodies)
    ]
    return parse_fn(make_df(spark, schemas.RESPONSES, responses)).orderBy("response_id")


def split(spark, *contents):
    files = [
        {"file_name": f"{index:06d}", "content": content}
        for index, content in enumerate(contents)
    ]
    return split_files(make_df(spark, schemas.PACKED_FILES, files)).orderBy("file_name")


def test_defaults_apply_to_missing_keys_but_not_to_nulls(spark):
    bodies = (
        make_current_body(),
        make_current_body(sys=None, rain=None),
        make_current_body(sys={"country": None}, rain={"1h": None}),
    )
    rows = (
        parse_bodies(spark, parse_current, *bodies)
        .select("cause", "pays", "precipitation")
        .collect()
    )
    assert rows == [(None, "Inconnu", 0), (None, "Inconnu", 0), (None, None, None)]


def test_body_must_be_exactly_one_json_object(spark):
    valid_body = make_current_body()
    malformed_bodies = [
        valid_body + suffix for suffix in ("x", "]", "}", valid_body, ",1")
    ] + [json.dumps(valid_body), f"[{valid_body}]"]
    malformed_bodies += [
        f'{valid_body},"{sentinel}"] <html>'
        for sentinel in (
            "end of document",
            hashlib.sha256(valid_body.encode()).hexdigest(),
        )
    ]
    causes = [
        row.cause
        for row in parse_bodies(
            spark, parse_current, f" {valid_body}\n", *malformed_bodies
        ).collect()
    ]
    assert causes == [None] + ["syntax"] * len(malformed_bodies)


def test_syntax_errors_match_json_module(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    valid_body = make_current_body()
    bodies = [
        valid_body[:pos] + inserted_char + valid_body[pos + n_deleted :]
        for pos in range(len(valid_body) + 1)
        for inserted_char in ["", *"{}[]\",:\\'0-.e \n\x00"]
        for n_deleted in (0, 1)
    ]
    causes = [
        row.cause
        for row in parse_bodies(spark, parse_current, *bodies).select("cause").collect()
    ]
    assert [
        body
        for body, cause in zip(bodies, causes)
        if is_json_object(body) == (cause == "syntax")
    ] == []


def test_duplicate_json_key_uses_last_value(spark):
    row = parse_bodies(
        spark, parse_current, make_current_body(None)[:-1] + ', "dt": 5}'
    ).first()
    assert (row.cause, row.timestamp_donnees, row.temperature, row.temp_min) == (
        None,
        5,
        None,
        19,
    )


def test_rejected_response_lists_missing_keys_and_keeps_body(spark):
    body = make_current_body(without="dt", weather=[])
    row = parse_bodies(spark, parse_current, body).first()
    assert (row.detail, row.body) == ("the body lacks dt, weather[0].description", body)


def test_archive_days_keep_array_index_and_set_non_numeric_values_to_null(spark):
    body = make_archive_body(
        ["2025-02-30", "2025-03-01T00:00", "2025-03-02"], [1, "2", 3]
    )
    daily_df = explode_archive_days(parse_bodies(spark, parse_archive, body))
    assert values(daily_df, "day_index", "date", "temp_max") == [
        (1, parse_date("2025-03-01"), None),
        (2, parse_date("2025-03-02"), 3),
    ]


@examples(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.lists(SPECIAL_CHAR_TEXT, min_size=3, max_size=3), min_size=1, max_size=4
        ),
        min_size=20,
    )
)
def test_split_files_parses_csv_writer_output(spark, files):
    contents = []
    for records in files:
        buffer = io.StringIO()
        csv.writer(buffer).writerows(records)
        contents.append(buffer.getvalue())
    assert [
        [row.header, *row.records] for row in split(spark, *contents).collect()
    ] == files


def test_split_files_follows_rfc_4180_for_all_short_inputs(spark):
    field_pattern = r'("([^"]|"")*"|[^",\n]*)'
    csv_pattern = re.compile(rf"{field_pattern}([,\n]{field_pattern})*")
    contents = enumerate_strings('a",\n', 6)
    for content, row in zip(contents, split(spark, *contents).collect(), strict=True):
        records = [record for record in csv.reader(io.StringIO(content)) if record]
        if (
            csv_pattern.fullmatch(content)
            and len({len(record) for record in records}) == 1
        ):
            assert [row.header, *row.records] == records
        else:
            assert row.problem, content


def test_rendered_landing_files_round_trip(spark):
    strings = enumerate_strings('a",\r\n\x00\\ #', 3)
    snapshots_df = make_df(
        spark,
        schemas.SNAPSHOTS,
        [make_reading(0, text, "2025-08-31", conditions=text) for text in strings],
    )
    records_df = parse_records(
        split_files(render_snapshot_files(snapshots_df)), SNAPSHOT_FILES
    )
    assert values(records_df, *snapshots_df.columns) == values(snapshots_df)


def test_long_quoted_files_do_not_cause_stack_overflow(spark):
    content = "a,b\n" + '"x""y",1\n' * 50_000 + '"' + 'z""\n' * 100_000 + '",2'
    assert split(spark, content).selectExpr("problem", "size(records)").first() == (
        None,
        50_001,
    )


def test_malformed_files_are_rejected_entirely(spark):
    malformed_contents = ["\n", 'a\n"x', 'a\nx"y"', 'a\n"x"y', "a,b\n1,2\n3", "a\n1,2"]
    assert all(
        row.problem and row.records is None
        for row in split(spark, *malformed_contents).collect()
    )
    latin1_df = spark.sql(
        "SELECT 'f' AS file_name, CAST(X'610AE9' AS STRING) AS content"
    )
    assert split_files(latin1_df).first().problem == "the file is not UTF-8"


def test_byte_order_mark_is_stripped_from_header(spark):
    records_df = parse_records(
        split(spark, '\ufeff"ville",neige\nOslo,2'), HISTORY_FILES
    )
    assert values(records_df, "ville", "neige") == [("Oslo", 2)]


@examples(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text() | SPECIAL_CHAR_TEXT, st.floats(), st.datetimes()),
        min_size=30,
    )
)
def test_csv_export_round_trips(spark, tmp_path_factory, rows):
    def make_record(text, number, timestamp):
        return {
            "text": text,
            "number": number,
            "moment": timestamp,
            "date": timestamp.date(),
            "again": text,
        }

    schema = schemas.struct(
        text=schemas.TEXT,
        number=schemas.DOUBLE,
        moment=schemas.TIMESTAMP_NTZ,
        date=schemas.DATE,
        again=schemas.TEXT,
    )
    df = make_df(spark, schema, [make_record(*row) for row in rows]).coalesce(1)
    paths = export_csv(spark, str(tmp_path_factory.mktemp("export")), {"cells": df})
    expected = [
        make_record(text or None, None if math.isnan(number) else number, timestamp)
        for text, number, timestamp in rows
    ]
    assert read_export(spark, paths["cells"], schema).toArrow().to_pylist() == expected


def test_csv_export_preserves_special_characters(spark, tmp_path):
    strings_df = spark.createDataFrame(
        [(text, text) for text in enumerate_strings('a",\r\n\x00\\ #', 4)],
        "a string, b string",
    )
    path = export_csv(spark, str(tmp_path), {"texts": strings_df})["texts"]
    for read_fn in (read_export, read_csv):
        assert values(read_fn(spark, path, strings_df.schema)) == values(strings_df)


def test_export_overwrites_previous_export_only_on_success(spark, tmp_path):
    def read_lines():
        return [
            line
            for file in (tmp_path / "numbers.csv").glob("**/*.csv")
            for line in file.read_text().splitlines()
        ]

    for number in (1, 2):
        paths = export_csv(
            spark, str(tmp_path), {"numbers": spark.sql(f"SELECT {number} AS n")}
        )
    assert Path(paths["numbers"]) == tmp_path / "numbers.csv" and read_lines() == [
        "n",
        "2",
    ]
    failing_df = spark.range(1).selectExpr("int(raise_error('disk full')) AS n")
    with pytest.raises(Exception, match="disk full"):
        export_csv(
            spark,
            str(tmp_path),
            {"numbers": spark.sql("SELECT 3 AS n"), "other": failing_df},
        )
    assert read_lines() == ["n", "2"]
    export_csv(
        spark, str(tmp_path), {"numbers": spark.sql("SELECT 4 AS n WHERE false")}
    )
    assert read_lines() == ["n"]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text("mine")
    with pytest.raises(FileExistsError):
        export_csv(spark, str(tmp_path), {"numbers": spark.range(1)})
    assert (tmp_path / "numbers.csv").read_text() == "mine"


@pytest.fixture
def fetch(spark, warehouse):
    """Return a function that fetches four cities via a stub transport that responds with the time and fails for three."""

    def send(request):
        failures = {
            "slow": TimeoutError(),
            "cut off": OSError("GET /weather?appid=made-up-key failed"),
        }
        if request["ville"] in failures:
            raise failures[request["ville"]]
        return (
            404 if request["ville"] == "unknown" else 200
        ), f"{request['timeout_s']} {time.time()}"

    transport = SimpleNamespace(prepare=lambda df: df, send=send)
    cities_df = make_df(
        spark,
        schemas.CITY_LIST,
        [{"ville": name} for name in ("Oslo", "slow", "cut off", "unknown")],
    )
    locations_df = make_df(
        spark,
        schemas.CITY_LOCATIONS,
        [{"ville": "Oslo", "latitude": 0.0, "longitude": 0.0}],
    )
    return lambda fetched_at, **options: fetch_payloads(
        warehouse,
        cities_df,
        locations_df,
        transport,
        parse_datetime(fetched_at),
        **options,
    )


def test_failed_request_affects_only_its_city_and_does_not_leak_api_key(fetch):
    responses_df = fetch("2025-08-31", rates=None)
    assert values(
        responses_df.withColumn("timeout", responses_df.body.substr(1, 2)),
        "ville",
        "outcome",
        "timeout",
    ) == [
        ("Oslo", "ok", "10"),
        ("Oslo", "ok", "30"),
        ("cut off", "error", None),
        ("slow", "timeout", None),
        ("unknown", "http_error", None),
    ]
    assert "made-up-key" not in str(responses_df.collect())
    assert (
        to_response_log(responses_df, CURRENT).select("response_id").distinct().count()
        == 4
    )


def fetch_current(warehouse, fetched_at, failing="", **options):
    """Fetch current weather for cities a to h. Those in ``failing`` get HTTP 503 or, for h, an invalid snapshot body."""
    body = make_current_body(at=fetched_at)
    failure_responses = {
        city: (200, "{}") if city == "h" else (503, None) for city in failing
    }
    transport = SimpleNamespace(
        prepare=lambda df: df,
        send=lambda request: failure_responses.get(request["ville"], (200, body)),
    )
    cities_df = make_df(
        warehouse.spark, schemas.CITY_LIST, [{"ville": city} for city in "abcdefgh"]
    )
    empty_locations_df = make_df(warehouse.spark, schemas.CITY_LOCATIONS, [])
    return fetch_payloads(
        warehouse,
        cities_df,
        empty_locations_df,
        transport,
        parse_datetime(fetched_at),
        rates=None,
        **options,
    )


def test_retry_resends_only_failed_requests_and_failures_never_overwrite_successes(
    warehouse,
):
    morning = "2025-08-31 06:00"
    evening = "2025-08-31 18:00"
    fetch_current(warehouse, morning, failing="ah")
    retry_results = values(fetch_current(warehouse, morning), "outcome", "attempt")
    assert retry_results == [("ok", 1)] * 6 + [("ok", 2)] * 2
    fetch_current(warehouse, evening, failing="a")
    assert (
        values(fetch_current(warehouse, morning), "outcome", "attempt") == retry_results
    )
    assert warehouse.read(PAYLOADS).count() == 8 + 2 + 8
    summary = values(
        summarise_requests(warehouse.read(PAYLOADS)),
        "ville",
        "n_calls",
        "n_failed",
        "fetched_at",
    )
    assert summary[:2] == [
        ("a", 3, 2, parse_datetime(morning)),
        ("b", 2, 0, parse_datetime(evening)),
    ]


def test_interrupted_fetch_keeps_committed_chunks(warehouse, monkeypatch):
    original_append = Draft.append

    def append_once(draft, *args):
        if draft.number > 1:
            raise InterruptedError
        return original_append(draft, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "append", append_once)
        fetch_current(warehouse, "2025-08-31", chunk_requests=4)
    assert 0 < warehouse.read(PAYLOADS).count() < 8
    assert (
        fetch_current(warehouse, "2025-08-31").count()
        == warehouse.read(PAYLOADS).count()
        == 8
    )


def test_rate_limit_is_enforced_across_connections(spark):
    transport = SimpleNamespace(
        prepare=lambda df: df, send=lambda _: (200, str(time.time()))
    )
    requests_df = spark.range(20).selectExpr(
        "'current' AS source", "string(id) AS ville"
    )
    responses_df = services.fetch(requests_df, transport, {CURRENT: 20}, connections=2)
    send_times = sorted(float(row.body) for row in responses_df.collect())
    assert send_times[-1] - send_times[0] >= (len(send_times) - 2) / 20 - 0.01


def test_low_rate_limit_uses_few_connections_on_large_cluster():
    assert services.estimate_connections(services.FREE_TIER_RATES, cores=8000) == 3
    assert (
        services.estimate_connections({CURRENT: 1e6}, cores=8000)
        == services.estimate_connections(None, cores=8000)
        == 8000
    )


def test_http_transport_adds_api_key_only_when_required(monkeypatch):
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        response = io.BytesIO("é".encode())
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("made-up-key", {CURRENT: "now", ARCHIVE: "then"})
    for source in (CURRENT, ARCHIVE):
        assert transport.send(
            {"source": source, "query_string": "q=a", "timeout_s": 7}
        ) == (200, "é")
    assert calls == [("now?q=a&appid=made-up-key", 7), ("then?q=a", 7)]
    assert "made-up-key" not in repr(transport)


def test_http_transport_distinguishes_http_errors_from_timeouts(monkeypatch):
    errors = [
        urllib.error.HTTPError("url", 429, "slow down", None, None),
        urllib.error.URLError(TimeoutError()),
    ]
    monkeypatch.setattr(urllib.request, "urlopen", Mock(side_effect=errors))
    transport = HttpTransport("made-up-key")
    request = {"source": ARCHIVE, "query_string": "", "timeout_s": 1}
    assert transport.send(request) == (429, None)
    with pytest.raises(TimeoutError):
        transport.send(request)


def test_http_transport_runs_on_executors_and_does_not_leak_api_key_in_errors(spark):
    transport = HttpTransport("made-up-key", {CURRENT: "no-scheme"})
    requests_df = spark.sql(
        "SELECT 'current' AS source, 'Oslo' AS ville, 1 AS timeout_s, 'q=Oslo' AS query_string"
    )
    assert services.fetch(requests_df, transport).first() == (
        "current",
        "Oslo",
        "error",
        None,
        None,
        "ValueError",
    )
