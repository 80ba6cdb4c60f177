"""All WARC records in these tests, including the malformed ones, are synthetic."""

import gzip
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from citylens.llm import warc
from citylens.llm.web_pages import Headers, parse_html

SAMPLE_HTML = """<!DOCTYPE html><html><head><title>Caf&eacute;</title><meta name=author content="A. B.">
<style>p > b {}</style><script>var t = "</p>";</script></head><body><!-- <p>hidden</p> -->
<p title="a > b">One <b>bold</b>
 move &lt;3<br>and 1 < 2</p><a HREF='/x?a=1&amp;b=2'>next</a><img src=i.png>"""
EXPECTED_TEXT = "Café\nOne bold move <3\nand 1 < 2\nnext"


def make_warc_record(body, *http_headers, warc_fields="", kind="response", number=1):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: http://a.example/\r\n{warc_fields}content-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def derive_rows(record):
    return [dict(zip(warc.DERIVATIVE_FIELDS, row)) for row in warc.derive(record)]


def test_derivatives_preserve_source_reference_headers_and_digests():
    payload_digest = f"sha256:{hashlib.sha256(SAMPLE_HTML.encode()).hexdigest()}"
    extra_fields = (
        f"WARC-Payload-Digest: {payload_digest}\r\nWARC-IP-Address:\r\n 192.0.2.1\r\n"
    )
    metadata, conversion = derive_rows(
        make_warc_record(
            SAMPLE_HTML.encode(),
            "Set-Cookie: a",
            "Set-Cookie: b",
            warc_fields=extra_fields,
        )
    )
    for row in (metadata, conversion):
        headers = Headers(f"{row['header']}\r\n".encode(), "utf-8")
        block = row["block"].encode()
        assert (headers.get("WARC-Refers-To"), headers.get("WARC-Date")) == (
            "<urn:test:1>",
            "2020-01-02T03:04:05Z",
        )
        assert (headers.get("WARC-Block-Digest"), headers.get("Content-Length")) == (
            warc.digest(block),
            str(len(block)),
        )
        assert (row["source_payload_digest"], row["problem"]) == (payload_digest, None)
    assert (
        conversion["block"] == EXPECTED_TEXT
        and f"WARC-Concurrent-To: {conversion['record_id']}" in metadata["header"]
    )

    envelope = json.loads(metadata["block"])["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"]["WARC-IP-Address"] == "192.0.2.1"
    assert http_metadata["Headers"] == {"Set-Cookie": ["a", "b"]}
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "author", "content": "A. B."}]},
        "Links": [
            {"path": "A@/href", "url": "/x?a=1&b=2", "text": "next"},
            {"path": "IMG@/src", "url": "i.png"},
        ],
    }
    assert warc.digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.mark.parametrize(
    ("record", "text", "problem"),
    [
        (
            make_warc_record(
                gzip.compress(SAMPLE_HTML.encode()), "Content-Encoding: gzip"
            ),
            EXPECTED_TEXT,
            None,
        ),
        (
            make_warc_record(
                b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
            ),
            "abc",
            None,
        ),
        (make_warc_record(b"<p>plain", "Transfer-Encoding: chunked"), "plain", None),
        (
            make_warc_record(b"<\xe9>", "Content-Type: text/plain; charset=ISO-8859-1"),
            "<é>",
            None,
        ),
        (
            make_warc_record(
                b"<meta charset=cp1252>\x80",
                "Content-Type: text/html; charset=nonsense",
            ),
            "€",
            None,
        ),
        (make_warc_record("é".encode("utf-16")), "é", None),
        (make_warc_record(b""), "", None),
        (make_warc_record(b"\x89PNG", "Content-Type: image/png"), None, None),
        (
            make_warc_record(b"junk", "Content-Encoding: gzip"),
            None,
            "damaged compression",
        ),
        (
            make_warc_record(
                b"x", warc_fields=f"WARC-Block-Digest: {warc.digest(b'')}\r\n"
            ),
            "x",
            "block digest mismatch",
        ),
        (make_warc_record(b"0123456789")[:-9], None, "truncated record"),
        (b"GET / HTTP/1.1\r\n\r\n", None, "not a WARC record"),
    ],
    ids=range(12),
)
def test_decodes_payloads_and_reports_errors(record, text, problem):
    rows = derive_rows(record)
    assert (
        next((row["block"] for row in rows if row["warc_type"] == "conversion"), None)
        == text
    )
    assert {row["problem"] for row in rows} == {problem}


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<p "', "<!--", "<script>", "<title", "<a b=' "]
)
def test_parses_long_malformed_html(piece):
    assert parse_html("<p>start</p>" + piece * 50_000).text.startswith("start")


def test_files_round_trip(spark, tmp_path):
    bodies = [SAMPLE_HTML.encode(), b"", b"WARC/1.0\r\n\r\n" * 400_000]
    records = [
        make_warc_record(body, number=number) for number, body in enumerate(bodies)
    ] + [make_warc_record(b"", kind="request")]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records)) + gzip.compress(records[0])[:15]
    )
    derivatives_df = warc.build_derivatives(
        warc.read_records(spark, str(tmp_path / "crawl.warc.gz"))
    )
    warc.write_derivatives(derivatives_df, str(tmp_path / "out"))
    rows = derivatives_df.collect()
    assert [row.warc_type for row in rows] == ["metadata", "conversion"] * 3 + [None]
    written_rows = warc.read_records(spark, str(tmp_path / "out")).collect()
    parsed_records = [Headers(bytes(row.record), "utf-8") for row in written_rows]
    blocks_by_id = {
        record.get("WARC-Record-ID"): record.body.decode() for record in parsed_records
    }
    assert blocks_by_id == {row.record_id: row.block for row in rows[:-1]}


def test_handles_edge_case_rows(spark):
    fields = {"WARC-Type": F.lit("response"), "WARC-Target-URI": F.col("uri")}
    rows = [("a\r\nb", b"HTTP/1.0 404\r\n\r\n<p>gone")] * 2 + [
        (None, b"HTTP/2 200\r\n\r\n"),
        ("c", None),
    ]
    input_df = spark.createDataFrame(rows, "uri string, block binary")
    records_df = input_df.withColumn(
        "record", warc.serialise_record(fields, F.col("block"))
    )
    result_rows = (
        warc.build_derivatives(records_df)
        .filter("warc_type IS DISTINCT FROM 'metadata'")
        .collect()
    )
    expected = [("a%0D%0Ab", "gone", None)] * 2 + [
        (None, "", None),
        (None, None, "unterminated header"),
    ]
    assert [
        (row.target_uri, row.block, row.problem) for row in result_rows
    ] == expected and result_rows[0] == result_rows[1]
    assert warc.build_derivatives(records_df.filter("uri = 'none'")).collect() == []
