"""Read and write WARC files (ISO 28500), and derive metadata and text from response records.

Each response produces a ``metadata`` record with a JSON envelope of its headers, digests and links (as in WAT files)
and, if it is HTML or plain text, a ``conversion`` record with its text (as in WET files). Both reference the
response, and the metadata record also references the conversion record. Record ids are derived deterministically
from the response, so a retried task writes identical output.
"""

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.arrays import batch_slices
from citylens.llm.frames import limit_arrow_batch_size, with_struct_fields
from citylens.llm.web_pages import Headers, decode_payload, parse_html, dechunk_body

VERSION = "WARC/1.1"

DERIVATIVE_FIELDS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "block_digest",
    "source_block_digest",
    "source_payload_digest",
    "problem",
    "header",
    "block",
)

_BATCH_BYTES = 4 * 2**20
_GZIP_MAGIC = b"\x1f\x8b"
_VERSION_LINE = re.compile(rb"WARC/[0-9]+\.[0-9]+\r?\n")
_STATUS_LINE = re.compile(r"(HTTP/[0-9.]+) +([0-9]{3}) *(.*)")
_HTML_TYPES = ("text/html", "application/xhtml+xml", "")


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _is_digest_mismatch(declared_digest: str | None, content: bytes) -> bool:
    """Return whether an ``algorithm:value`` digest (base32 or hex) mismatches ``content``; False for unknown algorithms."""
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    return expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _block_length(record: Headers) -> int:
    content_length = record.get("Content-Length") or ""
    if not (
        record.first_line.startswith("WARC/")
        and re.fullmatch("[0-9]{1,10}", content_length)
    ):
        raise ValueError("not a WARC record")
    return int(content_length)


class _ResponseRecord:
    """Parses a WARC response record and builds its derived records."""

    def __init__(self, record: Headers):
        self.record = record
        self.block = record.body[: _block_length(record)]
        if len(self.block) < _block_length(record):
            raise ValueError("truncated record")
        self.http = Headers(self.block, "latin-1")
        self.status = _STATUS_LINE.fullmatch(self.http.first_line)
        if self.status is None:
            raise ValueError("not an HTTP response")
        self.payload = dechunk_body(self.http)
        self.problems = []
        block_digest = record.get("WARC-Block-Digest")
        payload_digest = record.get("WARC-Payload-Digest")
        if _is_digest_mismatch(block_digest, self.block):
            self.problems.append("block digest mismatch")
        if _is_digest_mismatch(payload_digest, self.payload) and _is_digest_mismatch(
            payload_digest, self.http.body
        ):
            self.problems.append("payload digest mismatch")
        self.block_digest, self.payload_digest = block_digest or digest(
            self.block
        ), payload_digest or digest(self.payload)
        self.source_id, self.uri, self.date = map(
            record.get, ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
        )

    def _contents(self) -> dict[str, tuple[str, str]]:
        """Return the media type and content block of each derived record, keyed by WARC type."""
        response_metadata = {
            "Response-Message": dict(
                zip(("Version", "Status", "Reason"), self.status.groups(), strict=True)
            ),
            "Headers": self.http.as_json(),
            "Entity-Length": len(self.payload),
            "Entity-Digest": self.payload_digest,
        }
        media_type = (
            (self.http.get("Content-Type") or "").partition(";")[0].strip().lower()
        )
        text = None
        try:
            if media_type in _HTML_TYPES:
                page = parse_html(decode_payload(self.http, self.payload))
                response_metadata["HTML-Metadata"] = {
                    "Head": {"Title": page.title, "Metas": page.metas},
                    "Links": page.links,
                }
                text = page.text
            elif media_type == "text/plain":
                text = decode_payload(self.http, self.payload)
        except ValueError as error:
            self.problems.append(str(error))
        payload_metadata = {
            "Block-Digest": self.block_digest,
            "HTTP-Response-Metadata": response_metadata,
        }
        envelope = {
            "Format": "WARC",
            "WARC-Header-Metadata": self.record.as_json(),
            "Payload-Metadata": payload_metadata,
        }
        metadata = {
            "metadata": ("application/json", json.dumps({"Envelope": envelope}))
        }
        return (
            metadata
            if text is None
            else metadata | {"conversion": ("text/plain; charset=utf-8", text)}
        )

    def derivatives(self) -> Iterator[tuple]:
        contents = self._contents()
        source_key = f"{self.source_id} {self.uri} {self.date} {self.block_digest}"
        record_ids = {
            warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {source_key}').urn}>"
            for warc_type in contents
        }
        for warc_type, (media_type, block) in contents.items():
            block_bytes = block.encode()
            fields = {
                "WARC-Type": warc_type,
                "WARC-Record-ID": record_ids[warc_type],
                "WARC-Date": self.date,
                "WARC-Target-URI": self.uri,
                "WARC-Refers-To": self.source_id,
                "WARC-Concurrent-To": (
                    record_ids.get("conversion") if warc_type == "metadata" else None
                ),
                "WARC-Block-Digest": digest(block_bytes),
                "Content-Type": media_type,
                "Content-Length": len(block_bytes),
            }
            header = "".join(
                f"{name}: {value}\r\n"
                for name, value in fields.items()
                if value is not None
            )
            identifiers = warc_type, record_ids[warc_type], self.source_id, self.uri
            digests = (
                fields["WARC-Block-Digest"],
                self.block_digest,
                self.payload_digest,
            )
            yield *identifiers, *digests, "; ".join(
                self.problems
            ) or None, f"{VERSION}\r\n{header}", block


def derive(raw: bytes) -> list[tuple]:
    """Return a tuple of ``DERIVATIVE_FIELDS`` values for each record derived from a raw WARC record."""
    try:
        record = Headers(raw, "utf-8")
        _block_length(record)
        return (
            list(_ResponseRecord(record).derivatives())
            if (record.get("WARC-Type") or "").lower() == "response"
            else []
        )
    except ValueError as error:
        return [
            tuple(
                str(error) if name == "problem" else None for name in DERIVATIVE_FIELDS
            )
        ]


def build_derivatives(records: DataFrame) -> DataFrame:
    """Replace the binary ``record`` column with ``DERIVATIVE_FIELDS``, one row per derived record, without a shuffle.

    Non-response records are dropped. A null, empty, truncated or unparsable record yields one row with only
    ``problem`` set. Digest mismatches and undecodable bodies are also reported in ``problem``, alongside whatever
    could be derived; declared digests are passed through unchanged. An empty body yields empty text, and long bodies
    are not truncated. Duplicate records produce duplicate output, and empty input returns an empty DataFrame. Input
    columns that share a name with an output column are overwritten.
    """
    limit_arrow_batch_size(records.sparkSession)
    result_type = pa.list_(
        pa.struct([(name, pa.string()) for name in DERIVATIVE_FIELDS])
    )

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: string' for name in DERIVATIVE_FIELDS)}>>"
    )
    def derive_records(raw: pa.Array) -> pa.Array:
        raw = raw.fill_null(b"") if raw.null_count else raw
        batches = (
            raw[batch_slice].to_pylist()
            for batch_slice in batch_slices(
                pc.binary_length(raw).to_numpy(), _BATCH_BYTES
            )
        )
        return pa.concat_arrays(
            [
                pa.array([], result_type),
                *(pa.array(map(derive, batch), result_type) for batch in batches),
            ]
        )

    return with_struct_fields(records, F.explode(derive_records("record"))).drop(
        "record"
    )


def serialise_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a binary WARC record from the non-null ``fields``, Content-Length and ``block``, escaping line breaks in fields."""
    escaped = {
        name: F.replace(
            F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        )
        for name, value in {
            **fields,
            "Content-Length": F.octet_length(block).cast("string"),
        }.items()
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in escaped.items()]
    header = F.concat_ws("\r\n", F.lit(VERSION), *lines)
    return F.concat(
        header.cast("binary"), F.lit(b"\r\n\r\n"), block, F.lit(b"\r\n\r\n")
    )


def write_derivatives(derivatives: DataFrame, output_dir: str) -> None:
    """Write gzipped WARC files to a new ``output_dir``, partitioned by ``warc_type`` (``metadata`` or ``conversion``)."""
    record = F.concat("header", F.lit("\r\n"), "block")
    serialised_records = derivatives.filter(F.isnotnull("warc_type")).select(
        "warc_type", record.alias("value")
    )
    serialised_records.write.partitionBy("warc_type").text(
        output_dir, compression="gzip", lineSep="\r\n\r\n"
    )


def split_records(content: bytes) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped WARC file, skipping lines between them. Corrupt records may be partial."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    lines = []
    try:
        for line in stream:
            if lines or _VERSION_LINE.fullmatch(line):
                lines.append(line)
            if lines and not line.strip(b"\r\n"):
                header, lines = b"".join(lines), []
                try:
                    length = _block_length(Headers(header, "utf-8"))
                except ValueError:
                    length = 0
                yield header + stream.read(length)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        lines.append(b"")
    if lines:
        yield b"".join(lines)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files into one row per record, with its file ``path`` and binary ``record``. Tasks load one file at a time."""

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                buffer, buffered_bytes = [], 0
                for record in split_records(content.as_py()):
                    buffer.append(record)
                    if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                        yield pa.record_batch(
                            {
                                "path": pa.repeat(file_path, len(buffer)),
                                "record": buffer,
                            }
                        )
                        buffer, buffered_bytes = [], 0
                if buffer:
                    yield pa.record_batch(
                        {"path": pa.repeat(file_path, len(buffer)), "record": buffer}
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "path string, record binary")
