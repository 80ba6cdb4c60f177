"""Parse an HTTP response and its HTML. All regular expressions run in linear time, even on malformed markup."""

import codecs
import html
import re
import zlib
from dataclasses import dataclass

# A body that decompresses to more than this size is rejected rather than truncated.
MAX_DECOMPRESSED_BYTES = 256 * 2**20

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[^\n]*+\n")
_CHARSET = re.compile(rb"""charset\s*+=\s*+["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# The HTML elements that begin a new line of text.
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|"
    "nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)
_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?![\w-]).*?(?:</\1\s*+>|\Z))",
    re.I | re.S,
)
_BLOCK_TAG = re.compile(
    rf"</?(?:{_BLOCK_ELEMENTS})(?![\w-]){_ATTRIBUTES}>", re.IGNORECASE
)
_TAG = re.compile(rf"<[A-Za-z/!?]{_ATTRIBUTES}>")
_TITLE = re.compile(rf"<title(?![\w-]){_ATTRIBUTES}>([^<]*+)", re.IGNORECASE)
_METADATA_TAG = re.compile(
    rf"<(a|img|link|meta)(\s{_ATTRIBUTES})>([^<]*+)", re.IGNORECASE
)
_ATTRIBUTE = re.compile(
    r"""(?<![\w:-])([\w:-]++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']++))"""
)


class Headers:
    """Parses a WARC or HTTP message into its start line, header fields and ``body``."""

    def __init__(self, message: bytes, encoding: str):
        header_end = _HEADER_END.search(message)
        if header_end is None:
            raise ValueError("unterminated header")
        self.first_line, *lines = _FOLD.sub(
            " ", message[: header_end.start()].decode(encoding, "replace")
        ).split("\n")
        self.first_line = self.first_line.strip()
        self.body = message[header_end.end() :]
        self.fields: dict[str, list[str]] = {}
        for name, _, value in (line.partition(":") for line in lines):
            self.fields.setdefault(name.strip(), []).append(
                value.replace("\r", " ").strip()
            )
        self._last = {name.lower(): values[-1] for name, values in self.fields.items()}

    def get(self, name: str) -> str | None:
        return self._last.get(name.lower())

    def as_json(self) -> dict[str, str | list[str]]:
        """Return the header fields with their original casing; a repeated field maps to a list of values."""
        return {
            name: values[0] if len(values) == 1 else values
            for name, values in self.fields.items()
        }


def dechunk_body(response: Headers) -> bytes:
    """Decode chunked transfer encoding. Already decoded bodies are tolerated, as crawlers often leave the header in place."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE.match(response.body, position)) and (
        length := int(size_match[1], 16)
    ):
        position = min(size_match.end() + length, len(response.body))
        chunks.append(response.body[size_match.end() : position])
    return b"".join(chunks) if size_match or chunks else response.body


def decode_payload(response: Headers, payload: bytes) -> str:
    """Decompress and decode the payload. Charset precedence: BOM, Content-Type header, in-document declaration, UTF-8."""
    content_encoding = (response.get("Content-Encoding") or "identity").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        try:
            payload = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
        except zlib.error as error:
            raise ValueError("damaged compression") from error
        if not decompressor.eof:
            raise ValueError("compressed body is cut or too large")
    elif content_encoding != "identity":
        raise ValueError("unsupported content encoding")

    charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if payload.startswith(bom)
    ]
    charset_sources = (response.get("Content-Type") or "").encode(), payload[:1024]
    charsets += [
        match[1].decode() for match in map(_CHARSET.search, charset_sources) if match
    ]
    for charset in charsets:
        try:
            return (
                payload.decode(charset, "replace").encode("utf-8", "replace").decode()
            )
        except (LookupError, UnicodeError):
            continue
    return payload.decode("utf-8", "replace")


@dataclass(frozen=True)
class Page:
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]
    text: str


def _normalize_text(fragment: str) -> str:
    return " ".join(html.unescape(fragment).split())


def parse_html(markup: str) -> Page:
    """Extract a page's title, meta tags, links and visible text; each block element starts a new line."""
    visible_markup = _HIDDEN_CONTENT.sub("", markup)
    metas, links = [], []
    for tag, raw_attributes, trailing_text in _METADATA_TAG.findall(visible_markup):
        tag = tag.upper()
        attributes = {
            name.lower(): html.unescape("".join(value))
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        url_attribute = "src" if tag == "IMG" else "href"
        if tag == "META":
            metas.append(attributes)
        elif url_attribute in attributes:
            anchor_text = {"text": _normalize_text(trailing_text)} if tag == "A" else {}
            links.append(
                {
                    "path": f"{tag}@/{url_attribute}",
                    "url": attributes[url_attribute],
                    **anchor_text,
                }
            )
    title_match = _TITLE.search(visible_markup)
    lines = (
        _normalize_text(_TAG.sub("", block))
        for block in _BLOCK_TAG.split(visible_markup)
        if block
    )
    return Page(
        title_match and _normalize_text(title_match[1]),
        metas,
        links,
        "\n".join(filter(None, lines)),
    )
