"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import uuid
import zlib
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard profile URI for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """Metadata for a fetched page. ``digest`` is the hex SHA-1 of its payload."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def uri(self) -> str:
        """The URL, percent-encoded so that it is safe to use in a header line."""
        return quote(self.url, safe=punctuation) if self.url else "about:blank"

    @property
    def record_id(self) -> str:
        """A deterministic id, so a revisit can reference this record without reading it."""
        name = f"{self.uri} {self.page_id} {self.digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def format_record(
    page: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Serialize a response record, or a revisit with only HTTP headers if ``original`` is given.

    Page ids are stored in the extension fields ``Page-ID`` and ``Refers-To-Page-ID``.
    """
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": f"sha1:{page.digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse a plain or gzipped record. Raises ``ValueError`` if it is malformed or truncated.

    The payload is the raw HTTP body. Revisit records have no payload, so their ``payload_bytes``
    comes from the HTTP ``Content-Length`` header.
    """
    if record.startswith(b"\x1f\x8b"):
        record = zlib.decompress(record, 16 + zlib.MAX_WBITS)
    fields, body = _parse_headers(record)
    length = _parse_int_header(fields, "content-length")
    if not record.startswith(b"WARC/") or length is None or len(body) < length:
        raise ValueError("no whole WARC record is there")
    http_headers, payload = {}, body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _parse_headers(payload)
    is_revisit = fields.get("warc-type") == REVISIT
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_int_header(fields, "page-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to_page": _parse_int_header(fields, "refers-to-page-id"),
        "stated_digest": fields.get("warc-payload-digest"),
        "payload_bytes": (
            _parse_int_header(http_headers, "content-length")
            if is_revisit
            else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields, keyed by lowercase name, and its body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_int_header(fields: dict[str, str], name: str) -> int | None:
    value = fields.get(name, "")
    return int(value) if value.removeprefix("-").isdecimal() else None
