"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Page(NamedTuple):
    """The id and URL of an archived page. Both fields are nullable."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The URL percent-encoded for safe use in a header, or ``about:blank`` if missing."""
        return quote(self.url, safe=punctuation) if self.url else "about:blank"


class Record(NamedTuple):
    """A response or revisit record. Revisits omit the payload but keep its size and digest."""

    page_id: int | None
    url: str
    record_type: str
    record_id: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the gzipped ``warcinfo`` record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: hearthwatch\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page,
    payload: bytes,
    date: str,
    original: Page | None = None,
    occurrence: int = 0,
) -> bytes:
    """Build a gzipped response record, or a revisit if given an ``original`` with the same payload.

    ``occurrence`` gives duplicate records unique ids. Revisits refer to the first occurrence.
    """
    digest = _compute_digest(payload)
    id_suffix = [occurrence] if occurrence else []
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(*page, digest, date, *id_suffix),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page.page_id,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    if original is None:
        return _build_gzip_member(headers, block + payload)
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(*original, digest, date),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(headers, block)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield page records from a decompressed stream. Raise on truncation or a digest mismatch."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        _verify_digest(headers, "warc-block-digest", block)
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_record(headers, block)


def _parse_record(headers: Mapping[str, str], block: bytes) -> Record:
    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    http_headers, _, payload = block.partition(_RECORD_END)
    if headers["warc-type"] == "response":
        _verify_digest(headers, "warc-payload-digest", payload)
        size = len(payload)
    else:
        payload = None
        size = int(
            _parse_headers(iter(http_headers.split(b"\r\n")[1:]))["content-length"]
        )
    return Record(
        page_id=get_int_header("page-id"),
        url=headers["warc-target-uri"],
        record_type=headers["warc-type"],
        record_id=headers["warc-record-id"],
        refers_to=get_int_header("refers-to-page-id"),
        payload_bytes=size,
        payload_digest=headers["warc-payload-digest"],
        payload=payload,
    )


def _verify_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    if name in headers and headers[name] != _compute_digest(content):
        raise ValueError(
            f"record {headers['warc-record-id']} does not match its {name}"
        )


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    parts = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}


def _compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(*key_parts: str | int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _serialize_headers(
    first_line: str, fields: Mapping[str, str | int | None]
) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _build_gzip_member(headers: Mapping[str, str | int | None], block: bytes) -> bytes:
    """Compress a record as its own gzip member, with no gzip timestamp so output is reproducible."""
    full_headers = {
        **headers,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        _serialize_headers("WARC/1.1", full_headers) + block + _RECORD_END,
        wbits=_GZIP_WBITS,
    )
