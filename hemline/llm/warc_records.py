"""Serialize and parse WARC 1.1 response, revisit and warcinfo records."""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# Extension headers for the page ID and, on revisit records, the ID of the original page.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_VERSION, _END = b"WARC/1.1\r\n", b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_CONTAINER = 31


class CorruptArchiveError(ValueError):
    """Raised when a file's contents don't match its headers or the manifest."""


def digest_field(sha1: bytes) -> str:
    return f"sha1:{b32encode(sha1).decode()}"


def info_record(key: str, date: str) -> bytes:
    headers = {"Content-Type": "application/warc-fields"}
    block = b"software: hemline\r\nformat: WARC File Format 1.1\r\n"
    return _record("warcinfo", key, date, headers, block)


def page_record(page: Mapping, date: str) -> bytes:
    """Serialize a page as a response with its ``payload``, or a revisit if it has an ``original``."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % page["payload_bytes"]
    )
    headers = {
        "WARC-Target-URI": _target_uri(page),
        PAGE_ID: page["page_id"],
        "WARC-Payload-Digest": digest_field(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
    }
    original = page["original"]
    if original is None:
        return _record("response", page["key"], date, headers, block + page["payload"])
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["key"]),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original["page_id"],
    }
    return _record("revisit", page["key"], date, headers, block)


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as its own gzip member, with no timestamp, so it can be read by offset."""
    return zlib.compress(record, level, _GZIP_CONTAINER)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and content block, validating its length and digest."""
    while version := stream.readline():
        if version != _VERSION:
            raise CorruptArchiveError(
                f"expected the start of a record, found {version[:40]!r}"
            )
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers.get("Content-Length", 0)))
        digest = digest_field(hashlib.sha1(block).digest())
        if stream.read(len(_END)) != _END or digest != headers.get("WARC-Block-Digest"):
            raise CorruptArchiveError(
                f"record {headers.get('WARC-Record-ID')} is cut short or altered"
            )
        yield headers, block


def split_http(block: bytes) -> tuple[int, bytes]:
    """Return the declared Content-Length and the actual body of an HTTP response."""
    headers, _, body = block.partition(_END)
    return int(headers.rpartition(b"Content-Length:")[2].split()[0]), body


def _record(
    record_type: str, key: str, date: str, extra_headers: Mapping, block: bytes
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": date,
        **extra_headers,
        "WARC-Block-Digest": digest_field(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join([_VERSION, header_lines.encode(), b"\r\n", block, _END])


def _record_id(key: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, key)}>"


def _target_uri(page: Mapping) -> str:
    """Return the page URL, percent-encoding any characters that could break a header line."""
    return quote(page["url"] or "about:blank", safe="%/:=&?~#+!$,;'@()*[]")
