"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_URL = "about:blank"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 14
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    capture: Mapping[str, Any], payload: bytes, original: Mapping[str, Any] | None
) -> bytes:
    """Encode a gzipped response record, or a revisit record if ``original`` is given.

    ``capture`` and ``original`` both contain ``page_id``, ``url`` and ``date``. A revisit record
    keeps the HTTP headers, including the payload length, but omits the payload.
    """
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    content_block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(content_block),
    }
    if original:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return zlib.compress(
        _encode_headers("WARC/1.1", warc_headers) + content_block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def decode_record(record: bytes) -> dict[str, Any]:
    """Parse an uncompressed record, raising ``ValueError`` on a length or digest mismatch."""
    warc_headers, body = _split_headers_and_body(record)
    if body[int(warc_headers["content-length"]) :] != _BLANK_LINE:
        raise ValueError(
            f"Record {warc_headers['warc-record-id']} is not of its stated length"
        )
    http_headers, payload = _split_headers_and_body(body.removesuffix(_BLANK_LINE))
    digest = warc_headers["warc-payload-digest"][5:]
    is_response = warc_headers["warc-type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"Record {warc_headers['warc-record-id']} does not match its digest"
        )
    page_id = warc_headers.get("warc-page-id")
    refers_to = warc_headers.get("warc-refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": warc_headers["warc-target-uri"],
        "date": warc_headers["warc-date"],
        "record_type": warc_headers["warc-type"],
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
    }


def iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content; raise if one is truncated."""
    offset, pending = 0, b""
    while pending := pending or archive.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = [decompressor.decompress(pending)]
        bytes_read = len(pending)
        while not decompressor.eof:
            if not (pending := archive.read(_READ_CHUNK_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}"
                )
            chunks.append(decompressor.decompress(pending))
            bytes_read += len(pending)
        pending = decompressor.unused_data
        yield offset, bytes_read - len(pending), b"".join(chunks)
        offset += bytes_read - len(pending)


def _target_uri(capture: Mapping[str, Any]) -> str:
    return _UNSAFE_URL_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", capture["url"] or DEFAULT_URL
    )


def _record_id(capture: Mapping[str, Any], digest: str) -> str:
    """Build a deterministic ID so a revisit can reference a record written by another task."""
    record_key = (
        f"{_target_uri(capture)} {capture['date']} {capture['page_id']} {digest}"
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _encode_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    fields = (line.partition(":") for line in header_bytes.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body
