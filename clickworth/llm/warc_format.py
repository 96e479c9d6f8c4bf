"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


class FramingError(ValueError):
    """Raised when a WARC record or HTTP message is malformed."""


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting headers whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + 2 * _CRLF
    )


def escape_uri(url: str) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return _UNSAFE_IN_URI.sub(lambda match: f"%{ord(match[0]):02X}", url)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, with lowercased names, and its block. Only one record is in memory at a time."""
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise FramingError(f"a record starts with {version_line[:20]!r}")
        headers = _parse_headers(iter(lambda: stream.readline().rstrip(_CRLF), b""))
        length = parse_header_int(headers.get("content-length"))
        if length is None or length < 0 or len(block := stream.read(length)) < length:
            raise FramingError("a record has no valid length, or is cut short")
        yield headers, block


def parse_header_int(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, or return None if it is missing, invalid or out of range."""
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


def build_response_headers(content_type: str) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nTransfer-Encoding: chunked\r\n\r\n".encode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body with chunked transfer encoding removed. Content encodings such as gzip are not decoded."""
    head, *body = _HEADER_END.split(message, 1)
    if not body:
        raise FramingError("the HTTP headers do not end")
    transfer_encoding = _parse_headers(head.splitlines()[1:]).get(
        "transfer-encoding", ""
    )
    return (
        _decode_chunked(body[0])
        if transfer_encoding.lower().endswith("chunked")
        else body[0]
    )


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        end = min(size_match.end() + int(size_match[1], 16), len(body) + 1)
        if end == size_match.end():
            return b"".join(chunks)
        if not (line_end := _LINE_END.match(body, end)):
            break
        chunks.append(body[size_match.end() : end])
        offset = line_end.end()
    raise FramingError("the chunked framing is broken")


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    headers, name = {}, ""
    for line in lines:
        text = line.decode(errors="replace")
        if text.startswith((" ", "\t")) and name:
            headers[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip(" \t")
    return headers
