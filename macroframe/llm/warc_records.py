"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

END_OF_RECORD = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})(?:;[^\n]*)?\s*?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# HTML requires a page to declare its encoding within this many bytes.
_CHARSET_SNIFF_BYTES = 1024


class MalformedDataError(ValueError):
    """Raised when WARC or HTTP data cannot be parsed or decoded."""


class Head:
    """A WARC or HTTP header: the start line and its fields, preserving order and duplicates."""

    def __init__(self, source: bytes):
        self.source = source
        self.first_line, *lines = re.split(
            r"\r?\n(?![ \t])", source.decode(errors="replace")
        )
        parts = (line.partition(":") for line in lines)
        self.fields = [
            (name.strip(), " ".join(value.split()))
            for name, colon, value in parts
            if colon
        ]
        self._first = {name.lower(): value for name, value in reversed(self.fields)}

    def get(self, name: str) -> str | None:
        return self._first.get(name.lower())

    def as_json(self) -> dict[str, str | list[str]]:
        grouped: dict[str, list[str]] = {}
        for name, value in self.fields:
            grouped.setdefault(name, []).append(value)
        return {
            name: values if values[1:] else values[0]
            for name, values in grouped.items()
        }


def split_message(message: bytes, protocol: bytes) -> tuple[Head, bytes]:
    """Split a WARC record or HTTP response into its header and the remaining bytes."""
    if not message.startswith(protocol + b"/") or not (
        separator := _BLANK_LINE.search(message)
    ):
        raise MalformedDataError(f"no {protocol.decode()} header")
    return Head(message[: separator.start()]), message[separator.end() :]


def parse_record(record: bytes) -> tuple[Head, bytes]:
    header, rest = split_message(record, b"WARC")
    if len(rest) < (length := _content_length(header)):
        raise MalformedDataError("the record is cut off")
    return header, rest[:length]


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields that have no value."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            END_OF_RECORD,
        ]
    )


def split_archive(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the records of an uncompressed archive. Raises ``MalformedDataError`` if it is truncated or corrupt."""
    header_lines = []
    for line in stream:
        if not header_lines and line.strip() and not line.startswith(b"WARC/"):
            raise MalformedDataError("no WARC header")
        if line.strip():
            header_lines.append(line)
        elif header_lines:
            header, header_lines = b"".join(header_lines), []
            yield b"".join(
                [
                    header,
                    line,
                    _read_exactly(stream, _content_length(Head(header))),
                    END_OF_RECORD,
                ]
            )
    if header_lines:
        raise MalformedDataError("the record is cut off")


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes in chunks, so a corrupt length cannot trigger a huge allocation."""
    block = bytearray()
    while len(block) < length:
        if not (chunk := stream.read(min(length - len(block), 1 << 20))):
            raise MalformedDataError("the record is cut off")
        block += chunk
    return bytes(block)


def _content_length(header: Head) -> int:
    if not re.fullmatch("[0-9]{1,18}", length := header.get("Content-Length") or ""):
        raise MalformedDataError("no valid Content-Length")
    return int(length)


def digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def verify_digest(expected: str | None, data: bytes) -> bool | None:
    """Return whether a base32 or hex digest matches the data, or None if it is missing or its algorithm is unknown."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_body(http_header: Head, body: bytes, max_bytes: int) -> bytes:
    """De-chunk and decompress an HTTP body.

    Crawlers often store a de-chunked body with its original ``Transfer-Encoding`` header, so that is accepted.
    """
    if "chunked" in (
        http_header.get("Transfer-Encoding") or ""
    ).lower() and _CHUNK_SIZE.match(body):
        body = b"".join(_iter_chunks(body))
    encoding = (http_header.get("Content-Encoding") or "identity").lower()
    if encoding == "identity" or not body:
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedDataError(f"unsupported content encoding {encoding}")
    has_header = body[:2] == b"\x1f\x8b" or body[0] & 0x0F == 8
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
    )
    try:
        decompressed = decompressor.decompress(body, max_bytes)
    except zlib.error as error:
        raise MalformedDataError("the compressed body is damaged") from error
    if not decompressor.eof:
        raise MalformedDataError(
            f"the compressed body is cut off or holds over {max_bytes} bytes"
        )
    return decompressed


def _iter_chunks(body: bytes) -> Iterator[bytes]:
    offset = 0
    while (size_match := _CHUNK_SIZE.match(body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = size_match.end() + size
        yield body[size_match.end() : offset]


def decode_text(content_type: str, body: bytes) -> str:
    """Decode using the byte order mark, HTTP header or in-page charset, in that order, falling back to UTF-8."""
    bom_encodings = [
        encoding for bom, encoding in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    declared_encodings = _CHARSET.findall(
        content_type.encode() + b" " + body[:_CHARSET_SNIFF_BYTES]
    )
    for encoding in [*bom_encodings, *map(bytes.decode, declared_encodings)]:
        try:
            return body.decode(encoding, "replace").encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")
