"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Mapping
from typing import NamedTuple, Self

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or does not match its declared length or digest."""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in web archives."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


class Message(NamedTuple):
    """A WARC record or HTTP response, made up of a start line, header fields and a body."""

    first_line: str
    fields: Mapping[str, object]
    body: bytes

    @classmethod
    def parse(cls, content: bytes) -> Self:
        header, _, body = content.partition(_BLANK_LINE)
        first_line, *lines = header.decode().split("\r\n")
        fields = (line.partition(":") for line in lines)
        return cls(first_line, {name: value.strip() for name, _, value in fields}, body)

    def to_bytes(self) -> bytes:
        lines = [
            self.first_line,
            *(f"{name}: {value}" for name, value in self.fields.items()),
        ]
        return "\r\n".join(lines).encode() + _BLANK_LINE + self.body


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress a record with the given header ``fields`` and content ``block``."""
    record = Message(
        _VERSION, {**fields, "Content-Length": len(block)}, block + _BLANK_LINE
    )
    return zlib.compress(record.to_bytes(), _COMPRESSION_LEVEL, _GZIP_WBITS)


def unpack_record(gzip_member: bytes) -> Message:
    """Decompress and parse one record, returning it with its content block as the body."""
    try:
        record = Message.parse(zlib.decompress(gzip_member, _GZIP_WBITS))
    except zlib.error as error:
        raise CorruptRecordError(str(error)) from error
    length = int(record.fields.get("Content-Length", 0))
    if record.first_line != _VERSION or record.body[length:] != _BLANK_LINE:
        raise CorruptRecordError("not a complete WARC record")
    return record._replace(body=record.body[:length])
