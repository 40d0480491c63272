"""Locate and parse WARC records, either uncompressed or with one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

MAX_HEADER_BYTES = 1 << 20
RECORD_END = b"\r\n\r\n"

_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_CHUNK_BYTES = 1 << 14
_HEADER_RE = re.compile(
    rb"WARC/1\.[01]\r\n((?:[^\r\n:]++:[^\r\n]*+\r\n|[ \t][^\r\n]*+\r\n)++)\r\n"
)
_CONTENT_LENGTH_RE = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_LINE_FOLD_RE = re.compile(r"\r\n[ \t]+")


def find_candidates(
    archive: pa.NativeFile, start: int, stop: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(offset, successor_offset)`` for each candidate record starting in ``[start, stop)``."""
    data = archive.read_at(min(stop + MAX_HEADER_BYTES, archive.size()) - start, start)
    is_gzip = archive.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
    magic = _GZIP_MAGIC if is_gzip else _MAGIC
    pos = data.find(magic)
    while 0 <= pos < stop - start:
        size = (
            _get_gzip_member_size(archive, start + pos)
            if is_gzip
            else _get_record_size(data, pos)
        )
        if size:
            yield start + pos, start + pos + size
        pos = data.find(magic, pos + 1)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes] | None:
    """Parse one record into its header fields (keyed by lower-case name) and payload.

    Returns None if the record is truncated or has trailing bytes.
    """
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, 16 + zlib.MAX_WBITS)
    if _get_record_size(data, 0) != len(data) or not data.endswith(RECORD_END):
        return None
    header = _HEADER_RE.match(data)
    lines = _LINE_FOLD_RE.sub(" ", header[1].decode(errors="replace")).split("\r\n")[
        :-1
    ]
    fields = {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = data[header.end() : -len(RECORD_END)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(b"\r\n\r\n")[2] if is_http else block


def _get_record_size(data: bytes, offset: int) -> int | None:
    header = _HEADER_RE.match(data, offset, offset + MAX_HEADER_BYTES)
    length_match = header and _CONTENT_LENGTH_RE.search(header[1])
    return length_match and header.end() - offset + int(length_match[1]) + len(
        RECORD_END
    )


def _get_gzip_member_size(archive: pa.NativeFile, offset: int) -> int | None:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    bytes_read = 0
    while not decompressor.eof:
        chunk = archive.read_at(
            min(_GZIP_CHUNK_BYTES, archive.size() - offset - bytes_read),
            offset + bytes_read,
        )
        if not chunk:
            return None
        try:
            decompressor.decompress(chunk)
        except zlib.error:
            return None
        bytes_read += len(chunk)
    return bytes_read - len(decompressor.unused_data)
