"""Parse and serialize individual WARC records, either uncompressed or with one gzip member per record."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_MAX_HEADER_BYTES = 1 << 20
_INITIAL_READ_BYTES = 1 << 12
_MAX_READ_BYTES = 1 << 15
_READ_AHEAD_BYTES = 1 << 20


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path string to a PyArrow filesystem and path."""
    scheme, authority, path = re.fullmatch(r"(?s)(\w+):(?://([^/]*))?(.*)", uri).groups(
        ""
    )
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, as used in WARC headers."""
    return b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding spaces and control characters in values."""
    lines = [
        f"{name}: {re.sub(r'[\x00-\x20\x7f]', lambda match: quote(match[0]), str(value))}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return zlib.compress(record, 3, _GZIP_WBITS) if compress else record


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the raw body if the block is an HTTP message, otherwise the whole block."""
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return block.partition(_BLANK_LINE)[2] if is_http else block


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Return the fields by lowercase name and the block's start and end, or None if ``data`` has no valid header."""
    header = _HEADER_PATTERN.match(data)
    if not header:
        return None
    lines = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    return fields, header.end(), header.end() + int(fields["content-length"])


class Archive:
    """Random-access reader for an open archive. Compression is detected from the leading gzip magic bytes."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._cached, self._cached_from = b"", 0
        self._compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC

    def candidates(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield the offset and successor offset of each candidate record starting in ``[start, end)``, in order.

        Records embedded in a payload also match. Only following the chain from the start of the file rules them out.
        """
        magic = _GZIP_MAGIC if self._compressed else _WARC_MAGIC
        for match in re.finditer(
            re.escape(magic), self._read(start, end - start + len(magic) - 1)
        ):
            offset = start + match.start()
            if successor := (
                self._member_end if self._compressed else self._record_end
            )(offset):
                yield offset, successor

    def record(self, offset: int, successor: int) -> tuple[dict[str, str], bytes]:
        """Read the header fields and content block of a verified record."""
        data = self._read(offset, successor - offset)
        data = zlib.decompress(data, _GZIP_WBITS) if self._compressed else data
        fields, start, end = _parse_header(data) or ({}, 0, 0)
        if data[end:] != _BLANK_LINE:
            raise ValueError(
                f"the gzip member at offset {offset} does not hold exactly one WARC record"
            )
        return fields, data[start:end]

    def _record_end(self, offset: int) -> int | None:
        prefix = self._read(offset, _INITIAL_READ_BYTES)
        header = _parse_header(
            prefix if _BLANK_LINE in prefix else self._read(offset, _MAX_HEADER_BYTES)
        )
        if header and self._read(offset + header[2], len(_BLANK_LINE)) == _BLANK_LINE:
            return offset + header[2] + len(_BLANK_LINE)
        return None

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        prefix = b""
        read_size = _INITIAL_READ_BYTES
        while not decompressor.eof:
            data = self._read(offset, read_size)
            try:
                prefix = (prefix + decompressor.decompress(data))[: len(_WARC_MAGIC)]
            except zlib.error:
                return None
            if not data or not _WARC_MAGIC.startswith(prefix):
                return None
            offset = offset + len(data)
            read_size = _MAX_READ_BYTES
        return offset - len(decompressor.unused_data) if prefix == _WARC_MAGIC else None

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if offset >= end:
            return b""
        if offset < self._cached_from or end > self._cached_from + len(self._cached):
            self._cached = self._file.read_at(
                min(length + _READ_AHEAD_BYTES, self._size - offset), offset
            )
            self._cached_from = offset
        return self._cached[offset - self._cached_from : end - self._cached_from]
