"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

import gzip
import io
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_PRINTABLE = bytes(range(0x20, 0x7F)).decode()


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a header, skipping ``None`` values and percent-encoding all but printable ASCII."""
    lines = [
        f"{name}: {quote(str(value), safe=_PRINTABLE)}"
        for name, value in fields.items()
        if value is not None
    ]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def build_gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Compress a record as a separate gzip member so that readers can seek to it.

    The result always ends in a zero byte. A gzip member ends with its uncompressed size in
    little-endian order, so an empty member is appended if the most significant byte is nonzero.
    """
    record = (
        _serialize_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + 2 * _CRLF
    )
    member = gzip.compress(record, compresslevel=4, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in a plain or gzipped archive.

    Field names are lowercased.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for line in stream:
        if not line.strip():
            continue
        fields = _read_fields(stream)
        if (
            not line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdigit()
        ):
            raise ValueError(f"no whole WARC header at {line[:40]!r}")
        block = stream.read(size := int(fields["content-length"]))
        if len(block) < size:
            raise ValueError(
                f"the WARC record {fields.get('warc-record-id')} is cut off"
            )
        yield fields, block


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its header, including the trailing blank line, and its payload.

    A non-HTTP block is returned as the payload with an empty header.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    header, separator, payload = block.partition(2 * _CRLF)
    return header + separator, payload
