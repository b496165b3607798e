"""Stream WARC records (ISO 28500) to and from gzip files on shared storage."""

from __future__ import annotations

import gzip
import io
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from uuid import uuid4

from wardlake.sources.folder import resolve_arrow_location

RECORD_END = b"\r\n\r\n"
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string,"
    " target_uri string"
)

CORRUPTION_ERRORS = (ValueError, EOFError, gzip.BadGzipFile, zlib.error)

_CHUNK_BYTES = 1 << 20
_GZIP_WBITS = 31


@contextmanager
def published(uri: str) -> Iterator[BinaryIO]:
    """Write a file atomically via a temporary file, so that task retries are safe."""
    filesystem, path = resolve_arrow_location(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a record header into fields keyed by lowercase name, joining folded lines."""
    fields, name = {}, ""
    for line in header.decode(errors="replace").split("\n")[1:]:
        if line.startswith((" ", "\t")) and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's fields and byte chunks. The chunks must be consumed before advancing."""
    while line := stream.readline(_CHUNK_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        header_lines = [line]
        while line.strip(b"\r\n"):
            header_lines.append(line := stream.readline())
        fields = parse_fields(header := b"".join(header_lines))
        if not line or not fields.get("content-length", "").isdecimal():
            raise ValueError("a WARC record's head is cut off or gives no length")
        yield fields, _iter_record_chunks(stream, header, int(fields["content-length"]))


def _iter_record_chunks(
    stream: BinaryIO, header: bytes, remaining: int
) -> Iterator[bytes]:
    yield header
    while remaining:
        if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            raise ValueError("a WARC record's block is cut off")
        remaining -= len(chunk)
        yield chunk
    yield RECORD_END


def normalise_file(source: str, target: str, level: int) -> int:
    """Rewrite an archive with one gzip member per record, index it, and return the record count.

    The source is decompressed in a single streaming pass and may have any gzip member layout or be
    uncompressed. The index is committed after the archive, so it never points to a missing file.
    """
    filesystem, path = resolve_arrow_location(source)
    offset = record_count = 0
    with (
        filesystem.open_input_file(path) as source_file,
        published(target + INDEX_SUFFIX) as index,
        published(target) as archive,
    ):
        is_gzip = source_file.read_at(2, 0) == b"\x1f\x8b"
        source_file.seek(0)
        stream = (
            gzip.GzipFile(fileobj=source_file)
            if is_gzip
            else io.BufferedReader(source_file)
        )
        for fields, chunks in split_records(stream):
            compressor, start = zlib.compressobj(level, wbits=_GZIP_WBITS), offset
            offset += sum(archive.write(compressor.compress(chunk)) for chunk in chunks)
            offset += archive.write(compressor.flush())
            entry = {
                "archive": target.rpartition("/")[2],
                "offset": start,
                "length": offset - start,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "target_uri": fields.get("warc-target-uri"),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            record_count += 1
    return record_count


def parse_gzip_member(member: bytes) -> tuple[dict[str, str], bytes]:
    """Return the fields and payload of a single-record gzip member, stripping HTTP headers."""
    fields, chunks = next(
        split_records(io.BytesIO(zlib.decompress(member, _GZIP_WBITS)))
    )
    block = b"".join(list(chunks)[1:-1])
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(RECORD_END)[2] if is_http else block
