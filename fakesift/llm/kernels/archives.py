"""Streaming reads and writes of gzipped WARC files on any file system that PyArrow supports."""

import gzip
import json
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from io import BufferedReader
from typing import BinaryIO

from fakesift.kernels.files import resolve_filesystem, published

INDEX_SUFFIX = ".idx"
RECORD_END = b"\r\n\r\n"
# A file with a longer header is assumed not to contain WARC records.
MAX_HEADER_BYTES = 16 << 20

_CHUNK_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_FIELD_PATTERN = re.compile(rb"^([\w-]+):[ \t]*([^\r\n]*)", re.MULTILINE)
# Maps each index field to the WARC header it is copied from.
_INDEXED_HEADERS = {
    "record_type": b"warc-type",
    "url": b"warc-target-uri",
    "record_id": b"warc-record-id",
}


def write_stream(path: str, records: Iterable[bytes], level: int) -> None:
    """Write ``records`` as a single gzip stream."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    with published(path) as target:
        for record in records:
            target.write(compressor.compress(record))
        target.write(compressor.flush())


def normalize(
    source_path: str, target_path: str, level: int
) -> tuple[int, int, str | None]:
    """Recompress a file in one pass as one gzip member per record, with offsets and lengths in a sidecar index.

    Returns the number of records and bytes written, and the error message if reading stopped early.
    """
    archive_name = posixpath.basename(target_path)
    n_records = n_bytes = 0
    # The index is opened first so that it is committed last: if an index exists, its archive is complete.
    with published(target_path + INDEX_SUFFIX) as index, published(
        target_path
    ) as target:
        try:
            for fields, chunks in _iter_records(source_path):
                compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
                member = b"".join(
                    [*map(compressor.compress, chunks), compressor.flush()]
                )
                metadata = {
                    key: fields.get(field, b"").decode(errors="replace")
                    for key, field in _INDEXED_HEADERS.items()
                }
                entry = {
                    "archive": archive_name,
                    "offset": n_bytes,
                    "length": len(member),
                    **metadata,
                }
                target.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                n_records, n_bytes = n_records + 1, n_bytes + len(member)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            return n_records, n_bytes, str(error)
    return n_records, n_bytes, None


def read_members(path: str, byte_ranges: Iterable[tuple[int, int]]) -> Iterator[bytes]:
    """Yield the record at each ``(offset, length)`` range, decompressing each one independently."""
    file_system, location = resolve_filesystem(path)
    with BufferedReader(
        file_system.open_input_file(location), _CHUNK_BYTES // 4
    ) as archive:
        for offset, length in byte_ranges:
            archive.seek(offset)
            yield zlib.decompress(archive.read(length), _GZIP_WBITS)


def _iter_records(path: str) -> Iterator[tuple[dict[bytes, bytes], Iterator[bytes]]]:
    """Yield each record's header fields and byte chunks. The chunks must be consumed before reading the next record."""
    file_system, location = resolve_filesystem(path)
    with BufferedReader(
        file_system.open_input_stream(location, compression=None), _CHUNK_BYTES
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2).startswith(_GZIP_MAGIC)
            else raw
        )
        while line := stream.readline(MAX_HEADER_BYTES):
            if line.strip():
                header = _read_header(line, stream)
                fields = {
                    name.lower(): value.rstrip()
                    for name, value in _HEADER_FIELD_PATTERN.findall(header)
                }
                if not fields.get(b"content-length", b"").isdigit():
                    raise ValueError("a record does not state its length")
                yield fields, _iter_record_chunks(
                    header, int(fields[b"content-length"]), stream
                )


def _read_header(line: bytes, stream: BinaryIO) -> bytes:
    """Read the header from ``line`` through its terminating blank line, normalizing line endings to CRLF."""
    if not line.startswith(b"WARC/"):
        raise ValueError("a record does not start with a WARC version")
    header = bytearray()
    while content := line.rstrip(b"\r\n"):
        header += content + b"\r\n"
        line = stream.readline(max(MAX_HEADER_BYTES - len(header), 0))
        if not line.endswith(b"\n"):
            raise EOFError("a record's header does not end")
    return bytes(header + b"\r\n")


def _iter_record_chunks(
    header: bytes, remaining_bytes: int, stream: BinaryIO
) -> Iterator[bytes]:
    yield header
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, _CHUNK_BYTES))
        if not chunk:
            raise EOFError("the file ends inside a record")
        remaining_bytes -= len(chunk)
        yield chunk
    yield RECORD_END
