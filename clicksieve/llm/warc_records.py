"""Streaming I/O for WARC records (ISO 28500), and file access helpers for executor tasks.

Streaming reads hold at most one header and one block in memory, regardless of record size.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs

from clicksieve.errors import ClicksieveError

BLOCK_BYTES = 2**20

_VERSION = "WARC/1.1"
_LINE_END = b"\r\n"
_MAX_HEADER_BYTES = 16 * 2**20

RECORD_END = 2 * _LINE_END

# The media type of records that hold an HTTP message, and the blank line that ends an HTTP header.
HTTP_MESSAGE = "application/http"
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")


class CorruptArchiveError(ClicksieveError, ValueError):
    """Raised when a stream contains malformed or truncated WARC data."""


class Header(NamedTuple):
    """A record header's raw bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]

    @property
    def content_length(self) -> int:
        """The declared size of the record's content, in bytes."""
        value = self.fields.get("content-length", "")
        if not (value.isascii() and value.isdigit() and len(value) < 20):
            raise CorruptArchiveError("a record has no valid Content-Length")
        return int(value)


def format_record(fields: Mapping[str, object], content: bytes) -> bytes:
    """Serialise a complete WARC record, omitting fields whose value is None."""
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(content)}"]).encode()
    return b"".join([header, RECORD_END, content, RECORD_END])


def read_header(stream: BinaryIO) -> Header | None:
    """Read the next record header, skipping leading blank lines. Return None at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not begin with a WARC version")
    raw, fields, name = bytearray(line), {}, ""
    while not (line := stream.readline(_MAX_HEADER_BYTES - len(raw))).isspace():
        if not line:
            raise CorruptArchiveError("a record's header does not end")
        raw += line
        text = line.decode(errors="replace")
        if text[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return Header(bytes(raw + line), fields)


def read_content(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Yield the content that follows a header, one block at a time."""
    remaining_bytes = header.content_length
    while remaining_bytes:
        if not (block := stream.read(min(remaining_bytes, BLOCK_BYTES))):
            raise CorruptArchiveError("a record is shorter than its Content-Length")
        remaining_bytes -= len(block)
        yield block


def split_http(header: Header, content: bytes) -> tuple[bytes | None, bytes]:
    """Split record content into an HTTP header (None for non-HTTP records) and a payload."""
    if not header.fields.get("content-type", "").lower().startswith(HTTP_MESSAGE):
        return None, content
    blank_line = _HTTP_HEADER_END.search(content)
    header_end = blank_line.end() if blank_line else len(content)
    return content[:header_end], content[header_end:]


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    scheme, _, rest = address.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}"
    host, _, path = rest.lstrip("/").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def open_file(address: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    filesystem, path = _resolve_filesystem(address)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BLOCK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
