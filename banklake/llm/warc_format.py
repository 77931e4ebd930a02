"""Read and write individual WARC 1.1 (ISO 28500) records, uncompressed or as one gzip member per record."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
GZIP_WINDOW = 31
READ_BYTES = 8192

_VERSION = re.compile(rb"WARC/1\.\d\r\n")
_FIELD = re.compile(rb"([!-9;-~]+):(.*)\r\n")
_CONTROL_OR_SPACE = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """Header fields keyed by lower-case name, the content block (if requested) and the offset of the next record."""

    fields: dict[str, str]
    block: bytes | None
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block with any leading HTTP headers removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def escape_uri(url: str) -> str:
    """Percent-encode control characters and spaces so that the URL is safe to use in a header field."""
    return _CONTROL_OR_SPACE.sub(lambda match: quote(match[0]), url)


def format_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    record = "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE
    if not compress:
        return record
    compressor = zlib.compressobj(level=3, wbits=GZIP_WINDOW)
    return compressor.compress(record) + compressor.flush()


def _read_plain_record(
    file: BinaryIO, file_size: int, with_block: bool
) -> Record | None:
    if not _VERSION.fullmatch(file.readline(10)):
        return None
    fields, name = {}, None
    while (line := file.readline()) != b"\r\n":
        if field := _FIELD.fullmatch(line):
            name = field[1].decode().lower()
            fields[name] = field[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return None
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return None
    block_end = file.tell() + int(fields["content-length"])
    if block_end > file_size:
        return None
    block = file.read(block_end - file.tell()) if with_block else None
    file.seek(block_end)
    return (
        Record(fields, block, file.tell())
        if file.read(len(BLANK_LINE)) == BLANK_LINE
        else None
    )


def _read_gzip_member(file: BinaryIO, with_block: bool) -> Record | None:
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    content = bytearray()
    while not decompressor.eof:
        compressed = file.read(READ_BYTES)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not PLAIN_MAGIC.startswith(content[: len(PLAIN_MAGIC)]):
            return None
    record = _read_plain_record(io.BytesIO(content), len(content), with_block)
    if record is None or record.successor != len(content):
        return None
    return record._replace(successor=file.tell() - len(decompressor.unused_data))


def read_record(
    file: BinaryIO, file_size: int, offset: int, is_gzip: bool, with_block: bool
) -> Record | None:
    """Read the record at ``offset`` in a file of ``file_size`` bytes. Return None if it is malformed or truncated."""
    file.seek(offset)
    return (
        _read_gzip_member(file, with_block)
        if is_gzip
        else _read_plain_record(file, file_size, with_block)
    )
