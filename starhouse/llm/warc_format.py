"""Encode and parse records in the Web ARChive (WARC) format (ISO 28500)."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 2**24
_CHUNK_BYTES = 2**20


class DamagedArchive(ValueError):
    """Raised when an archive contains a malformed or truncated record."""


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return b"".join([header.encode(), block, RECORD_END])


def read_header(stream: BinaryIO) -> bytes | None:
    """Read the next record header, including its terminating blank line. Return None at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise DamagedArchive(f"Expected a record, found {line[:40]!r}")
    header = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
            raise DamagedArchive("A record's fields do not end")
        header += line
    return bytes(header)


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield a record's content block in chunks, using the content length from its header ``fields``."""
    if not fields.get("content-length", "").isdecimal():
        raise DamagedArchive("A record has no length")
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise DamagedArchive("A record is cut short")
        remaining_bytes -= len(chunk)
        yield chunk


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n\t", " ")
        .replace("\n ", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t") for name, colon, value in pairs if colon}
