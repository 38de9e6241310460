"""Serialise and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_FAST_COMPRESSION_LEVEL = 1


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


class Record(NamedTuple):
    """A WARC record: ordered header fields and a content block."""

    fields: list[tuple[str, str]]
    block: bytes

    def by_name(self) -> dict[str, str]:
        """Return the header fields keyed by lowercase name."""
        return {name.lower(): value for name, value in self.fields}

    def parts(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP headers (if any, including the trailing blank line) and payload."""
        if not self.by_name().get("content-type", "").startswith("application/http"):
            return b"", self.block
        http_headers, blank_line, payload = self.block.partition(_BLANK_LINE)
        return http_headers + blank_line, payload

    def with_fields(self, updates: dict[str, object]) -> "Record":
        """Return a copy with the given header fields set. A value of ``None`` removes the field."""
        updated_names = {name.lower() for name in updates}
        unchanged = [
            (name, value)
            for name, value in self.fields
            if name.lower() not in updated_names
        ]
        return self._replace(
            fields=unchanged
            + [
                (name, str(value))
                for name, value in updates.items()
                if value is not None
            ]
        )

    def to_gzip(self) -> bytes:
        """Serialise the record as a standalone gzip member, recomputing the block length and digest."""
        block_fields = {
            "WARC-Block-Digest": f"sha1:{sha1_base32(self.block)}",
            "Content-Length": len(self.block),
        }
        header = "\r\n".join(
            ["WARC/1.1", *map(": ".join, self.with_fields(block_fields).fields)]
        ).encode()
        return zlib.compress(
            header + _BLANK_LINE + self.block + _BLANK_LINE,
            _FAST_COMPRESSION_LEVEL,
            _GZIP_WBITS,
        )


def read_records(stream: BinaryIO, source: str) -> Iterator[Record]:
    """Yield records from a decompressed archive. Raises ``ValueError`` on a malformed or truncated record."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(
                f"{source} has {version_line[:40]!r} where a WARC record should begin."
            )
        fields = []
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and fields:
                line = ": ".join(fields.pop()) + " " + line.strip()
            name, _, value = line.partition(":")
            fields.append((name, value.strip(" \t")))
        length = Record(fields, b"").by_name().get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"{source} has a record that is cut short or has no length."
            )
        yield Record(fields, block)
