"""Parsing and serialisation of WARC records (ISO 28500), and decoding of their HTTP responses."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

_VERSION_PREFIX = b"WARC/1."
_RECORD_TERMINATOR = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\n\r?\n")
_RECORD_HEADER = re.compile(
    rb"WARC/1\.\d\r?\n(?:(?!WARC/1\.)[^\r\n]++\r?\n)*?"
    rb"(?i:content-length):[ \t]*(\d{1,15})[ \t]*\r?\n(?:[^\r\n]++\r?\n)*+\r?\n"
)
_CHUNK_HEADER = re.compile(rb"\s*([0-9A-Fa-f]{1,8})(?:;[^\r\n]*)?[ \t]*\r?\n")

# A body that decompresses beyond this limit is treated as a decompression bomb.
_MAX_DECOMPRESSED_BYTES = 2**28


class Message:
    """A WARC record or HTTP response, parsed into its first line, headers and body."""

    def __init__(self, data: bytes) -> None:
        sep = _BLANK_LINE.search(data)
        header, self.body = (
            (data[: sep.start()], data[sep.end() :]) if sep else (data, b"")
        )
        first_line, *lines = header.decode(errors="replace").split("\n")
        self.first_line = first_line.strip()
        self.headers = []
        for line in lines:
            if line[:1] in (" ", "\t") and self.headers:
                name, value = self.headers.pop()
                self.headers.append((name, f"{value} {line.strip()}"))
            elif ":" in line:
                name, _, value = line.partition(":")
                self.headers.append((name.strip(), value.strip()))
        self._by_name = {name.lower(): value for name, value in reversed(self.headers)}

    def get(self, name: str) -> str | None:
        """Return the first value of a header, matching its name case-insensitively."""
        return self._by_name.get(name.lower())


def parse_record(data: bytes | None) -> Message | None:
    """Parse a record with its content block as the body; return None if malformed or truncated."""
    header = _RECORD_HEADER.match(data or b"")
    if not header or len(data) < (end := header.end() + int(header[1])):
        return None
    return Message(data[:end])


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty headers and adding ``Content-Length``."""
    lines = [
        f"{name}: {' '.join(value.splitlines())}" for name, value in headers if value
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _RECORD_TERMINATOR, block, _RECORD_TERMINATOR])


def split_records(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each record in a file streamed in chunks of any size.

    Records are framed by their declared length, so a block may contain arbitrary bytes. Corrupt
    data up to the next record's version line, and a truncated final record, are yielded unchanged.
    """
    buffer, base_offset = bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        pos = 0
        while True:
            if header := _RECORD_HEADER.match(buffer, pos):
                end = header.end() + int(header[1])
                if end + len(_RECORD_TERMINATOR) > len(buffer):
                    break
                end += len(_RECORD_TERMINATOR) * buffer.startswith(
                    _RECORD_TERMINATOR, end
                )
            elif (end := buffer.find(b"\n" + _VERSION_PREFIX, pos) + 1) == 0:
                break
            if (record := bytes(buffer[pos:end])).strip():
                yield base_offset + pos, record
            pos = end
        buffer = buffer[pos:] if pos else buffer
        base_offset = base_offset + pos
    if buffer.strip():
        yield base_offset, bytes(buffer)


def digest(data: bytes) -> str:
    """Return the conventional WARC labelled digest of a block: its Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def matches_digest(data: bytes, label: str | None) -> bool | None:
    """Check ``data`` against a Base32 or hex digest; return None if it is absent or unsupported."""
    algorithm, _, expected = (label or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or (
        expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")
    )


def decode_http_body(response: Message) -> bytes | None:
    """Return the dechunked, decompressed body, or None if it cannot be decoded."""
    body = response.body
    if "chunked" in (response.get("Transfer-Encoding") or "").lower():
        body = _decode_chunked_body(body)
    encoding = (response.get("Content-Encoding") or "identity").lower()
    if encoding == "identity":
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Try gzip or zlib framing first, then raw deflate: servers send all three.
        for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
            stream = zlib.decompressobj(wbits)
            try:
                content = stream.decompress(body, _MAX_DECOMPRESSED_BYTES)
            except zlib.error:
                continue
            # Return partial content if the crawler truncated the body.
            return (
                content
                if stream.eof or 0 < len(content) < _MAX_DECOMPRESSED_BYTES
                else None
            )
    return None


def _decode_chunked_body(body: bytes) -> bytes:
    """Dechunk a body, or pass it through: some crawlers store it dechunked but keep the header."""
    chunks, pos = [], 0
    while (header := _CHUNK_HEADER.match(body, pos)) and (size := int(header[1], 16)):
        pos = header.end() + size
        chunks.append(body[header.end() : pos])
    return b"".join(chunks) if chunks or header else body
