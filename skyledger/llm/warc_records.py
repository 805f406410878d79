"""Encode and sequentially read WARC records (ISO 28500), stored as one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 32 * 1024
_MAX_HEADER_BYTES = 1024 * 1024


class Record(NamedTuple):
    """A WARC record at byte ``offset`` in an archive. A corrupt record has an ``error`` and no payload."""

    offset: int
    headers: dict[str, str]
    http_headers: str | None = None
    payload: bytes | None = None
    error: str | None = None


def digest_label(digest: bytes) -> str:
    """Format a SHA-256 digest as a WARC header value."""
    return f"sha256:{digest.hex()}"


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a gzip member, adding the block digest and content length headers."""
    digest = digest_label(hashlib.sha256(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compression_level,
        _GZIP,
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream an archive's records one at a time. After a corrupt record, resume at the next gzip member."""
    reader = _GzipMemberReader(file)
    while (offset := reader.begin()) is not None:
        headers: dict[str, str] = {}
        try:
            block = _read_block(reader, headers)
        except (zlib.error, ValueError) as error:
            yield Record(offset, headers, error=str(error))
            reader.skip_damage(offset)
        else:
            yield _verify_record(offset, headers, block)


class _GzipMemberReader:
    """Reader for multi-member gzip files that decompresses only as much data as is requested."""

    def __init__(self, file: BinaryIO) -> None:
        self._file, self._pending = file, b""

    def begin(self) -> int | None:
        """Start reading the next member and return its offset, or None at EOF."""
        self._pending = self._pending or self._file.read(_READ_BYTES)
        self._inflater = zlib.decompressobj(_GZIP)
        return self._file.tell() - len(self._pending) if self._pending else None

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, or fewer if the current member ends first."""
        parts = []
        while size > 0 and not self._inflater.eof:
            compressed = self._pending or self._file.read(_READ_BYTES)
            parts.append(self._inflater.decompress(compressed, size))
            self._pending = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if not (compressed or parts[-1] or self._inflater.eof):
                raise ValueError("the archive ends inside a record")
            size -= len(parts[-1])
        return b"".join(parts)

    def skip_damage(self, offset: int) -> None:
        """Skip to the first gzip magic number after ``offset``."""
        self._file.seek(offset + 1)
        window = b""
        while _GZIP_MAGIC not in window and (chunk := self._file.read(_READ_BYTES)):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
        _, magic, rest = window.partition(_GZIP_MAGIC)
        self._pending = magic + rest


def _read_block(reader: _GzipMemberReader, headers: dict[str, str]) -> bytes:
    """Fill in the headers, by lower-case name, and return the block that their Content-Length frames."""
    raw_headers, separator, body = reader.read(_MAX_HEADER_BYTES).partition(_BLANK_LINE)
    if not (raw_headers.startswith(b"WARC/") and separator):
        raise ValueError("not a WARC record")
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    for line in unfolded.split("\r\n")[1:]:
        name, _, value = line.partition(":")
        headers[name.lower()] = value.strip()
    raw_length = headers.get("content-length", "")
    if not (raw_length.isdecimal() and len(raw_length) < 19):
        raise ValueError("no valid Content-Length")
    length = int(raw_length)
    body += reader.read(length + len(_BLANK_LINE) + 1 - len(body))
    if body[length:] != _BLANK_LINE:
        raise ValueError("the record does not end where its Content-Length says")
    return body[:length]


def _verify_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    http_headers, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = raw_http_headers.decode("latin-1")
    if not _matches_digest(headers.get("warc-block-digest"), block):
        return Record(offset, headers, error="the block digest does not match")
    # Revisit records declare a payload digest but omit the payload, so it cannot be verified here.
    if headers.get("warc-type") != "revisit" and not _matches_digest(
        headers.get("warc-payload-digest"), payload
    ):
        return Record(offset, headers, error="the payload digest does not match")
    return Record(offset, headers, http_headers, payload)


def _matches_digest(label: str | None, content: bytes) -> bool:
    """Check ``content`` against a hex or Base32 digest label. Digests are optional, so a missing label passes."""
    if label is None:
        return True
    algorithm, _, expected = label.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
