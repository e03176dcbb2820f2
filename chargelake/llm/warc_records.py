"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from chargelake.errors import VerificationError

VERSION_LINE = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"

_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CaptureKey(NamedTuple):
    """Identifies a record by page id, URL and a copy index that distinguishes duplicate rows."""

    page_id: int | None
    url: str | None
    copy: int = 0

    def target(self) -> str:
        """Return the target URI, percent-encoding characters that are invalid in a header."""
        return quote(self.url or PLACEHOLDER_URL, safe=string.punctuation)

    def record_id(self, payload_digest: str) -> str:
        """Return a deterministic record id."""
        name = f"{self.page_id} {self.url!r} {self.copy} {payload_digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


class Record(NamedTuple):
    """A parsed WARC record. Revisits include the payload's size and hex SHA-1 but not its bytes."""

    page_id: int | None
    url: str
    record_id: str
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def build_compressed_record(
    capture: CaptureKey,
    payload: bytes,
    capture_date: str,
    original: CaptureKey | None = None,
) -> bytes:
    """Build a gzipped response, or a revisit of ``original``, recomputing lengths and digests."""
    payload_digest = _digest(payload)
    block = (
        _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + _BLANK_LINE
        + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(payload_digest),
        "WARC-Date": capture_date,
        "WARC-Target-URI": capture.target(),
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": payload_digest,
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(payload_digest),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": capture_date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join([VERSION_LINE, header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, wbits=_GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, validating each record's length and digests."""
    while version := stream.readline():
        if version != VERSION_LINE:
            raise VerificationError(f"a WARC record cannot start with {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        is_terminated = stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        if not is_terminated or _digest(block) != fields["WARC-Block-Digest"]:
            raise VerificationError(
                f"the block of {fields['WARC-Record-ID']} is damaged"
            )
        yield _parse_record(fields, block)


def _parse_record(fields: dict[str, str], block: bytes) -> Record:
    http_header, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"]
    if is_response and _digest(payload) != digest:
        raise VerificationError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return Record(
        page_id=page_id,
        url=fields["WARC-Target-URI"],
        record_id=fields["WARC-Record-ID"],
        record_type=fields["WARC-Type"],
        payload_bytes=(
            len(payload) if is_response else int(http_header.rpartition(b" ")[2])
        ),
        payload_digest=base64.b32decode(digest.removeprefix("sha1:")).hex(),
        refers_to=refers_to,
        payload=payload if is_response else None,
    )


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
