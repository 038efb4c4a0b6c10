"""Encode and decode pages as WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class Record(NamedTuple):
    """A decoded WARC record. Revisit records carry the payload's size and digest but not the payload."""

    page_id: int
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def _compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(page_id: int, payload_digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference its response without a lookup."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{date}/{page_id}/{payload_digest}").urn


def _encode_headers(start_line: str, headers: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def _fields(header_bytes: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:])


def encode(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> tuple[str, bytes]:
    """Encode a page as a response record, or as a revisit if ``refers_to`` is set. Return its id and bytes."""
    digest = _compute_digest(payload)
    record_id = _make_record_id(page_id, digest, date)
    block = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = f"<{_make_record_id(refers_to, digest, date)}>"
        headers["Refers-To-Page-ID"] = refers_to
    headers["WARC-Block-Digest"] = _compute_digest(block)
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = len(block)
    return record_id, _encode_headers("WARC/1.1", headers) + block + _BLANK_LINE


def decode(record: bytes, record_id: str) -> Record:
    """Decode a WARC record, raising ``ValueError`` if it is corrupt or its id is not ``record_id``."""
    warc_header_bytes, _, body = record.partition(_BLANK_LINE)
    headers = _fields(warc_header_bytes)
    block = body[: int(headers.get("Content-Length", 0))]
    if headers.get("WARC-Record-ID") != f"<{record_id}>" or headers.get(
        "WARC-Block-Digest"
    ) != _compute_digest(block):
        raise ValueError(f"record {record_id} is damaged or not where the index says")
    http_header_bytes, _, payload = block.partition(_BLANK_LINE)
    page_metadata = (
        int(headers["Page-ID"]),
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
    )
    if headers["WARC-Type"] == "response":
        return Record(
            *page_metadata,
            None,
            len(payload),
            _compute_digest(payload).removeprefix("sha1:"),
            payload,
        )
    payload_metadata = int(_fields(http_header_bytes)["Content-Length"]), headers[
        "WARC-Payload-Digest"
    ].removeprefix("sha1:")
    return Record(
        *page_metadata, int(headers["Refers-To-Page-ID"]), *payload_metadata, None
    )
