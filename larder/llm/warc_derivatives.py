"""Derive metadata and plain-text records from WARC response records, without a shuffle."""

import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import bounded_slices, sizes_to_offsets
from larder.llm.html_text import Page, parse_page
from larder.llm.tasks import get_shard_bytes, make_table_builder
from larder.llm.warc import Message, digest, digest_matches, format_record

COLUMNS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "source_digest",
    "block_digest",
    "problem",
    "record",
)
HTML_TYPES = ("text/html", "application/xhtml+xml", "")
MAX_INFLATED_BYTES = 1 << 28
CHARSET_SEARCH_BYTES = 1024

_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record for each response in ``record``, plus a ``conversion`` record for text responses.

    Both reference the response by id, URI and date, and the metadata also references the conversion. The metadata JSON
    preserves all WARC and HTTP headers in order, including the source digests, reports whether those digests are valid,
    and lists the title, meta tags and links. New ids are derived from the response id, so reruns are byte-identical.

    Returns the new ``record`` with its ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``block_digest``
    and the response's payload digest as ``source_digest``. An empty page produces an empty conversion. A payload that
    cannot be decoded produces metadata only, with ``problem`` set. A null, malformed or truncated record produces a row
    with only ``problem`` set. Other record types are skipped, duplicates are preserved, and other columns are ignored.
    """
    schema = ", ".join(
        f"{name} {'binary' if name == 'record' else 'string'}" for name in COLUMNS
    )
    shard_bytes = get_shard_bytes(records.sparkSession)
    build_table = make_table_builder(schema)

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in (batch["record"].fill_null(b"") for batch in batches):
            for shard_slice in bounded_slices(
                sizes_to_offsets(pc.binary_length(values).to_numpy()), shard_bytes
            ):
                rows = [
                    row
                    for record in values[shard_slice].to_pylist()
                    for row in _derive_records(record)
                ]
                yield from build_table(
                    {name: [row.get(name) for row in rows] for name in COLUMNS}
                ).to_batches()

    return records.select(F.col("record").cast("binary")).mapInArrow(
        derive_batches, schema
    )


def _derive_records(record: bytes) -> list[dict]:
    source = Message.parse(record)
    headers = source.by_name()
    length = headers.get("content-length", "")
    if not (
        source.first_line.startswith("WARC/")
        and "warc-record-id" in headers
        and length.isdecimal()
    ):
        return [{"problem": "not a WARC record"}]
    if len(block := source.body[: int(length)]) < int(length):
        return [{"problem": f"{headers['warc-record-id']} is shorter than its length"}]
    if headers.get("warc-type") != "response":
        return []

    non_http_response = Message(
        "", [("Content-Type", headers.get("content-type", ""))], block
    )
    response = Message.parse(block) if block.startswith(b"HTTP/") else non_http_response
    try:
        page, problem = _extract_page(response), None
    except (ValueError, zlib.error) as error:
        page, problem = None, f"unreadable payload: {error}"
    metadata = {
        "WARC-Header-Metadata": source.fields,
        "Block-Digest-Valid": digest_matches(headers.get("warc-block-digest"), block),
        "Payload-Digest-Valid": digest_matches(
            headers.get("warc-payload-digest"), response.body
        ),
        "HTTP-Response-Metadata": {
            "Status-Line": response.first_line,
            "Headers": response.fields,
        },
        "Payload-Length": len(response.body),
        "HTML-Metadata": page
        and {"Title": page.title, "Metas": page.metas, "Links": page.links},
    }
    conversion_rows = (
        [
            _build_derivative_row(
                headers, "conversion", "text/plain; charset=utf-8", page.text, None
            )
        ]
        if page
        else []
    )
    conversion_id = conversion_rows[0]["record_id"] if conversion_rows else None
    metadata_row = _build_derivative_row(
        headers, "metadata", "application/json", json.dumps(metadata), conversion_id
    )
    return [metadata_row | {"problem": problem}, *conversion_rows]


def _build_derivative_row(
    source_headers: dict[str, str],
    warc_type: str,
    content_type: str,
    content: str,
    concurrent_to: str | None,
) -> dict:
    block = content.encode(errors="replace")
    refers_to = source_headers["warc-record-id"]
    row = {
        "warc_type": warc_type,
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}#{warc_type}')}>",
        "refers_to": refers_to,
        "target_uri": source_headers.get("warc-target-uri"),
        "source_digest": source_headers.get("warc-payload-digest"),
        "block_digest": digest(block),
    }
    fields = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", row["record_id"]),
        ("WARC-Date", source_headers.get("warc-date")),
        ("WARC-Target-URI", row["target_uri"]),
        ("WARC-Refers-To", refers_to),
        ("WARC-Refers-To-Target-URI", row["target_uri"]),
        ("WARC-Refers-To-Date", source_headers.get("warc-date")),
        ("WARC-Concurrent-To", concurrent_to),
        ("WARC-Block-Digest", row["block_digest"]),
        ("Content-Type", content_type),
    ]
    return row | {"record": format_record(fields, block)}


def _extract_page(response: Message) -> Page | None:
    """Extract the page content from a response, or return None for non-text media types."""
    headers = response.by_name()
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in HTML_TYPES and not media_type.startswith("text/"):
        return None
    payload = (
        _unchunk(response.body)
        if "chunked" in headers.get("transfer-encoding", "").lower()
        else response.body
    )
    text = _decode(
        _decompress(payload, headers.get("content-encoding", "").lower()), content_type
    )
    return parse_page(text) if media_type in HTML_TYPES else Page(text)


def _unchunk(body: bytes) -> bytes:
    """Decode chunked transfer encoding if present. Some crawlers decode the body but leave the header in place."""
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE_PATTERN.match(body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else body


def _decompress(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    decompressed = decompressor.decompress(payload, MAX_INFLATED_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError(f"it inflates to more than {MAX_INFLATED_BYTES} bytes")
    return decompressed


def _decode(payload: bytes, content_type: str) -> str:
    """Decode using the header's charset, falling back to one declared at the start of the page, then to UTF-8."""
    charset_match = _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        payload[:CHARSET_SEARCH_BYTES].decode("latin-1")
    )
    try:
        text = payload.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = payload.decode("utf-8", "replace")
    return text.removeprefix("\ufeff")
