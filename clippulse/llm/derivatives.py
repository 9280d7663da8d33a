"""Derive metadata (WAT) and plain-text (WET) records from web crawl responses.

Each record references its source response in ``WARC-Refers-To``, so extracted text can always be
traced back to the fetched bytes. Conversion is map-only and requires no shuffle. Record ids depend
only on the source response, so reruns produce byte-identical output.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    decode,
    instr,
    length,
    lit,
    make_valid_utf8,
    substr,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clippulse.llm.frames import apply_arrow_kernel, map_slices
from clippulse.llm.markup import decode_text, parse_page
from clippulse.llm.warc_format import (
    Message,
    digest,
    format_record,
    decode_http_body,
    matches_digest,
    parse_record,
)

_DERIVED_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "block_digest": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)

_BLOCK_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_HTML_CONTENT_TYPES = ("text/html", "application/xhtml+xml")


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record per response in ``record``, plus a ``conversion`` if it is text.

    The metadata is JSON containing all WARC and HTTP headers in their original order, the digests
    and, for HTML pages, the title, meta tags and links. The conversion is the visible text in
    UTF-8. Each output row has the new ``record``, ready for ``write_warc``, with its ``warc_type``,
    ``record_id``, ``refers_to``, ``target_uri`` and ``block_digest``. ``source_block_digest`` and
    ``source_payload_digest`` come from the response's WARC headers, or are computed if missing.

    ``problem`` is null, ``digest mismatch`` or ``undecodable body``. A null or corrupt input yields
    one row with the problem ``malformed record`` and a null record. Non-response records are
    skipped, empty pages yield empty conversions, and duplicate responses yield duplicate rows.
    Other columns are not read.
    """
    source = records.select(coalesce("record", lit(b"")).alias("record"))
    return map_slices(source, _derive_batch, from_arrow_schema(_DERIVED_SCHEMA).toDDL())


def extract_block_text(record: Column | str) -> Column:
    """Extract the JSON or plain-text content block from a derived record."""
    text = decode(record, "UTF-8")
    start = instr(text, "\r\n\r\n") + 4
    return substr(text, start, length(text) - start - 3)


def extract_page_text(html: Column | str) -> Column:
    """Extract the visible text from standalone HTML, as it would appear in a conversion record."""
    return apply_arrow_kernel(
        _extract_page_texts, "string", coalesce(make_valid_utf8(html), lit(""))
    )


def _extract_page_texts(pages: pa.Array) -> pa.Array:
    return pa.array([parse_page(html).text for html in pages.to_pylist()], pa.string())


def _derive_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = [
        row for data in batch["record"].to_pylist() for row in _derive_records(data)
    ]
    return pa.RecordBatch.from_pylist(rows, _DERIVED_SCHEMA)


def _derive_records(data: bytes) -> Iterator[dict]:
    source = parse_record(data)
    if source is None:
        yield {"source_block_digest": digest(data), "problem": "malformed record"}
        return
    if (source.get("WARC-Type") or "").lower() != "response":
        return
    response = Message(source.body) if source.body.startswith(b"HTTP/") else None
    payload = (response or source).body
    declared_digests = source.get("WARC-Block-Digest"), source.get(
        "WARC-Payload-Digest"
    )
    digests_valid = False not in map(
        matches_digest, (source.body, payload), declared_digests
    )
    content = decode_http_body(response) if response else payload
    problem = "undecodable body" if content is None else None
    common_fields = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "source_block_digest": declared_digests[0] or digest(source.body),
        "source_payload_digest": declared_digests[1] or digest(payload),
        "problem": problem if digests_valid else "digest mismatch",
    }

    metadata = {
        **common_fields,
        "warc_headers": source.headers,
        "payload_bytes": len(payload),
    }
    if response:
        metadata["http"] = {
            "status_line": response.first_line,
            "headers": response.headers,
        }
    text, page_metadata = _read(content, (response or source).get("Content-Type") or "")
    blocks = {"metadata": json.dumps(metadata | page_metadata)}
    if text is not None:
        blocks["conversion"] = text
    yield from _build_linked_records(source, common_fields, blocks)


def _read(content: bytes | None, content_type: str) -> tuple[str | None, dict]:
    """Return the body's text (``None`` if unavailable) and any HTML page metadata."""
    media_type = content_type.partition(";")[0].strip().lower()
    if content is None:
        return None, {}
    if (
        media_type in _HTML_CONTENT_TYPES
        or not media_type
        and content.lstrip().startswith(b"<")
    ):
        page = parse_page(decode_text(content, content_type))
        return page.text, {
            "html": {"title": page.title, "metas": page.metas, "links": page.links}
        }
    return (
        decode_text(content, content_type) if media_type == "text/plain" else None
    ), {}


def _build_linked_records(
    source: Message, common_fields: dict, blocks: dict[str, str]
) -> Iterator[dict]:
    date = source.get("WARC-Date")
    source_key = (
        common_fields["refers_to"],
        common_fields["target_uri"],
        date,
        common_fields["source_block_digest"],
    )
    ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {source_key}').urn}>"
        for warc_type in blocks
    }
    for warc_type, text in blocks.items():
        block = text.encode(errors="replace")
        record_fields = {
            "warc_type": warc_type,
            "record_id": ids[warc_type],
            "block_digest": digest(block),
        }
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", ids[warc_type]),
            ("WARC-Date", date),
            ("WARC-Target-URI", common_fields["target_uri"]),
            ("WARC-Refers-To", common_fields["refers_to"]),
            (
                "WARC-Concurrent-To",
                ids.get("conversion") if warc_type == "metadata" else None,
            ),
            ("WARC-Block-Digest", record_fields["block_digest"]),
            ("WARC-Source-Block-Digest", common_fields["source_block_digest"]),
            ("WARC-Source-Payload-Digest", common_fields["source_payload_digest"]),
            ("Content-Type", _BLOCK_CONTENT_TYPES[warc_type]),
        ]
        yield common_fields | record_fields | {"record": format_record(headers, block)}
