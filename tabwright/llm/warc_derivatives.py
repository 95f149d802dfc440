"""Derive metadata records and plain-text conversion records from WARC response records.

Each derived record references its response in ``WARC-Refers-To``. The metadata record stores all of
the response's WARC and HTTP headers and digests as JSON, and the two derived records reference each
other in ``WARC-Concurrent-To``. Any extracted text can thus be traced to its capture and verified.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabwright.llm.warc_files import block_bounds, record_id, sha1_digest, warc_record
from tabwright.llm.web_content import (
    headers_to_dict,
    dechunk,
    decode,
    decompress,
    parse_headers,
    parse_html,
)
from tabwright.llm.words import chunks

_HEADERS_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
_RESPONSE_SCHEMA = pa.schema(
    {
        "status": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "digests_match": pa.bool_(),
        "warc_headers": _HEADERS_TYPE,
        "http_status": pa.int32(),
        "http_headers": _HEADERS_TYPE,
        "title": pa.string(),
        "links": pa.list_(pa.struct({"url": pa.string(), "text": pa.string()})),
        "text": pa.string(),
    }
)
_SOURCE_FIELDS = {
    "refers_to": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "source_block_digest": "warc-block-digest",
    "source_payload_digest": "warc-payload-digest",
}
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_END_OF_HEAD = re.compile(rb"\n\r?\n")


def derive_records(records: DataFrame) -> DataFrame:
    """Return one row per record derived from the binary ``record`` column, without a shuffle.

    Every response yields a ``metadata`` record, plus a ``conversion`` record if its ``status`` is ``ok``,
    even for an empty page. The other statuses are ``truncated``, ``not_http``, ``undecodable`` and
    ``not_text``. A null or unparseable record yields one row with status ``malformed`` and nulls
    elsewhere. Non-response records are skipped, and duplicate responses yield duplicate records.
    Pages are converted in full, other columns are ignored, and empty input yields no rows.

    The output has the derived record's ``warc_type``, ``record_id``, ``block_digest`` and full ``record``,
    followed by the response's ``status``, ``refers_to``, ``target_uri``, ``date``, two declared digests
    and ``digests_match``, which is null if no declared digest can be verified.
    """
    responses_df = records.select(F.coalesce("record", F.lit(b""))).mapInArrow(
        _parse_response_batches, from_arrow_schema(_RESPONSE_SCHEMA)
    )
    metadata_json = F.to_json(
        F.struct(*[name for name in _RESPONSE_SCHEMA.names if name != "text"])
    )
    blocks_df = responses_df.withColumns(
        {
            "metadata": metadata_json.cast("binary"),
            "conversion": F.col("text").cast("binary"),
        }
    )
    with_digests_df = blocks_df.withColumns(
        {
            f"{warc_type}_digest": sha1_digest(F.col(warc_type))
            for warc_type in _CONTENT_TYPES
        }
    )
    digest_cols = [F.col(f"{warc_type}_digest") for warc_type in _CONTENT_TYPES]
    with_ids_df = with_digests_df.withColumns(
        {
            f"{warc_type}_id": F.when(
                F.col(warc_type).isNotNull(), record_id(F.lit(warc_type), *digest_cols)
            )
            for warc_type in _CONTENT_TYPES
        }
    )
    derived_records = F.array_compact(
        F.array(
            _build_derived_record("metadata", "conversion"),
            _build_derived_record("conversion", "metadata"),
        )
    )
    exploded_records = F.inline_outer(
        F.when(F.col("status") != "malformed", derived_records)
    )
    return with_ids_df.select(
        exploded_records, "status", *_SOURCE_FIELDS, "digests_match"
    )


def _build_derived_record(warc_type: str, concurrent_type: str) -> Column:
    fields = {
        "WARC-Type": F.lit(warc_type),
        "WARC-Record-ID": F.col(f"{warc_type}_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Refers-To-Block-Digest": F.col("source_block_digest"),
        "WARC-Refers-To-Payload-Digest": F.col("source_payload_digest"),
        "WARC-Concurrent-To": F.col(f"{concurrent_type}_id"),
        "WARC-Block-Digest": F.col(f"{warc_type}_digest"),
        "Content-Type": F.lit(_CONTENT_TYPES[warc_type]),
    }
    row = F.struct(
        F.lit(warc_type).alias("warc_type"),
        F.col(f"{warc_type}_id").alias("record_id"),
        F.col(f"{warc_type}_digest").alias("block_digest"),
        warc_record(fields, F.col(warc_type)).alias("record"),
    )
    return F.when(F.col(warc_type).isNotNull(), row)


def _parse_response_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for records in (batch.column(0) for batch in batches):
        for chunk in chunks(records):
            yield pa.RecordBatch.from_pylist(
                list(filter(None, map(_parse_response, records[chunk].to_pylist()))),
                _RESPONSE_SCHEMA,
            )


def _parse_response(record: bytes) -> dict | None:
    bounds = block_bounds(record)
    if bounds is None:
        return {"status": "malformed"}
    start, end = bounds
    warc_headers = parse_headers(record[:start])
    warc_fields = headers_to_dict(warc_headers)
    if warc_fields.get("warc-type", "").lower() != "response":
        return None
    parsed = {
        column: warc_fields.get(name) for column, name in _SOURCE_FIELDS.items()
    } | {"warc_headers": warc_headers}
    block = record[start:end]
    parsed["digests_match"] = _matches(parsed["source_block_digest"], block)
    if len(record) < end:
        return parsed | {"status": "truncated"}
    status_line = _STATUS_LINE.match(block)
    header_end = _END_OF_HEAD.search(block)
    if not (status_line and header_end):
        return parsed | {"status": "not_http"}

    parsed |= {
        "http_status": int(status_line[1]),
        "http_headers": parse_headers(block[: header_end.start()]),
    }
    http_headers = headers_to_dict(parsed["http_headers"])
    body = block[header_end.end() :]
    payload = (
        dechunk(body)
        if "chunked" in http_headers.get("transfer-encoding", "").lower()
        else body
    )
    # Crawlers differ in whether they compute the digest before or after dechunking, so accept either.
    payload_matches = _matches(parsed["source_payload_digest"], payload, body)
    if payload_matches is not None and parsed["digests_match"] is not False:
        parsed["digests_match"] = payload_matches
    return parsed | _convert_payload(payload, http_headers)


def _convert_payload(payload: bytes, http_headers: dict[str, str]) -> dict:
    content_type = http_headers.get("content-type", "text/html").lower()
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        return {"status": "not_text"}
    content = decompress(payload, http_headers.get("content-encoding", "").lower())
    if content is None:
        return {"status": "undecodable"}
    text = decode(content, content_type)
    return {"status": "ok"} | (
        {"text": text} if content_type.startswith("text/plain") else parse_html(text)
    )


def _matches(declared_digest: str | None, *candidates: bytes) -> bool | None:
    """Check whether a labelled Base32 or hex digest matches any candidate. Return None if it cannot be verified."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digests = (hashlib.new(algorithm, content).digest() for content in candidates)
    return any(
        value.rstrip("=")
        in (digest.hex(), base64.b32encode(digest).decode().lower().rstrip("="))
        for digest in digests
    )
