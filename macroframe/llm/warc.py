"""Derive metadata (WAT) and plain-text (WET) records from the responses in WARC files.

Each record is a row and derivation is a map with no shuffle, so hosts and URLs cannot become hot keys. Derived record
ids are a deterministic function of the source id, so task retries and reruns produce the same records.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, length, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macroframe.llm import warc_records
from macroframe.llm.batches import ROW_OVERHEAD_BYTES, SLICE_BYTES, apply_kernel
from macroframe.llm.expressions import temp_column_name
from macroframe.llm.markup import Page, parse_page
from macroframe.llm.warc_records import (
    END_OF_RECORD,
    Head,
    MalformedDataError,
    digest,
    verify_digest,
)

_DERIVED_SCHEMA = (
    "warc_type: string, record_id: string, refers_to: string, target_uri: string, warc_date: string, "
    "block_digest: string, source_digests_hold: boolean, problem: string, record: binary"
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_HTML_TYPES = ("text/html", "application/xhtml+xml")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``(archive, position, record, damage)`` rows.

    A task loads the raw file into memory (Spark's limit is 2 GB; 1 GB is typical) and decompresses it record by
    record. A truncated or corrupt file ends with a row that has a null ``record`` and the error in ``damage``.
    """
    schema = StructType.fromDDL(
        "archive string, position bigint, record binary, damage string"
    )
    arrow_schema = to_arrow_schema(schema)

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                yield from _to_record_batches(
                    _iter_archive_rows(archive_path, content.as_buffer()), arrow_schema
                )

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(split_archives, schema)
    )


def derive_records(
    records_df: DataFrame, record: str = "record", max_body_bytes: int = 256 << 20
) -> DataFrame:
    """Convert each response into a ``metadata`` row and, if it is HTML or plain text, a ``conversion`` row.

    ``record`` holds the derived record, whose main fields are also exposed as columns. Both records reference the
    response by id, URI and date, and the metadata links to the conversion through ``WARC-Concurrent-To``. The
    metadata JSON contains all WARC and HTTP headers of the response, including declared digests, plus the page's
    title, meta tags and links. ``source_digests_hold`` indicates whether those digests match, and is null if none
    is declared.

    Other record types are dropped. A null or malformed record yields a row with only ``problem`` set; a response
    with an unreadable body yields its metadata and a ``problem``. An empty page converts to empty text. Duplicate
    records yield duplicate rows, empty input yields no rows, and other columns pass through unless they collide with
    an output column. ``max_body_bytes`` guards against decompression bombs.
    """
    derived_col = temp_column_name()

    def derive_batch(batch: pa.Array) -> dict[str, object]:
        return {
            derived_col: [
                _derive_rows(raw_record or b"", max_body_bytes)
                for raw_record in batch.to_pylist()
            ]
        }

    derived_df = apply_kernel(
        records_df,
        col(record),
        derive_batch,
        f"{derived_col} array<struct<{_DERIVED_SCHEMA}>>",
    )
    result_cols = derived_df.schema[derived_col].dataType.elementType.names
    return (
        derived_df.drop(record, *result_cols)
        .select("*", inline(derived_col))
        .drop(derived_col)
    )


def write_archives(derived_df: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files to a new directory, partitioned by ``warc_type``."""
    record = col("record")
    terminator = END_OF_RECORD.decode()
    without_terminator = substring(record, 1, length(record) - len(terminator)).cast(
        "string"
    )
    output_df = derived_df.where(record.isNotNull()).select(
        "warc_type", without_terminator
    )
    output_df.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=terminator
    )


def _derive_rows(raw_record: bytes, max_body_bytes: int) -> list[dict[str, object]]:
    try:
        header, block = warc_records.parse_record(raw_record)
        if header.get("WARC-Type") != "response":
            return []
        if not header.get("WARC-Record-ID"):
            raise MalformedDataError("no WARC-Record-ID")
    except MalformedDataError as error:
        return [{"problem": str(error)}]

    digest_checks = {verify_digest(header.get("WARC-Block-Digest"), block)}
    http_metadata = {}
    page = None
    error_message = None
    try:
        http_header, body = warc_records.split_message(block, b"HTTP")
        digest_checks.add(verify_digest(header.get("WARC-Payload-Digest"), body))
        http_metadata = _describe_response(http_header, body)
        page = _parse_body(http_header, body, max_body_bytes)
    except MalformedDataError as error:
        error_message = str(error)
    if page:
        page_head = {
            "Title": page.title,
            "Language": page.language,
            "Metas": page.metas,
        }
        http_metadata["HTML-Metadata"] = {"Head": page_head, "Links": page.links}

    payload = {
        "Actual-Content-Length": len(block),
        "Block-Digest": digest(block),
        "HTTP-Response-Metadata": http_metadata,
    }
    envelope = {
        "Format": header.first_line,
        "WARC-Header-Metadata": header.as_json(),
        "Payload-Metadata": payload,
    }
    metadata_json = json.dumps({"Envelope": envelope}).encode()
    conversion_rows = (
        [_build_derived_row("conversion", header, page.text.encode())] if page else []
    )
    metadata_row = _build_derived_row(
        "metadata",
        header,
        metadata_json,
        *(row["record_id"] for row in conversion_rows),
    )
    validation_fields = {
        "source_digests_hold": min(digest_checks - {None}, default=None),
        "problem": error_message,
    }
    return [row | validation_fields for row in (metadata_row, *conversion_rows)]


def _describe_response(http_header: Head, body: bytes) -> dict[str, object]:
    return {
        "Response-Message": dict(
            zip(
                ("Version", "Status", "Reason"),
                http_header.first_line.split(maxsplit=2),
            )
        ),
        "Headers": http_header.as_json(),
        "Entity-Length": len(body),
        "Entity-Digest": digest(body),
    }


def _parse_body(http_header: Head, body: bytes, max_body_bytes: int) -> Page | None:
    content_type = http_header.get("Content-Type") or ""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None
    text = warc_records.decode_text(
        content_type, warc_records.decode_body(http_header, body, max_body_bytes)
    )
    return parse_page(text) if media_type in _HTML_TYPES else Page(text)


def _build_derived_row(
    warc_type: str, source: Head, block: bytes, concurrent_to: str | None = None
) -> dict[str, object]:
    source_id, uri, date = map(
        source.get, ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
    )
    record_id, block_digest = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}').urn}>",
        digest(block),
    )
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "WARC-Refers-To": source_id,
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Truncated": source.get("WARC-Truncated"),
        "WARC-Source-Block-Digest": source.get("WARC-Block-Digest"),
        "WARC-Source-Payload-Digest": source.get("WARC-Payload-Digest"),
        "WARC-Block-Digest": block_digest,
        "Content-Type": _CONTENT_TYPES[warc_type],
    }
    return {
        "warc_type": warc_type,
        "record_id": record_id,
        "refers_to": source_id,
        "target_uri": uri,
        "warc_date": date,
        "block_digest": block_digest,
        "record": warc_records.format_record(fields, block),
    }


def _iter_archive_rows(
    archive_path: str, content: pa.Buffer
) -> Iterator[dict[str, object]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    stream = (
        gzip.GzipFile(fileobj=stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
    )
    position = -1
    try:
        for position, record in enumerate(warc_records.split_archive(stream)):
            yield {"archive": archive_path, "position": position, "record": record}
    except (MalformedDataError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"archive": archive_path, "position": position + 1, "damage": str(error)}


def _to_record_batches(
    rows: Iterable[dict[str, object]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("record", b"")) + ROW_OVERHEAD_BYTES
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
