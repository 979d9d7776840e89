"""Reader and writer for WARC 1.1 archives of web pages.

Each record is a separate gzip member, so a reader can seek to any record's offset. Payloads are
deduplicated: duplicate captures are stored as revisit records that refer to the original response.
"""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candleflow import files
from candleflow.llm.batches import SLICE_BYTES, slice_text_batches
from candleflow.llm.frames import broadcast_if_small
from candleflow.llm.storage import (
    MANIFEST,
    creating,
    create_output_folder,
    repartition_by_file,
    open_file,
    read_manifest,
)
from candleflow.workspace import materialize

ARCHIVE_BYTES = 1 << 30
COMPRESSION_LEVEL = 4

# Values required by the WARC standard, and the placeholder for a null URL.
_WARC_VERSION = "WARC/1.1"
_HTTP_RESPONSE = "application/http;msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 32 << 10


class Capture(NamedTuple):
    """A response or revisit record. For both types, size and digest describe the full payload."""

    page_id: int | None
    url: str | None
    captured_at: datetime
    record_type: str
    payload_bytes: int | None
    payload_digest: str
    refers_to: int | None
    archive: str
    offset: int
    length: int
    payload: bytes | None


CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new shared ``folder``.

    Payloads of at least ``revisit_bytes`` are deduplicated: the smallest page id is written as the
    response and the rest as revisit records. The writer rolls over to a new archive once the
    current one reaches ``archive_bytes``. Returns the result of ``list_archives``.

    Null HTML is written as an empty payload, and a missing capture time defaults to the Unix epoch.
    Whitespace, control characters and non-ASCII characters in URLs are percent-encoded. Null URLs
    and ids round-trip as null, and null ids sort last. Exact duplicate rows produce identical
    records. Payloads are never truncated. Other columns are ignored. Empty input writes no archives.
    """
    spark = pages.sparkSession
    address = create_output_folder(spark, folder)
    capture_micros = F.lit(None) if captured_at is None else F.unix_micros(captured_at)
    records = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce(capture_micros, F.lit(0)).cast("long").alias("time"),
        F.coalesce("html", F.lit("")).alias("text"),
    ).withColumn("content", F.unhex(F.sha2("text", 256)))

    record_key = F.struct(
        F.col("page_id").isNull().alias("unnamed"), "page_id", "time", "url"
    )
    originals = (
        records.where(F.octet_length("text") >= revisit_bytes)
        .groupBy("content")
        .agg(F.min(record_key).alias("original"), F.count("*").alias("captures"))
        .where("captures > 1")
        .drop("captures")
    )
    # Adaptive query execution handles join skew when many pages share the same payload.
    records = records.join(
        broadcast_if_small(materialize(originals, "originals")), "content", "left"
    )
    records = records.withColumn(
        "original", F.when(F.col("original") != record_key, F.col("original"))
    )
    write_partition = partial(_write_archives, address, archive_bytes)
    manifest = records.mapInArrow(
        write_partition, "name string, records long, bytes long"
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the qualified path (``archive``), ``records`` and ``bytes`` of each manifest entry."""
    archive = F.concat(F.lit(files.qualify_path(spark, folder) + "/"), "name").alias(
        "archive"
    )
    return read_manifest(spark, folder).select(archive, "records", "bytes")


def read_warc(archives: DataFrame) -> DataFrame:
    """Read every ``Capture`` from the files listed in the ``archive`` column."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for capture in iter_partition_captures(batches):
            buffer.append(capture)
            buffered_bytes += capture.length + len(capture.payload or b"")
            if buffered_bytes >= SLICE_BYTES:
                yield as_batch(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield as_batch(buffer)

    return repartition_by_file(archives, "archive").mapInArrow(
        read_partition, from_arrow_schema(CAPTURE_SCHEMA)
    )


def read_captures(archive: str, offset: int = 0) -> Iterator[Capture]:
    """Stream an archive's response and revisit records from ``offset``, skipping other types.

    Raises ``ValueError`` if a record is truncated or its payload does not match its digest.
    """
    with open_file(archive) as file:
        file.seek(offset)
        for record, length in _iter_gzip_members(file):
            raw_headers, _, body = record.partition(_BLANK_LINE)
            headers = _parse_headers(raw_headers)
            content_length = int(headers.get("content-length", -1))
            if (
                not raw_headers.startswith(b"WARC/")
                or body[content_length:] != _BLANK_LINE
            ):
                raise ValueError(f"not one whole WARC record at {offset} of {archive}")
            if headers["warc-type"] in ("response", "revisit"):
                yield _parse_capture(
                    headers, body[:content_length], archive, offset, length
                )
            offset += length


def iter_partition_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[Capture]:
    """Yield the captures from every archive listed in a partition."""
    for batch in batches:
        for archive in batch["archive"].to_pylist():
            yield from read_captures(archive)


def escape_url(url: str) -> str:
    """Percent-encode ``url`` as printable ASCII without spaces to prevent header injection."""
    return quote(url, safe=string.punctuation)


def as_batch(captures: Sequence[Capture]) -> pa.RecordBatch:
    """Convert one or more captures to an Arrow record batch."""
    return pa.record_batch(list(zip(*captures)), schema=CAPTURE_SCHEMA)


def _write_archives(
    address: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    pages = (
        page for batch in slice_text_batches(batches) for page in batch.to_pylist()
    )
    for file_index, first_page in enumerate(pages):
        # Task attempts may receive rows in different orders, so file names must be unique per attempt.
        file_name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}-{file_index:04d}.warc.gz"
        record_count = file_size = 0
        with creating(f"{address}/{file_name}") as archive:
            for page in chain([first_page], pages):
                file_size += archive.write(
                    zlib.compress(
                        _serialize_record(page), COMPRESSION_LEVEL, _GZIP_WBITS
                    )
                )
                record_count += 1
                if file_size >= archive_bytes:
                    break
        yield pa.record_batch(
            {"name": [file_name], "records": [record_count], "bytes": [file_size]}
        )


def _serialize_record(page: dict) -> bytes:
    payload = page["text"].encode()
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    record_id, url, date = _record_identity(page, page["content"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Page-ID": page["page_id"],
    }
    if original:
        record_id, url, date = _record_identity(original, page["content"])
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {"Content-Type": _HTTP_RESPONSE, "Content-Length": len(block)}
    return _serialize_headers(_WARC_VERSION, headers) + block + _BLANK_LINE


def _record_identity(page: dict, content_hash: bytes) -> tuple[str, str, str]:
    """Return a deterministic record id, URI and date that any task can derive without the record."""
    url = _PLACEHOLDER_URL if page["url"] is None else escape_url(page["url"])
    seconds, micros = divmod(page["time"], 1_000_000)
    captured_at = datetime.fromtimestamp(seconds, UTC).replace(
        microsecond=micros, tzinfo=None
    )
    date = f"{captured_at.isoformat()}Z"
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {date} {page['page_id']} {content_hash.hex()}"
    )
    return f"<{record_uuid.urn}>", url, date


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[bytes, int]]:
    """Yield the decompressed content and compressed length of each gzip member."""
    pending = b""
    while pending := pending or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = [decompressor.decompress(pending)]
        length = len(pending)
        while not decompressor.eof:
            if not (chunk := file.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        pending = decompressor.unused_data
        yield b"".join(parts), length - len(pending)


def _parse_capture(
    headers: dict, block: bytes, archive: str, offset: int, length: int
) -> Capture:
    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    http_headers, _, payload = block.partition(_BLANK_LINE)
    algorithm, _, header_digest = headers.get("warc-payload-digest", "").partition(":")
    if headers["warc-type"] == "revisit":
        payload = None
        size = parse_int(_parse_headers(http_headers).get("content-length"))
        digest = header_digest
    else:
        size, digest = len(payload), _digest(payload)
        if algorithm == "sha1" and header_digest != digest:
            raise ValueError(
                f"the payload at {offset} of {archive} does not match its digest"
            )
    url = headers["warc-target-uri"]
    return Capture(
        page_id=parse_int(headers.get("page-id")),
        url=None if url == _PLACEHOLDER_URL else url,
        captured_at=datetime.fromisoformat(headers["warc-date"]),
        record_type=headers["warc-type"],
        payload_bytes=size,
        payload_digest=digest,
        refers_to=parse_int(headers.get("refers-to-page-id")),
        archive=archive,
        offset=offset,
        length=length,
        payload=payload,
    )
