"""Write web pages as WARC 1.1 archives, and read archives back, reassembling segmented records.

A record that exceeds the segment size is stored as a first segment plus ``continuation`` records, which may span
multiple files. The reader groups them by the first segment's record ID, sorts them by segment number,
validates them against the declared total length, and then decodes the HTTP chunked transfer encoding.
Only segmented records are shuffled.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    min_by,
    pmod,
    row_number,
    size,
    struct,
    substring_index,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cellweave.functions.storage import resolve_output_dir
from cellweave.llm.hot_groups import with_group_totals
from cellweave.llm.words import iter_text_batches

BATCH_BYTES = 4 << 20
HEADER_TERMINATOR = b"\r\n\r\n"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    + HEADER_TERMINATOR
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNKED_ENCODING_HEADER = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_METADATA_FIELDS = (
    "record_type",
    "page_id",
    "url",
    "refers_to",
    "content_type",
    "payload_digest",
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        **{name: pa.string() for name in _METADATA_FIELDS},
        "segment_number": pa.string(),
        "total_length": pa.string(),
        "block": pa.binary(),
        "status": pa.string(),
    }
)


def _record_id(
    page_id: int | None, digest: str, copy_number: int, segment_number: int = 1
) -> str:
    """Return a deterministic record ID, so revisits can reference their response and retries write the same IDs."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{copy_number}/{segment_number}').urn}>"


def _serialize_page_records(
    page: dict, payload: bytes, warc_date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield a page's serialized WARC record, or its segments, without the trailing record separator."""
    digest = base64.b32encode(page["sha1"]).decode()
    headers = {
        "WARC-Type": "response" if page["is_response"] else "revisit",
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["is_response"]:
        chunks = [
            payload[offset : offset + chunk_bytes]
            for offset in range(0, len(payload), chunk_bytes)
        ]
        block = HTTP_HEAD + b"".join(
            b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
        )
    else:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["first_page_id"], digest, 1),
        }
        block = HTTP_HEAD

    origin_id = _record_id(page["page_id"], digest, page["copy"])
    url = quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
    for segment_number, offset in enumerate(
        range(0, len(block), segment_bytes), start=1
    ):
        segment = block[offset : offset + segment_bytes]
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Total-Length": (
                    len(block) if offset + segment_bytes >= len(block) else None
                ),
            }
        headers |= {
            "WARC-Record-ID": (
                _record_id(page["page_id"], digest, page["copy"], segment_number)
                if segment_number > 1
                else origin_id
            ),
            "WARC-Segment-Number": (
                segment_number if len(block) > segment_bytes else None
            ),
            "WARC-Date": warc_date,
            "WARC-Target-URI": url,
            "Content-Length": len(segment),
        }
        header_text = "".join(
            f"{name}: {value}\r\n"
            for name, value in headers.items()
            if value is not None
        )
        yield f"WARC/1.1\r\n{header_text}\r\n".encode() + segment


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    segment_bytes: int = 16_384,
    chunk_bytes: int = 4_096,
    records_per_file: int = 4_096,
) -> None:
    """Write a record for each row of ``pages_df`` (``page_id``, ``url``, binary ``payload``) to a new directory.

    Payloads are deduplicated: the page with the smallest ID is stored as a response and its duplicates as
    revisits. Output is gzipped WARC in part files from Spark's text writer, whose commit protocol prevents
    duplicate records when a task is retried. Each file holds at most ``records_per_file`` segments.

    A null payload is treated as empty, a null URL becomes ``about:blank``, and a null ID sorts last. Duplicate rows
    become revisits. Large payloads are segmented. Other columns are ignored; empty input produces no records.
    """
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = coalesce("payload", lit(b""))
    hashed_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), unhex(F.sha1(payload)).alias("sha1")
    )

    # Payloads can be heavily skewed, so compute the minimum page ID per salt and then across salts.
    # Duplicate rows share a salt, so numbering them reuses the join's partitioning.
    num_salts = int(pages_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = hashed_df.withColumn("salt", pmod(xxhash64("page_id"), lit(num_salts)))
    first_pages_df = (
        salted_df.groupBy("sha1", "salt")
        .agg(F.min("page_id").alias("first_page_id"))
        .withColumn(
            "first_page_id", F.min("first_page_id").over(Window.partitionBy("sha1"))
        )
    )
    classified_df = (
        salted_df.join(first_pages_df, ["sha1", "salt"], "left")
        .withColumn(
            "copy",
            row_number().over(
                Window.partitionBy("sha1", "salt", "page_id").orderBy("url")
            ),
        )
        .withColumn(
            "is_response",
            col("page_id").eqNullSafe(col("first_page_id")) & (col("copy") == 1),
        )
        .withColumn("payload", when(col("is_response"), col("payload")))
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, payloads in iter_text_batches(batch["payload"]):
                records = [
                    record
                    for page, body in zip(
                        batch.drop_columns("payload")[row_slice].to_pylist(), payloads
                    )
                    for record in _serialize_page_records(
                        page, body, warc_date, segment_bytes, chunk_bytes
                    )
                ]
                yield pa.record_batch({"record": pa.array(records, pa.binary())})

    # Casting to string preserves the raw bytes, even invalid UTF-8. The line separator terminates each record.
    (
        classified_df.mapInArrow(serialize, "record binary")
        .select(col("record").cast("string"))
        .write.option("maxRecordsPerFile", records_per_file)
        .option("zlib.compress.level", "BEST_SPEED")
        .text(output_dir, compression="gzip", lineSep=HEADER_TERMINATOR.decode())
    )


def _parse_segments(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records and segments of one archive. Continuation segments use their origin record's ID."""
    while version_line := stream.readline():
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError("Expected the start of a record.")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        content_length = int(headers["content-length"])
        block = stream.read(content_length)
        if len(block) != content_length:
            raise EOFError("The record is cut off.")
        yield {
            "record_id": headers.get("warc-segment-origin-id")
            or headers["warc-record-id"],
            "record_type": headers["warc-type"],
            "page_id": headers.get("warc-page-id"),
            "url": headers.get("warc-target-uri"),
            "refers_to": headers.get("warc-refers-to"),
            "content_type": headers.get("content-type"),
            "payload_digest": headers.get("warc-payload-digest"),
            "segment_number": headers.get("warc-segment-number"),
            "total_length": headers.get("warc-segment-total-length"),
            "block": block,
            "status": "ok",
        }


def _scan_files(files_df: DataFrame, segmented: bool) -> DataFrame:
    """Parse archives into segments if ``segmented``, otherwise unsegmented records plus a row per corrupt file."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                if stream.peek(2).startswith(b"\x1f\x8b"):
                    stream = io.BufferedReader(
                        gzip.GzipFile(fileobj=stream, mode="rb"), 1 << 14
                    )
                rows, buffered_bytes = [], 0
                try:
                    for row in _parse_segments(stream):
                        if (row["segment_number"] is not None) == segmented:
                            rows.append(row)
                            buffered_bytes += len(row["block"]) + 1024
                        if buffered_bytes >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)
                            rows, buffered_bytes = [], 0
                except (
                    ValueError,
                    KeyError,
                    EOFError,
                    OverflowError,
                    gzip.BadGzipFile,
                    zlib.error,
                ):
                    if not segmented:
                        rows.append({"url": path, "status": "damaged_file"})
                yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)

    parsed_df = files_df.select("path", "content").mapInArrow(
        parse, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    numeric_columns = ("page_id", "segment_number", "total_length")
    return parsed_df.withColumns(
        {name: col(name).try_cast("long") for name in numeric_columns}
    )


def decode_chunks(body: bytes) -> bytes | None:
    """Decode an HTTP body with chunked transfer encoding, or return None if it is malformed."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        start = size_match.end()
        end = start + int(size_match[1], 16)
        if end == start:
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[start:end])
        offset = end + 2
    return None


def _extract_payload(
    block: bytes | None, content_type: str | None, digest: str | None
) -> tuple[bytes | None, str | None]:
    """Extract and validate a record block's payload, returning ``(payload, error)``. Both are None for a null block."""
    if block is None:
        return None, None
    payload = block
    if (content_type or "").startswith("application/http"):
        http_headers, _, body = block.partition(HEADER_TERMINATOR)
        payload = (
            decode_chunks(body)
            if _CHUNKED_ENCODING_HEADER.search(http_headers)
            else body
        )
    if payload is None:
        return None, "bad_chunking"
    algorithm, _, expected_digest = (digest or "").partition(":")
    if algorithm == "sha1":
        sha1 = hashlib.sha1(payload).digest()
        if expected_digest.upper() not in (
            base64.b32encode(sha1).decode(),
            sha1.hex().upper(),
        ):
            return None, "digest_mismatch"
    return payload, None


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of WARC files, gzipped or plain and under 2 GB each, into one row per logical record.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (a record ID), ``content_type``,
    ``payload_digest``, ``n_segments``, ``payload`` and ``status``. The payload is verified against its SHA-1 digest.
    It is null for revisits and for any status other than ``ok``. The error statuses are ``missing_segment``,
    ``conflicting_segments``, ``length_mismatch``, ``bad_chunking`` and ``digest_mismatch``. Identical segments
    are deduplicated. A corrupt file is read up to the first error and adds a ``damaged_file`` row with the
    file path as its URL.
    """
    files_df = spark.read.format("binaryFile").load(input_dir)
    # Decompressing the files twice is cheaper than persisting or shuffling the unsegmented records.
    unsegmented_df = _scan_files(files_df, segmented=False).withColumn(
        "n_segments", lit(1)
    )

    segment_numbers = array_distinct("segments.segment_number")
    is_complete = (array_min(segment_numbers) == 1) & (
        array_max(segment_numbers) == size(segment_numbers)
    )
    reassembled_df = (
        _scan_files(files_df, segmented=True)
        .groupBy("record_id")
        .agg(
            array_sort(collect_set(struct("segment_number", "block"))).alias(
                "segments"
            ),
            F.max("total_length").alias("total_length"),
            *(min_by(name, "segment_number").alias(name) for name in _METADATA_FIELDS),
        )
        .withColumn("n_segments", size("segments"))
        .withColumn(
            "block",
            array_join(col("segments.block").cast("array<string>"), "").cast("binary"),
        )
        .withColumn(
            "status",
            when(size(segment_numbers) < col("n_segments"), "conflicting_segments")
            .when(~is_complete | col("total_length").isNull(), "missing_segment")
            .when(length("block") != col("total_length"), "length_mismatch")
            .otherwise("ok"),
        )
    )

    @arrow_udf("struct<payload: binary, fault: string>")
    def extract_payloads(
        blocks: pa.Array, content_types: pa.Array, digests: pa.Array
    ) -> pa.Array:
        results = map(
            _extract_payload,
            (block.as_py() for block in blocks),
            content_types.to_pylist(),
            digests.to_pylist(),
        )
        return pa.array(
            results, pa.struct({"payload": pa.binary(), "fault": pa.string()})
        )

    columns = ("record_id", *_METADATA_FIELDS, "n_segments")
    has_payload = (col("status") == "ok") & (col("record_type") != "revisit")
    return (
        unsegmented_df.select(*columns, "block", "status")
        .unionByName(reassembled_df.select(*columns, "block", "status"))
        .withColumn(
            "opened",
            extract_payloads(
                when(has_payload, col("block")), "content_type", "payload_digest"
            ),
        )
        .select(
            *columns,
            "opened.payload",
            coalesce("opened.fault", "status").alias("status"),
        )
    )


def archive_and_verify_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages to a new directory, ``output_dir``, then read them back and report each page's status.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) of the full payload,
    ``record_type``, ``refers_to`` (for a revisit, the page ID of its response), ``n_segments`` and ``status``.
    """
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    archive_dir = resolve_output_dir(spark, output_dir, "archives")
    write_archives(
        pages_df.select("page_id", "url", col("html").cast("binary").alias("payload")),
        archive_dir,
    )

    response_metadata = struct(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
    )
    records_df = (
        read_archives(spark, archive_dir)
        .select(
            "page_id",
            "record_id",
            "record_type",
            "n_segments",
            "status",
            coalesce("refers_to", "record_id", "url").alias("response_id"),
            when(col("record_type") == "response", response_metadata).alias("stored"),
        )
        .checkpoint()
    )
    return with_group_totals(
        records_df, ["response_id"], "record_id", response=(F.max, "stored")
    ).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("response.page_id")).alias(
            "refers_to"
        ),
        "n_segments",
        "status",
    )
