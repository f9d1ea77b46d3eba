"""Tests for WARC round trips and segment reassembly. All pages and archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cellweave.llm import warc

CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_HTTP_RESPONSE = (
    CHUNKED_HTTP_HEADER
    + b"4;note=x\r\nWiki\r\nA\r\npedia in\r\n\r\n0\r\nTrailer: x\r\n\r\n"
)


def make_record(block: bytes, **fields) -> bytes:
    headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{headers}Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
    )


def make_segments(
    record_id: str,
    message: bytes = CHUNKED_HTTP_RESPONSE,
    total: int = len(CHUNKED_HTTP_RESPONSE),
) -> list[bytes]:
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        make_record(
            message[:30], Type="response", Record_ID=record_id, Segment_Number=1
        ),
        make_record(
            message[30:55],
            Record_ID=f"{record_id}2",
            Segment_Number=2,
            **continuation_fields,
        ),
        make_record(
            message[55:],
            Record_ID=f"{record_id}3",
            Segment_Number=3,
            Segment_Total_Length=total,
            **continuation_fields,
        ),
    ]


def test_payloads_round_trip_across_segment_chunk_and_file_boundaries(spark, tmp_path):
    rng = random.Random(2)
    payloads = [
        None,
        b"\r\n\r\nWARC/1.1\r\n0\r\n\r\n",
        "é😀".encode() * 99,
        rng.randbytes(60_000),
    ]
    payloads += [rng.randbytes(size) for size in range(1, 130)]
    rows = [
        (page_id, "http://example.org/é\r\nWARC-Type: x", payload)
        for page_id, payload in enumerate(payloads)
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, payload binary"
    ).withColumn("sha1", lit(0))

    warc.write_archives(
        pages_df,
        f"{tmp_path}/out",
        segment_bytes=128,
        chunk_bytes=7,
        records_per_file=50,
    )
    records = warc.read_archives(spark, f"{tmp_path}/out").orderBy("page_id").collect()

    assert [(row.payload, row.status) for row in records] == [
        (payload or b"", "ok") for payload in payloads
    ]
    assert (
        min(row.n_segments for row in records)
        == 1
        < 50
        < max(row.n_segments for row in records)
    )
    assert {row.url for row in records} == {
        "http://example.org/%C3%A9%0D%0AWARC-Type:%20x"
    }
    for file in (tmp_path / "out").glob("part-*"):
        content = gzip.decompress(file.read_bytes())
        assert not content or (
            content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        )


def test_corrupt_records_get_error_status_without_failing_read(spark, tmp_path):
    raw_records = [
        *make_segments("whole"),
        make_segments("whole")[1],
        *make_segments("gap")[::2],
        *make_segments("no_start")[1:],
        *make_segments("no_end")[:2],
        *make_segments("short", total=999),
        *make_segments("torn", CHUNKED_HTTP_RESPONSE.replace(b"A\r\n", b"9\r\n")),
        *make_segments("two_seconds"),
        make_segments("two_seconds", CHUNKED_HTTP_RESPONSE.upper())[1],
        make_record(
            b"HTTP/1.1 200 OK\r\n\r\nplain", Type="response", Record_ID="unchunked"
        ),
        make_record(
            CHUNKED_HTTP_RESPONSE,
            Type="response",
            Record_ID="changed",
            Payload_Digest="sha1:" + "A" * 32,
        ),
    ]
    random.Random(3).shuffle(raw_records)
    (tmp_path / "a.warc").write_bytes(
        b"\r\n\r\n".join(raw_records[::2]) + b"\r\n\r\n" + raw_records[0][:-5]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in raw_records[1::2])
    )

    records = warc.read_archives(spark, str(tmp_path)).collect()

    assert {row.record_id: (row.status, row.payload) for row in records} == {
        "whole": ("ok", b"Wikipedia in\r\n"),
        "unchunked": ("ok", b"plain"),
        **dict.fromkeys(["gap", "no_start", "no_end"], ("missing_segment", None)),
        "short": ("length_mismatch", None),
        "torn": ("bad_chunking", None),
        "two_seconds": ("conflicting_segments", None),
        "changed": ("digest_mismatch", None),
        None: ("damaged_file", None),
    }


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"5\r\nab\r\n0\r\n\r\n",
        b"2\r\nab\r\n",
        b"-1\r\n\r\n",
        b"x\r\n",
        b"f" * 40 + b"\r\n",
    ],
)
def test_rejects_malformed_chunked_encoding(body):
    assert warc.decode_chunks(body) is None


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    rows = [(page_id, None, "<p>é</p>" * 9_000) for page_id in (5, 3, 3, 9, None)] + [
        (7, "u", ""),
        (6, "u", None),
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    bodies = rows[0][2].encode(), b""
    long_metadata, empty_metadata = (
        (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        for body in bodies
    )

    report = (
        warc.archive_and_verify_pages(spark, str(tmp_path))
        .orderBy("page_id", "record_type")
        .collect()
    )

    assert [row[:5] for row in report] == [
        (None, *long_metadata, "revisit", 3),
        (3, *long_metadata, "response", None),
        (3, *long_metadata, "revisit", 3),
        (5, *long_metadata, "revisit", 3),
        (6, *empty_metadata, "response", None),
        (7, *empty_metadata, "revisit", 6),
        (9, *long_metadata, "revisit", 3),
    ]


def test_report_matches_python_reference(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    first_page_ids, expected = {}, []
    for page in (
        pq.read_table(f"{data_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        payload = (page["html"] or "").encode()
        dedup_fields = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        first_page_ids.setdefault(payload, page["page_id"])
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page["page_id"], len(payload), digest, *dedup_fields))

    assert [
        row[:5]
        for row in warc.archive_and_verify_pages(spark, data_dir)
        .orderBy("page_id")
        .collect()
    ] == expected


def test_empty_table_returns_no_records(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    assert warc.archive_and_verify_pages(spark, str(tmp_path)).collect() == []
