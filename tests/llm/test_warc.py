from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from clickworth.llm import queries
from clickworth.llm.warc import WarcWriteOptions, read_warc, write_warc
from clickworth.llm.warc_format import FramingError, extract_http_payload, read_records
from tests.comparing import assert_tables_equal, connect_duckdb
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

# All pages and archives are synthetic, and some are intentionally corrupt.
PAGE_SCHEMA = "page_id long, url string, html string"
FRAMING_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n"
HTMLS = [
    *EDGE_CASE_TEXTS,
    FRAMING_LIKE_PAYLOAD,
    generate_text(1, 40_000),
    *["x" * 99, "é" * 50, generate_text(2, 4000)] * 3,
]
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding:  Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;name=value\r\nHello\r\nB\r\n, chunked!\n\r\n0\r\nTrailer: yes\r\n\r\n"
)


def make_pages(spark, htmls):
    urls = [None, "https://a.example/é x\r\nWARC-Type: revisit", "https://b.example/"]
    rows = [(50 - 3 * index, urls[index % 3], html) for index, html in enumerate(htmls)]
    conflicting_columns = {
        name: F.lit(name) for name in ("digest", "identity", "original", "payload")
    }
    return (
        spark.createDataFrame(rows, PAGE_SCHEMA)
        .withColumns(conflicting_columns)
        .repartition(3)
    )


def make_segment(origin_id, number, block, total=None):
    response_headers = f"WARC-Type: response\r\nWARC-Record-ID: {origin_id}\r\nContent-Type: application/http;\r\n msgtype=response"
    continuation_headers = f"WARC-Type: continuation\r\nWARC-Record-ID: {origin_id}{number}\r\nWARC-Segment-Origin-ID: {origin_id}"
    length_header = "" if total is None else f"WARC-Segment-Total-Length: {total}\r\n"
    headers = f"WARC/1.0\r\n{continuation_headers if number > 1 else response_headers}\r\nwarc-segment-number: {number}\r\n{length_header}"
    return (
        f"{headers}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def make_segments(origin_id, total=len(CHUNKED_RESPONSE)):
    offsets = range(0, len(CHUNKED_RESPONSE), 9)
    return [
        make_segment(
            origin_id,
            1 + offset // 9,
            CHUNKED_RESPONSE[offset : offset + 9],
            total if offset == offsets[-1] else None,
        )
        for offset in offsets
    ]


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"5\r\nHel",
        b"5\r\nHello",
        b"5\r\nHello\r\n",
        b"2\r\nHello\r\n0\r\n",
        b"x\r\n",
    ],
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(FramingError):
        extract_http_payload(CHUNKED_HEADERS + body)


def test_unchunked_body_is_returned_unchanged():
    assert (
        extract_http_payload(b"HTTP/1.0 200 OK\nServer: old\n\n5\r\nHello")
        == b"5\r\nHello"
    )


def test_reassembles_out_of_order_segments_across_files(spark, tmp_path):
    records = (
        make_segments("whole")
        + make_segments("doubled") * 2
        + make_segments("miscounted", total=7)
    )
    records += (
        make_segments("headless")[1:]
        + make_segments("tailless")[:-1]
        + make_segments("gap")[:3]
        + make_segments("gap")[4:]
    )
    records += [*make_segments("conflict"), make_segment("conflict", 2, b"123456789")]
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::-2]) + b"WARC/1.1\r\nContent-Length: 99\r\n\r\ncut"
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[-2::-2])))
    assert {
        row.record_id: (row.payload, row.problem)
        for row in read_warc(spark, str(tmp_path)).collect()
    } == {
        "whole": (b"Hello, chunked!\n", None),
        "doubled": (b"Hello, chunked!\n", None),
        "miscounted": (None, "the segments do not add up to the stated length"),
        "headless": (None, "segments are missing or in conflict"),
        "gap": (None, "segments are missing or in conflict"),
        "conflict": (None, "segments are missing or in conflict"),
        "tailless": (None, "the last segment is missing"),
        None: (
            None,
            "unreadable archive: a record has no valid length, or is cut short",
        ),
    }


def test_pages_round_trip_with_small_segments_and_chunks(spark, tmp_path):
    archive_dir = tmp_path / "web archives"
    pages = make_pages(spark, HTMLS).select("page_id", "url", "html")
    pages = pages.union(
        spark.createDataFrame(
            [(None, None, HTMLS[-1]), *[(77, "u", "y" * 999)] * 2], PAGE_SCHEMA
        )
    )
    write_warc(
        pages,
        str(archive_dir),
        layout=WarcWriteOptions(segment_bytes=61, chunk_bytes=17),
    )
    raw_records = [
        record
        for path in archive_dir.glob("*.warc.gz")
        for record in read_records(gzip.open(path))
    ]
    assert max(len(block) for _, block in raw_records) == 61
    assert {headers["warc-type"] for headers, _ in raw_records} == {
        "response",
        "revisit",
        "continuation",
    }

    html_by_page_id = {
        row.page_id: (row.html or "").encode() for row in pages.collect()
    }
    records = read_warc(spark, str(archive_dir)).collect()
    assert sorted(str(row.page_id) for row in records) == sorted(
        map(str, html_by_page_id)
    )
    assert sum(row.record_type == "revisit" for row in records) == 4
    assert all(
        row.payload
        == (html_by_page_id[row.page_id] if row.record_type == "response" else b"")
        for row in records
    )
    assert "https://a.example/é%20x%0D%0AWARC-Type:%20revisit" in {
        row.url for row in records
    }


@pytest.mark.parametrize(
    "htmls", [HTMLS + [generate_text(3, 50)] * 300, []], ids=["odd", "empty"]
)
def test_query_matches_reference_sql(spark, tmp_path, htmls):
    make_pages(spark, htmls).write.parquet(str(tmp_path / "pages.parquet"))
    with connect_duckdb(str(tmp_path)) as connection:
        expected = connection.sql(
            queries.get_reference_sql("warc_round_trip")
        ).to_arrow_table()
    assert_tables_equal(queries.warc_round_trip(spark, str(tmp_path)), expected)
