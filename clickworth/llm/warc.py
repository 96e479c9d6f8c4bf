"""Write web pages to WARC archives, and read archives back with segmented records reassembled.

A record may be split into segments stored in any of the files. The reader shuffles only the segments, groups them by
origin id, sorts them by segment number, and validates the numbering and total length. It then strips the HTTP headers
and chunked transfer encoding from each response. Corrupt records are flagged in the ``problem`` column, never dropped.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickworth.llm import warc_format
from clickworth.llm.shard_files import create_file, prepare_output_folder, open_file
from clickworth.llm.tasks import Batches, rebatch_by_bytes, iter_rows, map_batches
from clickworth.llm.warc_format import FramingError, parse_header_int
from clickworth.operators.skew import salted_join, with_group_totals
from clickworth.sources.scratch import materialize, scratch_scope

_BYTES_PER_BATCH = 8 * 1024 * 1024
_PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_METADATA_FIELDS = {
    "file": pa.string(),
    "record_id": pa.string(),
    "record_type": pa.string(),
    "url": pa.string(),
    "date": pa.string(),
    "content_type": pa.string(),
    "stated_digest": pa.string(),
    "refers_to": pa.string(),
    "page_id": pa.int64(),
}
_SEGMENT_FIELDS = {
    "origin_id": pa.string(),
    "segment_number": pa.int64(),
    "total_length": pa.int64(),
}
_RAW_RECORD_SCHEMA = pa.schema(
    _METADATA_FIELDS | _SEGMENT_FIELDS | {"problem": pa.string(), "block": pa.binary()}
)
_PARSED_RECORD_SCHEMA = pa.schema(
    _METADATA_FIELDS | {"problem": pa.string(), "payload": pa.binary()}
)


@dataclass(frozen=True)
class WarcWriteOptions:
    """Maximum segment and HTTP chunk sizes, and the minimum size at which a duplicate payload becomes a revisit."""

    segment_bytes: int = 16 * 1024
    chunk_bytes: int = 4 * 1024
    min_revisit_bytes: int = 100


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    layout: WarcWriteOptions = WarcWriteOptions(),
) -> None:
    """Write each row of ``page_id``, ``url`` and ``html`` as a WARC record, with one gzip archive per partition.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response, and those with
    larger ids as revisits of it. A row with a null id is always a response and never the target of a revisit. Rows that
    match in all three columns are written as copies of the same record. A null URL is written as ``about:blank``.
    """
    folder_uri = prepare_output_folder(pages.sparkSession, folder)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in rebatch_by_bytes(batches, "payload", _BYTES_PER_BATCH)
            for row in batch.to_pylist()
        )
        if first_row := next(rows, None):
            file_name = f"pages-{TaskContext.get().partitionId():07d}.warc.gz"
            with create_file(f"{folder_uri}/{file_name}") as stream:
                for page in chain([first_row], rows):
                    for record in _serialize_page(page, date, layout):
                        stream.write(gzip.compress(record, compresslevel=1, mtime=0))
            yield pa.record_batch({"file": [file_name]})

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = (
        pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            payload.alias("payload"),
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn(
            "identity",
            F.md5(
                F.to_json(
                    F.struct("page_id", "url", "digest", F.lit(date).alias("date"))
                )
            ),
        )
    )
    with scratch_scope():
        with_originals = pages.join(
            _find_revisits(pages, layout.min_revisit_bytes), "identity", "left"
        )
        map_batches(with_originals, write_partition, "file string").write.format(
            "noop"
        ).mode("append").save()


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzip archives under ``path`` into one row per record, reassembling segmented records.

    ``payload`` is the HTTP body of a request or response, or the whole block of any other record. It is null when
    ``problem`` is set: missing or conflicting segments, a total length mismatch, invalid framing, a SHA-256 digest
    mismatch, or an archive that cannot be read to the end. Identical segments are deduplicated.

    The archives are scanned twice, for unsegmented records and for segments, which is cheaper than persisting either.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
        .select("path")
    )
    raw_records = map_batches(
        archives, _read_archives, from_arrow_schema(_RAW_RECORD_SCHEMA)
    )
    unsegmented = raw_records.where("origin_id IS NULL").drop(*_SEGMENT_FIELDS)
    records = unsegmented.unionByName(
        _reassemble_segments(raw_records.where("origin_id IS NOT NULL"))
    )
    return map_batches(
        records, _extract_payloads, from_arrow_schema(_PARSED_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct to materialized records, holding ``columns`` of the response each revisit refers to.

    The struct is null for other record types, and when the referenced response is missing.
    """
    responses = records.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals = responses.agg(F.max(F.struct(*columns)).alias("original"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = salted_join(
        records.where(is_revisit), originals, ["refers_to"], ["record_id"]
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to its ``original``, shuffling digests rather than payloads."""
    eligible = pages.where(
        (F.length("payload") >= min_bytes) & F.col("page_id").isNotNull()
    )
    digests = materialize(eligible.select("digest", "page_id", "identity"))
    first_page = F.min(F.struct("page_id", "identity")).alias("first")
    duplicates = with_group_totals(digests, ["digest"], ["identity"], first_page).where(
        "page_id > first.page_id"
    )
    return materialize(
        duplicates.select(
            "identity", F.col("first.identity").alias("original")
        ).distinct()
    )


def _serialize_page(page: dict, date: str, layout: WarcWriteOptions) -> Iterator[bytes]:
    record_id = uuid.UUID(page["identity"], version=3)
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.escape_uri(page["url"] or _PLACEHOLDER_URL),
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_headers,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    block = warc_format.build_response_headers("text/html; charset=utf-8")
    if page["original"]:
        original_id = uuid.UUID(page["original"], version=3)
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Refers-To": f"<{original_id.urn}>",
            "WARC-Profile": _REVISIT_PROFILE,
        }
    else:
        block += warc_format.encode_chunked(page["payload"], layout.chunk_bytes)

    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{uuid.uuid5(record_id, str(segment_number)).urn}>",
                **common_headers,
                "WARC-Segment-Origin-ID": f"<{record_id.urn}>",
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        segment_headers = headers | {
            "WARC-Segment-Number": segment_number if len(offsets) > 1 else None
        }
        yield warc_format.serialize_record(
            segment_headers, block[offset : offset + layout.segment_bytes]
        )


def _read_archives(batches: Batches) -> Batches:
    pending, n_bytes = [], 0
    for record in chain.from_iterable(
        _read_archive(row["path"]) for row in iter_rows(batches)
    ):
        pending.append(record)
        n_bytes += len(record["block"]) + 1000
        if n_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(pending, _RAW_RECORD_SCHEMA)
            pending, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pending, _RAW_RECORD_SCHEMA)


def _read_archive(uri: str) -> Iterator[dict]:
    with io.BufferedReader(open_file(uri), 1 << 20) as file:
        try:
            for headers, block in warc_format.read_records(
                gzip.open(file) if uri.endswith(".gz") else file
            ):
                yield _extract_metadata(headers) | {"file": uri, "block": block}
        except (FramingError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"file": uri, "problem": f"unreadable archive: {error}", "block": b""}


def _extract_metadata(headers: dict[str, str]) -> dict:
    record_id = headers.get("warc-record-id")
    is_segment = "warc-segment-number" in headers
    return {
        "record_id": record_id,
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "content_type": headers.get("content-type"),
        "stated_digest": headers.get("warc-payload-digest"),
        "refers_to": headers.get("warc-refers-to"),
        "page_id": parse_header_int(headers.get("page-id")),
        "origin_id": (
            headers.get("warc-segment-origin-id", record_id) if is_segment else None
        ),
        "segment_number": parse_header_int(headers.get("warc-segment-number")),
        "total_length": parse_header_int(headers.get("warc-segment-total-length")),
    }


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    # Casting between binary and string is lossless, and only strings deduplicate in collect_set and work in array_join.
    part = F.struct(
        "segment_number", "total_length", F.col("block").cast("string").alias("block")
    )
    parts = F.sort_array(F.collect_set(part))
    first_segment = F.min(
        F.when(F.col("segment_number") == 1, F.struct(*_METADATA_FIELDS))
    )
    grouped = segments.groupBy("origin_id").agg(
        parts.alias("parts"), first_segment.alias("head"), F.min("file").alias("file")
    )
    reassembled = grouped.withColumn(
        "block", F.array_join("parts.block", "").cast("binary")
    )
    is_contiguous = F.col("parts.segment_number").eqNullSafe(
        F.sequence(F.lit(1), F.size("parts").cast("long"))
    )
    expected_length = F.element_at("parts.total_length", -1)
    problem = (
        F.when(~is_contiguous, "segments are missing or in conflict")
        .when(expected_length.isNull(), "the last segment is missing")
        .when(
            expected_length != F.length("block"),
            "the segments do not add up to the stated length",
        )
    )
    overrides = {
        "file": F.coalesce("head.file", "file"),
        "record_id": F.col("origin_id"),
    }
    metadata_cols = (
        overrides.get(name, F.col("head")[name]).alias(name)
        for name in _METADATA_FIELDS
    )
    return reassembled.select(*metadata_cols, problem.alias("problem"), "block")


def _extract_payloads(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "block", _BYTES_PER_BATCH):
        projected = batch.select(
            ["record_type", "content_type", "stated_digest", "problem", "block"]
        )
        problems, payloads = zip(*map(_extract_payload, projected.to_pylist()))
        yield pa.record_batch(
            [*batch.select(list(_METADATA_FIELDS)).columns, problems, payloads],
            _PARSED_RECORD_SCHEMA,
        )


def _extract_payload(record: dict) -> tuple[str | None, bytes | None]:
    if record["problem"]:
        return record["problem"], None
    if record["record_type"] == "revisit":
        return None, b""
    try:
        is_http = (record["content_type"] or "").lower().startswith("application/http")
        payload = (
            warc_format.extract_http_payload(record["block"])
            if is_http
            else record["block"]
        )
    except FramingError as error:
        return str(error), None
    digest_match = re.fullmatch("sha256:([0-9a-f]{64})", record["stated_digest"] or "")
    if digest_match and digest_match[1] != hashlib.sha256(payload).hexdigest():
        return "the payload does not have the stated digest", None
    return None, payload
